"""Logistic regression on a few numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean ``label_col`` and return its probability as an expression over ``feature_cols``.

    Using a column expression keeps scoring in whole-stage codegen. If the training data does not
    contain both classes, no model is fitted and every row gets the smoothed base rate.
    """
    total_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col(label_col))
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    dataset = assembled.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(dataset)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
