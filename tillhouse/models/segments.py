"""Segment paying users by purchase behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize


def segment_users(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` to each spending profile using k-means on standardised recency, frequency and spend (RFM).

    Frequency and spend are log-transformed so that a few resellers do not form their own clusters.
    """
    features_df = materialize(profiles).withColumns(
        {"log_cnt": F.ln("pay_cnt"), "log_amount": F.ln("pay_amount")}
    )
    if features_df.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(
            inputCols=["recency_days", "log_cnt", "log_amount"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", seed=seed, maxIter=100, tol=5e-3
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*profiles.columns, "segment")
    )
