"""Tests that each model performs at least as well as a simple baseline on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import connect_duckdb, create_df, collect_sorted_rows
from tillhouse.models import queries
from tillhouse.models.cancellation import predict_cancellations
from tillhouse.models.categorisation import predict_categories
from tillhouse.models.forecast import forecast_category_orders
from tillhouse.models.recommendations import recommend
from tillhouse.plans.orders import counted_orders
from tillhouse.schema import ODS_CATEGORY, ODS_PRODUCT
from tillhouse.sources.raw import RawTables
from tillhouse.statements import inline_dependencies, load_statement


@pytest.fixture(scope="module")
def shop(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def orders(shop):
    """Return the counted orders with their age in days as of the latest load date."""
    sql = """-- uses: counted_orders, current_products
        SELECT order_id, user_id, product_id, category_id, order_amount, order_status, is_paid,
            (SELECT max(dt)::DATE FROM ods_order) - order_day AS age
        FROM counted_orders LEFT JOIN current_products USING (product_id)"""
    return connect_duckdb(shop).sql(inline_dependencies(sql)).df()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    negative_count = (~labels).sum()
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * negative_count
    )


def test_cancellation_auc_beats_order_amount_baseline(spark, shop, orders):
    scored_df = queries.order_cancel_model(spark, shop).toPandas()
    assert sorted(scored_df.order_id) == sorted(orders[orders.age < 14].order_id)
    assert scored_df.cancel_prob.between(0, 1).all()
    labeled_df = scored_df.dropna().merge(orders)
    is_cancelled = labeled_df.order_status == 5
    assert (labeled_df.cancelled == is_cancelled).all()
    assert compute_roc_auc(labeled_df.cancel_prob, is_cancelled) > compute_roc_auc(
        labeled_df.order_amount, is_cancelled
    )


def test_cancellation_scores_have_no_label_leakage(spark, awkward_dir):
    raw = RawTables.from_parquet(spark, awkward_dir)
    cutoff = F.lit("2024-03-01").cast("date")
    original_df = counted_orders(raw.orders)
    status = F.when(F.col("order_day") < cutoff, F.col("order_status")).otherwise(5)
    relabeled_df = original_df.withColumn("order_status", status)
    original_scores, relabeled_scores = (
        dict(
            collect_sorted_rows(
                predict_cancellations(df, raw.users, raw.products, cutoff),
                "order_id",
                "cancel_prob",
            )
        )
        for df in (original_df, relabeled_df)
    )
    assert original_scores == pytest.approx(relabeled_scores)


def test_repurchase_auc_beats_recency_baseline(spark, shop, orders):
    scored_df = (
        queries.user_repurchase_model(spark, shop).toPandas().set_index("user_id")
    )
    assert (
        scored_df.recency_days.to_dict()
        == (orders[orders.age >= 14].groupby("user_id").age.min() - 13).to_dict()
    )
    assert (
        scored_df.ordered_again
        == scored_df.index.isin(orders[orders.age.between(0, 13)].user_id)
    ).all()
    baseline_auc = compute_roc_auc(-scored_df.recency_days, scored_df.ordered_again)
    assert (
        compute_roc_auc(scored_df.repurchase_prob, scored_df.ordered_again)
        > baseline_auc
    )


def test_segments_are_compact_and_converged(spark, shop):
    users_df = queries.user_segments(spark, shop).toPandas()
    assert sorted(users_df.user_id) == sorted(
        connect_duckdb(shop).sql(load_statement("spending_profiles")).df().user_id
    )
    features = np.column_stack(
        [
            users_df.recency_days,
            np.log(users_df.pay_cnt),
            np.log(users_df.pay_amount.astype(float)),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users_df.segment) == set(range(5))
    centroids = np.array(
        [features[users_df.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_df.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users_df)), users_df.segment].sum()
        <= (features**2).sum() / 2
    )


@pytest.mark.parametrize("held_out_days", [14, 28, 42])
def test_recommendation_hits_beat_popularity_baseline(
    spark, shop, orders, held_out_days
):
    paid_df = orders[orders.is_paid].dropna(subset=["user_id", "product_id"])
    train_df = paid_df[paid_df.age >= held_out_days][
        ["user_id", "product_id"]
    ].drop_duplicates()
    held_out_pairs = set(
        paid_df[paid_df.age < held_out_days][["user_id", "product_id"]].itertuples(
            index=False, name=None
        )
    )
    purchases_by_user = train_df.groupby("user_id").product_id.apply(set)
    best_sellers = list(
        train_df.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    result_df = queries.product_recommendations(spark, shop, held_out_days).toPandas()
    assert set(result_df.user_id) == set(purchases_by_user.index)
    for user, recommendations_df in result_df.groupby("user_id"):
        assert sorted(recommendations_df.rec_rank) == list(range(1, 11))
        assert (
            len(
                set(recommendations_df.product_id).intersection(best_sellers)
                - purchases_by_user[user]
            )
            == 10
        )
    baseline_pairs = {
        (user, product)
        for user, purchased in purchases_by_user.items()
        for product in [p for p in best_sellers if p not in purchased][:10]
    }
    assert len(
        held_out_pairs.intersection(zip(result_df.user_id, result_df.product_id))
    ) > len(held_out_pairs & baseline_pairs)


def test_recommends_unpurchased_products_to_user_with_large_purchase_history(spark):
    purchases = [
        *((1, product) for product in range(300)),
        (2, 5),
        (2, 300),
        (2, 301),
        (None, 302),
        (3, None),
    ]
    paid_df = create_df(spark, "user_id bigint, product_id bigint", purchases)
    result_df = recommend(paid_df, create_df(spark, ODS_PRODUCT.schema, []))
    other_user_rows = [
        (2, rank, product)
        for rank, product in enumerate([0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 1)
    ]
    assert collect_sorted_rows(result_df) == [
        (1, 1, 300),
        (1, 2, 301),
        *other_user_rows,
    ]


@pytest.mark.parametrize("held_out_days", [7, 14, 21, 28])
def test_forecast_beats_seasonal_naive_baseline(spark, shop, orders, held_out_days):
    result_df = queries.category_order_forecast(spark, shop, held_out_days).toPandas()
    orders = orders.assign(age=orders.age - (held_out_days - 7))
    counts = orders.groupby(["category_id", "age"]).size()
    ages = [(result_df.order_day.max() - day).days for day in result_df.order_day]
    forecast_keys = list(zip(result_df.category_id, ages))
    assert (
        len(set(forecast_keys))
        == len(forecast_keys)
        == 7 * orders[orders.age >= 7].category_id.nunique()
    )
    assert list(result_df.actual_cnt) == [counts.get(key, 0) for key in forecast_keys]
    last_week_counts = [
        counts.get((category, age + 7), 0) for category, age in forecast_keys
    ]
    assert (result_df.forecast_cnt - result_df.actual_cnt).abs().sum() < (
        last_week_counts - result_df.actual_cnt
    ).abs().sum()


def test_long_inactive_category_has_small_positive_forecast(spark):
    cutoff = date(2024, 4, 1)
    sales = [
        *((1, cutoff - timedelta(age)) for age in range(1, 100)),
        (2, date(2024, 1, 1)),
        (1, date(1970, 1, 1)),
    ]
    products_df = create_df(
        spark,
        ODS_PRODUCT.schema,
        [
            (product_id, None, product_id, None, None, "2024-01-01")
            for product_id in (1, 2)
        ],
    )
    result_df = forecast_category_orders(
        create_df(spark, "product_id bigint, order_day date", sales),
        products_df,
        F.lit(cutoff),
    )
    forecasts = dict(collect_sorted_rows(result_df, "category_id", "forecast_cnt"))
    assert forecasts[1] == pytest.approx(1, abs=0.01) and 0 < forecasts[2] < 0.01


def test_category_accuracy_beats_brand_baseline(spark, shop):
    products_df = connect_duckdb(shop).sql(load_statement("current_products")).df()
    result_df = (
        queries.product_category_model(spark, shop)
        .toPandas()
        .merge(products_df, validate="1:1")
    )
    assert len(result_df) == len(products_df)
    train_df = result_df[~result_df.held_out].dropna(subset="known_category_id")
    held_out_df = result_df[result_df.held_out]
    assert set(result_df.predicted_category_id) <= set(train_df.known_category_id)
    baseline_predictions = held_out_df.brand.map(
        train_df.groupby("brand").known_category_id.agg(lambda ids: ids.mode().min())
    )
    labels = held_out_df.known_category_id
    assert (held_out_df.predicted_category_id == labels).mean() > (
        baseline_predictions == labels
    ).mean()


def test_category_prediction_handles_long_mixed_case_and_non_latin_names(spark):
    names = [
        ("oak oar", 7),
        ("steel saw", 8),
        ("船桨", 7),
        ("OAR", None),
        ("plain " * 5000 + "Saw", 99),
        ("小船桨", None),
    ]
    products = [
        (product_id, name, category, None, None, "2024-03-01")
        for product_id, (name, category) in enumerate(names, 1)
    ]
    categories_df = create_df(
        spark,
        ODS_CATEGORY.schema,
        [(category_id, None, 0, "2024-03-01") for category_id in (7, 7, 8)],
    )
    result_df = predict_categories(
        create_df(spark, ODS_PRODUCT.schema, products), categories_df
    )
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [7, 8, 7, 7, 8, 7]


@pytest.mark.parametrize(
    "query",
    [
        queries.user_repurchase_model,
        queries.user_segments,
        queries.category_order_forecast,
        queries.product_category_model,
    ],
)
def test_predictions_are_finite_and_non_negative_on_edge_case_data(
    spark, awkward_dir, query
):
    predictions = [row[-1] for row in collect_sorted_rows(query(spark, awkward_dir))]
    assert predictions and all(0 <= prediction < np.inf for prediction in predictions)
