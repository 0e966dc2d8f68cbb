"""Standalone model queries over a directory of input tables. The most recent days are held out from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.cancellation import predict_cancellations
from tillhouse.models.categorisation import predict_categories
from tillhouse.models.forecast import WEEK, forecast_category_orders
from tillhouse.models.recommendations import recommend
from tillhouse.models.repurchase import predict_repurchases
from tillhouse.models.segments import segment_users
from tillhouse.plans.orders import counted_orders, filter_paid_orders
from tillhouse.reports.customers import spending_profiles
from tillhouse.schema import ODS_CATEGORY
from tillhouse.sources.inputs import open_raw
from tillhouse.sources.raw import RawTables


def order_cancel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation probability and the outcome to date for each order in the last two weeks."""
    raw = open_raw(spark, data_dir)
    return predict_cancellations(
        counted_orders(raw.orders), raw.users, raw.products, _get_cutoff(raw, 2 * WEEK)
    )


def user_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prior buyer's probability of ordering in the last two weeks, alongside the actual outcome."""
    raw = open_raw(spark, data_dir)
    return predict_repurchases(
        counted_orders(raw.orders), _get_cutoff(raw, 2 * WEEK), horizon=2 * WEEK
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group paying users into five segments by recency, frequency and monetary value (RFM)."""
    raw = open_raw(spark, data_dir)
    return segment_users(
        spending_profiles(filter_paid_orders(raw.orders), raw.span().last)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_days: int = 2 * WEEK
) -> DataFrame:
    """Recommend ten new products per buyer, using orders before the holdout period (two weeks by default)."""
    raw = open_raw(spark, data_dir)
    return recommend(
        filter_paid_orders(raw.orders).filter(
            F.col("order_day") < _get_cutoff(raw, held_out_days)
        ),
        raw.products,
    )


def category_order_forecast(
    spark: SparkSession, data_dir: str, held_out_days: int = WEEK
) -> DataFrame:
    """Return forecast and actual daily order counts per category for a held-out week (the last week by default)."""
    raw = open_raw(spark, data_dir)
    return forecast_category_orders(
        counted_orders(raw.orders), raw.products, _get_cutoff(raw, held_out_days)
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, mainly for those that the dimension table would label unknown."""
    raw = open_raw(spark, data_dir)
    return predict_categories(raw.products, raw.newest(ODS_CATEGORY))


def _get_cutoff(raw: RawTables, held_out_days: int) -> Column:
    """Return the first date of the ``held_out_days`` holdout period that ends on the latest order load date."""
    return F.date_sub(raw.span().last_date, held_out_days - 1)
