"""Entry points that run each report as a standalone query over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.backfill import backfill
from tillhouse.plans.facts import star_join
from tillhouse.plans.orders import counted_orders, filter_paid_orders
from tillhouse.reports import (
    baskets,
    categories,
    customers,
    estimates,
    fulfilment,
    products,
    residence,
    sales,
    trends,
)
from tillhouse.schema import ODS_CATEGORY, ODS_PRODUCT, ODS_USER
from tillhouse.sources.inputs import open_raw
from tillhouse.sources.warehouse import Warehouse


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by the buyer's city and province as of the order date, with subtotals."""
    raw = open_raw(spark, data_dir)
    return sales.aggregate_by_region(
        counted_orders(raw.orders), raw.users, raw.span(ODS_USER)
    )


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category, with the current category and parent names."""
    raw = open_raw(spark, data_dir)
    return sales.aggregate_by_category(
        counted_orders(raw.orders), raw.products, raw.newest(ODS_CATEGORY)
    )


def star_sales_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a warehouse and query its star schema for monthly sales per province and department."""
    warehouse = Warehouse.private(spark)
    backfill(warehouse, open_raw(spark, data_dir))
    return sales.aggregate_by_province_and_department(star_join(warehouse))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over province, gender and brand for slicing in dashboards."""
    raw = open_raw(spark, data_dir)
    return sales.build_sales_cube(counted_orders(raw.orders), raw.users, raw.products)


def brand_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's monthly share and rank of paid sales within its category."""
    raw = open_raw(spark, data_dir)
    return sales.compute_brand_shares(filter_paid_orders(raw.orders), raw.products)


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path per load, flagging orphans and cycles."""
    return categories.resolve_hierarchy(open_raw(spark, data_dir).categories)


def category_subtree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up paid sales through every level of the latest category hierarchy."""
    raw = open_raw(spark, data_dir)
    return categories.compute_subtree_sales(
        filter_paid_orders(raw.orders), raw.products, raw.newest(ODS_CATEGORY)
    )


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten products by paid sales, with their previous-day rank."""
    return products.rank_daily_best_sellers(
        filter_paid_orders(_read_raw_orders(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of paid sales."""
    return products.classify_abc(filter_paid_orders(_read_raw_orders(spark, data_dir)))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed products with no paid orders in the 30 days up to the latest load."""
    raw = open_raw(spark, data_dir)
    return products.find_unsold_products(
        filter_paid_orders(raw.orders),
        raw.products,
        raw.span(ODS_PRODUCT),
        raw.span().last,
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's orders in the week before and the week after each price change."""
    raw = open_raw(spark, data_dir)
    return products.compute_price_change_impact(
        counted_orders(raw.orders), raw.products
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs frequently bought by the same user on the same day, with their lift."""
    return baskets.product_pairs(filter_paid_orders(_read_raw_orders(spark, data_dir)))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected directly or transitively by co-purchases."""
    return baskets.find_affinity_groups(
        filter_paid_orders(_read_raw_orders(spark, data_dir))
    )


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily GMV with growth rates, a 7-day moving average and a month-to-date total."""
    raw = open_raw(spark, data_dir)
    return trends.compute_gmv_trends(counted_orders(raw.orders), raw.span())


def kpi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly KPIs."""
    return trends.compute_kpis_by_period(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct buyer counts over trailing 1-, 7- and 30-day windows for each date."""
    raw = open_raw(spark, data_dir)
    return trends.compute_rolling_active_users(counted_orders(raw.orders), raw.span())


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's lifetime totals and first and last order times."""
    return customers.compute_lifetime_summary(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def new_vs_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily buyer counts and sales, split by new and returning customers."""
    return customers.compute_new_vs_returning_sales(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative paid amount for weekly cohorts of first-time buyers."""
    return customers.compute_cohort_retention(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user from 1 to 5 on recency, frequency and monetary value (RFM)."""
    raw = open_raw(spark, data_dir)
    return customers.compute_rfm_scores(
        customers.spending_profiles(filter_paid_orders(raw.orders), raw.span().last)
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat rate and days to the next purchase, by purchase number."""
    return customers.compute_repurchase_intervals(
        filter_paid_orders(_read_raw_orders(spark, data_dir))
    )


def user_order_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of three or more consecutive order days."""
    return customers.find_order_streaks(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def registration_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return same-day, 7-day and overall conversion to a first order, by registration date."""
    raw = open_raw(spark, data_dir)
    return customers.compute_registration_conversion(
        counted_orders(raw.orders), raw.users
    )


def users_as_of_date(
    spark: SparkSession, data_dir: str, day: str = "2024-02-15"
) -> DataFrame:
    """Return each user's profile as of ``day``, alongside their current location."""
    return residence.compare_as_of_to_current(open_raw(spark, data_dir).users, day)


def user_migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of user moves between provinces."""
    return residence.compute_migration_flows(open_raw(spark, data_dir).users)


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment, shipping and completion funnel per order date."""
    return fulfilment.compute_order_funnel(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its created, paid, shipped, completed and cancelled timestamps."""
    return fulfilment.build_order_lifecycle(_read_raw_orders(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity periods."""
    return fulfilment.build_status_periods(_read_raw_orders(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of order status transitions, flagging backward transitions."""
    return fulfilment.compute_status_transitions(_read_raw_orders(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily point-in-time backlog of orders awaiting payment, shipping or completion."""
    raw = open_raw(spark, data_dir)
    return fulfilment.compute_backlog(raw.orders, raw.span())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users over 1, 7 and 30 days from one stored sketch per day."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    date_range = raw.span()
    warehouse.replace_span(
        estimates.USER_SKETCHES, estimates.build_user_sketches(raw.orders), date_range
    )
    return estimates.estimate_active_users(
        warehouse.read(estimates.USER_SKETCHES), date_range
    )


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyers per month and overall."""
    return estimates.estimate_product_buyers(_read_raw_orders(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of order amounts."""
    return estimates.estimate_amount_quantiles(
        counted_orders(_read_raw_orders(spark, data_dir))
    )


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of a month's order rows."""
    return estimates.estimate_frequent_products(_read_raw_orders(spark, data_dir))


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_raw(spark, data_dir).orders
