"""Warehouse table definitions and shared constants.

Each table name is prefixed with one of four layers:

* ``ods``: raw source data, stored as comma-delimited text
* ``dwd``: the cleaned star schema
* ``dws``: daily aggregates
* ``ads``: dashboard metrics
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

# The source system's order status codes.
AWAITING_PAYMENT = 1
PAID = 2
SHIPPED = 3
COMPLETED = 4
CANCELLED = 5

# Sentinel values that dashboards rely on: the end date of a current dimension version, the parent
# name of a category with no parent ("none"), and the name of a missing category ("unknown").
OPEN_END_DATE = "9999-12-31"
NO_PARENT = "无"
UNKNOWN_CATEGORY = "未知"

# Null marker used in text files.
NULL_TEXT = "\\N"

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(8,4)"


class Field(NamedTuple):
    name: str
    type: str
    comment: str


DT = Field("dt", "string", "Day that the row belongs to, yyyy-MM-dd")


@dataclass(frozen=True)
class Table:
    """A table definition. ``fields`` excludes ``dt``, the last column of every partitioned table.

    For tables that support upserts, ``upsert_by`` lists the key columns, which must be non-null.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    partitioned: bool = True
    upsert_by: tuple[str, ...] = ()

    @property
    def layer(self) -> str:
        return self.name[:3]

    @property
    def subject(self) -> str:
        """The table name without its layer prefix, e.g. ``order`` for ``ods_order``."""
        return self.name[4:]

    @property
    def is_raw(self) -> bool:
        return self.layer == "ods"

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return (*self.fields, DT) if self.partitioned else self.fields

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.all_fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.all_fields)

    def extended(self, name: str, comment: str, *fields: Field) -> Table:
        """Return a copy of this definition with a new name and comment, and with ``fields`` appended."""
        return replace(self, name=name, comment=comment, fields=(*self.fields, *fields))


class VersionedTable(Table):
    """An SCD Type 2 dimension. Column order: surrogate key, business key, attributes, validity columns."""

    @property
    def surrogate(self) -> str:
        return self.fields[0].name

    @property
    def key(self) -> str:
        return self.fields[1].name


ORDER_ID = Field("order_id", "bigint", "Order number in the source system")
ORDER_AMOUNT = Field("order_amount", AMOUNT_TYPE, "Amount due")
ORDER_STATUS = Field(
    "order_status",
    "tinyint",
    "1 awaiting payment, 2 paid, 3 shipped, 4 completed, 5 cancelled",
)
CREATE_TIME = Field("create_time", "timestamp_ntz", "When the order was placed")
UPDATE_TIME = Field("update_time", "timestamp_ntz", "When the order reached this state")
USER_ID = Field("user_id", "bigint", "User number in the source system")
USER_SK = Field("user_sk", "bigint", "Key of one version of a user")
PRODUCT_ID = Field("product_id", "bigint", "Product number in the source system")
PRODUCT_SK = Field("product_sk", "bigint", "Key of one version of a product")
PRODUCT_NAME = Field("product_name", "string", "Title")
PRICE = Field("price", AMOUNT_TYPE, "List price")
BRAND = Field("brand", "string", "Brand")
CATEGORY_ID = Field("category_id", "bigint", "Category number in the source system")
CATEGORY_NAME = Field("category_name", "string", "Name of the category")
CANCEL_CNT = Field("cancel_cnt", "bigint", "Cancelled orders")

VALIDITY_FIELDS = (
    Field("start_date", "string", "First day of this version"),
    Field("end_date", "string", f"First day of the next version, or {OPEN_END_DATE}"),
    Field("is_current", "tinyint", "1 for the newest version, else 0"),
)
ORDER_TOTAL_FIELDS = (
    Field("order_cnt", "bigint", "Orders of any status"),
    Field("order_amount", TOTAL_TYPE, "Gross value of those orders"),
)
PAYMENT_TOTAL_FIELDS = (
    Field("pay_cnt", "bigint", "Orders that are paid, shipped or completed"),
    Field("pay_amount", TOTAL_TYPE, "Value of those orders"),
)
LIFETIME_DATE_FIELDS = (
    Field("first_order_date", "string", "Date of the first order the user ever placed"),
    Field("last_order_date", "string", "Date of the latest order so far"),
)

ODS_ORDER = Table(
    "ods_order",
    "Order states as delivered",
    (
        ORDER_ID,
        USER_ID,
        PRODUCT_ID,
        ORDER_AMOUNT,
        ORDER_STATUS,
        CREATE_TIME._replace(type="string"),
        UPDATE_TIME._replace(type="string"),
    ),
)
ODS_USER = Table(
    "ods_user",
    "User profiles as delivered",
    (
        USER_ID,
        Field("user_name", "string", "Display name"),
        Field("gender", "tinyint", "0 unknown, 1 male, 2 female"),
        Field("city", "string", "Home city"),
        Field("province", "string", "Home province"),
        Field("register_time", "string", "When the user signed up"),
    ),
)
ODS_PRODUCT = Table(
    "ods_product",
    "Products as delivered",
    (PRODUCT_ID, PRODUCT_NAME, CATEGORY_ID, PRICE, BRAND),
)
ODS_CATEGORY = Table(
    "ods_category",
    "The whole category list, once per load",
    (
        CATEGORY_ID,
        CATEGORY_NAME,
        Field("parent_id", "bigint", "Parent category, 0 for a root"),
    ),
)

DIM_CATEGORY = Table(
    "dwd_dim_category",
    "Current categories, without history",
    (
        Field("category_sk", "bigint", "Same as category_id"),
        *ODS_CATEGORY.fields,
        Field("parent_name", "string", "Name of the parent category"),
        Field("level", "tinyint", "1 for a root, 2 for anything below"),
    ),
    partitioned=False,
)
DIM_USER = VersionedTable(
    "dwd_dim_user",
    "Every version of every user",
    (USER_SK, *ODS_USER.fields, *VALIDITY_FIELDS),
    partitioned=False,
    upsert_by=(USER_SK.name,),
)
DIM_PRODUCT = VersionedTable(
    "dwd_dim_product",
    "Every version of every product",
    (
        PRODUCT_SK,
        PRODUCT_ID,
        PRODUCT_NAME,
        CATEGORY_ID,
        CATEGORY_NAME,
        BRAND,
        PRICE,
        *VALIDITY_FIELDS,
    ),
    partitioned=False,
)
FACT_ORDER = Table(
    "dwd_fact_order",
    "Accepted orders, keyed to the dimensions",
    (
        Field("order_sk", "bigint", "Number of the fact within its day"),
        ORDER_ID,
        USER_SK,
        PRODUCT_SK,
        ORDER_AMOUNT,
        ORDER_STATUS,
        CREATE_TIME,
        UPDATE_TIME,
    ),
)
LIVE_FACTS = Table(
    "dwd_fact_order_live",
    "Facts as they arrive. They have no order_sk, because a day is numbered only once it is complete",
    FACT_ORDER.fields[1:],
)
QUARANTINE = ODS_ORDER.extended(
    "dwd_order_quarantine",
    "Raw order rows that did not become facts",
    Field("reason", "string", "First rule broken"),
)
RELEASED = ODS_ORDER.extended(
    "dwd_order_released",
    "Rows released from quarantine, under the day on which they became facts",
    Field("held_dt", "string", "Date of the load that brought the row"),
)

USER_SUMMARY = Table(
    "dws_user_daily_summary",
    "Orders per user and day",
    (
        USER_SK,
        *ORDER_TOTAL_FIELDS,
        *PAYMENT_TOTAL_FIELDS,
        CANCEL_CNT,
        *LIFETIME_DATE_FIELDS,
    ),
)
PRODUCT_SUMMARY = Table(
    "dws_product_daily_sales",
    "Orders per product and day",
    (
        PRODUCT_SK,
        *ORDER_TOTAL_FIELDS,
        *PAYMENT_TOTAL_FIELDS,
        Field("buyer_cnt", "bigint", "Distinct buyers"),
        CANCEL_CNT,
    ),
)

DAILY_KPI = Table(
    "ads_daily_kpi",
    "Headline figures per day",
    (
        Field("dau", "bigint", "Users with an order"),
        Field(
            "new_user_cnt", "bigint", "Users whose first order was placed on this day"
        ),
        *ORDER_TOTAL_FIELDS,
        *PAYMENT_TOTAL_FIELDS,
        Field("pay_rate", RATE_TYPE, "Share of orders that are paid"),
        Field("avg_order_amount", AMOUNT_TYPE, "Gross value per order"),
        Field("cancel_rate", RATE_TYPE, "Share of orders that are cancelled"),
    ),
)

RAW_TABLES = (ODS_ORDER, ODS_USER, ODS_PRODUCT, ODS_CATEGORY)
CURATED_TABLES = (
    DIM_CATEGORY,
    DIM_USER,
    DIM_PRODUCT,
    FACT_ORDER,
    USER_SUMMARY,
    PRODUCT_SUMMARY,
    DAILY_KPI,
)
TABLES = (*RAW_TABLES, *CURATED_TABLES)
