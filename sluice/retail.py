"""The four retail entities as data: schemas, business keys, cleaners and ordered rules.

The operators are generic; an :class:`Entity` tells them which key to deduplicate on, how to
clean raw text, which rules reject a row (the first failing rule wins) and which columns the
Silver table must carry.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.dates import read_date
from sluice.functions.text import lower_trimmed, normalize_status, title_words, trim_spaces

# Lineage columns every Bronze and Silver row carries, after the business columns.
LINEAGE = ("batch_seq", "ingested_at", "source_file", "batch_id")

# E-mail pattern applied after lower-casing; one final line feed is let pass, no other line end.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\n?\z"

# Values each categorical column is expected to take in clean data.
LISTED_VALUES = {
    "segment": ("Standard", "Premium", "Corporate"),
    "order_status": ("Completed", "Shipped", "Cancelled"),
    "sales_channel": ("Web", "Store", "Mobile"),
    "category": ("Electronics", "Home", "Sports", "Books", "Fashion", "Toys", "Garden", "Beauty"),
}


@dataclass(frozen=True)
class Entity:
    name: str
    raw_table: str
    key: str
    columns: tuple[str, ...]
    clean: Callable[[DataFrame], DataFrame]
    rules: tuple[tuple[str, Callable[[], Column]], ...]
    required: tuple[str, ...]
    date_column: str | None = None
    parent_reasons: tuple[str, ...] = field(default=())

    @property
    def silver_columns(self) -> list[str]:
        return [*self.columns, *LINEAGE]

    @property
    def rule_reasons(self) -> tuple[str, ...]:
        return tuple(reason for reason, _ in self.rules)

    def reject_reason(self) -> Column:
        """First failing rule's name, or null for a valid row."""
        expr = None
        for reason, predicate in self.rules:
            expr = F.when(predicate(), F.lit(reason)) if expr is None else expr.when(predicate(), F.lit(reason))
        return expr


def _c(name: str) -> Column:
    return F.col(name)


def _missing(name: str) -> Callable[[], Column]:
    return lambda: _c(name).isNull()


def _non_positive(name: str) -> Callable[[], Column]:
    return lambda: _c(name) <= 0


def _clean_customers(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "customer_name": trim_spaces("customer_name"),
        "email": lower_trimmed("email"),
        "city": trim_spaces("city"),
        "state": trim_spaces("state"),
        "segment": title_words("segment"),
        "signup_date_raw": _c("signup_date"),
        "signup_date": read_date("signup_date"),
    })


def _clean_products(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "product_name": trim_spaces("product_name"),
        "category": trim_spaces("category"),
        "brand": trim_spaces("brand"),
    })


def _clean_orders(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "order_status": normalize_status("order_status"),
        "sales_channel": title_words("sales_channel"),
        "order_date_raw": _c("order_date"),
        "order_date": read_date("order_date"),
    })


def _no_cleaning(df: DataFrame) -> DataFrame:
    return df


CUSTOMERS = Entity(
    name="customers",
    raw_table="raw_customers",
    key="customer_id",
    columns=("customer_id", "customer_name", "email", "city", "state", "signup_date", "segment"),
    clean=_clean_customers,
    rules=(
        ("missing_customer_id", _missing("customer_id")),
        ("missing_customer_name", _missing("customer_name")),
        ("missing_email", _missing("email")),
        ("invalid_email", lambda: ~_c("email").rlike(EMAIL_PATTERN)),
        ("missing_signup_date", _missing("signup_date_raw")),
        ("invalid_signup_date", _missing("signup_date")),
    ),
    required=("customer_name", "email", "signup_date"),
    date_column="signup_date",
)

PRODUCTS = Entity(
    name="products",
    raw_table="raw_products",
    key="product_id",
    columns=("product_id", "product_name", "category", "brand", "cost_price", "list_price"),
    clean=_clean_products,
    rules=(
        ("missing_product_id", _missing("product_id")),
        ("missing_product_name", _missing("product_name")),
        ("missing_category", _missing("category")),
        ("missing_cost_price", _missing("cost_price")),
        ("missing_list_price", _missing("list_price")),
        ("non_positive_cost_price", _non_positive("cost_price")),
        ("non_positive_list_price", _non_positive("list_price")),
    ),
    required=("product_name", "category", "cost_price", "list_price"),
)

ORDERS = Entity(
    name="orders",
    raw_table="raw_orders",
    key="order_id",
    columns=("order_id", "customer_id", "order_date", "order_status", "sales_channel"),
    clean=_clean_orders,
    rules=(
        ("missing_order_id", _missing("order_id")),
        ("missing_customer_id", _missing("customer_id")),
        ("missing_order_status", _missing("order_status")),
        ("missing_sales_channel", _missing("sales_channel")),
        ("missing_order_date", _missing("order_date_raw")),
        ("invalid_order_date", _missing("order_date")),
    ),
    required=("customer_id", "order_date", "order_status", "sales_channel"),
    date_column="order_date",
    parent_reasons=("unknown_customer_id",),
)

ORDER_ITEMS = Entity(
    name="order_items",
    raw_table="raw_order_items",
    key="order_item_id",
    columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"),
    clean=_no_cleaning,
    rules=(
        ("missing_order_item_id", _missing("order_item_id")),
        ("missing_order_id", _missing("order_id")),
        ("missing_product_id", _missing("product_id")),
        ("missing_quantity", _missing("quantity")),
        ("missing_unit_price", _missing("unit_price")),
        ("missing_discount_pct", _missing("discount_pct")),
        ("non_positive_quantity", _non_positive("quantity")),
        ("discount_out_of_range", lambda: (_c("discount_pct") < 0) | (_c("discount_pct") > 100)),
        ("non_positive_unit_price", _non_positive("unit_price")),
    ),
    required=("order_id", "product_id", "quantity", "unit_price", "discount_pct"),
    parent_reasons=("unknown_order_id", "unknown_product_id"),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
BY_NAME = {e.name: e for e in ENTITIES}

# The customer change feed has the customer columns plus the system that sent the change.
CUSTOMER_UPDATES_TABLE = "customer_updates"
CUSTOMER_UPDATE_COLUMNS = (*CUSTOMERS.columns, "source_system")
CUSTOMER_UPDATES = replace(CUSTOMERS, name="customer_updates", raw_table=CUSTOMER_UPDATES_TABLE,
                           columns=CUSTOMER_UPDATE_COLUMNS)
