"""Grouped and grand-total aggregates. All are partial/final aggregates in Spark's plan:
rows are combined map-side before any shuffle, so a hot group costs one row per map task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.measures import exact_sum, exact_sum_or_zero

MEASURES = ("gross_sales", "discount_amount", "net_sales", "profit")


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per named table with its row count, as one unioned plan (one job)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_col), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_totals(detail: DataFrame) -> DataFrame:
    """Row count and exact sums of the four measures (0 over an empty detail)."""
    return detail.agg(F.count(F.lit(1)).alias("detail_rows"), *[exact_sum_or_zero(m) for m in MEASURES])


def distinct_orders_and_sums(detail: DataFrame, keys: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """Per group: distinct order count and exact sums (output name -> measure column)."""
    return detail.groupBy(*keys).agg(
        F.countDistinct("order_id").alias("num_orders"),
        *[exact_sum(src, out) for out, src in sums.items()],
    )


def monthly_category_sales(detail: DataFrame) -> DataFrame:
    out = distinct_orders_and_sums(detail, ["order_month", "category"], {"net_sales": "net_sales", "profit": "profit"})
    return out.select("order_month", "category", "num_orders", "net_sales", "profit")


def customer_summary(detail: DataFrame) -> DataFrame:
    return detail.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("order_count"), exact_sum("net_sales", "lifetime_value"))


def product_revenue(detail: DataFrame) -> DataFrame:
    """Net revenue per product. The detail carries each product's one Silver category and name,
    so grouping by them as well needs no join back to the product table."""
    return detail.groupBy("category", "product_id", "product_name").agg(exact_sum("net_sales", "revenue"))


def monthly_sales(detail: DataFrame) -> DataFrame:
    return detail.groupBy("order_month").agg(exact_sum("net_sales", "monthly_revenue"))


def segment_channel_sales(detail: DataFrame) -> DataFrame:
    out = distinct_orders_and_sums(detail, ["order_month", "segment", "sales_channel"], {"net_sales": "net_sales"})
    return out.select("order_month", "segment", "sales_channel", "num_orders", "net_sales")


def category_volume(lines_with_products: DataFrame) -> DataFrame:
    """Per category: units, gross revenue (quantity x unit_price, no discount) and line count."""
    return lines_with_products.groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.count("order_item_id").alias("order_items"),
    )


def approx_monthly_category_orders(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly category net sales with a HyperLogLog++ estimate of distinct orders
    (``rsd`` relative standard deviation); the estimate merges map-side in fixed memory."""
    return detail.groupBy("order_month", "category").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_num_orders"), exact_sum("net_sales"))


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct non-null keys and null-key rows of a table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    )
