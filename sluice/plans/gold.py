"""Gold: the line-level sales fact and the monthly category aggregate.

Join order keeps the largest table shuffled once: orders meet their customers first (both
keyed by customer_id; AQE splits a hot customer), the lines then meet the enriched orders on
order_id, and the product table, bounded in size and checked by count, is broadcast so lines
are never shuffled by product (the hot product cannot pile up in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.dates import month_key
from sluice.functions.measures import exact_sum, with_sales_measures
from sluice.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, never_broadcast

DETAIL_COLUMNS = [
    "product_id", "customer_id", "order_id", "order_item_id", "quantity", "unit_price", "discount_pct",
    "order_date", "order_status", "sales_channel", "customer_name", "segment", "city", "state",
    "product_name", "category", "brand", "cost_price", "order_month",
    "gross_sales", "discount_amount", "net_sales", "profit",
]

MONTHLY_COLUMNS = ["order_month", "category", "num_orders", "units_sold", "gross_sales", "net_sales", "profit"]


def joined_lines(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                 exclude_cancelled: bool = True, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 product_bound: int | None = None) -> DataFrame:
    """Silver lines with their order, customer and product attributes (inner joins).
    ``product_bound`` is a known upper bound on product rows; without it the products are counted."""
    o = orders.select("order_id", "customer_id", "order_date", "order_status", "sales_channel")
    if exclude_cancelled:
        o = o.filter(F.col("order_status") != F.lit("Cancelled"))
    c = customers.select("customer_id", "customer_name", "segment", "city", "state")
    p = products.select("product_id", "product_name", "category", "brand", "cost_price")
    i = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct")
    enriched_orders = o.join(never_broadcast(c), "customer_id", "inner")
    lines = i.join(never_broadcast(enriched_orders), "order_id", "inner")
    if product_bound is not None:
        small = F.broadcast(p) if product_bound <= max_broadcast_rows else never_broadcast(p)
    else:
        small = broadcast_if_small(p, max_broadcast_rows)
    return lines.join(small, "product_id", "inner")


def sales_detail(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, product_bound: int | None = None) -> DataFrame:
    """gold_sales_detail: non-cancelled lines with exact decimal measures."""
    lines = joined_lines(customers, products, orders, items, True, max_broadcast_rows, product_bound)
    lines = lines.withColumn("order_month", month_key("order_date"))
    return with_sales_measures(lines).select(*DETAIL_COLUMNS)


def monthly_category(detail: DataFrame) -> DataFrame:
    """gold_monthly_category: per month and category, distinct orders, units and exact sums.
    Distinct orders cannot be added across categories (an order spans several). They are counted apart, so that
    only their ids are shuffled and not the sums of each order. This reads ``detail`` twice: pass a stored table."""
    group = MONTHLY_COLUMNS[:2]
    orders = detail.select(*group, "order_id").distinct().groupBy(*group).agg(F.count("order_id").alias("num_orders"))
    sums = detail.groupBy(*group).agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                                      exact_sum("gross_sales"), exact_sum("net_sales"), exact_sum("profit"))
    # Either side has one row per group and null for the other's values.
    both = orders.unionByName(sums, allowMissingColumns=True)
    return both.groupBy(*group).agg(*(F.max(c).alias(c) for c in MONTHLY_COLUMNS[2:]))
