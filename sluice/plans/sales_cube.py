"""Sales figures for every combination of a dashboard's filters, with all subtotals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.measures import SUMMED_MEASURE
from sluice.plans.analytics import GoldBuild
from sluice.plans.duckdb_sql import SILVER_CTES

DIMENSIONS = ("order_month", "category", "segment", "sales_channel")
# Orders of a customer's rows. Their beginnings are all subsets of the dimensions that a customer has several values of.
CUSTOMER_ORDERS = (("order_month", "category", "sales_channel"), ("category", "sales_channel"), ("sales_channel", "order_month"))


def _new_customers() -> dict[frozenset[str], Column]:
    """Per subset of the dimensions without segment, 1 on the first row of a customer's every combination of
    their values and 0 on the other rows."""
    flags = {}
    for columns in CUSTOMER_ORDERS:
        rows = Window.partitionBy("customer_id").orderBy(*columns)
        new = F.row_number().over(rows) == 1
        for i in range(len(columns) + 1):
            if i:
                new = new | ~F.col(columns[i - 1]).eqNullSafe(F.lag(columns[i - 1]).over(rows))
            flags.setdefault(frozenset(columns[:i]), new.cast("int"))
    return flags


def sales_cube_of(detail: DataFrame) -> DataFrame:
    """One row per subset of DIMENSIONS and combination of their values in the sales detail, where a customer
    has one segment.

    ``grouped_by`` names the subset, so that a subtotal differs from a null value. The cube makes 16
    rows of each input row, so it gets one row per combination of all four values. Distinct counts become
    sums for that. An order has one month, segment and channel but lines of several categories: its first line
    counts, or its first line of each category. A customer's first row counts in each subset's combinations."""
    lines = Window.partitionBy("order_id").orderBy("category", "order_item_id")
    first = F.row_number().over(lines) == 1
    new_category = first | ~F.col("category").eqNullSafe(F.lag("category").over(lines))
    marked = detail.select(*DIMENSIONS, "customer_id", "quantity", "net_sales", "profit",
                           first.cast("int").alias("orders"), new_category.cast("int").alias("category_orders"))
    sums = ("orders", "category_orders", "units_sold", "net_sales", "profit")
    summed = marked.withColumnRenamed("quantity", "units_sold").groupBy(*DIMENSIONS, "customer_id").agg(*(F.sum(c).alias(c) for c in sums))
    flags = {f"customers_{i}": (subset, new) for i, (subset, new) in enumerate(_new_customers().items())}
    cells = summed.select("*", *(new.alias(n) for n, (_, new) in flags.items())).groupBy(*DIMENSIONS).agg(
        *(F.sum(c).alias(c) for c in (*sums, *flags)))
    names = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]

    def grouped_by(subset: frozenset[str]) -> Column:
        return reduce(lambda a, b: a & b, (F.grouping(d) == int(d not in subset) for d in CUSTOMER_ORDERS[0]))

    cube = cells.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *names).alias("grouped_by"),
        F.when(F.grouping("category") == 0, F.sum("category_orders")).otherwise(F.sum("orders")).alias("num_orders"),
        F.coalesce(*(F.when(grouped_by(subset), F.sum(n)) for n, (subset, _) in flags.items())).alias("num_customers"),
        F.sum("units_sold").alias("units_sold"), *(F.sum(m).cast(SUMMED_MEASURE).alias(m) for m in ("net_sales", "profit")))
    return cube.select("grouped_by", *DIMENSIONS, "num_orders", "num_customers", "units_sold", "net_sales", "profit")


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cube over the Gold detail after the last delivery."""
    return sales_cube_of(GoldBuild(spark, base_dir).lines)


SALES_CUBE_SQL = f"""WITH {SILVER_CTES}
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping(sales_channel) = 0 THEN 'sales_channel' END) AS grouped_by,
       order_month, category, segment, sales_channel, count(DISTINCT order_id) AS num_orders, count(DISTINCT customer_id) AS num_customers,
       CAST(sum(quantity) AS BIGINT) AS units_sold, CAST(sum(net_sales) AS DECIMAL(28,4)) AS net_sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM gold_sales_detail GROUP BY CUBE (order_month, category, segment, sales_channel) HAVING count(*) > 0"""
