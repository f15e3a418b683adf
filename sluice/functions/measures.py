"""Exact decimal sales measures.

Every step is cast to decimal(18,4) before the next one uses it; Spark's decimal cast rounds
half away from zero, so line-level rounding is stable and reproducible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_MEASURE = "decimal(18,4)"
SUMMED_MEASURE = "decimal(28,4)"
GROWTH = "decimal(18,4)"


def with_sales_measures(df: DataFrame) -> DataFrame:
    """Add gross_sales, discount_amount, net_sales and profit to rows carrying quantity,
    unit_price, discount_pct (percent, 0-100) and cost_price."""
    gross = (F.col("quantity") * F.col("unit_price")).cast(LINE_MEASURE)
    df = df.withColumn("gross_sales", gross)
    discount = (F.col("gross_sales") * F.col("discount_pct") / F.lit(100)).cast(LINE_MEASURE)
    df = df.withColumn("discount_amount", discount)
    df = df.withColumn("net_sales", (F.col("gross_sales") - F.col("discount_amount")).cast(LINE_MEASURE))
    cost = F.col("quantity") * F.col("cost_price")
    return df.withColumn("profit", (F.col("net_sales") - cost).cast(LINE_MEASURE))


def exact_sum(c: str, alias: str | None = None) -> Column:
    """Sum of a decimal(18,4) measure as decimal(28,4) (Spark widens the precision by 10)."""
    return F.sum(c).cast(SUMMED_MEASURE).alias(alias or c)


def exact_sum_or_zero(c: str, alias: str | None = None) -> Column:
    """Like exact_sum, but 0 instead of null over an empty input."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUMMED_MEASURE).alias(alias or c)


def growth_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous x 100 as decimal(18,4); null when previous is null or 0.

    Spark's decimal division rounds the quotient half-up to 9 places, the product by 100 to 6,
    and the final cast to 4."""
    return (F.try_divide(current - previous, previous) * F.lit(100)).cast(GROWTH)
