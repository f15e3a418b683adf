"""Ranking and previous-row comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.measures import growth_pct


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Gap-free ranks (row_number) within each group under a total order; keep rank <= n.
    The filter next to the window lets Spark cut each group to n rows before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= n)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row of a small (already aggregated) table under a total order."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def growth_over_previous(df: DataFrame, value: str, order_col: str, group: Sequence[str] = (),
                         previous: str = "previous_month_sales", growth: str = "monthly_growth") -> DataFrame:
    """Add the value of the closest earlier row present (gaps are skipped, not zero) and the
    percentage growth over it; growth is null on the first row and when the previous is 0.

    Used on aggregated monthly rows only; with no group the rows are ranked in one partition,
    which is bounded by the number of months, not by data volume."""
    w = Window.partitionBy(*group).orderBy(order_col) if group else Window.orderBy(order_col)
    out = df.withColumn(previous, F.lag(value, 1).over(w))
    return out.withColumn(growth, growth_pct(F.col(value), F.col(previous)))
