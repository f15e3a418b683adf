"""Data profiling: key skew, heavy hitters, repeats and categorical values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_skew(df: DataFrame, key: str) -> DataFrame:
    """Per key value (null is one group): row_count and pct_of_rows (share x 100, rounded half
    up to 2 places). The total is a one-row aggregate shipped to every task."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    out = counts.crossJoin(F.broadcast(total))
    return out.select(key, "row_count",
                      F.round(F.col("row_count") / F.col("__total") * F.lit(100), 2).alias("pct_of_rows"))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding about ``min_share`` of all rows or more, with estimated counts.

    Every key with a true count >= min_share x N is reported, none below (min_share - error) x
    N, and each estimate is within error x N. Null keys count in N only. One pass with a sketch of
    frequent items, whose own error is at most 3.5 / tracked items; ten per unit of ``error`` keep
    it well below half of ``error``, where the threshold lies."""
    tracked, most = math.ceil(10 / error), math.ceil(1 / (min_share - error)) + 1
    sketched = df.select(F.col(key).alias("item")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(item, {most}, {tracked}) FILTER (WHERE item IS NOT NULL)").alias("top"))
    hits = sketched.select("n", F.explode("top").alias("hit")).select(
        F.col("hit")["item"].alias(key), F.col("hit")["count"].alias("approx_count"), "n")
    hits = hits.filter(F.col("approx_count") >= F.col("n") * F.lit(min_share - error / 2))
    return hits.select(key, "approx_count", (F.col("approx_count") / F.col("n") * F.lit(100)).alias("approx_pct"))


def repeat_profile(df: DataFrame, key: str, group: Sequence[str]) -> DataFrame:
    """Per group: rows, exact repeated rows (all columns, nulls equal), null keys and repeated
    non-null keys. Identical rows are first combined map-side."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(*group).agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(F.lit(0))).alias("null_keys"),
        F.countDistinct(key).alias("__distinct_keys"),
    ).select(*group, F.col("rows").cast("bigint"),
             (F.col("rows") - F.col("__distinct_rows")).cast("bigint").alias("exact_repeats"),
             F.col("null_keys").cast("bigint"),
             (F.col("rows") - F.col("null_keys") - F.col("__distinct_keys")).cast("bigint").alias("repeated_keys"))


def value_profile(columns: Mapping[str, DataFrame], listed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct values (null included) of named columns with row counts and whether each value is
    one of the listed values for its column. ``columns`` maps a name to a one-column frame."""
    parts = [df.select(F.lit(name).alias("column_name"), F.col(df.columns[0]).cast("string").alias("value"))
             for name, df in columns.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    is_listed = F.lit(False)
    for name, allowed in listed.items():
        is_listed = F.when(F.col("column_name") == F.lit(name), F.col("value").isin(*allowed)).otherwise(is_listed)
    return counts.withColumn("listed", F.coalesce(is_listed, F.lit(False)))
