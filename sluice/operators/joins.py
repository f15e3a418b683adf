"""Join strategies with explicit size and skew handling.

* :func:`broadcast_if_small` ships a side whole to every task only after counting it against a
  row limit; otherwise the join is left to a shuffle (sort-merge, with AQE's skew splitting).
* :func:`never_broadcast` marks a side that grows with the data, so that it is always shuffled.
* :func:`salted_sort_merge_join` keeps both sides shuffled and sorted on the key, but splits the
  rows of hot keys over several tasks: hot fact rows get a salt from their own id, and the
  matching dimension rows are copied once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default upper bound, in rows, for a side that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows (checked by counting)."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Mark a side of a join that grows with the data. Left alone, Spark judges a stored table by its compressed
    bytes: a few megabytes of ids become hundreds in the driver and in every executor once they are shipped whole."""
    return df.hint("merge")


def broadcast_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hash join with the dimension copied to every task, so fact rows are not shuffled.
    Falls back to a shuffled join when the dimension is over ``max_rows``."""
    return fact.join(broadcast_if_small(dim, max_rows), on, how)


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows. At most 1/min_share keys can
    qualify, so the result is small by construction. Counting is a partial (map-side) aggregate."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("n") >= F.col("total") * F.lit(min_share)).select(key)


def salted_sort_merge_join(fact: DataFrame, dim: DataFrame, key: str, salt_source: str,
                           min_share: float = 0.01, salts: int = 16) -> DataFrame:
    """Inner equi-join planned as a sort-merge join with both sides shuffled on the key; rows of
    keys holding at least ``min_share`` of the fact rows are spread over ``salts`` tasks.

    ``salt_source`` is a fact column (e.g. the row id) hashed to pick a salt, so the split is
    deterministic. The hot-key list is bounded (<= 1/min_share keys) and broadcast."""
    hot = F.broadcast(hot_keys(fact, key, min_share).withColumn("__hot", F.lit(True)))
    f = fact.join(hot, key, "left").withColumn(
        "__salt",
        F.when(F.col("__hot"), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(salts))).otherwise(F.lit(0)),
    ).drop("__hot")
    d = dim.join(hot, key, "left").withColumn(
        "__salt",
        F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("__hot")
    return f.join(d.hint("merge"), [key, "__salt"], "inner").drop("__salt")
