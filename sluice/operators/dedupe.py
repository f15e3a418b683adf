"""One row per key.

All choices are total orders, so results never depend on partitioning: the newest row has the
greatest batch_seq, then the latest ingested_at, then comes first in ascending order of the
output columns with nulls first (strings compare by code point).

``row_number() == 1`` lets Spark insert a partial WindowGroupLimit before the shuffle, so a hot
key is cut to one row per map partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _tie_break(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def newest_order(columns: Sequence[str]) -> list[Column]:
    """Ordering that puts the newest row first."""
    rest = [c for c in columns if c not in ("batch_seq", "ingested_at")]
    return [F.col("batch_seq").desc(), F.col("ingested_at").desc(), *_tie_break(rest)]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``. Null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def newest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key (greatest batch_seq, then ingested_at, then the smallest output
    columns)."""
    return first_by(df, keys, newest_order(columns or df.columns))


def first_per_key(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key regardless of lineage: the first in ascending order of ``columns``
    (nulls first). Null keys collapse to one row."""
    return first_by(df, [key], _tie_break(columns or df.columns))
