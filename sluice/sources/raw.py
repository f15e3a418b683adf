"""Raw delivery tables as they land, shaped into Bronze rows with lineage.

A raw row carries the delivery it came in (``batch_seq``), its file name and the time its file
landed. Bronze keeps the values unchanged (dates stay text, repeats and null keys stay) and adds
``ingested_at`` (the landing time), ``source_file`` and the delivery's ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.retail import CUSTOMER_UPDATE_COLUMNS, CUSTOMER_UPDATES_TABLE, LINEAGE, Entity

DELIVERIES = "deliveries"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivery (batch_seq, batch_id, delivered_at, landing_dir)."""
    return read_table(spark, base_dir, DELIVERIES)


def delivery_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """batch_seq -> batch_id. The manifest holds one row per delivery, so it is shipped whole to
    every task when joined to raw rows; raw rows are never shuffled to pick up their batch_id."""
    return F.broadcast(deliveries(spark, base_dir).select("batch_seq", "batch_id"))


def _seq_filter(df: DataFrame, upto: int | None, only: int | None) -> DataFrame:
    if only is not None:
        return df.filter(F.col("batch_seq") == F.lit(only))
    if upto is not None:
        return df.filter(F.col("batch_seq") <= F.lit(upto))
    return df


def with_lineage(raw: DataFrame, ids: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Raw rows -> Bronze rows: business columns in table order, then batch_seq, ingested_at
    (= landed_at), source_file and batch_id from the delivery manifest."""
    joined = raw.join(ids, "batch_seq", "left")
    return joined.select(*columns, "batch_seq", F.col("landed_at").alias("ingested_at"), "source_file", "batch_id")


def bronze_rows(spark: SparkSession, base_dir: str, entity: Entity,
                upto: int | None = None, only: int | None = None) -> DataFrame:
    """Bronze rows of one entity, optionally only up to (or exactly) one delivery number.
    The batch_seq filter is pushed into the Parquet scan."""
    raw = _seq_filter(read_table(spark, base_dir, entity.raw_table), upto, only)
    return with_lineage(raw, delivery_ids(spark, base_dir), entity.columns)


def customer_update_rows(spark: SparkSession, base_dir: str, upto: int | None = None,
                         only: int | None = None) -> DataFrame:
    """The customer change feed in Bronze shape (customer columns, source_system, lineage)."""
    raw = _seq_filter(read_table(spark, base_dir, CUSTOMER_UPDATES_TABLE), upto, only)
    return with_lineage(raw, delivery_ids(spark, base_dir), CUSTOMER_UPDATE_COLUMNS)


__all__ = ["LINEAGE", "bronze_rows", "customer_update_rows", "deliveries", "delivery_ids",
           "read_table", "table_path", "with_lineage"]


def distinct_keys(table: DataFrame, key: str) -> int:
    """How many different values, null aside, ``key`` has."""
    return table.select(key).filter(F.col(key).isNotNull()).distinct().count()
