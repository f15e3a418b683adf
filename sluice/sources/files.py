"""File sources and sinks: typed and inferred CSV, Parquet, JSON lines, one-file CSV reports.

Writers target fresh folders (see :func:`sluice.session.fresh_dir`) or a table's own
version folder, so a write never replaces data that a running plan is still reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Header CSV with columns bound by position; empty or malformed cells become null."""
    return spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred column types (an extra pass over the file)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_parquet_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. The write also cuts the lineage,
    so later steps plan against the stored table rather than the whole upstream plan."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row (nulls omitted)."""
    df.write.mode("errorifexists").json(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed JSON-lines read; an empty folder reads as an empty table with this schema."""
    return spark.read.schema(schema).json(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """A small report as exactly one CSV file with a header (the rows pass through one task,
    so use this only for bounded reports)."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def scan_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register the frames as temporary views under their names and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
