"""Cleaning, validation and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.retail import LINEAGE, Entity

REASON = "reject_reason"


def clean(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's cleaners; a date column keeps its raw text as ``<col>_raw``."""
    return entity.clean(df)


def tag(df: DataFrame, entity: Entity) -> DataFrame:
    """Clean and add ``reject_reason``: the first failing rule, or null for a valid row."""
    return clean(df, entity).withColumn(REASON, entity.reject_reason())


def raw_text_columns(entity: Entity) -> list[str]:
    return [f"{entity.date_column}_raw"] if entity.date_column else []


def valid_rows(df: DataFrame, entity: Entity) -> DataFrame:
    """Cleaned rows that pass every rule: Silver columns plus the raw date text (kept so that a
    row later refused by a foreign-key check can be stored as a reject with it)."""
    return tag(df, entity).filter(F.col(REASON).isNull()).select(*entity.silver_columns, *raw_text_columns(entity))


def split_valid_rejected(tagged: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """A tagged frame -> (valid rows without the reason, rejected rows with it)."""
    valid = tagged.filter(F.col(REASON).isNull()).select(*entity.silver_columns)
    rejected = tagged.filter(F.col(REASON).isNotNull())
    return valid, rejected


def reject_columns(entity: Entity) -> list[str]:
    """Columns of a stored reject row: Silver columns, the raw date text, the reason."""
    return [*entity.columns, *LINEAGE, *raw_text_columns(entity), REASON]


def reject_view(rejects: DataFrame, entity: Entity) -> DataFrame:
    """Stored reject rows -> the common reject listing (entity, record_key, reason, lineage)."""
    return rejects.select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).cast("bigint").alias("record_key"),
        F.col(REASON),
        "batch_seq", "source_file", "ingested_at",
    )


def reason_counts(rejects: DataFrame) -> DataFrame:
    """Rows per entity and reject reason."""
    return rejects.groupBy("entity", REASON).agg(F.count(F.lit(1)).alias("rows"))
