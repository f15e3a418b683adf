"""Streaming Bronze ingestion.

Each raw table is read as a stream, joined to the delivery manifest for its batch_id (the
manifest is one row per delivery and is broadcast), and appended to its Bronze table by the
Parquet file sink, partitioned by batch_seq. The sink's commit log and the query checkpoint make
every raw row land exactly once, also across a stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.retail import ENTITIES, Entity
from sluice.sources.raw import delivery_ids, with_lineage
from sluice.streaming.sources import raw_stream


def start_bronze_stream(spark: SparkSession, base_dir: str, entity: Entity, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, source_path: str | None = None):
    raw = raw_stream(spark, base_dir, entity, max_files_per_trigger, source_path)
    bronze = with_lineage(raw, delivery_ids(spark, base_dir), entity.columns)
    return (bronze.writeStream.format("parquet").partitionBy("batch_seq")
            .option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_streams(spark: SparkSession, base_dir: str, root: str, entities: tuple[Entity, ...] = ENTITIES,
                   max_files_per_trigger: int | None = None, sources: dict[str, str] | None = None) -> None:
    """Run one availableNow stream per entity (concurrently) until its input is processed."""
    queries = [start_bronze_stream(spark, base_dir, e, f"{root}/bronze/{e.name}", f"{root}/_checkpoints/{e.name}",
                                   max_files_per_trigger, (sources or {}).get(e.name)) for e in entities]
    for q in queries:
        q.awaitTermination()


def bronze_counts(spark: SparkSession, base_dir: str, root: str, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Rows per entity and delivery in the streamed Bronze tables (read through the sink's
    commit log, so only committed files count)."""
    parts = []
    for e in entities:
        bronze = spark.read.parquet(f"{root}/bronze/{e.name}")
        parts.append(bronze.groupBy("batch_seq", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(e.name).alias("entity"), F.col("batch_seq").cast("int"), "batch_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
