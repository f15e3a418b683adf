"""Single-delivery curation: clean, keep one row per key, validate, cascade foreign keys, write
the curated entities (Parquet) and their rejects (JSON lines), and summarise.

This is the stand-alone order of work for one batch: deduplicate first, then validate, so a bad
duplicate can displace a good row and all null keys collapse to one row. The layered load
(:mod:`sluice.plans.pipeline`) validates first instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.dedupe import first_per_key
from sluice.operators.quality import REASON, clean, reject_columns, split_valid_rejected
from sluice.retail import ENTITIES, Entity
from sluice.session import fresh_dir
from sluice.sources.files import scan_json, scan_parquet, write_json, write_parquet
from sluice.sources.raw import bronze_rows

SUMMARY_PARTS = ("raw", "duplicates", "valid", "rejected")


def _order_columns(entity: Entity) -> list[str]:
    """Cleaned columns in table order, then lineage, then the raw date text (a total order)."""
    extra = [f"{entity.date_column}_raw"] if entity.date_column else []
    return [*entity.columns, "ingested_at", "source_file", "batch_id", *extra]


def _tag_parent(rows: DataFrame, parent_keys: DataFrame, key: str, reason: str) -> DataFrame:
    """Set ``reason`` on still-valid rows whose ``key`` is not among the parent keys (one left
    join that tags, instead of a semi and an anti join)."""
    marked = rows.join(parent_keys.select(F.col(parent_keys.columns[0]).alias(key), F.lit(True).alias("__ok")),
                       key, "left")
    missing = F.col(REASON).isNull() & F.col("__ok").isNull()
    return marked.withColumn(REASON, F.when(missing, F.lit(reason)).otherwise(F.col(REASON))).drop("__ok")


@dataclass
class Curation:
    spark: SparkSession
    base_dir: str
    batch_seq: int = 1

    def raw(self, entity: Entity) -> DataFrame:
        return bronze_rows(self.spark, self.base_dir, entity, only=self.batch_seq)

    def kept(self, entity: Entity) -> DataFrame:
        """One cleaned row per key (null keys form one key), before validation."""
        return first_per_key(clean(self.raw(entity), entity), entity.key, _order_columns(entity))

    @cached_property
    def tagged(self) -> dict[str, DataFrame]:
        """Kept rows per entity with their reject reason after rules and the key cascade."""
        out = {e.name: self.kept(e).withColumn(REASON, e.reject_reason()) for e in ENTITIES}
        valid_keys = lambda name, key: out[name].filter(F.col(REASON).isNull()).select(key).distinct()
        out["orders"] = _tag_parent(out["orders"], valid_keys("customers", "customer_id"), "customer_id",
                                    "unknown_customer_id")
        items = _tag_parent(out["order_items"], valid_keys("orders", "order_id"), "order_id", "unknown_order_id")
        out["order_items"] = _tag_parent(items, valid_keys("products", "product_id"), "product_id",
                                         "unknown_product_id")
        return out

    def rejects(self) -> DataFrame:
        parts = [self.tagged[e.name].filter(F.col(REASON).isNotNull()).select(
            F.lit(e.name).alias("entity"), F.col(e.key).cast("bigint").alias("record_key"), REASON)
            for e in ENTITIES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write(self, out_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
        """Write curated rows (Parquet, no raw date text) and rejects (JSON lines with the reason)
        per entity, and return both as read back."""
        written = {}
        for e in ENTITIES:
            curated, rejected = split_valid_rejected(self.tagged[e.name], e)
            rejected = rejected.select(*reject_columns(e))
            write_parquet(curated, f"{out_dir}/curated/{e.name}")
            write_json(rejected, f"{out_dir}/rejects/{e.name}")
            written[e.name] = (scan_parquet(self.spark, f"{out_dir}/curated/{e.name}", curated.schema),
                               scan_json(self.spark, f"{out_dir}/rejects/{e.name}", rejected.schema))
        return written

    def summary(self, written: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
        """One row of raw, duplicate, valid and rejected counts per entity (one job)."""
        cols = []
        frames = []
        for e in ENTITIES:
            raw = self.raw(e).agg(F.count(F.lit(1)).alias(f"{e.name}_raw"))
            kept = self.kept(e).agg(F.count(F.lit(1)).alias(f"{e.name}_kept"))
            valid = written[e.name][0].agg(F.count(F.lit(1)).alias(f"{e.name}_valid"))
            rejected = written[e.name][1].agg(F.count(F.lit(1)).alias(f"{e.name}_rejected"))
            frames += [raw, kept, valid, rejected]
            cols += [F.col(f"{e.name}_raw"), (F.col(f"{e.name}_raw") - F.col(f"{e.name}_kept")).alias(f"{e.name}_duplicates"),
                     F.col(f"{e.name}_valid"), F.col(f"{e.name}_rejected")]
        one = frames[0]
        for f in frames[1:]:
            one = one.crossJoin(f)
        return one.select(*cols)


def curate_delivery(spark: SparkSession, base_dir: str, batch_seq: int = 1) -> DataFrame:
    """Curate one delivery alone and return its quality summary; raises when a written output
    does not read back with the same row count."""
    cur = Curation(spark, base_dir, batch_seq)
    written = cur.write(fresh_dir(spark, f"curated-{batch_seq}"))
    summary = cur.summary(written)
    row = summary.first()
    expected = {e.name: cur.tagged[e.name].groupBy((F.col(REASON).isNull()).alias("ok")).count().collect()
                for e in ENTITIES}
    for e in ENTITIES:
        counts = {r["ok"]: r["count"] for r in expected[e.name]}
        if row[f"{e.name}_valid"] != counts.get(True, 0) or row[f"{e.name}_rejected"] != counts.get(False, 0):
            raise AssertionError(f"{e.name}: read-back counts differ from the curated rows")
    return summary


def curate_delivery_rejects(spark: SparkSession, base_dir: str, batch_seq: int = 1) -> DataFrame:
    """Rejected rows of a single-delivery curation, each with its one reason."""
    return Curation(spark, base_dir, batch_seq).rejects()

