"""Table changes without a transaction log: upsert, checked append, schema evolution, and the
comparisons used to audit them (version diff, full change set, bag difference)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.joins import never_broadcast


class SchemaMismatchError(ValueError):
    """An append whose source has columns the target lacks."""


class KeyViolationError(ValueError):
    """An upsert source with null or repeated keys."""


def check_unique_keys(source: DataFrame, key: str) -> None:
    """Raise when the source has a null key or a key twice (one aggregate job)."""
    stats = source.agg(F.count_if(F.col(key).isNull()).alias("nulls"),
                       (F.count(F.lit(1)) - F.countDistinct(key)).alias("extra")).first()
    if stats["nulls"] or (stats["extra"] - stats["nulls"]) > 0:
        raise KeyViolationError(f"upsert source has {stats['nulls']} null and repeated {key} values")


def upsert(target: DataFrame | None, source: DataFrame, key: str, columns: Sequence[str] | None = None,
           check: bool = True, large_source: bool = False) -> DataFrame:
    """Replace matched rows whole, insert new ones, keep the rest. With no target the source is
    the result. Columns the target lacks are added (null on kept target rows); ``columns``
    fixes the output order. The keys of a ``large_source`` are never shipped whole."""
    if check:
        check_unique_keys(source, key)
    if target is None:
        out = source
    else:
        keys = source.select(key)
        kept = target.join(never_broadcast(keys) if large_source else keys, key, "left_anti")
        out = kept.unionByName(source, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def append_checked(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append only when every source column exists in the target; otherwise raise and leave the
    target untouched."""
    extra = [c for c in source.columns if c not in target.columns]
    if extra:
        raise SchemaMismatchError(f"source has columns the target lacks: {', '.join(extra)}")
    return target.unionByName(source, allowMissingColumns=True)


def evolve_schema(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add the source's new columns after the target's, null on every row; no row changes."""
    return target.unionByName(source.limit(0), allowMissingColumns=True)


def version_diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys in both versions where any column differs, comparing non-null values only."""
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in columns])
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in columns])
    both = o.join(n, key, "inner")
    differs = None
    for c in columns:
        d = F.col(f"old_{c}") != F.col(f"new_{c}")
        differs = d if differs is None else (differs | d)
    pairs = [x for c in columns for x in (f"old_{c}", f"new_{c}")]
    return both.filter(differs).select(key, *pairs)


def change_set(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inserts, deletes and updates between two versions; null equals null and differs from any
    value. ``changed_columns`` lists the differing columns of an update, in order."""
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_in_new"))
    both = o.join(n, key, "full_outer")
    flags = F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in columns])
    changed = F.filter(flags, lambda x: x.isNotNull())
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    out = both.select(
        key,
        F.when(~in_old, F.lit("insert")).when(~in_new, F.lit("delete")).otherwise(F.lit("update")).alias("change"),
        F.when(in_old & in_new, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.filter((F.col("change") != F.lit("update")) | (F.size("changed_columns") > 0))


def table_diff(before: DataFrame, after: DataFrame, side_col: str = "side") -> DataFrame:
    """Bag difference in both directions with a side tag; empty means equal (null equals null)."""
    only_before = before.exceptAll(after).select(F.lit("only_before").alias(side_col), "*")
    only_after = after.exceptAll(before).select(F.lit("only_after").alias(side_col), "*")
    return only_before.unionByName(only_after)


def bag_difference_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows in the bag difference between a and b, both directions."""
    columns = [f"c{i}" for i in range(len(a.columns))]
    sides = a.toDF(*columns).withColumn("copies", F.lit(1)).union(b.toDF(*columns).withColumn("copies", F.lit(-1)))
    surplus = sides.groupBy(*columns).agg(F.sum("copies").alias("copies"))
    return surplus.agg(F.coalesce(F.sum(F.abs("copies")), F.lit(0)).alias("differing_rows"))
