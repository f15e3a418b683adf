"""Exact duplicates by progressive refinement, in Spark's own functions only.

Texts are equal when they are identical without white space. Comparing everything with everything
is avoided by cheap keys first: rows are grouped by normalised length, then by a hash of the
first characters, and only rows that still share both with another row have their whole text
hashed. Which rows those are is passed back to the text scan as a bit table of fixed size, so no
text is ever shuffled. A collision in the bit table costs one needless hash, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import KeyFilter, read_table, stored

PREFIX_CHARS = 128


def normalised(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text in UTF-8."""
    return F.sha2(F.encode(normalised(text), "UTF-8"), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[Column] = ()) -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Of equal texts, the row with the most characters stays, then the smallest id, then (for rows
    that repeat an id as well) the first one read. A null text counts as empty, and empty texts
    are equal to each other. A null id never stays when another row of its group has an id. An
    empty table gives an empty result. Other columns of ``docs`` are ignored."""
    keyed = docs.select(F.col(id_col).alias("_id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars"),
                        normalised(F.col(text_col)).alias("_text"), *carry)
    keyed = keyed.withColumns({"_length": F.length("_text"),
                               "_prefix": F.xxhash64(F.length("_text"), F.substring("_text", 1, PREFIX_CHARS))})

    narrow = keyed.groupBy("_length", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    narrow = stored(narrow, "prefix-counts")
    lengths = narrow.groupBy("_length").agg(F.sum("_n").alias("_same_length")).filter("_same_length > 1")
    shared = narrow.join(lengths, "_length", "left_semi").filter("_n > 1")
    hashed = (KeyFilter(shared, "_prefix").flag(keyed, "_prefix", "_shared")
              .withColumn("_full", F.when(F.col("_shared"), F.unhex(F.sha2(F.encode("_text", "UTF-8"), 256))))
              .drop("_text", "_shared", "_length", "_prefix")
              .withColumn("_row", F.monotonically_increasing_id()))
    hashed = stored(hashed, "text-hashes")

    order = F.struct((-F.col("_chars")).alias("a"), F.col("_id").isNull().alias("b"), "_id", "_row")
    groups = (hashed.filter("_full is not null").groupBy("_full")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min_by(F.struct("_id", "_row"), order).alias("_keep")))
    groups = stored(groups, "text-groups")  # a plain table on this side lets Spark split the rows of a large group
    others = [c for c in hashed.columns if not c.startswith("_")]
    repeated = hashed.join(groups, "_full").select(
        F.col("_id").alias(id_col), F.col("_keep._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"), *others)
    single = hashed.filter("_full is null").select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), *others)
    return repeated.unionByName(single)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the size of its group and its digest."""
    docs = read_table(spark, base_dir, "documents")
    return exact_duplicates(docs, carry=[text_digest(F.col("text")).alias("text_sha256")])


# The same result in DuckDB, over a view named documents.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept,
       text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
