"""Reading a corpus folder, and storing intermediate tables where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import fresh_dir

SLOT_BITS = 24
PART_BYTES = 3_000_000
# Rows reach Python in batches of at most so many bytes while a table is stored.
BATCH_BYTES = 8_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back. Cuts the
    lineage: lost executors make Spark read the files again, not recompute what led to them. Rows of
    long texts go to Python in small batches meanwhile, which take memory on both sides."""
    path, conf = fresh_dir(df.sparkSession, purpose), df.sparkSession.conf
    usual = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_SETTING, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of about PART_BYTES, to bound a task's working memory. After the last
    one, memory goes back to the system, as Spark keeps the Python process for later tasks."""
    for batch in batches:
        rows = max(1, batch.num_rows * PART_BYTES // max(PART_BYTES, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    release_memory()


def release_memory() -> None:
    """Give free memory of Arrow's pool and of the C heap, which numpy uses, back to the system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class KeyFilter:
    """A bit table of fixed size over the 64-bit integer keys of a column, to skip rows that can't
    have one of the keys before they are shuffled or parsed. At most 2^24 bits, so at most 262,144
    rows of two longs are broadcast, however many keys there are. It never misses a key; with very
    many keys it lets more other rows pass, so follow it by an exact join where that matters."""

    def __init__(self, keys: DataFrame, key: str):
        self.words = (keys.groupBy(self._word(key).alias("_word"))
                      .agg(F.bit_or(self._bit(key)).alias("_bits")))

    @staticmethod
    def _slot(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 << SLOT_BITS))

    def _word(self, key: str) -> Column:
        return F.floor(self._slot(key) / 64)

    def _bit(self, key: str) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(self._slot(key), F.lit(64)).cast("int"))

    def flag(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with a boolean column that is true wherever ``key`` may be one of the keys."""
        joined = rows.withColumn("_word", self._word(key)).join(F.broadcast(self.words), "_word", "left")
        return joined.withColumn(name, F.coalesce(F.col("_bits").bitwiseAND(self._bit(key)) != 0, F.lit(False))).drop("_word", "_bits")
