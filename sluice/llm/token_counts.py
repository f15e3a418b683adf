"""Exact token counts at every word boundary of a text, so that budgets need no second encoding.

The vocabulary never joins characters across white space, so the count of a prefix that ends
between two words is the count of the prefix before it plus the tokens of the last word. That
recurrence is run once per text; word costs come from the tokenizer and are remembered, because
most words of a corpus repeat. The stored counts answer how many tokens a text has, whether it
fits a limit, and where to cut it (:func:`cut_at`), by looking them up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read_table

TOKEN_LIMIT = 2048
# Remembered word costs per Python worker; when full, the memory is emptied and refilled.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
BLOCK_CHARS = 4_000_000


class WordCosts:
    """Tokens of single words, as the tokenizer file's library counts them."""

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def of(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": 0}
        new = list(set(words).difference(self.known))
        costs = dict(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)))) if new else {}
        self.known.update(costs)
        out = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        for w in new:
            if len(w) > REMEMBERED_LENGTH:
                del self.known[w]
        return out


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about BLOCK_CHARS characters, so that memory doesn't follow the batch."""
    block, size = [], 0
    for t in texts:
        block.append(t)
        size += len(t)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def prefix_counts(texts: list[str], costs: WordCosts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, ends, tokens): text i has the prefixes offsets[i]:offsets[i+1]; each ends before
    character ``ends`` and has ``tokens`` tokens. The last one is the whole text."""
    split = [t.replace("\n", " ").split(" ") for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(w) for w in split])))
    words = [w for ws in split for w in ws]

    def running(values: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[1:] - np.repeat(total[offsets[:-1]], np.diff(offsets))

    ends = running(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return offsets, ends, running(costs.of(words))


def with_prefix_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8), and the arrays ``prefix_end`` and ``prefix_tokens`` per row.

    A null or empty text has one prefix, of no characters and no tokens. Special strings inside a
    text are handled as the tokenizer file says. Every row is processed on its own, so repeated
    rows and null ids stay as they are; other columns are ignored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = WordCosts(tokenizer_path)
        for batch in batches:
            at = 0
            for texts in _blocks([t or "" for t in batch.column(1).to_pylist()]):
                offsets, ends, tokens = prefix_counts(texts, costs)
                rows = pa.array(offsets, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts)),
                     pa.ListArray.from_arrays(rows, pa.array(ends, pa.int32())),
                     pa.ListArray.from_arrays(rows, pa.array(tokens, pa.int32()))],
                    names=[id_col, "n_bytes", "prefix_end", "prefix_tokens"])
                at += len(texts)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col),
                       F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, prefix_end array<int>, prefix_tokens array<int>")


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def cut_at(prefix_end: Column, prefix_tokens: Column, limit: int) -> Column:
    """Characters of the longest prefix of whole words with at most ``limit`` tokens."""
    fitting = F.size(F.filter(prefix_tokens, lambda n: n <= F.lit(limit)))
    return F.when(fitting == 0, F.lit(0)).otherwise(F.element_at(prefix_end, F.greatest(fitting, F.lit(1))))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a training sequence."""
    counted = with_prefix_counts(read_table(spark, base_dir, "documents"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", total_tokens(F.col("prefix_tokens")).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
