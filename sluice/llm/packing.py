"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into full sequences and one remainder. Remainders are packed by the histogram
of their lengths, which has at most one entry per length however large the corpus is: lengths are
placed longest first, each into the emptiest packs that can take it. Packs with the same content
are handled as one pattern with a count, so the plan says things like "the 500th to 900th piece of
length 300 go to offset 700 of sequences 2000 to 2400". Pieces then find their place by their rank
among the pieces of their length.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, stored

SEQUENCE_TOKENS = 1024
END_ID = 0
SALTS = 256  # slices of a length; at most SEQUENCE_TOKENS * SALTS rows are broadcast
# The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_encoding(tokenizer_path: str):
    """The byte-level vocabulary of a tokenizer file as a tiktoken encoding, which gives the same
    ids several times faster. The file writes each byte as a printable character: bytes that are
    printable in Latin-1 as themselves, the others as the characters from 256 on, in order. A Python
    process loads a file once."""
    import tiktoken
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(tokenizer_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise each text, end it with id 0 and cut it into pieces of ``limit`` tokens and a rest.

    One row per piece: the id, ``start``, ``length``, ``ids`` (unsigned little-endian 32-bit) and
    ``doc_tokens``. A null or empty text is one piece with only the end id. Repeated rows give
    their pieces again; other columns are ignored."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer_path)
        for batch in batches:
            row, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                tokens = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                for at in range(0, len(tokens), limit):
                    piece = tokens[at:at + limit]
                    row.append(i), start.append(at), length.append(len(piece)), total.append(len(tokens))
                    ids.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                names=[id_col, "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, start long, length long, doc_tokens long, ids binary")


class Placement(NamedTuple):
    """Pieces ``first_rank`` to ``end_rank`` of one length go to consecutive sequences."""
    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    offset: int


def pack_lengths(counts: dict[int, int], limit: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length, longest first, into the emptiest packs."""
    packs: list[tuple[int, int, int]] = []  # (tokens used, first sequence, number of sequences)
    placements: list[Placement] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if packs and packs[0][0] + length <= limit:
                used, first, n = heapq.heappop(packs)
            else:
                used, first, n = 0, sequences, left
                sequences += left
            taken = min(n, left)
            if taken < n:
                heapq.heappush(packs, (used, first + taken, n - taken))
            placements.append(Placement(length, rank, rank + taken, first, used))
            rank, left = rank + taken, left - taken
            heapq.heappush(packs, (used + length, first, taken))
    return placements


def packed(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` (a stored table with the id, ``start`` and ``length``) with ``sequence_id`` and
    ``offset``. Each piece lies in one sequence; a sequence is filled from 0 without gaps.

    Pieces of one length may be a large share of all, so ranks are counted within ``SALTS`` slices
    of each length and shifted by the number of pieces in the slices before."""
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64(id_col, "start"), F.lit(SALTS)).cast("int"))
    slices = pieces.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        pack_lengths(counts, limit), "length long, _first long, _end long, _sequence long, offset long")

    within = Window.partitionBy("length", "_slice").orderBy(id_col, "start", F.xxhash64(*pieces.columns))
    ranked = (pieces.withColumn("_rank", F.row_number().over(within) - 1)
              .join(F.broadcast(slices.drop("_n")), ["length", "_slice"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    at = (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return (ranked.join(F.broadcast(plan), at).drop(plan["length"])
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
            .drop("_slice", "_before", "_rank", "_first", "_end", "_sequence"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Training sequences: every piece with its token ids, sequence and offset."""
    return packed(stored(token_pieces(docs, tokenizer_path), "token-pieces"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    pieces = token_pieces(read_table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"))
