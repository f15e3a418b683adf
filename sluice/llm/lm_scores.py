"""Scores documents by how much more a target text model expects them than a background model.

Two bigram models over the tokens of one public vocabulary are counted in one pass: the background
from every document of the corpus, the target from documents that are labelled as good. A document's
score is the difference of its mean losses per token, so what is hard for both models, such as rare
words, cancels out. Low scores are close to the target. No model knows the document it scores: a
document's own counts are taken out of both.

Bigrams are counted exactly, in a stored table that grows with the corpus. The counts of the most
frequent ones, a bounded number, are sent to every task. The others are joined to chunks of documents:
each chunk asks once for every different bigram it has, and a task holds one chunk at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.packing import byte_encoding
from sluice.llm.tables import KeyFilter, read_table, stored

CHUNK_TOKENS = 1 << 20  # a chunk ends with the document that reaches so many tokens
FREQUENT_BIGRAMS = 1 << 20  # at most so many are broadcast, with two 8-byte counts each
BIGRAM_WEIGHT = 0.7


class Counts(NamedTuple):
    """Counts under each model, background and target. ``tokens`` and ``before`` have a row per model:
    how often each token was seen, and how often another one followed it. ``bigrams`` is a stored table
    of ``bigram``, ``background`` and ``target``."""
    tokens: np.ndarray
    before: np.ndarray
    bigrams: DataFrame


def bigrams_of(tokens: np.ndarray) -> np.ndarray:
    """Each token after the one before it, as one number."""
    return tokens[:-1].astype(np.int64) << 32 | tokens[1:]


def token_sequences(docs: DataFrame, tokenizer_path: str, target_col: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """A stored table with one row per input row: the id, ``chunk``, ``target`` (whether ``target_col``
    is true) and ``tokens``, the start id (one past the vocabulary) and the text's tokens as unsigned
    little-endian 32-bit. Null and empty texts have only the start id."""
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer_path)
        chunk, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            chunks, tokens = [], []
            for text in batch.column(1):
                ids = np.append(np.uint32(encoding.n_vocab), encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"))
                chunks.append(chunk), tokens.append(ids.astype("<u4").tobytes())
                size += len(ids)
                if size >= CHUNK_TOKENS:
                    chunk, size = chunk + 1, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chunks, pa.int64()), batch.column(2), pa.array(tokens, pa.binary())],
                                             names=[id_col, "chunk", "target", "tokens"])

    target = F.coalesce(F.col(target_col), F.lit(False)) if target_col else F.lit(False)
    kind = docs.schema[id_col].dataType.simpleString()
    return stored(docs.select(id_col, text_col, target.alias("target")).mapInArrow(
        tokenise, f"`{id_col}` {kind}, chunk long, target boolean, tokens binary"), "token-sequences")


def places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` numbers are in the sorted ``known`` ones, and where."""
    at = np.searchsorted(known, wanted)
    found = at < len(known)
    found[found] = known[at[found]] == wanted[found]
    return found, at[found]


def chunk_bigrams(sequences: DataFrame, without: Broadcast | None = None) -> DataFrame:
    """The different bigrams of each chunk, with their counts in all its documents (``background``) and
    in those of the target. A chunk that is read by two tasks has rows from both. Those in the first
    array of ``without`` are left out."""
    def counted(chunk: int, parts: list[tuple[bool, np.ndarray]]) -> pa.RecordBatch:
        pairs = np.concatenate([p for _, p in parts])
        good = np.repeat([t for t, _ in parts], [len(p) for _, p in parts])
        found, place, n = np.unique(pairs, return_inverse=True, return_counts=True)
        columns = [np.full(len(found), chunk), found, n, np.bincount(place[good], minlength=len(found))]
        if without:
            rare = ~places(without.value[0], found)[0]
            columns = [c[rare] for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["chunk", "bigram", "background", "target"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            for chunk, target, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if chunk != current and parts:
                    yield counted(current, parts)
                    parts = []
                current = chunk
                parts.append((target, bigrams_of(np.frombuffer(tokens.as_buffer(), "<u4"))))
        if parts:
            yield counted(current, parts)

    return sequences.select("chunk", "target", "tokens").mapInArrow(count, "chunk long, bigram long, background long, target long")


def model_counts(sequences: DataFrame, tokenizer_path: str) -> Counts:
    """Counts over all sequences, and over those of the target."""
    sums = [F.sum(c).alias(c) for c in ("background", "target")]
    bigrams = stored(chunk_bigrams(sequences).groupBy("bigram").agg(*sums), "bigrams")

    def by_token(token: str) -> np.ndarray:  # at most one row per token of the vocabulary
        rows = bigrams.groupBy(F.expr(token).alias("token")).agg(*sums).toArrow()
        total = np.zeros((2, byte_encoding(tokenizer_path).n_vocab + 1), np.int64)
        total[:, rows["token"].to_numpy()] = rows["background"].to_numpy(), rows["target"].to_numpy()
        return total

    return Counts(by_token("bigram & 4294967295"), by_token("shiftright(bigram, 32)"), bigrams)


def frequent_bigrams(bigrams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent bigrams in order, and their counts with a row per model."""
    sizes = {r[0]: r[1] for r in bigrams.groupBy(F.floor(F.log2("background")).cast("int")).count().collect()}
    least = max(sizes, default=0) + 1
    while least and sum(n for size, n in sizes.items() if size >= least - 1) <= FREQUENT_BIGRAMS:
        least -= 1
    rows = bigrams.filter(F.floor(F.log2("background")) >= least).toArrow().sort_by("bigram")
    return rows["bigram"].to_numpy(), np.stack([rows["background"].to_numpy(), rows["target"].to_numpy()])


def mean_losses(tokens: np.ndarray, before: np.ndarray, followed: np.ndarray, bigrams: np.ndarray, place: np.ndarray,
                row: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Mean loss in bits per token of each document, one row per model: bigram shares mixed with token shares,
    where every token counts once more than it was seen.

    ``bigrams`` are different ones, ``followed`` their counts, ``place`` and ``row`` the bigram and the document
    of each token. ``known`` tells which models a document was counted in, one row per model. Its own counts are
    taken out of these first, or a model would expect what it has seen there."""
    def own(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:  # how often the same document has the same key
        _, same = np.unique(doc << 32 | keys, return_inverse=True)
        return np.bincount(same, weights)[same]

    each, n = np.unique(row * len(bigrams) + place, return_counts=True)
    doc, at = np.divmod(each, max(len(bigrams), 1))
    first, second, size = bigrams[at] >> 32, bigrams[at] & 0xFFFFFFFF, np.bincount(row, minlength=known.shape[1])
    in_model = known[:, doc]
    # A bigram of this document alone may be missing from the counts; it is left with none either way.
    pairs = np.maximum(followed[:, at] - in_model * n, 0)
    firsts = np.maximum(before[:, first] - in_model * own(first, n), 1)
    seconds = tokens[:, second] - in_model * own(second, n) + 1
    total = tokens.sum(1, keepdims=True) - in_model * size[doc] + tokens.shape[1]
    p = BIGRAM_WEIGHT * pairs / firsts + (1 - BIGRAM_WEIGHT) * seconds / total
    return np.stack([np.bincount(doc, -np.log2(x) * n, len(size)) for x in p]) / np.maximum(size, 1)


def score_documents(sequences: DataFrame, counts: Counts, id_col: str = "doc_id") -> DataFrame:
    """One row per sequence: the id, ``n_tokens``, ``background_loss``, ``target_loss`` and ``score``.
    Sequences without tokens, of null and empty texts, have null losses."""
    context = sequences.sparkSession.sparkContext
    shared, frequent = context.broadcast((counts.tokens, counts.before)), context.broadcast(frequent_bigrams(counts.bigrams))

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        parts = [bigrams_of(np.frombuffer(t.as_buffer(), "<u4")) for t in docs["tokens"]]
        n = np.array([len(p) for p in parts], np.int64)
        bigrams, place = np.unique(np.concatenate([*parts, np.zeros(0, np.int64)]), return_inverse=True)
        followed = np.zeros((2, len(bigrams)), np.int64)
        found, at = places(frequent.value[0], bigrams)
        followed[:, found] = frequent.value[1][:, at]
        followed[:, np.searchsorted(bigrams, known["bigram"].to_numpy())] = known["background"].to_numpy(), known["target"].to_numpy()
        row = np.repeat(np.arange(len(n)), n)
        known_to = np.stack([np.ones(len(n), np.int64), docs["target"].to_numpy().astype(np.int64)])
        means = [pa.array(x, mask=n == 0) for x in mean_losses(*shared.value, followed, bigrams, place, row, known_to)]
        return pa.table([docs[id_col], pa.array(n), *means], names=[id_col, "n_tokens", "background_loss", "target_loss"])

    known = chunk_bigrams(sequences, frequent).select("chunk", "bigram").join(counts.bigrams.filter("background > 1"), "bigram")
    kind = sequences.schema[id_col].dataType.simpleString()
    scored = sequences.select(id_col, "chunk", "target", "tokens").groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        score, f"`{id_col}` {kind}, n_tokens long, background_loss double, target_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How close every document is to the documents labelled as good and not toxic."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    good = read_table(spark, base_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id").distinct().withColumn("good", F.lit(True))
    sequences = token_sequences(marked(read_table(spark, base_dir, "documents").select("doc_id", "text"), stored(good, "good-ids")), tokenizer, "good")
    return score_documents(sequences, model_counts(sequences, tokenizer))


def marked(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the other columns of ``marks``, which has an id once; null where it lacks the id. Only
    documents that are likely to have a mark are shuffled to meet it, however many marks there are."""
    flagged = KeyFilter(marks, id_col).flag(docs, id_col, "_likely")
    likely = flagged.filter("_likely").join(marks, id_col, "left")
    return likely.unionByName(flagged.filter("not _likely"), allowMissingColumns=True).drop("_likely")
