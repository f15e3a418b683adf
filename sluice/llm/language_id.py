"""Language identification by a small bidirectional recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions with gated recurrent units and
gives every byte a probability for each language; a document gets the mean over its letters. It is
trained in numpy by backpropagation through time on a bounded sample of labelled texts, and then
applied to whole texts, many windows at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read_table, release_memory
from sluice.llm.word_hashes import string_bytes

UNKNOWN = "und"
# The training sample: texts per language, and characters of each, taken from a hashed place.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 1500
HIDDEN, WINDOW, WINDOWS_AT_ONCE = 8, 64, 2048
STEPS, BATCH, RATE = 200, 192, 0.03

_LETTER = np.zeros(256, np.float32)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1


class Direction(NamedTuple):
    """Weights of one reading direction: input per byte value, recurrence, and output per language."""
    read: np.ndarray  # 256 x 3 HIDDEN: update gate, reset gate, candidate
    gates: np.ndarray  # 2 HIDDEN x HIDDEN
    candidate: np.ndarray  # HIDDEN x HIDDEN
    label: np.ndarray  # languages x HIDDEN


class LanguageModel(NamedTuple):
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(x * np.float32(0.5))
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


def _states(d: Direction, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time x HIDDEN x windows) of one direction over ``data`` (time x windows)."""
    h = np.zeros((HIDDEN, data.shape[1]), np.float32)
    out = np.empty((len(data), *h.shape), np.float32)
    for t, read in enumerate(data):
        x = d.read[read].T
        gates = _sigmoid(x[:2 * HIDDEN] + d.gates @ h)
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        c = np.tanh(x[2 * HIDDEN:] + d.candidate @ (r * h))
        if keep is not None:
            keep.append((h, z, r, c))
        h = h + z * (c - h)
        out[t] = h
    return out


def _probabilities(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def position_probabilities(model: LanguageModel, data: np.ndarray) -> np.ndarray:
    """Probabilities (time x languages x windows) for every byte of ``data`` (time x windows)."""
    logits = model.forward.label @ _states(model.forward, data) + model.bias[:, None]
    return _probabilities(logits + (model.backward.label @ _states(model.backward, data[::-1]))[::-1])


def _gradient(d: Direction, data: np.ndarray, kept: list, states: np.ndarray, error: np.ndarray) -> Direction:
    """Backpropagation through time; ``error`` is the loss's derivative by the logits."""
    g = Direction(*map(np.zeros_like, d))
    dh = np.zeros_like(states[0])
    g.label[:] = np.einsum("tlw,thw->lh", error, states)
    for t in range(len(data) - 1, -1, -1):
        h, z, r, c = kept[t]
        dh = dh + d.label.T @ error[t]
        dc = dh * z * (1 - c * c)
        back = d.candidate.T @ dc
        dz, dr = dh * (c - h) * z * (1 - z), back * h * r * (1 - r)
        gates = np.concatenate((dz, dr))
        g.candidate[:] += dc @ (r * h).T
        g.gates[:] += gates @ h.T
        np.add.at(g.read, data[t], np.concatenate((gates, dc)).T)
        dh = dh * (1 - z) + back * r + d.gates.T @ gates
    return g


def loss_and_gradient(model: LanguageModel, data: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over the letters of ``data``, and its gradient in the order of the weights."""
    kept: tuple[list, list] = ([], [])
    ahead, behind = _states(model.forward, data, kept[0]), _states(model.backward, data[::-1], kept[1])
    p = _probabilities(model.forward.label @ ahead + (model.backward.label @ behind)[::-1] + model.bias[:, None])
    weight = _LETTER[data] / max(1, _LETTER[data].sum())
    right = np.take_along_axis(p, np.broadcast_to(label, data.shape)[:, None], 1)[:, 0]
    error = (p - (np.arange(p.shape[1])[:, None] == label)) * weight[:, None]
    forward = _gradient(model.forward, data, kept[0], ahead, error)
    backward = _gradient(model.backward, data[::-1], kept[1], behind, error[::-1])
    return float(-(np.log(right + 1e-9) * weight).sum()), [*forward, *backward, error.sum((0, 2))]


def train(texts: list[bytes], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit a model to windows of the labelled texts; all languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))

    def direction() -> Direction:
        new = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        return Direction(new(256, 3 * HIDDEN), new(2 * HIDDEN, HIDDEN), new(HIDDEN, HIDDEN), new(len(languages), HIDDEN))

    model = LanguageModel(languages, direction(), direction(), np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    own = [[t for t, x in zip(texts, labels) if x == name] for name in languages]
    weights = [*model.forward, *model.backward, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        label = rng.integers(len(languages), size=BATCH)
        data = np.zeros((WINDOW, BATCH), np.uint8)
        for i, k in enumerate(label):
            text = own[k][rng.integers(len(own[k]))]
            at = rng.integers(max(1, len(text) - WINDOW + 1))
            part = np.frombuffer(text[at:at + WINDOW], np.uint8)
            data[:len(part), i] = part
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, m, s in zip(weights, loss_and_gradient(model, data, label)[1], mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return model


def predict(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Mean probabilities (texts x languages) over the letters of whole texts; zeros without letters."""
    data, bounds = string_bytes(texts)
    windows = -(-np.diff(bounds) // WINDOW)
    row = np.repeat(np.arange(len(texts)), windows)
    first = bounds[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows))
    total = np.zeros((len(texts), len(model.languages)))
    letters = np.zeros(len(texts))
    for a in range(0, len(row), WINDOWS_AT_ONCE):
        part = slice(a, a + WINDOWS_AT_ONCE)
        at = first[part] + np.arange(WINDOW)[:, None]
        block = np.where(at < bounds[row[part] + 1], data[np.minimum(at, len(data) - 1)], 0)
        weight = _LETTER[block]
        np.add.at(total, row[part], np.einsum("tlw,tw->wl", position_probabilities(model, block), weight))
        np.add.at(letters, row[part], weight.sum(0))
    return total / np.maximum(letters, 1)[:, None]


def language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """A model trained on at most SAMPLE_TEXTS texts of each label, chosen by the hash of the text.
    Rows without a label or a letter are left out; with no rows, the model knows no language."""
    order = F.xxhash64(text_col)
    at = F.pmod(order, F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = labelled.filter(F.col(label_col).isNotNull() & has_letter(F.col(text_col))).select(
        F.col(label_col).alias("label"), F.substring(F.col(text_col), at, F.lit(SAMPLE_CHARS)).alias("part"), order.alias("order"))
    best = Window.partitionBy("label").orderBy("order", "part")
    rows = rows.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= SAMPLE_TEXTS).orderBy("label", "n").collect()
    return train([r.part.encode() for r in rows], [r.label for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each text, as a struct.

    Null and empty texts and texts without a letter are ``und`` with score 0, and so is everything
    if the model knows no language. Each row is judged by its whole text alone."""
    names = np.array([*model.languages, UNKNOWN], object)

    def judge(texts: pa.Array) -> pa.Array:  # null where there is no letter
        known = texts.is_valid().to_numpy(zero_copy_only=False) & (len(names) > 1)
        p = predict(model, texts) if known.any() else np.zeros((len(known), 1))
        best = np.where(known, p.argmax(1), len(names) - 1)
        scores = np.where(known, np.minimum(p.max(1), 1), 0.0)
        release_memory()
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(scores)], names=["lang_pred", "score"])

    return F.arrow_udf(judge, "lang_pred string, score double")(F.when(has_letter(text), text))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``lang_pred`` and ``score`` of :func:`language`, which replace columns of these names."""
    told = language(F.col(text_col), model)
    return docs.withColumns({"lang_pred": told["lang_pred"], "score": told["score"]})


def held_out(id_col: str) -> Column:
    """A fifth of the ids, which no model learns from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from the labels of four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    model = language_model(docs.filter(~held_out("doc_id")))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
