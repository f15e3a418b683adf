"""Finds documents that contain benchmark items, also with other numbers, names or units.

Texts are turned into templates: numbers, units after numbers, and capitalised words inside a
sentence become typed slots. Windows of five template words of the benchmark are looked up in the
documents' windows. A document that has four fifths of an item's windows is reported when the slots
are also filled consistently: wherever the item repeats a value, the document repeats one too.
Names are known by their capitals, so windows of the plain words, whatever their case, are looked up
as well; four fifths of those are a leak by themselves. A document may hold an item's phrases several
times, so each passage is judged on its own too.

Benchmarks are small next to a corpus: their windows are sent to every task, a fixed number of items
per pass over the documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sluice.llm.tables import parts, read_table
from sluice.llm.word_hashes import SHINGLE_WORDS, Words, windows, words_of

MIN_SHARE = 0.8
MIN_LITERAL_WORDS = 2  # windows of slots alone say nothing
ITEMS_PER_PASS = 100_000
TABLE_BITS = 22

# Units that make a slot when they follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "miles", "mg", "g", "kg", "tons", "ml", "l", "litres", "liters",
         "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "km/h", "mph", "dollars", "euros", "cents",
         "percent", "degrees", "watts", "volts", "joules")
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))


def _marks(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_DIGIT, _NUMERIC, _UPPER, _LOWER = _marks("0123456789"), _marks("0123456789.,:%$+-/()"), np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER[97:123] = True
_LOWER[128:] = True
_STOP = _marks(".!?:|\"")
_UNIT_HASHES = np.sort(words_of(pa.array([u + end for u in UNITS for end in ("", *".,;:?!)")])).hashes)


def template_words(words: Words) -> np.ndarray:
    """The word hashes, with one value for all numbers, one for all units and one for all names."""
    out = words.hashes.copy()
    if not len(out):
        return out

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(table[words.data], dtype=np.int64)))
        return total[words.end] - total[words.start]

    number = (count(_DIGIT) > 0) & (count(_NUMERIC) == words.end - words.start)
    first = np.zeros(len(out), bool)
    first[words.offsets[:-1][words.offsets[:-1] < len(out)]] = True
    after_number = np.append(False, number[:-1]) & ~first
    unit = after_number & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, out), len(_UNIT_HASHES) - 1)] == out)
    second = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    name = (_UPPER[words.data[words.start]] & (words.end - words.start > 1) & _LOWER[second] & ~first
            & ~np.append(False, _STOP[words.data[words.end[:-1] - 1]]))
    out[name], out[number], out[unit] = NAME, NUMBER, UNIT
    return out


class Windows(NamedTuple):
    """Windows of a block of items: window ``hashes[i]`` is at ``position[i]`` of ``item[i]``. ``values``
    are the words they are made of."""
    values: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    n_windows: np.ndarray
    table: np.ndarray


class Benchmark(NamedTuple):
    """A block of items, by the windows of their templates and by those of their plain words."""
    ids: list
    words: Words
    template: Windows
    plain: Windows


def _literal(template: np.ndarray) -> np.ndarray:
    """For each window, whether it has enough words that are no slots."""
    plain = np.concatenate(([0], np.cumsum(template > NAME)))
    return plain[SHINGLE_WORDS:] - plain[:-SHINGLE_WORDS] >= MIN_LITERAL_WORDS


def _item_windows(values: np.ndarray, template: np.ndarray, offsets: np.ndarray) -> Windows:
    hashes, item, position = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    n_windows = np.zeros(len(offsets) - 1, np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if b - a >= SHINGLE_WORDS:
            at = np.flatnonzero(_literal(template[a:b]))
            found = windows(values[a:b])[at]
            n_windows[i] = len(np.unique(found))
            hashes.append(found), position.append(at), item.append(np.full(len(at), i))
    hashes, item, position = map(np.concatenate, (hashes, item, position))
    order = np.argsort(hashes, kind="stable")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[hashes >> np.uint64(64 - TABLE_BITS)] = True
    return Windows(values, hashes[order], item[order], position[order], n_windows, table)


def benchmark_index(ids: list, texts: list[str | None]) -> Benchmark:
    words = words_of(pa.array(texts, pa.string()))
    template = template_words(words)
    return Benchmark(ids, words, *(_item_windows(values, template, words.offsets) for values in (template, words.hashes)))


def _slots_agree(index: Benchmark, item: int, matches: dict[int, int], words: Words) -> tuple[bool, bool]:
    """Whether the document fills the item's slots consistently, and whether any value differs.
    ``matches`` gives the document's word for the first word of each matched window."""
    base = index.words.offsets[item]
    pairs = {q + k: p + k for q, p in matches.items() for k in range(SHINGLE_WORDS) if index.template.values[base + q + k] <= NAME}
    values = [(int(index.words.hashes[base + q]), int(words.hashes[p])) for q, p in pairs.items()]
    usual: list[dict[int, Counter]] = [defaultdict(Counter), defaultdict(Counter)]
    for a, b in values:
        usual[0][a][b] += 1
        usual[1][b][a] += 1
    agree = sum(usual[0][a].most_common(1)[0][0] == b and usual[1][b].most_common(1)[0][0] == a for a, b in values)
    return agree >= MIN_SHARE * len(values), any(a != b for a, b in values)


def _matches(index: Windows, values: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """For each row and item, the places (in the item, in the document) of the windows they share."""
    found = windows(values)
    at = np.flatnonzero(index.table[found >> np.uint64(64 - TABLE_BITS)])
    low, high = (np.searchsorted(index.hashes, found[at], side) for side in ("left", "right"))
    at, low, high = (x[high > low] for x in (at, low, high))
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + SHINGLE_WORDS <= offsets[row + 1]
    hits: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for p, r, a, b in zip(at[inside].tolist(), row[inside].tolist(), low[inside].tolist(), high[inside].tolist()):
        for k in range(a, b):
            hits[r, int(index.item[k])].append((int(index.position[k]), p))
    return hits


def _share(index: Windows, base: int, item: int, matches: dict[int, int]) -> float:
    """The share of the item's different windows that are matched."""
    return len({index.values[base + q:base + q + SHINGLE_WORDS].tobytes() for q in matches}) / int(index.n_windows[item])


def _passages(forms: list[list[tuple[int, int]]], length: int) -> Iterator[list[dict[int, int]]]:
    """One place in the document for each window of the item, in both forms, for each passage. A passage
    has windows whose place in the document, less that in the item, differs by less than the item's
    length; every match is in two that overlap."""
    reach = max(1, length // 2)
    near: dict[int, list[list[tuple[int, int]]]] = defaultdict(lambda: [[], []])
    for form, matches in enumerate(forms):
        for q, p in matches:
            for k in (0, 1):
                near[(p - q) // reach - k][form].append((q, p))
    for passage in near.values():
        usual = Counter(p - q for matches in passage for q, p in matches).most_common(1)[0][0]
        yield [dict(sorted(matches, key=lambda m: -abs(m[1] - m[0] - usual))) for matches in passage]


def leaks_in(texts: pa.Array, index: Benchmark) -> Iterator[tuple[int, int, float, bool]]:
    """(row, item, share of the item's windows, whether slots differ) for every leak in a batch."""
    words = words_of(texts)
    if len(words.hashes) < SHINGLE_WORDS or not len(index.plain.hashes):
        return
    template = _matches(index.template, template_words(words), words.offsets)
    plain = _matches(index.plain, words.hashes, words.offsets)
    for r, item in template.keys() | plain.keys():
        base, end = (int(x) for x in index.words.offsets[item:item + 2])
        forms = [template.get((r, item), []), plain.get((r, item), [])]
        whole = [dict(reversed(matches)) for matches in forms]  # first places in the document
        if max(_share(index.template, base, item, whole[0]), _share(index.plain, base, item, whole[1])) < MIN_SHARE:
            continue
        for slotted, literal in (*_passages(forms, end - base), whole):
            share, same = _share(index.template, base, item, slotted), _share(index.plain, base, item, literal)
            if max(share, same) >= MIN_SHARE:
                agree, differ = _slots_agree(index, item, slotted, words)
                if share >= MIN_SHARE and agree or same >= MIN_SHARE:
                    yield r, item, max(share, same), differ
                    break


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: both ids, ``share`` of the item's windows, and
    ``reworded``, whether numbers, names or units differ. Documents without a leak have no row.

    Null and empty texts leak nothing and are leaked by nothing, nor are items of fewer than five
    words, which occur by chance. Repeated rows are reported each. An empty table gives no rows."""
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, share double, reworded boolean"
    item_arrow = to_arrow_type(benchmark.schema[item_col].dataType)
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    result = None
    for k in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64(item_text_col), F.lit(passes)) == k).select(item_col, item_text_col).collect()
        index = docs.sparkSession.sparkContext.broadcast(benchmark_index([r[0] for r in part], [r[1] for r in part]))

        def find(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in parts(batches):
                rows = list(leaks_in(batch.column(1), index.value))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([index.value.ids[r[1]] for r in rows], item_arrow),
                     pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.bool_())],
                    names=[id_col, item_col, "share", "reworded"])

        leaks = docs.select(id_col, text_col).mapInArrow(find, schema)
        result = leaks if result is None else result.union(leaks)
    return result


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table, with the items."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
