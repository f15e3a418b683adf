"""Exact similarity join of word-shingle sets, and the groups of documents it links.

Two sets are linked when their Jaccard similarity is at least 0.8. Then they differ in few
shingles, so when the universe of shingles is cut into segments by hash, the sets must agree on
whole segments. That gives short signatures to join on:

* The number of segments follows the size of the sets, in bands of powers of two; a set near the
  border of its band also signs for the next one.
* Of its non-empty segments, a set signs only as many as its partners can differ in, plus one.
  All sets choose by the same order of cost, so two linked sets choose a common one. Segments made
  of frequent shingles only, such as a licence text, cost most and come last.
* A set whose shingles fill too few segments for that rule also signs larger segments with one
  shingle left out each, which meet the same segment with one shingle more.

Identical sets are one node. Sets with a common signature are compared: first each with the smallest
of its signature's group, and then only pairs that are not yet in one component, so that a large
group of near copies costs about one comparison each. Most unrelated pairs already differ too much
in a quarter of their shingles, which is kept in short form; the rest are compared in full. For that
their texts travel, which compress to half the size of their shingles' hashes, and are hashed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.tables import KeyFilter, parts, read_table, release_memory, stored
from sluice.llm.word_hashes import mixed, windows, words_of

# A shingle is frequent when at least this share of a batch's rows, and this many, contain it.
FREQUENT_SHARE, FREQUENT_ROWS = 0.0005, 3
# Segments per band: a full band has this many shingles for each.
SEGMENT_SHINGLES = 2.6
SIGNATURES_PER_BUCKET = 2_000_000
# Sets of a signature are compared pair by pair up to the first number, beyond it in blocks of about
# the second, and of fewer when they are long, so that a block has about BLOCK_SHINGLES in all.
PAIRED_SETS, BLOCK_SETS = 50, 1000
BLOCK_SHINGLES = 400_000
U = np.uint64


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(texts)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        yield np.unique(windows(words.hashes[a:b]))


def set_name(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mixed(np.add.reduce(mixed(shingles), keepdims=True) + U(len(shingles))).view(np.int64)[0])


def frequent_shingles(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of shingles that are frequent in the whole table, counted in the batches of rows
    where they are frequent. The average set size divided by FREQUENT_SHARE bounds their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in parts([batch]) for s in shingle_sets(part.column(0))]
            starts = [0] * len(sets)
            for k in range(1, 17):  # a sixteenth of the universe at a time takes little memory
                ends = [len(s) if k == 16 else int(np.searchsorted(s, U(k << 60))) for s in sets]
                found, n = np.unique(np.concatenate([s[a:b] for s, a, b in zip(sets, starts, ends)]), return_counts=True)
                often = n >= max(FREQUENT_ROWS, FREQUENT_SHARE * len(sets))
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])
                starts = ends

    rows = docs.select(text_col).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = rows.filter(F.col("n") >= FREQUENT_SHARE * docs.count()).toArrow()
    found, n = (rows.column(c).to_numpy() for c in ("shingle", "n"))
    order = np.argsort(found.view(U))
    return found.view(U)[order], n[order]


def band(size: int) -> int:
    """Sizes above 2^k up to 2^(k+1) are band k."""
    return (size - 1).bit_length() - 1


def segment_of(shingles: np.ndarray, segments: int) -> np.ndarray:
    return ((shingles >> U(32)) * U(segments)) >> U(32)


def sample(shingles: np.ndarray) -> np.ndarray:
    """The lowest quarter of the universe, in 32 bits. Two sets differ here at most as much as in full."""
    return np.unique((shingles[:np.searchsorted(shingles, U(1 << 62))] >> U(30)).astype(np.uint32))


def signatures(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Signatures of one sorted set, such that any two different sets with a similarity of at least
    0.8 have one in common. Sets of up to three shingles have no such partner."""
    size = len(shingles)
    if size < 4:
        return shingles[:0]
    known, counts = frequent
    cost = np.zeros(size, np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        cost = np.where(known[at] == shingles, counts[at], 0)
    spread = mixed(shingles)
    out = []
    for k in range(band(-(-size * 4 // 5)), band(size * 5 // 4) + 1):
        segment = segment_of(shingles, int((2 << k) / SEGMENT_SHINGLES))  # the set is sorted, so each is one run
        first = np.flatnonzero(np.diff(segment, prepend=~segment[:1]))
        seed = U((k + 1) << 40)
        signed = mixed(np.add.reduceat(spread, first) ^ mixed(segment[first] + seed))
        allowed = size // 4  # linked sets differ in at most a ninth of their sizes' sum
        if len(first) > allowed + 1:
            cheapest = np.lexsort((signed, np.minimum.reduceat(cost, first)))[:allowed + 1]
            out.append(signed[cheapest])
        else:
            out.append(signed)
        if len(first) <= allowed:
            out.append(_with_one_left_out(shingles, spread, k))
    return np.unique(np.concatenate(out))


def _with_one_left_out(shingles: np.ndarray, spread: np.ndarray, k: int) -> np.ndarray:
    """Sets that sign for band k differ from each other in at most 2^(k+1) / 4 shingles, so of half
    as many segments plus one, one differs in a single shingle at most."""
    segments = (1 << k) // 4 + 1
    segment = segment_of(shingles, segments)
    names = mixed(np.arange(segments, dtype=U) + U((k + 1) << 50))
    total = np.zeros(segments, U)
    np.add.at(total, segment.astype(np.int64), spread)
    at = segment.astype(np.int64)
    return np.concatenate((mixed(total ^ names), mixed((total[at] - spread) ^ names[at])))


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, set size, a hash of its set, the signatures and the sample. A set seen before in
    the same task has neither again, so that many copies of a text don't repeat them."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text_col))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in parts(batches):
            sizes, names, signed, samples = [], [], [], []
            for s in shingle_sets(batch.column(1)):
                name = set_name(s)
                sizes.append(len(s)), names.append(name)
                signed.append(None if name in seen else signatures(s, frequent.value).tobytes())
                samples.append(None if name in seen else sample(s).tobytes())
                seen.add(name)
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(signed, pa.binary()),
                                              pa.array(samples, pa.binary())], names=["id", "n_shingles", "shingle_set", "signatures", "sample"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sign, f"id {kind}, n_shingles long, shingle_set long, signatures binary, sample binary")


def _shared_signatures(signed: DataFrame) -> DataFrame:
    """(``signature``, ``hub``, ``other``): the smallest set of each signature that several sets have,
    and each other one. Signatures travel in packed arrays, one row per bucket and batch."""
    total = signed.agg(F.sum(F.length("signatures") / 8)).first()[0] or 0
    bits = max(6, int(total // SIGNATURES_PER_BUCKET).bit_length())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            signed = [np.frombuffer(b, U) for b in batch.column(1).to_pylist()]
            values = np.concatenate(signed)
            owner = np.repeat(batch.column(0).to_numpy(), [len(s) for s in signed])
            order = np.argsort(values)
            values, owner = values[order], owner[order]
            cuts = np.searchsorted(values >> U(64 - bits), np.arange((1 << bits) + 1, dtype=U))
            full = np.flatnonzero(np.diff(cuts))
            pack = lambda x: pa.array([x[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pack(values), pack(owner)], names=["bucket", "signatures", "sets"])

    def meet(bucket: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(b, U) for b in bucket["signatures"].to_pylist()])
        owner = np.concatenate([np.frombuffer(b, np.int64) for b in bucket["sets"].to_pylist()])
        order = np.lexsort((owner, values))
        values, owner = values[order], owner[order]
        fresh = np.append(True, values[1:] != values[:-1])
        hub = owner[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        keep = ~fresh & np.append(True, owner[1:] != owner[:-1]) & (hub != owner)
        release_memory()
        return pa.table({"signature": values[keep].view(np.int64), "hub": hub[keep], "other": owner[keep]})

    dealt = signed.filter("length(signatures) > 0").select("shingle_set", "signatures").mapInArrow(
        deal, "bucket long, signatures binary, sets binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "signature long, hub long, other long")


def _samples(packed: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(b.as_buffer(), np.uint32) for b in packed)


def _close(pairs: DataFrame, sets: DataFrame, column: str, unpack: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """The pairs (``a``, ``b``) that are linked by the shingles that ``unpack`` finds in a ``column`` of ``sets``,
    or may be when these are samples."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ok = []
            for x, y, size in zip(unpack(batch.column("x")), unpack(batch.column("y")), batch.column("size").to_pylist()):
                differ = len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))
                ok.append(9 * differ <= size)  # the same as a similarity of at least 0.8
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(ok, pa.bool_()))

    left = sets.select(F.col("shingle_set").alias("a"), F.col("n_shingles").alias("m"), F.col(column).alias("x"))
    right = sets.select(F.col("shingle_set").alias("b"), F.col("n_shingles").alias("n"), F.col(column).alias("y"))
    rows = pairs.join(left, "a").join(right, "b").filter("5 * least(m, n) >= 4 * greatest(m, n)")
    return rows.select("a", "b", (F.col("m") + F.col("n")).alias("size"), "x", "y").mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs (``a``, ``b``) of ``nodes`` whose sets have a similarity of at least 0.8."""
    maybe = stored(_close(pairs, nodes, "sample", _samples), "similar-samples")
    used = maybe.select(F.col("a").alias("shingle_set")).union(maybe.select("b")).distinct()
    wanted = nodes.join(used, "shingle_set", "left_semi").select(F.col("id").alias(id_col))
    return stored(_close(maybe, stored(_set_texts(docs, wanted, id_col, text_col), "set-texts"), "text", shingle_sets), "links")


def _set_texts(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``shingle_set``, ``n_shingles``, ``text``) of the rows whose ids are in ``wanted``, one text for each set."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            named = [(set_name(s), len(s)) for s in shingle_sets(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in zip(*named)), batch.column(0)], names=["shingle_set", "n_shingles", "text"])

    rows = KeyFilter(wanted, id_col).flag(docs.select(id_col, text_col), id_col, "_wanted")
    return rows.filter("_wanted").select(text_col).mapInArrow(build, "shingle_set long, n_shingles long, text string").dropDuplicates(["shingle_set"])


def _open_signatures(shared: DataFrame, grouped: DataFrame, nodes: DataFrame) -> DataFrame:
    """(``signature``, ``node``, ``component``, ``members``, ``shingles``) of signatures whose sets,
    three or more with so many shingles in all, are not all in one component yet. With two sets the
    only pair has been compared."""
    members = shared.select("signature", F.col("other").alias("node")).union(
        shared.select("signature", F.col("hub").alias("node")).distinct()).join(grouped, "node").join(
        nodes.select(F.col("shingle_set").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("signature").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"),
                                             F.min("component").alias("low"), F.max("component").alias("high"))
    return members.drop("n_shingles").join(sizes.filter("members > 2 and low < high").drop("low", "high"), "signature")


def _pairs_between(members: DataFrame) -> DataFrame:
    """Pairs of sets of one signature and different components. Sets meet the other components first,
    so pairs within a component are never formed."""
    others = members.select("signature", F.col("component").alias("other")).distinct()
    facing = members.join(others, "signature").filter("component < other").select("signature", F.col("node").alias("a"), F.col("other").alias("component"))
    return facing.join(members, ["signature", "component"]).select("a", F.col("node").alias("b")).distinct()


def _linked_in_blocks(members: DataFrame, docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Links between components within signatures of many sets. Their sets are dealt into blocks, each
    two blocks meet in one task, and only links that join two components come out."""
    wanted = nodes.join(members.select(F.col("node").alias("shingle_set")).distinct(), "shingle_set", "left_semi")
    texts = _set_texts(docs, wanted.select(F.col("id").alias(id_col)), id_col, text_col)
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn(
        "facing", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("signature", F.least("own", "facing").alias("i"), F.greatest("own", "facing").alias("j"), "node", "component")
    dealt = dealt.join(texts.select(F.col("shingle_set").alias("node"), "text"), "node")
    return dealt.groupBy("signature", "i", "j").applyInArrow(_join_components, "a long, b long")


def _join_components(block: pa.Table) -> pa.Table:
    """Links (``a``, ``b``) that join the components of a block's sets. An index lists for each shingle the
    sets that have it, in flat arrays, so the memory taken is a small multiple of the block's size."""
    node, component = block["node"].to_numpy(), np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    sets = list(shingle_sets(block["text"].combine_chunks()))
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable").astype(np.int32)
    shingles = shingles[order]
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), size)[order]
    fresh = np.append(True, shingles[1:] != shingles[:-1])
    first = np.flatnonzero(fresh).astype(np.int32)  # where a shingle's owners start
    having = np.diff(first, append=np.int32(len(owners)))
    codes = np.empty(len(owners), np.int32)
    codes[order] = np.cumsum(fresh, dtype=np.int32) - 1
    links = []
    largest = np.bincount(component).argmax()
    for u in np.flatnonzero(component != largest):  # links within the rest, and from the rest to the largest
        own = codes[ends[u] - size[u]:ends[u]]
        runs = np.cumsum(having[own])
        at = np.repeat(first[own] - runs + having[own], having[own]) + np.arange(runs[-1])
        common = np.bincount(owners[at], minlength=len(sets))
        total = size + size[u]
        for v in np.flatnonzero(9 * (total - 2 * common) <= total):
            if component[v] != component[u]:
                links.append((node[u], node[v]))
                component[component == component[v]] = component[u]
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to.

    Null and empty texts, and texts of white space, have no shingles and are linked with nothing;
    texts of fewer than five words have one shingle, all their words. Rows with equal sets are
    linked. Rows that repeat an id are separate rows and share a component only by their texts.
    Other columns are ignored."""
    signed = stored(_signed(docs, id_col, text_col), "signatures")
    shared = stored(_shared_signatures(signed), "shared-signatures")
    used = shared.select(F.col("hub").alias("shingle_set")).union(shared.select("other")).distinct()
    nodes = signed.join(used, "shingle_set", "left_semi").groupBy("shingle_set", "n_shingles").agg(
        F.min("id").alias("id"), F.first("sample", ignorenulls=True).alias("sample"))
    nodes = stored(nodes, "shingle-samples")

    # Every set with a common signature is a node of the graph, also if nothing is linked with it.
    alone = nodes.select(F.col("shingle_set").alias("a"), F.col("shingle_set").alias("b"))
    first = _linked(shared.select(F.col("hub").alias("a"), F.col("other").alias("b")).distinct(), nodes, docs, id_col, text_col)
    members = stored(_open_signatures(shared, components(first.union(alone)), nodes), "open-signatures")
    between = _linked(_pairs_between(members.filter(F.col("members") <= PAIRED_SETS)), nodes, docs, id_col, text_col)
    blocks = _linked_in_blocks(members.filter(F.col("members") > PAIRED_SETS), docs, nodes, id_col, text_col)
    grouped = components(first.union(alone).union(between).union(blocks))

    rows = signed.drop("signatures", "sample").join(grouped.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
    rows = stored(rows.select("id", "n_shingles", F.coalesce("component", "shingle_set").alias("component")), "components")
    smallest = stored(rows.filter("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id")), "component-ids")
    linked = rows.filter("n_shingles > 0").join(smallest, "component").select(F.col("id").alias(id_col), "n_shingles", "component_id")
    return linked.union(rows.filter("n_shingles = 0").select("id", "n_shingles", "id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
