"""What conversations share: every distinct beginning is a node of a tree, counted by ROLLUP.

A conversation becomes a row of columns, one turn id per position, and ``ROLLUP`` over these columns
counts all of its beginnings at once. A long conversation continues in further rows of the same
columns, each keyed by the node that the row before it ended in. So all rows are rolled up together,
however long the conversations are.

Figures of a whole subtree need no walk through the tree. Each node is owned by its smallest
conversation. A conversation owns the end of its path, from some depth on, so that a sum over the
nodes of a subtree is a sum over the conversations that pass through its top: a second ``ROLLUP``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.tables import stored

POSITIONS = 8
ID_TEXT_CHARS = 1 << 16

_TURNS = ", ".join(f"t{i}" for i in range(1, POSITIONS + 1))
# How many of the turn columns the current grouping set of the ROLLUP keeps.
_KEPT = f"({POSITIONS} - cast(bit_count(grouping_id()) AS int))"
_NODES = f"FROM {{blocks}} GROUP BY block, prior_a, prior_b, ROLLUP ({_TURNS})"
# Without positions past a conversation's end, and without the node that the row before ended in.
_IS_NODE = "node_a IS NOT NULL AND (kept > 0 OR depth = 0)"

_MEMBERS_SQL = f"""
SELECT {_KEPT} AS kept, max(get(node_a, {_KEPT})) AS node_a, max(get(node_b, {_KEPT})) AS node_b,
       block * {POSITIONS} + {_KEPT} AS depth, min(conv) AS first_conv, max(size) AS longest,
       coalesce(max(get(chars, {_KEPT} - 1)), 0) AS chars
{_NODES}"""

_TREE_SQL = f"""
SELECT {_KEPT} AS kept, max(get(node_a, {_KEPT})) AS node_a, max(get(node_b, {_KEPT})) AS node_b,
       max(get(node_a, {_KEPT} - 1)) AS parent_a, max(get(node_b, {_KEPT} - 1)) AS parent_b,
       min(conv) AS first_conv, block * {POSITIONS} + {_KEPT} AS depth, count(*) AS n_convs,
       count_if(owned_from <= block * {POSITIONS} + {_KEPT} + 1 AND size > block * {POSITIONS} + {_KEPT}) AS n_children,
       count_if(owns_leaf) AS n_leaves,
       sum(CASE WHEN owned_from <= block * {POSITIONS} + {_KEPT} THEN 0
                ELSE coalesce(get(rest_chars, greatest({_KEPT} - 1, 0)), 0) - owned_chars END) AS saved_chars
{_NODES}"""


class ConversationTree(NamedTuple):
    """``nodes``: one row per distinct beginning, the empty one included, with its key (``node_a``,
    ``node_b``), the smallest conversation id ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of its subtree) and ``saved_chars`` (characters of the
    subtree's turns that need no second storing). ``ends``: the node that each conversation ends in."""
    nodes: DataFrame
    ends: DataFrame


def _turn_rows(turns: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """Per turn: its position, its id, and the keys of the nodes before and after it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    plain = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(order_col).alias("at"), F.length(text).cast("long").alias("chars"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn"))
    every = Window.partitionBy("conv")
    order = every.orderBy(F.col("at").asc_nulls_first(), "turn")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = plain.withColumn("pos", F.row_number().over(order)).withColumns({
        "step_a": F.xxhash64("pos", "turn"), "step_b": F.xxhash64("turn", "pos")})
    return placed.withColumns({
        "a": F.bit_xor("step_a").over(so_far), "b": F.bit_xor("step_b").over(so_far),
        "rest": F.sum("chars").over(order.rowsBetween(0, Window.unboundedFollowing)), "size": F.count("pos").over(every)})


def _blocks(turn_rows: DataFrame) -> DataFrame:
    """One row per POSITIONS turns of a conversation, with a turn id column per position."""
    slot = F.struct(((F.col("pos") - 1) % POSITIONS).alias("slot"), "turn", "chars", "rest", "a", "b")
    first = F.when((F.col("pos") - 1) % POSITIONS == 0, F.lit(True))
    rows = (turn_rows.groupBy("conv", F.floor((F.col("pos") - 1) / POSITIONS).alias("block"))
            .agg(F.max("size").alias("size"), F.sort_array(F.collect_list(slot)).alias("slots"),
                 F.max(F.when(first, F.col("a").bitwiseXOR(F.col("step_a")))).alias("prior_a"),
                 F.max(F.when(first, F.col("b").bitwiseXOR(F.col("step_b")))).alias("prior_b")))
    return rows.select(
        "conv", "block", "size", "prior_a", "prior_b",
        *(F.get("slots.turn", F.lit(i)).alias(f"t{i + 1}") for i in range(POSITIONS)),
        F.concat(F.array("prior_a"), F.col("slots.a")).alias("node_a"), F.concat(F.array("prior_b"), F.col("slots.b")).alias("node_b"),
        F.col("slots.chars").alias("chars"), F.col("slots.rest").alias("rest_chars"))


def conversation_tree(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", conversations: DataFrame | None = None) -> ConversationTree:
    """The tree of all beginnings of the conversations in ``turns``, one row per turn.

    ``conversations`` may name further ids; those without turns belong to the empty beginning alone.
    A null role or text counts as empty. A null position comes first, and turns of the same position,
    repeated rows included, follow in the order of a hash of their role and text. Rows without an id are
    left out. Without any conversation there are no nodes. Other columns are ignored."""
    spark = turns.sparkSession
    blocks = stored(_blocks(_turn_rows(turns, id_col, order_col, role_col, text_col)), "turn-blocks")
    if conversations is not None:
        silent = (conversations.select(F.col(id_col).alias("conv")).filter("conv is not null").distinct()
                  .join(blocks.filter("block = 0").select("conv"), "conv", "left_anti"))
        zero = F.lit(0).cast("long")
        blocks = blocks.unionByName(silent.select(
            "conv", *(zero.alias(c) for c in ("block", "size", "prior_a", "prior_b")),
            *(F.array(zero).alias(c) for c in ("node_a", "node_b"))), allowMissingColumns=True)

    members = stored(spark.sql(_MEMBERS_SQL, blocks=blocks).filter(_IS_NODE), "tree-members")
    owners = members.groupBy(F.col("first_conv").alias("conv")).agg(
        F.min("depth").alias("owned_from"), F.sum("chars").alias("owned_chars"), F.max(F.expr("longest = depth")).alias("owns_leaf"))
    owned = blocks.join(owners, "conv", "left").fillna({"owned_chars": 0, "owns_leaf": False})
    parents = members.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("first_conv").alias("parent_conv_id"))
    nodes = (stored(spark.sql(_TREE_SQL, blocks=owned).filter(_IS_NODE), "tree-nodes").join(parents, ["parent_a", "parent_b"], "left")
             .select("node_a", "node_b", F.col("first_conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                     "n_leaves", "saved_chars"))
    last = F.col("size") - F.col("block") * POSITIONS
    ends = blocks.filter(last <= POSITIONS).select(
        F.col("conv").alias("conv_id"), *(F.get(c, last.cast("int")).alias(c) for c in ("node_a", "node_b")))
    return ConversationTree(nodes, ends)


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, in order, joined by commas.

    Ids are sorted and joined to long texts by many tasks. Only these texts meet in one task per node,
    which reads them as a stream, as a digest needs its bytes in order."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for a, b, conv in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if rows and rows[-1][:2] == [a, b] and rows[-1][4] < ID_TEXT_CHARS:
                    rows[-1][3].append(str(conv))
                    rows[-1][4] += len(rows[-1][3][-1])
                else:
                    rows.append([a, b, conv, [str(conv)], 0])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([r[k] for r in rows], batch.column(k).type) for k in range(3)), pa.array([",".join(r[3]) for r in rows], pa.string())],
                names=["node_a", "node_b", "first_id", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if node == (a, b):
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield rows_of(done)
        yield rows_of([(*node, digest.hexdigest())] if node else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                          names=["node_a", "node_b", "ends_sha256"])

    id_type, order = ends.schema["conv_id"].dataType.simpleString(), ["node_a", "node_b", "conv_id"]
    texts = (ends.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(joined, f"node_a long, node_b long, first_id {id_type}, ids string"))
    return (texts.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "first_id")
            .mapInArrow(digested, "node_a long, node_b long, ends_sha256 string"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree, with a digest of the conversations that end in it."""
    tree = conversation_tree(turns, conversations=conversations)
    nobody = hashlib.sha256().hexdigest()
    return tree.nodes.join(id_digests(tree.ends), ["node_a", "node_b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"))
