from collections import defaultdict
from hashlib import sha256

from sluice.llm.prefix_tree import POSITIONS, shared_beginnings

TURNS = "conv_id long, turn long, role string, text string"


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    nodes = set()
    for path, convs in members.items():
        subtree = [p for p in members if p[:len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        leaves = [p for p in subtree if not any(q[:len(p)] == p and len(q) > len(p) for q in subtree)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        nodes.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
                   saved, sha256(ends.encode()).hexdigest()))
    return nodes


def test_nodes_match_brute_force(spark):
    long = [("user", "x" * (i % 7)) for i in range(3 * POSITIONS + 2)]
    conversations = {
        10: long, 2: long[:POSITIONS], 11: long[:POSITIONS] + [("user", "other")], 5: long[:2 * POSITIONS + 1], 3: long, 4: long,
        7: [("user", "a"), ("assistant", "bc")], 8: [("user", "a"), ("assistant", "d")], 9: [("user", "a")], 6: [("use", "ra")],
        1: [], 12: [("", ""), ("", "")], 13: [("", "")]}
    rows = [(c, k, r or None, t or None) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    rows += [(None, 0, "user", "without an id")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as node_a", "2 as size", "'x' as conv")
    assert {tuple(r) for r in shared_beginnings(turns, ids).collect()} == brute(conversations)


def test_positions_null_tied_and_repeated(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 5, "user", "first"), (2, 6, "user", "b"), (2, 7, "user", "b")]
    got = shared_beginnings(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in got) == [(0, 1, 2, 7), (1, 1, 2, 7), (2, 1, 2, 2), (3, 1, 2, 1)]
    tied = [(c, 0, "user", t) for c, ts in ((1, "ab"), (2, "ba")) for t in ts]
    assert shared_beginnings(spark.createDataFrame(tied, TURNS)).count() == 3


def test_no_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], TURNS)).count() == 0
