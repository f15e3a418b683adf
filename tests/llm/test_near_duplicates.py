import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import near_duplicates
from sluice.llm.components import components
from sluice.llm.near_duplicates import document_groups, near_duplicate_groups, signatures
from sluice.llm.word_hashes import mixed, words_of

NONE = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    """Size of each row's set and the smallest id that links lead to."""
    sets, index, parent = [shingles(t) for _, t in rows], defaultdict(list), list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        common = defaultdict(int)
        for x in s:
            for j in index[x]:
                common[j] += 1
            index[x].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc), doc)
    return sorted((doc, len(s), smallest[root(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [*range(4, 40), 63, 64, 65, 127, 130, 500, 1025]:
        for _ in range(60):
            universe = mixed(rng.integers(1, 1 << 62, 2 * size).astype(np.uint64))
            frequent = (np.sort(universe[: size // 2]), np.arange(size // 2)) if rng.random() < 0.5 else NONE
            cut = rng.integers(0, size // 5 + 1)  # a part is left out, the rest of what may differ is new
            new = rng.integers(0, max(1, int((size - cut) / 0.8) - size + 1))
            a, b = np.sort(universe[:size]), np.sort(universe[cut:size + new])
            common = size - cut
            if a.tolist() != b.tolist() and 100 * common >= 80 * (len(a) + len(b) - common):
                assert np.intersect1d(signatures(a, frequent), signatures(b, frequent)).size, (size, cut, new)


@pytest.mark.parametrize("paired, block", [(50, 1000), (2, 5)])
def test_groups_match_brute_force(spark, monkeypatch, paired, block):
    monkeypatch.setattr(near_duplicates, "PAIRED_SETS", paired)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 200 * block)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = rng.choices(vocabulary, k=40)  # many rows share it without being near copies
    rows = []
    for base in range(40):
        words = rng.choices(vocabulary, k=rng.choice([5, 7, 8, 9, 12, 20, 40, 90, 300]))
        if base % 3 == 0:
            words += passage
        for _ in range(rng.choice([1, 2, 6, 25])):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\x0b"), (4, "A b"), (5, "a  B"), (6, "a b c d e"), (7, "A B C D E"), (8, "É b"), (9, "é b"), (4, "a b"), (10, "x " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(docs).collect())) == brute([(i, t) for i, t in rows if t and t.strip()] + [r for r in rows if not (r[1] and r[1].strip())])
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, document_groups(spark, odd_dir).collect())) == brute(rows)


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 70: 70}


def test_word_hashes_follow_words():
    texts = ["Ab c", None, "", "aB", " c\tab ", "x" * 5_000_000 + " ab"]
    words = words_of(pa.array(texts))
    names = [w for t in texts for w in re.findall(r"\S+", (t or "").lower())]
    assert np.diff(words.offsets).tolist() == [len((t or "").split()) for t in texts]
    assert len(set(names)) == len(set(words.hashes.tolist())) == len(set(zip(names, words.hashes.tolist())))


def test_frequent_shingles_are_frequent_in_the_whole_table(spark):
    """Copies that lie next to each other are frequent in their batch only."""
    texts = [" ".join(f"w{i // 5}x{k}" for k in range(9)) for i in range(12_000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert len(near_duplicates.frequent_shingles(docs, "text")[0]) == 0
    assert len(near_duplicates.frequent_shingles(docs.limit(4), "text")[0]) == 5
