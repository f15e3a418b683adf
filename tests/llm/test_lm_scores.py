import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import lm_scores
from sluice.llm.lm_scores import bigrams_of, document_lm_scores, marked, model_counts, score_documents, token_sequences
from sluice.llm.packing import byte_encoding


def test_counts_and_scores(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(lm_scores, "CHUNK_TOKENS", 20)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [(i, "the cat sat on the mat", True) for i in range(5)] + [(i, "stock prices fell on heavy trading", False) for i in range(5, 20)] + [(20, None, None), (21, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3)
    sequences = token_sequences(docs, path, "good")
    counts = model_counts(sequences, path)
    encoding = byte_encoding(path)
    bigrams = {r.bigram: (r.background, r.target) for r in counts.bigrams.collect()}
    exact = []
    for row, texts in enumerate(([r[1] or "" for r in rows], [r[1] or "" for r in rows if r[2]])):
        tokens = [np.array([encoding.n_vocab, *encoding.encode_ordinary(t)], np.uint32) for t in texts]
        assert np.array_equal(counts.tokens[row], np.bincount(np.concatenate([t[1:] for t in tokens]), minlength=encoding.n_vocab + 1))
        assert np.array_equal(counts.before[row], np.bincount(np.concatenate([t[:-1] for t in tokens]), minlength=encoding.n_vocab + 1))
        exact.append(Counter(b for t in tokens for b in bigrams_of(t).tolist()))
        assert {b: n[row] for b, n in bigrams.items() if n[row]} == exact[row]
    got = {r.doc_id: r for r in score_documents(sequences, counts).collect()}
    assert len(got) == 22 and got[0].score < 0 < got[10].score
    assert got[20].score is None and got[21].n_tokens == 0
    assert score_documents(sequences.limit(0), counts).count() == 0
    for frequent in (0, 8):  # some or all counts by the join
        monkeypatch.setattr(lm_scores, "FREQUENT_BIGRAMS", frequent)
        assert {r.doc_id: r for r in score_documents(sequences, counts).collect()} == got
    for i, text, good in rows[:20]:  # each against models counted anew without it
        tokens = [encoding.n_vocab, *encoding.encode_ordinary(text)]
        for loss, others in ((got[i].background_loss, [r[1] for r in rows if r[0] != i and r[1]]),
                             (got[i].target_loss, [r[1] for r in rows if r[0] != i and r[1] and r[2]])):
            known = [[encoding.n_vocab, *encoding.encode_ordinary(t)] for t in others]
            seen, before = Counter(t for k in known for t in k[1:]), Counter(t for k in known for t in k[:-1])
            pairs = Counter(p for k in known for p in zip(k, k[1:]))
            total = sum(seen.values()) + encoding.n_vocab + 1
            p = [0.7 * pairs[a, b] / max(before[a], 1) + 0.3 * (seen[b] + 1) / total for a, b in zip(tokens, tokens[1:])]
            assert abs(loss + np.mean(np.log2(p))) < 1e-9


def test_every_bigram_has_its_own_count(spark, tokenizer_dir):
    """Many different bigrams in few documents."""
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoding = byte_encoding(path)
    words = np.random.default_rng(3).integers(1000, 9999, (80, 5000))
    texts = [" ".join(map(str, w)) for w in words]
    counts = model_counts(token_sequences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path), path)
    want = {b for t in texts for b in bigrams_of(np.array([encoding.n_vocab, *encoding.encode_ordinary(t)], np.uint32)).tolist()}
    assert counts.bigrams.count() == len(want) > 1 << 16


def test_labelled_documents_score_lower(spark, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    means = {r[0]: r[1] for r in document_lm_scores(spark, odd_dir).join(labels, "doc_id").groupBy(F.expr("quality = 1 and toxic = 0")).agg(F.mean("score")).collect()}
    assert means[True] < means[False]


def test_labels_at_random_make_no_difference(spark, tokenizer_dir, small_dir):
    """A document must not look close to the target only because it was counted there."""
    docs = (spark.read.parquet(f"{small_dir}/documents.parquet").filter("length(text) > 200").dropDuplicates(["text"])
            .select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("good")))
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    sequences = token_sequences(docs, path, "good")
    scores = score_documents(sequences, model_counts(sequences, path)).join(docs.select("doc_id", "good"), "doc_id")
    groups = {r.good: r for r in scores.groupBy("good").agg(F.mean("score").alias("mean"), F.var_samp("score").alias("spread"), F.count("score").alias("n")).collect()}
    noise = sum(r.spread / r.n for r in groups.values()) ** 0.5
    assert abs(groups[True].mean - groups[False].mean) < 4 * noise


def test_marks_meet_their_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "no id"), (3, "text 3 again")], "doc_id long, text string")
    marks = spark.createDataFrame([(i, True) for i in range(0, 90, 3)], "doc_id long, good boolean")
    got = marked(docs, marks).collect()
    assert len(got) == 52
    assert all(r.good == (True if r.doc_id is not None and r.doc_id % 3 == 0 else None) for r in got)
