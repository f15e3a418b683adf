import os

import pytest
from pyspark.sql import functions as F

from sluice.llm.token_counts import cut_at, document_token_counts, total_tokens, with_prefix_counts

# Made-up texts with odd characters, special strings and spacing.
TEXTS = [None, "", " ", "\n\n", "Hello  WORLD\nagain", "it's 2024, isn't it?", "a<|endoftext|>b <|startoftext|>", "\x1c!\x1c ?\u3000x\u00a0y",
         "e\u0301 \u0301e ΟΔΟΣ Σ", "字" * 500, "x" * 3000, "tab\tand\x0bvertical", "\U0001f600\u200d\U0001f600 ok", "İstanbul"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


def test_every_prefix_is_exact(spark, tokenizer_dir, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in with_prefix_counts(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json")).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.n_bytes == len(text.encode())
        assert r.prefix_end[-1] == len(text)
        for end, n in zip(r.prefix_end, r.prefix_tokens):
            assert n == len(tokenizer.encode(text[:end], add_special_tokens=False).ids), (text[:40], end)


def test_cut_fits_and_is_longest(spark, tokenizer_dir, tokenizer):
    text = "one two, three four five's six"
    docs = with_prefix_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                              os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    for limit in range(0, 12):
        end = docs.select(cut_at(F.col("prefix_end"), F.col("prefix_tokens"), limit).alias("e")).first().e
        assert len(tokenizer.encode(text[:end], add_special_tokens=False).ids) <= limit
        following = text.find(" ", end + 1) if end < len(text) else -1
        if end < len(text):
            longer = text[:following] if following > 0 else text
            assert len(tokenizer.encode(longer, add_special_tokens=False).ids) > limit


def test_documents(spark, odd_dir, tokenizer):
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect())
    counts = [len(e.ids) for e in tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False)]
    want = sorted((i, len(t.encode()), n, n > 2048) for (i, t), n in zip(texts, counts))
    assert sorted(map(tuple, document_token_counts(spark, odd_dir).collect())) == want


def test_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    counted = with_prefix_counts(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    assert counted.select(total_tokens(F.col("prefix_tokens"))).collect() == []
