import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, tmp_path, tokenizer_dir):
    clean = {1: "The committee met again on Tuesday to talk about the new library and its garden.",
             2: "Le petit chat dort sur la chaise pendant que la pluie tombe dehors."}
    # Made-up documents: a copy, a near copy, one without letters, and one with a benchmark item.
    item = "How many legs do seven spiders and four beetles have when two spiders lost a leg each?"
    long = " ".join(f"word{i}" for i in range(80))
    docs = [(i, t, "en" if i == 1 else "fr", "s", len(t)) for i, t in clean.items()] + [
        (3, clean[1].replace(" ", "  "), "en", None, 9), (4, long, "en", "s", 9), (5, long + " end", None, "s", 9), (6, "12 34", "en", "s", 5),
        (7, None, None, None, None), (8, "Quiz time. " + item, "en", "s", 9)]
    base = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    table = spark.read.parquet(f"{base}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, base)
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in table.select("doc_id").collect()))
    assert left == [[1, 2, 3, 4, 5, 8], [2, 3, 4, 5, 8], [2, 3, 4, 8], [2, 3, 4]]
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.collect()} == {2, 3, 4}
    assert packed.filter(F.length("ids") != 4 * F.col("length")).count() == 0


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "A clean text.", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_language_scores_count(spark, odd_dir):
    """Labelled documents stay; of made-up random characters, those like no language go."""
    rng = random.Random(1)
    noise = [(-i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=800)), None) for i in range(1, 201)]
    clean = spark.read.parquet(f"{odd_dir}/documents.parquet").filter("doc_id >= 0 and lang is not null and text rlike '[a-z]'").select("doc_id", "text", "lang")
    kept = corpus_pipeline.keep_known_languages(spark, clean.union(spark.createDataFrame(noise, clean.schema)), "")
    n = {r[0]: r[1] for r in kept.groupBy(F.col("doc_id") >= 0).count().collect()}
    assert n[True] == clean.count() and n.get(False, 0) < len(noise)


def test_other_columns_arrive_unchanged(spark, tmp_path):
    """Extra columns may have names that the stages use themselves."""
    base, names = str(tmp_path), ["score", "lang_pred", "kept", "keep_id", "group_size", "document", "_source", "_letters", "_id", "_text"]
    texts = ["Where does the old road along the river lead to?", "Où mène la vieille route le long du fleuve ?", "A third text about something else."]
    docs = spark.createDataFrame([(i, t, "en", *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)], ["doc_id", "text", "lang", *names])
    spark.createDataFrame([(1, "Is this question in none of the documents above?")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, base)
    assert table.columns == docs.columns
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, docs.collect()))
