import re

from sluice.llm.license_scan import NOTICES, PHRASES, document_licenses, license_labels

SCHEMA = "doc_id long, text string"


def brute(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def facts(rows):
    return sorted([(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows], key=str)


def test_phrases_match_brute_force(spark, odd_dir):
    texts = ["Released under the MIT License.", "under the MİT license", "CC-BY-NC cc by nc, CC BY\nNC 4.0", "cc by", "", None, "...", "cc by nç",
             "apache license version 2.0 Kelvin", "Apache  License,\tVersion 2 under the mit license", "x " * 5000 + "cc by nc", "under the mit license" * 2]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "cc by"), (None, "cc by nc"), (None, None)]
    got = license_labels(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as label", "1 as row", "0 as start")).collect()
    assert facts(got) == sorted([(i, *brute(t)) for i, t in rows], key=str)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    assert facts(document_licenses(spark, odd_dir).collect()) == sorted([(i, *brute(t)) for i, t in docs], key=str)


def test_notices_are_found_with_changes(spark):
    rows = [(n, f"Some words before. {text}, and after.") for n, (_, text) in enumerate(NOTICES)]
    bsd = dict(NOTICES)["bsd"]
    rows += [(100, bsd.replace("source and binary", "source or in binary").upper()), (101, bsd[:40]), (102, "a general public of gnu and a license")]
    got = {r.doc_id: r for r in license_labels(spark.createDataFrame(rows, SCHEMA)).collect()}
    for n, (label, _) in enumerate(NOTICES):
        assert label in got[n].labels.split(",") and got[n].score == 1.0
    assert got[100].labels == "bsd" and 0.7 <= got[100].score < 1
    assert got[101].labels == "" and 0 < got[101].score < 0.7
    assert (got[102].labels, got[102].score) == ("", 0.0)


def test_empty_table_and_native_plan(spark, odd_dir):
    assert license_labels(spark.createDataFrame([], SCHEMA)).count() == 0
    assert not re.search("Python|Arrow|ExistingRDD", document_licenses(spark, odd_dir)._jdf.queryExecution().toString())
