import numpy as np
import pyarrow as pa

from sluice.llm import language_id
from sluice.llm.language_id import document_languages, identify_languages, language_model, loss_and_gradient, train


def test_gradient_matches_differences(monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 1)
    model = train([b"abc", b"xyz"], ["a", "b"])
    data = np.random.default_rng(0).integers(97, 123, (7, 5)).astype(np.uint8)
    label = np.array([0, 1, 1, 0, 1])
    weights = [*model.forward, *model.backward, model.bias]
    gradient = loss_and_gradient(model, data, label)[1]
    for w, g in zip(weights, gradient):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, step = w[at], 1e-2
        w[at] = old + step
        up = loss_and_gradient(model, data, label)[0]
        w[at] = old - step
        down = loss_and_gradient(model, data, label)[0]
        w[at] = old
        assert abs((up - down) / (2 * step) - g[at]) < 0.03 * abs(g[at]) + 1e-4


def test_held_out_accuracy_and_odd_rows(spark, odd_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = document_languages(spark, odd_dir).collect()
    assert len(got) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    new = [r for r in got if r.held_out and truth[r.doc_id] and texts[r.doc_id] and any(c.isalpha() for c in texts[r.doc_id])]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in new]) > 0.93
    assert all(0 <= r.score <= 1 for r in got)


def test_rows_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "y"), (2, "12 .. \U0001f600", "z"), (3, "abc", "w")], "doc_id long, text string, score string")
    model = train([b"abc abc", b"xyz xyz"], ["a", "b"])
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_languages(docs, model).collect()}
    assert got == {None: ("und", False), 1: ("und", False), 2: ("und", False), 3: ("a", True)}
    nothing = language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.predict(model, pa.array([], pa.string())).shape == (0, 2)
