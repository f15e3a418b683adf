import numpy as np
import pytest

from sluice.llm.spectrum import combined, empty_spectrum, with_vector
from sluice.llm.whitening import whitened_embeddings, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("size, n, kind", [(12, 60, "plain"), (12, 5, "few"), (7, 50, "repeated"), (1, 9, "plain"), (6, 40, "flat")])
def test_updates_match_the_whole_matrix(size, n, kind):
    x = np.floor(np.random.default_rng(size).normal(size=(n, size)) * 50)
    if kind == "repeated":
        x[::2] = x[0]
    if kind == "flat":
        x[:, 2:4] = 3
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    parts = [empty_spectrum(size) for _ in range(3)]
    for k, row in enumerate(x):
        parts[k % 3] = with_vector(parts[k % 3], row)
    for s in (combined([_all(x)]), combined(parts)):
        assert s.n == n and np.allclose(s.mean, x.mean(0))
        assert np.allclose(s.vectors.T @ s.vectors, np.eye(size), atol=1e-12)
        assert np.allclose(s.vectors * s.values @ s.vectors.T, scatter, atol=1e-11 * np.trace(scatter))


def _all(x):
    s = empty_spectrum(x.shape[1])
    for row in x:
        s = with_vector(s, row)
    return s


def check(rows, got):
    usable = [(i, v) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    x = [[int(np.floor(np.float64(np.float32(c)) * 256)) for c in v] for _, v in usable]
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    count = min(4, fit.shape[1])
    assert len(got) == len(x) * count
    want = sorted((i, k + 1, n, sum((n * c - s) ** 2 for c, s in zip(row, sums.tolist())),
                   abs((np.array(row) - sums / n) @ vectors[:, -1 - k]) / np.sqrt(values[-1 - k]), values[-1 - k] / values.sum())
                  for (i, _), row in zip(usable, x) for k in range(count))
    have = sorted((r.vec_id, r.component, r.n, r.deviation, abs(r.whitened), r.explained) for r in got)
    assert [h[:4] for h in have] == [w[:4] for w in want]
    assert np.allclose([h[4:] for h in have], [w[4:] for w in want], rtol=1e-9, atol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_coordinates_match_numpy(spark, odd_dir):
    got = whitened_embeddings(spark, odd_dir).collect()
    check([(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()], got)


def test_unusable_and_repeated_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(np.float32(v)) for v in rng.normal(size=3)]) for k in range(30)]
    rows += [rows[4], (4, rows[5][1]), (90, None), (91, [1.0, None, 2.0]), (92, [float("nan"), 1.0, 2.0]), (93, [1.0, float("-inf"), 2.0])]
    frame = spark.createDataFrame(rows + [(94, [1.0] * 4), (95, [])], SCHEMA).selectExpr("*", "0 as x", "1 as n", "2 as part")
    check(rows, whitened_vectors(frame).collect())


def test_no_variance_or_no_vectors(spark):
    same = whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, 0.0)] * 4
    for rows in ([], [(1, None)], [(1, [])]):
        assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
