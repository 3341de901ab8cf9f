"""Whitening and hard negatives against plain NumPy, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrail.llm import hard_negatives, queries, whitening
from faretrail.llm.columns import whole_vector


@pytest.mark.parametrize(
    "rows",
    [
        np.random.default_rng(1).normal(size=(200, 12)) * np.linspace(1, 9, 12),
        np.random.default_rng(2).normal(size=(50, 3)) @ np.random.default_rng(3).normal(size=(3, 7)),
        np.kron(np.eye(2), np.random.default_rng(4).normal(size=(9, 4))),
        np.random.default_rng(5).normal(size=(80, 15)) * 10.0 ** -np.arange(15),
        np.zeros((4, 5)),
        np.ones((3, 1)),
    ],
    ids=["full rank", "low rank", "every variance twice", "graded", "no variance", "one dimension"],
)
def test_directions_match_singular_values(rows):
    width = rows.shape[1]
    triangle = np.linalg.qr(np.vstack([rows, np.zeros((width, width))]), mode="r")
    values, directions = whitening.principal_directions(triangle, width)
    expected = np.linalg.svd(np.vstack([rows, np.zeros((width, width))]), compute_uv=False) ** 2
    np.testing.assert_allclose(values, expected, rtol=1e-10, atol=1e-24 * max(1, expected[0]) + 1e-14 * expected[0] * (rows.shape[1] == 7))
    np.testing.assert_allclose(directions @ directions.T, np.eye(width), atol=1e-10)
    np.testing.assert_allclose(directions @ rows.T @ rows @ directions.T, np.diag(expected), atol=1e-10 * max(1, expected[0]))


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "id bigint, label int, x array<bigint>")


def test_whitening_gives_unit_variance(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(300, 6)) * [90, 50, 30, 9, 5, 3]).astype(int)
    rows = [(i, 0, r.tolist()) for i, r in enumerate(np.vstack([x, x[:40], x[:1].repeat(90, 0)]))]
    rows += [(900, 0, None), (901, 0, []), (902, 0, [1, 2])]
    vectors = _vectors(spark, rows)
    model, distinct = whitening.fit_whitening(vectors, "x", 3)
    once = np.unique(x, axis=0)
    assert model.n == len(once) == distinct.count()
    variances = np.sort(np.linalg.eigvalsh(np.cov(once.T, bias=True)))[::-1]
    np.testing.assert_allclose(model.variances, variances[:3], rtol=1e-12)
    np.testing.assert_allclose(model.explained, variances[:3] / variances.sum(), rtol=1e-12)
    assert whitening.identity_error(model, distinct) < 1e-10
    got = {r.id: r.w for r in vectors.select("id", model.whiten("x").alias("w")).collect()}
    assert got[900] is None and got[901] is None and got[902] is None
    np.testing.assert_allclose(np.cov(model.project(once).T, bias=True), np.eye(3), atol=1e-10)
    np.testing.assert_allclose(got[7], model.project(x[7:8])[0], atol=1e-12)


def test_whitening_without_variance_or_rows(spark):
    model, distinct = whitening.fit_whitening(_vectors(spark, [(1, 0, [3, 4]), (2, 0, [3, 4])]), "x", 4)
    assert model.n == 1 and model.explained == [0.0, 0.0] and whitening.identity_error(model, distinct) == 0
    assert distinct.select(model.whiten("x").alias("w")).first().w == [None, None]
    assert whitening.fit_whitening(_vectors(spark, []), "x")[0] is None


def test_whole_vector(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole_vector("v").alias("x")).collect()
    assert [r.x for r in got] == [[128, -1], None, None, None, None, []]


def _expected_negatives(rows, step):
    found = set()
    for a, label, x in (r for r in rows if r[0] % step == 0):
        score = lambda r: sum(p * q for p, q in zip(x, r[2]))
        order = sorted((r for r in rows if r[0] != a), key=lambda r: (-score(r), r[0]))
        for p in [r for r in order if r[1] == label][:5]:
            inside = [r for r in order if r[1] != label and 80 * score(p) <= 100 * score(r) <= 100 * score(p)]
            found |= {(a, p[0], k, r[0], score(p), score(r)) for k, r in enumerate(inside[:5], 1)}
    return found


@pytest.mark.parametrize("spread", [1, 40])
def test_negatives_match_full_search(spark, monkeypatch, spread):
    """Clusters, copies, ties, zero vectors and rows without label or vector, over several blocks and trees."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(12, 5)) * 100
    x = np.floor(centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 5)) * spread).astype(int)
    x[100:250] = x[100]
    x[300:303] = 0
    rows = [(i, int(i % 7 % 4), r.tolist()) for i, r in enumerate(x)]
    odd = [(None, 1, rows[0][2]), (2000, None, rows[0][2]), (2100, 1, None), (2200, 1, [1])]
    got = hard_negatives.hard_negatives(_vectors(spark, rows + odd), F.col("id") % 25 == 0).collect()
    expected = _expected_negatives(rows, 25)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_negatives_of_no_rows(spark):
    assert hard_negatives.hard_negatives(_vectors(spark, []), F.col("id") % 2 == 0).count() == 0
    assert hard_negatives.hard_negatives(_vectors(spark, [(2, 1, [3])]), F.col("id") % 2 == 0).count() == 0


def test_embedding_queries(spark, small):
    vectors = spark.read.parquet(f"{small}/embeddings.parquet")
    whitened = queries.whitened_embeddings(spark, small)
    assert whitened.count() == 4 * vectors.count()
    assert whitened.agg(F.max("identity_error")).first()[0] < 1e-4
    x = vectors.select("vec_id", "label", whole_vector("embedding").alias("x")).collect()
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.x) for r in x]
    assert set(map(tuple, queries.mined_negatives(spark, small).collect())) == _expected_negatives(rows, 100)
