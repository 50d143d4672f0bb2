"""Embedding whitening against numpy, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from tallyframe.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label string, component string"


@pytest.fixture(scope="module")
def vectors(spark):
    """300 usable vectors with one repeated 100 times; the others have missing or endless entries
    or another size."""
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(200, 40)) @ rng.normal(size=(40, 40)) / 30 + 0.3
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.concatenate([mixed, np.repeat(mixed[:1], 100, axis=0)]))]
    odd = [(900, None), (901, []), (902, [None] * 40), (903, [float("nan")] + [0.0] * 39), (904, [float("inf")] + [0.0] * 39), (905, [1.0, 2.0])]
    return spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA).repartition(5)


def scaled(vectors):
    rows = [r for r in vectors.select("vec_id", "embedding").collect() if r["vec_id"] < 900]
    return np.array([r["vec_id"] for r in rows]), np.floor(64 * np.array([r["embedding"] for r in rows])).astype(np.int64) + 1_000_000


def test_covariance_and_components(vectors):
    ids, x = scaled(vectors)
    model = whitening.fit(vectors.select("vec_id", "embedding"))
    assert (model.n, model.totals) == (300, x.sum(axis=0).tolist())
    np.testing.assert_allclose(model.covariance, np.cov(x.T, bias=True), rtol=1e-9, atol=1e-9)

    got = whitening.whiten(vectors.select("vec_id", "embedding")).toPandas()
    assert sorted(got["vec_id"].unique()) == sorted(ids) and len(got) == 300 * 32
    far = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(got["vec_id"], got["deviation"])) == dict(zip(ids, far))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), values[:32] / values.sum(), rtol=1e-6)
    white = got.pivot(index="vec_id", columns="component", values="whitened")
    error = np.abs(np.cov(white.T, bias=True) - np.eye(32)).max()
    assert error < 1e-9 and got["identity_error"].max() < 1e-9


def test_few_or_no_vectors(spark, vectors):
    pairs = vectors.select("vec_id", "embedding")
    for none in (pairs.where("false"), pairs.where("vec_id >= 900 and vec_id < 905"), pairs.where("vec_id = 3")):
        assert whitening.whiten(none).count() == 0
    few = whitening.whiten(pairs.where("vec_id < 4")).toPandas()
    assert sorted(few["component"].unique()) == [1, 2, 3] and few["identity_error"].max() < 1e-4


def test_entries_far_from_all_others_stay_exact(spark):
    rows = [(0, [3e7, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.5]), (3, [-3e7, 2.0])]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    x = [[int(64 * v) for v in r[1]] for r in rows]
    own = sum(4 * a[0] * a[0] for a in x) * 4 - (2 * sum(a[0] for a in x)) ** 2
    assert model.covariance[0, 0] == pytest.approx(own / 64, rel=1e-15)
