"""Whitening and hard negatives against plain numpy over all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm.hard_negatives import mine_hard_negatives
from spendscope.llm.whitening import fit_whitening, identity_error, leading_components, usable, whiten


@pytest.mark.parametrize("width", [1, 2, 7, 40])
def test_leading_components_are_eigenvectors_in_falling_order(width):
    rows = np.random.default_rng(width).normal(size=(3 * width + 2, width))
    matrix = np.cov(rows.T).reshape(width, width) * 1e4
    values, vectors = leading_components(matrix, 5)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][:5]
    assert np.allclose(values, expected, rtol=1e-12, atol=0)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-9 * expected[0]
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(4), np.diag([5.0, 5.0, 5.0, 1.0]), np.ones((6, 6)), np.diag([1e-300] * 3)])
def test_equal_and_zero_eigenvalues_still_give_orthogonal_vectors(matrix):
    values, vectors = leading_components(matrix, 4)
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][: len(values)], atol=1e-12 * np.abs(matrix).max())
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors_are_uncorrelated_with_unit_variance(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(400, 6)) @ random.normal(size=(6, 6)) + 50
    bad = [None, [1.0, None, 3.0, 4.0, 5.0, 6.0], [float("nan")] * 6, [float("inf")] * 6, []]
    other = [[1.0, 7.0], [3.0, 7.0]]  # of another length; the second component never varies
    rows = [(n, v, "kept") for n, v in enumerate([*vectors.tolist(), *bad, *other])]
    df = spark.createDataFrame(rows, "vec_id int, v array<double>, whitened string")
    fitted = fit_whitening(df, "v", 3)
    found = {r["vec_id"]: r["whitened"] for r in whiten(df, "v", fitted).collect()}
    assert len(found) == len(rows) and all(found[400 + n] is None for n in range(len(bad)))
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (vectors - vectors.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    ours = np.array([found[n] for n in range(400)])
    assert np.abs(ours * np.sign((ours * expected).sum(axis=0)) - expected).max() < 1e-9
    assert [abs(found[405][0]), found[405][1]] == [1.0, None] and found[405][0] == -found[406][0]
    assert identity_error(whiten(df, "v", fitted)) < 1e-9
    nothing = df.where(~usable(F.col("v")))
    assert fit_whitening(nothing.where("vec_id < 404"), "v") == {} and whiten(nothing, "v", {}).where("whitened is not null").count() == 0
    assert identity_error(whiten(nothing, "v", {})) is None


def _mined_plainly(rows, every, positives, negatives):
    """For rows of (id, vector, label), the negatives that a full search finds."""
    found = []
    for own, vector, label in rows:
        if own % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, k) for i, v, k in rows if i != own)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score]
            found += [(own, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"block_rows": 40, "part_anchors": 7}])
def test_hard_negatives_equal_a_full_search(spark, limits):
    random = np.random.default_rng(9)
    vectors = random.integers(-4, 9, size=(700, 5))  # small whole numbers, so that many scores tie
    vectors[50:250] = vectors[50]  # one vector has many copies
    vectors[3] = 0
    rows = [(n, v, int(k)) for n, (v, k) in enumerate(zip(vectors.tolist(), random.integers(0, 3, 700), strict=True))]
    left_out = [(700, None, 1), (710, [1, 2, None, 4, 5], 1), (720, [1, 2, 3, 4, 5], None), (730, [], 1), (740, [1, 2], 1), (None, [1, 2, 3, 4, 5], 1)]
    df = spark.createDataFrame([(*r, 1) for r in [*rows, *left_out]], "vec_id long, embedding array<int>, label int, rank int")
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3, **limits)
    assert sorted(map(tuple, found.collect())) == _mined_plainly(rows, 10, 4, 3)
    assert mine_hard_negatives(df.where("vec_id < 0"), F.lit(True)).count() == 0
