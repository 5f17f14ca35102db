"""Test spectral divide-and-conquer against LAPACK, and whitening against an in-memory NumPy reference."""

from __future__ import annotations

from itertools import islice
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from bidslate.llm import jobs, spectral
from bidslate.llm.whitening import WhiteningModel

SPECTRA = {
    "flat": np.linspace(1, 1.01, 64),
    "graded": 10.0 ** -np.linspace(0, 9, 40),
    "tied": np.repeat([5.0, 2.0, 1.0], [3, 11, 6]),
    "nearly tied": 1 + 1e-13 * np.arange(12),
    "low rank": np.append([4.0, 3.0, 1.0], np.zeros(30)),
    "one outlier": np.append(1e8, np.ones(20)),
    "shift on an eigenvalue": np.array([3.0, 2.0, 1.0]),
    "identity": np.ones(9),
    "single": np.array([2.0]),
    "zero": np.zeros(4),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray, seed: int = 1) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2


def test_polar_factor_equals_matrix_sign():
    eigenvalues = np.array([-3, -1e-6, 1e-7, 0.5, 20])
    assert spectral.polar_factor(
        make_matrix_with_spectrum(eigenvalues)
    ) == pytest.approx(make_matrix_with_spectrum(np.sign(eigenvalues)), abs=1e-7)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    tridiagonal = 2 * np.eye(3) + np.eye(3, k=1) + np.eye(3, k=-1)
    for matrix in [
        np.diag(SPECTRA[name]),
        tridiagonal,
        *(make_matrix_with_spectrum(SPECTRA[name], seed) for seed in range(5)),
    ]:
        pairs, expected = (
            list(spectral.eigenpairs(matrix)),
            np.linalg.eigvalsh(matrix)[::-1],
        )
        tolerance = 1e-13 * np.linalg.norm(matrix)
        assert [value for value, _ in pairs] == pytest.approx(
            expected[expected > 10 * tolerance], abs=tolerance
        )
        assert all(
            np.linalg.norm(matrix @ vector - value * vector) <= tolerance
            for value, vector in pairs
        )
        vectors = np.array([vector for _, vector in pairs]).reshape(
            len(pairs), len(matrix)
        )
        assert vectors @ vectors.T == pytest.approx(np.eye(len(pairs)), abs=1e-13)


def test_subspaces_beyond_requested_components_are_not_split(monkeypatch):
    block_sizes = []
    original_split = spectral.split_spectrum
    monkeypatch.setattr(
        spectral,
        "split_spectrum",
        lambda block: block_sizes.append(len(block)) or original_split(block),
    )
    list(islice(spectral.eigenpairs(make_matrix_with_spectrum(SPECTRA["flat"])), 4))
    assert block_sizes[0] == 64 and len(block_sizes) < 16


def test_fit_deduplicates_vectors_and_keeps_precision_with_large_mean(frame):
    points = np.random.default_rng(2).standard_normal((300, 5)) * [9, 5, 3, 2, 1] + 1e8
    df = frame(
        "vector array<double>", zip([*points.tolist(), *[points[0].tolist()] * 150])
    )
    model = WhiteningModel.fit(df, 3)
    assert model.count == 300 and model.identity_error < 1e-10
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[:1:-1], rel=1e-9
    )
    whitened = np.array(
        [row.whitened for row in model.transform(df.distinct()).collect()]
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)


def test_handles_invalid_vectors_and_column_name_collisions(frame):
    collinear_rows = [
        (1, [0.0, 0.0, 7.0]),
        (None, [3.0, 4.0, 7.0]),
        (1, [0.0, 0.0, 7.0]),
    ]
    invalid_rows = [
        (2, vector)
        for vector in (
            None,
            [],
            [1.0],
            [1.0, None, 1.0],
            [nan, 1.0, 1.0],
            [1.0, -inf, 1.0],
            [1e300] * 3,
        )
    ]
    schema = "vec_id bigint, vector array<double>, whitened string, place int"
    df = frame(schema, [(*row, "x", 5) for row in collinear_rows + invalid_rows])
    model = WhiteningModel.fit(df, 16)
    assert (model.count, model.sums.tolist(), model.explained.tolist()) == (
        2,
        [3, 4, 14],
        [pytest.approx(1)],
    )
    result = model.transform(df).collect()
    assert [row.whitened for row in result] == [
        [pytest.approx(sign)] for sign in (-1, 1, -1)
    ] + [None] * len(invalid_rows)
    assert [(row.vec_id, row.place) for row in result] == [
        (vec_id, 5) for vec_id, _ in collinear_rows + invalid_rows
    ]


@pytest.mark.parametrize("vectors", [[], [None, [nan], [1e30]], [[0.5, 0.25]] * 2])
def test_zero_variance_yields_no_components(spark, frame, tmp_path, vectors):
    frame("vec_id bigint, embedding array<float>", enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitens_vectors_whose_sum_overflows_int64(spark, frame, tmp_path):
    vectors = [[(4 + x) * 2.0**53, y * 2.0**52] for x in (-1, 1) for y in (-1, 0, 1)]
    frame("vec_id bigint, embedding array<float>", enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .where("component = 1")
        .orderBy("vec_id")
        .collect()
    )
    assert [row.whitened for row in rows] == pytest.approx([-1, -1, -1, 1, 1, 1])
    assert {row.deviation for row in rows} == {None}


def test_whitened_sample_embeddings_match_numpy(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64) + 10**6
    )
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    expected = (
        (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-17:-1]

    result = (
        jobs.whitened_embeddings(spark, sample_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    columns = {name: result[name].to_numpy().reshape(-1, 16) for name in result}
    assert (columns["component"] == np.arange(1, 17)).all() and (
        columns["n"] == len(unique_points)
    ).all()
    assert (
        columns["deviation"].T
        == ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert columns["whitened"] * np.sign(
        columns["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-8)
    assert columns["explained"][0] == pytest.approx(
        eigenvalues[:-17:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert columns["identity_error"].max() < 1e-10
