"""Tests that the covariance derived from variances of sums is exact and whitening matches SVD."""

import math

import numpy as np
import pytest

from tests.llm import corpora
from wardway.llm import jobs, whitening
from wardway.operators.relational import create_local_df


def make_embeddings(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def vectors(spark, matrix):
    return create_local_df(
        spark, enumerate(matrix), "vec_id long, vector array<long>"
    ).repartition(3)


def assert_matches_svd(report_df, ids, quantised, num_components):
    """Assert that a component report matches a NumPy SVD reference. Vector IDs must be unique."""
    n, sums = len(quantised), quantised.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(quantised - sums / n, full_matrices=False)
    table = report_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(n, num_components)
        for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == ids and (actual["n"] == n).all()
    assert (actual["component"] == np.arange(1, num_components + 1)).all()
    assert (actual["deviation"].T == ((n * quantised - sums) ** 2).sum(axis=1)).all()
    expected = u[:, :num_components] * math.sqrt(n)
    signs = np.sign((expected * actual["whitened"]).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"], expected * signs, atol=1e-8)
    variance_ratios = singular_values[:num_components] ** 2 / (singular_values**2).sum()
    np.testing.assert_allclose(
        actual["explained"], np.tile(variance_ratios, (n, 1)), rtol=1e-10
    )
    assert (
        np.ptp(actual["identity_error"]) == 0 and actual["identity_error"].max() < 1e-10
    )


def test_whitened_embeddings_match_svd_on_sample_data(spark, sample):
    rows = sorted(
        corpora.read_table_rows(sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantised = np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int)
    report_df = jobs.whitened_embeddings(spark, sample)
    assert_matches_svd(report_df, [row["vec_id"] for row in rows], quantised, 32)


@pytest.mark.parametrize(("offset", "spread"), [(0, 9), (10**15, 9), (0, 2**53)])
def test_covariance_is_exact_at_any_magnitude(spark, offset, spread):
    matrix = (
        offset + np.random.default_rng(0).integers(-spread, spread, (50, 5))
    ).astype(object)
    sums = matrix.sum(axis=0)
    actual = whitening.scaled_covariance(
        vectors(spark, matrix.tolist()), 50, tuple(sums)
    )
    assert actual.tolist() == (50 * matrix.T @ matrix - np.outer(sums, sums)).tolist()


def test_deviation_is_exact_beyond_64_bits(spark):
    df = vectors(spark, [[0, 1], [2**50, 0]])
    whitened_rows = whitening.whiten(df, whitening.fit_whitening(df)).collect()
    assert [int(row.deviation) for row in whitened_rows] == [2**100 + 1] * 2
    assert {row.deviation for row in whitening.component_report(df).collect()} == {None}


def test_drops_invalid_embeddings_and_keeps_duplicates(spark):
    valid_rows = [
        (1, [0.5, -0.01, 0.0]),
        (1, [0.5, -0.01, 0.0]),
        (None, [0.1, 0.3, 0.0]),
    ]
    valid_rows += [(2, [-1.0, 0.2, 0.0])]
    invalid = [
        None,
        [],
        [1.0],
        [0.0, None, 0.0],
        [math.nan] * 3,
        [0.0, 0.0, -math.inf],
        [1e300] * 3,
    ]
    df = corpora.with_conflicting_columns(
        make_embeddings(spark, [*valid_rows, *enumerate(invalid)]), "vector", "pos"
    )
    quantised_df = whitening.quantise(df)
    model = whitening.fit_whitening(quantised_df)
    assert (model.rows, model.sums, model.axes.shape) == (4, (6, 29, 0), (3, 2))
    assert math.isclose(model.explained.sum(), 1)
    whitened_df = whitening.whiten(quantised_df, model)
    assert sorted((row.vec_id or 0, row.pos) for row in whitened_df.collect()) == [
        (vec_id, "mine") for vec_id in (0, 1, 1, 2)
    ]
    assert whitening.component_report(quantised_df).count() == 8


def test_axes_with_equal_eigenvalues_are_independent_of_partitioning(spark):
    df = vectors(spark, [[1, 1], [-1, -1], [1, -1], [-1, 1]])
    model = whitening.fit_whitening(df)
    coalesced_model = whitening.fit_whitening(df.coalesce(1))
    assert np.array_equal(
        model.axes, coalesced_model.axes
    ) and model.explained.tolist() == [0.5, 0.5]
    scaled_df = vectors(spark, [[7, 1], [3, -1], [7, -1], [3, 1]])
    assert whitening.identity_error(
        whitening.whiten(scaled_df, model)
    ) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])], [(1, [0.5, 0.25])] * 3])
def test_zero_variance_yields_no_components(spark, rows):
    report_df = whitening.component_report(
        whitening.quantise(make_embeddings(spark, rows))
    )
    assert report_df.collect() == [] and report_df.columns[:3] == [
        "vec_id",
        "component",
        "n",
    ]
