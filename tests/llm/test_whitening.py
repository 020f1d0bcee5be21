"""Test Chebyshev-filtered subspace iteration against a full eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm.subspace_iteration import chebyshev_filter, leading_eigenpairs
from hazecast.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import with_conflicting_columns
from tests.support import values

SPECTRA = {
    "flat": np.linspace(1.05, 0.95, 200),
    "power law": 1 / np.arange(1, 501),
    "spiked": np.append([1e9, 1e5], np.linspace(2, 1, 98)),
    "tied": np.append(np.ones(60), np.linspace(0.5, 0, 40)),
    "nearly tied": np.append(1 + np.linspace(1e-7, 0, 90), np.linspace(0.5, 0, 110)),
    "low rank": np.append([3, 2, 1], np.zeros(97)),
    "small": np.array([2.0, 1.0]),
}


def embeddings(spark, vectors):
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def rotation(dimension: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimension, dimension))).Q


def test_filter_matches_chebyshev_polynomial():
    matrix = np.diag(np.linspace(0, 5, 11))
    basis = np.eye(11)
    filtered = chebyshev_filter(matrix.dot, basis, matrix, (1, 3), 6, basis[:, :0])
    assert filtered == pytest.approx(
        np.diag(np.polynomial.Chebyshev.basis(6, (1, 3))(matrix.diagonal()))
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_within_tolerance(name):
    spectrum = SPECTRA[name]
    eigenvectors = rotation(len(SPECTRA[name]))
    matrix = eigenvectors * spectrum @ eigenvectors.T
    result = leading_eigenpairs(matrix.dot, len(matrix), 8, tolerance=1e-12, seed=0)
    max_error = 1e-12 * spectrum[:8] + 1e-13 * spectrum[0]
    assert (np.abs(result.values - spectrum[:8]) <= max_error).all()
    assert (
        np.linalg.norm(matrix @ result.vectors - result.vectors * result.values, axis=0)
        <= max_error
    ).all()
    assert result.vectors.T @ result.vectors == pytest.approx(
        np.eye(len(result.values)), abs=1e-12
    )
    assert result.n_passes < 100


def test_flat_spectrum_converges_in_few_passes_with_small_subspace():
    matrix, widths = np.diag(SPECTRA["flat"]), []
    leading_eigenpairs(
        lambda basis: widths.append(basis.shape[1]) or matrix @ basis,
        200,
        8,
        1e-12,
        seed=0,
    )
    unfiltered_passes = math.log(1e-12) / math.log(matrix[32, 32] / matrix[7, 7])
    assert max(widths) == 33 and len(widths) < unfiltered_passes / 30


def test_whitening_with_large_mean_matches_full_eigendecomposition(spark):
    vectors = 1e7 + np.random.default_rng(0).normal(size=(3000, 48)) * np.geomspace(
        30, 0.1, 48
    ) @ rotation(48)
    df = embeddings(spark, vectors).repartition(3)
    whitening = fit_whitening(df, n_components=5)
    variances, components = (
        array[..., :-6:-1] for array in np.linalg.eigh(np.cov(vectors.T, bias=True))
    )
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(5)]
    )

    assert whitening.components == pytest.approx(components, abs=1e-10)
    assert whitening.explained == pytest.approx(
        variances / vectors.var(axis=0).sum(), rel=1e-10
    )
    whitened_df = whiten(df, whitening)
    expected = (vectors - vectors.mean(axis=0)) @ components / np.sqrt(variances)
    assert np.array(values(whitened_df, "whitened", "vec_id")) == pytest.approx(
        expected, abs=1e-7
    )
    assert identity_error(whitened_df) < 1e-10 and whitened_df.columns == df.columns
    assert identity_error(df, "embedding") == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(48)).max()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [1, None], [1, math.nan], [-math.inf, 1], [1, 2, 3]]
    df = embeddings(spark, [[0, 0], [0, 0], [6, 8], [6, 8], *invalid_vectors])
    whitening = fit_whitening(df, n_components=8)
    assert (whitening.n_rows, list(whitening.mean), list(whitening.variances)) == (
        4,
        [3, 4],
        pytest.approx([25]),
    )
    expected = [
        *(pytest.approx([sign]) for sign in (-1, -1, 1, 1)),
        *[None] * len(invalid_vectors),
    ]
    assert values(whiten(df, whitening), "whitened", "vec_id") == expected


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 3, [[]] * 3)]
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    whitened_df = whiten(df, fit_whitening(df, n_components=2))
    assert (
        values(whitened_df, "whitened") == expected
        and identity_error(whitened_df) is None
    )
