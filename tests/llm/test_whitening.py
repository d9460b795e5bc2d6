"""Test spectrum slicing against a full eigendecomposition, and whitening against NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumbline.llm.models.spectrum import Inertia, leading_eigenpairs
from plumbline.llm.whitening import Whitener, WhiteningModel
from plumbline.sources.tables import create_small_table
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import assert_close, by_key

SPECTRA = {
    "spread": lambda rng, size: rng.random(size),
    "tied_and_zero": lambda rng, size: rng.integers(0, 3, size) * 1.0,
    "crowded": lambda rng, size: 1
    + 10.0 ** -rng.integers(8, 17) * rng.integers(0, 4, size),
    "graded": lambda rng, size: 10.0 ** -rng.integers(0, 10, size),
}


@pytest.fixture
def embeddings(spark):
    def build(rows):
        df = create_small_table(spark, rows, "vec_id long, embedding array<double>")
        return df.select(
            "*",
            *[lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, "whitened")],
        )

    return build


@pytest.mark.parametrize("kind", SPECTRA)
@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_leading_eigenpairs_are_accurate_on_difficult_spectra(kind, size):
    for seed in range(8):
        rng = np.random.default_rng(seed)
        spectrum = SPECTRA[kind](rng, size)
        basis = np.linalg.qr(rng.normal(size=(size, size)))[0] if seed else np.eye(size)
        matrix = basis * spectrum @ basis.T

        values, vectors = leading_eigenpairs(matrix * 1e6, 16)

        assert_close(
            values / 1e6, np.sort(spectrum[spectrum > 0])[::-1][:16], rtol=0, atol=1e-12
        )
        assert_close(
            vectors @ matrix, vectors * values[:, None] / 1e6, rtol=0, atol=1e-12
        )
        assert_close(vectors @ vectors.T, np.eye(len(values)), atol=1e-14)


def test_inertia_counts_eigenvalues_above_shift():
    random_matrix = np.random.default_rng(0).integers(-3, 4, (12, 12))
    matrix = random_matrix + random_matrix.T + 0.0

    inertia = Inertia.of(matrix)

    for shift in [*np.diag(matrix), *np.linspace(-20, 20, 41)]:
        assert inertia.above(shift) == np.sum(np.linalg.eigvalsh(matrix) > shift)


def test_reloaded_model_matches_numpy_on_distinct_vectors(embeddings, tmp_path):
    rng = np.random.default_rng(1)
    distinct = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 1e9
    df = embeddings(enumerate([*distinct.tolist(), *[distinct[0].tolist()] * 200]))
    Whitener(4).fit(df).save(f"{tmp_path}/model")

    model = WhiteningModel.load(f"{tmp_path}/model")
    actual = np.stack(by_key(model.transform(df)).whitened)

    centered = distinct - distinct[0] - (distinct - distinct[0]).mean(axis=0)
    values, vectors = np.linalg.eigh(centered.T @ centered / 300)
    expected = (centered @ vectors / np.sqrt(values))[:, :-5:-1]
    assert_close(actual[:300] * np.sign(actual[0] * expected[0]), expected)
    assert (actual[300:] == actual[0]).all()
    assert_close(model.explained, values[:-5:-1] / values.sum())
    assert model.n == 300 and model.identity_error < 1e-12


def test_whitener_drops_invalid_vectors_and_zero_variance_components(embeddings):
    valid_rows = zip(
        [1, 1, None, 2, 3],
        [[1, 0, 5], [-1, -0.0, 5], [0, 1, 5], [0, -1, 5], [-1, 0, 5]],
    )
    invalid_vectors = [
        None,
        [],
        [1, None, 2],
        [np.nan, 0, 0],
        [0, np.inf, 0],
        [1, 2],
        [1, 2, 3, 4],
    ]
    df = embeddings([*valid_rows, *enumerate(invalid_vectors, start=10)])

    model = Whitener().fit(df)
    actual = model.transform(df).collect()

    assert model.n == 4 and sorted(str(row.vec_id) for row in actual) == [
        *"1123",
        "None",
    ]
    assert_close(model.explained, [0.5, 0.5])
    assert_close([np.square(row.whitened).sum() for row in actual], 2)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4]), (2, [3, 4])]])
def test_input_without_variance_has_no_components(embeddings, rows):
    model = Whitener().fit(embeddings(rows))

    actual = model.transform(embeddings(rows)).collect()

    assert model.explained == [] and model.identity_error == 0
    assert [row.whitened for row in actual] == [[] for _, vector in rows if vector]
