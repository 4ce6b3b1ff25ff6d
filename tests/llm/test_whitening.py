import numpy as np
import pytest

from promolens.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, vector array<double>").repartition(3)


def white_rows(vectors, model):
    return np.array([r["vector"] for r in whitening.whitened(vectors, model).orderBy("id").collect()])


@pytest.mark.parametrize("spread", [1.0, 1e-9])
def test_equals_an_eigendecomposition(spark, spread):
    """The second case is too ill-conditioned for the covariance matrix: its
    smallest eigenvalue drowns in rounding."""
    draw = np.random.default_rng(3)
    turned = np.linalg.qr(draw.normal(size=(5, 5)))[0]
    rows = draw.normal(size=(400, 5)) * [5, 3, 2, 1, spread / 2] @ turned + 7
    vectors = frame(spark, rows.tolist())
    model = whitening.fit(vectors)
    _, lengths, axes = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    assert np.allclose(model.variances[:4], lengths[:4] ** 2 / 400, rtol=1e-12)
    assert np.allclose(np.abs((model.axes * axes).sum(axis=1)), 1, atol=1e-9)
    assert np.isclose(model.total, (lengths ** 2).sum() / 400)
    white = white_rows(vectors, model)
    assert np.allclose(white.T @ white / 400, np.eye(5), atol=1e-5)
    assert whitening.identity_error(vectors, model) < 1e-5


def test_directions_without_variance_have_no_component(spark):
    draw = np.random.default_rng(4).normal(size=(60, 2))
    rows = np.column_stack([draw, draw.sum(axis=1), np.full(60, 3.0)])
    vectors = frame(spark, np.vstack([rows, rows]).tolist())
    model = whitening.fit(vectors)
    assert len(model.variances) == 2
    assert white_rows(vectors, model).shape == (120, 2)
    assert len(whitening.fit(vectors, components=1).variances) == 1


def test_equal_vectors_and_empty_tables(spark):
    same = frame(spark, [[1.0, 2.0]] * 5)
    model = whitening.fit(same)
    assert len(model.axes) == 0 and whitening.identity_error(same, model) == 0
    assert [r["vector"] for r in whitening.whitened(same, model).collect()] == [[]] * 5
    assert whitening.fit(whitening.usable(frame(spark, [None, [], [float("nan")]]), "vector")) is None


def test_odd_vectors_are_left_out(spark):
    rows = [None, [], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0], [1.0, 2.0], [3.0, 4.0]]
    assert sorted(r["id"] for r in whitening.usable(frame(spark, rows), "vector").collect()) == [6, 7]
