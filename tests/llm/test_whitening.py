import numpy as np
import pytest

from tillroll.llm.whitening import FAN_IN, bidiagonal, fit_whitening, identity_error, right_vectors, whiten


def matrices():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    yield "random", rng.normal(size=(40, 24))
    yield "graded", rng.normal(size=(90, 24)) * np.logspace(0, -9, 24)
    yield "equal variances", np.vstack([np.eye(16), -np.eye(16)])
    yield "equal variances, turned", np.vstack([np.eye(16), -np.eye(16)]) @ turn
    yield "repeated dimensions", np.hstack([rng.normal(size=(50, 9))] * 2)
    yield "constant", np.zeros((5, 4))


@pytest.mark.parametrize("rows", [m for _, m in matrices()], ids=[name for name, _ in matrices()])
def test_singular_vectors(rows):
    r = np.linalg.qr(rows, mode="r")
    diagonal, above, v = bidiagonal(r)
    values, z = right_vectors(diagonal, above)
    singular, w = np.linalg.svd(r, compute_uv=False), v @ z
    scale = singular[0] or 1.0
    assert np.allclose(np.sqrt(values) / scale, singular / scale, atol=1e-14)
    assert np.allclose(w.T @ w, np.eye(len(w)), atol=1e-11)
    assert np.allclose(r.T @ (r @ w) / scale**2, w * values / scale**2, atol=1e-13)


def test_whitens_far_from_the_origin(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(600, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, v array<bigint>").repartition(FAN_IN + 5)
    fitted = fit_whitening(table, "v", most=4)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fitted.variances, values[:4], rtol=1e-10)
    assert np.isclose(fitted.total_variance, values.sum())
    white = table.select("id", whiten(table["v"], fitted).alias("w"))
    got = np.array([r["w"] for r in white.orderBy("id").collect()])
    assert np.allclose(got, (x - x.mean(0)) @ fitted.directions / np.sqrt(fitted.variances), atol=1e-9)
    assert identity_error(white, "w") < 1e-10


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 5.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [float("inf"), 0.0]), (8, [1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    fitted = fit_whitening(table, "v")
    assert fitted.count == 3 and len(fitted.variances) == 1
    white = {r["id"]: r["w"] for r in table.select("id", whiten(table["v"], fitted).alias("w")).collect()}
    assert [i for i, w in white.items() if w is not None] == [1, 2]
    for few in (table.limit(0), table.filter("id = 1"), table.filter("id = 2"), table.filter("id = 3")):
        assert len(fit_whitening(few, "v").variances) == 0
        assert len(few.select(whiten(few["v"], fit_whitening(few, "v"))).collect()) == few.count()
