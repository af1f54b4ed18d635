import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.vectors import scaled_vectors
from shoplens.llm.whitening import (fit_whitening, largest_eigenpairs, squared_deviation, whitened,
                                    whitened_embeddings)

NAN, INF = float("nan"), float("inf")


def covariance(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    a = (q * values) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 0.1, 40), np.ones(30), np.r_[np.full(20, 3.0), np.ones(20)], np.r_[5.0, np.zeros(30)],
    np.r_[9.0, 9.0, 4.0], 10.0 ** -np.arange(40), np.r_[1.0]], ids=str)
def test_largest_eigenpairs_equal_a_full_decomposition(values):
    a = covariance(values)
    found, unit = largest_eigenpairs(a, 16)
    want = np.sort(np.linalg.eigvalsh(a))[::-1][:16]
    assert len(found) == (want > 1e-13 * want[0]).sum() or len(found) >= (want > 1e-12 * want[0]).sum()
    assert np.allclose(found, want[:len(found)], atol=1e-13 * want[0])
    assert np.allclose(unit.T @ unit, np.eye(len(found)), atol=1e-13)
    assert np.allclose(a @ unit, unit * found, atol=1e-12 * want[0])


def test_whitened_vectors_have_unit_covariance_and_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) * 50).astype(int) + 1_000_000
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id int, vec array<bigint>")
    model = fit_whitening(df.select("vec"), 6)
    y = np.array([r[0] for r in df.orderBy("id").select(whitened(F.col("vec"), model)).collect()])
    assert np.allclose(y.T @ y / len(x), np.eye(6), atol=1e-10) and np.allclose(y.mean(0), 0, atol=1e-9)
    values, unit = np.linalg.eigh(np.cov(x.T, bias=True))
    direct = (x - x.mean(0)) @ unit[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert np.allclose(np.abs(y), np.abs(direct), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:6] / values.sum())


def test_a_dense_spectrum_is_resolved():
    x = np.random.default_rng(6).standard_normal((20_000, 64))
    a = np.cov(x.T)
    found, unit = largest_eigenpairs(a, 16)
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1][:16], atol=1e-13)
    assert np.abs(a @ unit - unit * found).max() < 1e-13


def test_deviation_is_exact_or_null(spark):
    df = spark.createDataFrame([([0, 3],), ([2 ** 31, 3],), ([2 ** 40, 0],)], "vec array<bigint>")
    model = fit_whitening(df.select("vec"))
    n, sums = 3, [2 ** 31 + 2 ** 40, 6]
    want = [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in ([0, 3], [2 ** 31, 3], [2 ** 40, 0])]
    got = [r[0] for r in df.select(squared_deviation(F.col("vec"), model)).collect()]
    assert got == [w if w < 2 ** 63 else None for w in want]
    near = spark.createDataFrame([([2 ** 30, 0],), ([2 ** 30 + 2, 5],)], "vec array<bigint>")
    model = fit_whitening(near.select("vec"))
    assert [r[0] for r in near.select(squared_deviation(F.col("vec"), model)).collect()] == [29, 29]


def test_unusable_vectors_go(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [NAN, 1.0]), (5, [INF, 1.0]), (6, [1.0]),
            (7, [-0.01, 1e30]), (None, [0.5, -0.01]), (1, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = scaled_vectors(df, "embedding", 64, 1000).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, [1064, 1128]), (1, [1064, 1128]), (None, [1032, 999])], key=str)


def write(spark, tmp_path, rows):
    """A table of invented vectors with an extra column named like a result."""
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, component int")
    df.write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


def test_repeated_vectors_count_once_in_the_fit(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((40, 3)).astype(np.float32)
    rows = [(i, r.tolist(), 1, 0) for i, r in enumerate(x)] + [(100 + i, x[0].tolist(), 1, 0) for i in range(50)]
    got = whitened_embeddings(spark, write(spark, tmp_path, rows + [(999, None, 1, 0)])).collect()
    assert len(got) == 90 * 3 and {r.n for r in got} == {40}
    whole = np.floor(x.astype(float) * 64).astype(int) + 1_000_000
    far = {i: int(((40 * v - whole.sum(0)) ** 2).sum()) for i, v in enumerate(whole)}
    assert all(r.deviation == far[r.vec_id if r.vec_id < 100 else 0] for r in got)
    assert max(r.identity_error for r in got) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5], 1, 0)], [(1, None, 1, 0)], [(i, [0.5, 1.0], 1, 0) for i in range(9)]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    assert whitened_embeddings(spark, write(spark, tmp_path, rows)).count() == 0
