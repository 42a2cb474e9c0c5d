import numpy as np
import pytest
from pyspark.sql import functions as F

from rewardflow.llm.neighbours import nearest_neighbours
from rewardflow.llm.storage import Scratch
from rewardflow.llm.vectors import sound_vectors
from rewardflow.llm.whitening import fit_whitening, identity_error, whiten


@pytest.fixture
def table(spark):
    """Builds a stored table of vectors with columns whose names the operators also use."""

    def build(rows, kind="double"):
        rows = [(k, None if row is None else [c if c is None else np.array(c).item() for c in row], 1, "x") for k, row in enumerate(rows)]
        df = spark.createDataFrame(rows, f"vec_id long, v array<{kind}>, whitened int, id string")
        return Scratch(spark, "t").save(df.repartition(3))

    return build


def mixed(n, size, seed=1):
    rnd = np.random.default_rng(seed)
    return rnd.standard_normal((n, size)) @ rnd.standard_normal((size, size))


def whitened_rows(df, model):
    rows = whiten(df, "v", model).select("vec_id", "whitened", "deviation").orderBy("vec_id").collect()
    return np.array([r["whitened"] for r in rows]), [r["deviation"] for r in rows]


def test_components_equal_those_of_the_covariance(table):
    rows = np.floor(20 * mixed(500, 6)).astype(int) + 1_000_000
    df = table(rows, "long")
    model = fit_whitening(df, "v", 4)
    variances, directions = np.linalg.eigh(np.cov(rows.T, bias=True))
    expected = (rows - rows.mean(axis=0)) @ (directions / np.sqrt(variances))[:, ::-1][:, :4]
    found, deviation = whitened_rows(df, model)
    assert np.allclose(model.variances, variances[::-1][:4]) and np.isclose(model.total_variance, variances.sum())
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert deviation == [sum((500 * int(x) - int(s)) ** 2 for x, s in zip(row, rows.sum(axis=0))) for row in rows]
    assert identity_error(df, "v", model) < 1e-10


def test_small_variances_survive(table):
    """The covariance of these has a condition number of 1e18, beyond double precision."""
    rnd = np.random.default_rng(2)
    turn = np.linalg.qr(rnd.standard_normal((4, 4)))[0]
    rows = rnd.standard_normal((400, 4)) * [1, 1e-3, 1e-6, 1e-9] @ turn
    df = table(rows)
    model = fit_whitening(df, "v", 4)
    singular = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False)
    assert np.allclose(np.sqrt(model.variances * 400), singular, rtol=1e-4)
    assert identity_error(df, "v", model) < 1e-4


def test_directions_without_variance_are_left_out(table):
    rows = mixed(300, 3)
    rows = np.column_stack([rows, rows[:, 0] - rows[:, 1], np.full(300, 7.0)])
    model = fit_whitening(table(rows), "v", 5)
    assert len(model.variances) == 3 and identity_error(table(rows), "v", model) < 1e-9
    for few in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        df = table(few)
        model = fit_whitening(df, "v", 5)
        assert len(model.variances) == 0 and identity_error(df, "v", model) == 0.0
        assert whiten(df, "v", model).count() == len(few)


def test_unsound_vectors(table):
    df = table([[1.0, 2.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [], [0.0, 0.0]])
    assert [r["vec_id"] for r in sound_vectors(df, "v").orderBy("vec_id").collect()] == [0, 7]
    assert sound_vectors(df.limit(0), "v").count() == 0


def brute_force(rows, queries, count):
    rows = {k: np.array(row, float) for k, row in enumerate(rows) if row is not None and None not in row and np.isfinite(row).all() and any(row)}
    for query in queries:
        if query in rows:
            far = sorted((float(np.sqrt(np.square(rows[k] - rows[query]).sum())), k) for k in rows if k != query)
            yield from ((query, rank, k, score) for rank, (score, k) in enumerate(far[:count], 1))


def search(spark, df, every, count=10, **sizes):
    found = nearest_neighbours(df, "vec_id", "v", F.col("vec_id") % every == 0, count, Scratch(spark, "t"), **sizes)
    return sorted(map(tuple, found.select("query_id", "rank", "vec_id", "score").collect()))


def test_small_tables_are_searched_whole(spark, table):
    rows = [*np.round(mixed(60, 4)).tolist(), None, [1.0, None, 1.0, 1.0], [0.0] * 4, [float("nan")] * 4, *[[1.0, 2.0, 3.0, 4.0]] * 30]
    df = table(rows)
    assert search(spark, df, 3) == list(brute_force(rows, range(0, len(rows), 3), 10))
    assert search(spark, df, 3, block=7) == search(spark, df, 3)
    few = table(rows[:4])
    assert search(spark, few, 1) == list(brute_force(rows[:4], range(4), 10))
    assert search(spark, df.limit(0), 1) == []


@pytest.mark.parametrize("groups", [1, 40])
def test_finds_nine_of_ten_neighbours(spark, table, groups):
    """Vectors that lie evenly, and vectors in groups of which one holds a third."""
    rnd = np.random.default_rng(5)
    member = np.where(rnd.random(3000) < 0.3, 0, rnd.integers(0, groups, 3000))
    rows = (8 * rnd.standard_normal((groups, 16))[member] + rnd.standard_normal((3000, 16))).tolist()
    found = search(spark, table(rows), 20, sample=1500, block=400)
    expected = set(brute_force(rows, range(0, 3000, 20), 10))
    assert {(q, k) for q, _, k, _ in found} <= {(q, k) for q in range(0, 3000, 20) for k in range(3000) if k != q}
    assert len({(q, k) for q, _, k, _ in expected} & {(q, k) for q, _, k, _ in found}) >= 0.9 * len(expected)
    assert all(rank <= 10 for _, rank, _, _ in found) and len(found) == len(expected)
