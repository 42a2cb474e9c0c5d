"""The segmented running balance against a brute-force running sum."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rewardflow.operators.ledger import running_balance


def brute_force(rows):
    """Running sums per group in (partition, offset) order, computed in Python."""
    out, running = {}, {}
    for g, p, o, v in sorted(rows, key=lambda r: (r[1], r[2])):
        before = running.get(g, 0)
        running[g] = before + v
        out[(p, o)] = (g, v, before, before + v)
    return out


def run(spark, rows, block_size):
    df = spark.createDataFrame(rows, "g string, partition int, offset long, points long")
    got = running_balance(df, ["g"], "points", block_size).collect()
    return {(r["partition"], r["offset"]): (r["g"], r["points"], r["balance_before"], r["balance_after"]) for r in got}


@pytest.mark.parametrize("block_size", [1, 2, 7, 1 << 20])
def test_hot_key_across_partitions_and_blocks(spark, block_size):
    rnd = random.Random(7)
    rows = []
    for p in range(3):
        for o in range(0, 120, rnd.choice([1, 2, 3])):
            # One key holds most records; the others are sparse. Refunds included.
            g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
            rows.append((g, p, 1000 * p + o, rnd.randint(-50, 80)))
    assert run(spark, rows, block_size) == brute_force(rows)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 2), st.integers(0, 40), st.integers(-100, 100)),
        min_size=1,
        max_size=60,
        unique_by=lambda r: (r[1], r[2]),
    ),
    st.integers(1, 9),
)
def test_matches_brute_force(spark, rows, block_size):
    assert run(spark, rows, block_size) == brute_force(rows)


def test_block_size_must_be_positive(spark):
    df = spark.createDataFrame([("x", 0, 0, 1)], "g string, partition int, offset long, points long")
    with pytest.raises(ValueError):
        running_balance(df, ["g"], "points", 0)
