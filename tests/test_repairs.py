"""Balance history, corrections, repartitioning and streams that count a transaction once,
against plain versions of the same rules. All records are made up for the tests."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rewardflow.functions.partitioner import murmur2
from rewardflow.operators.corrections import corrections, counted_points
from rewardflow.operators.history import balance_changes, with_ends
from rewardflow.operators.repartition import repartition_records
from rewardflow.streaming.once import last_seen
from tests.fixtures import envelope

START = dt.datetime(2024, 3, 1)


def plain_murmur2(key):
    mask, factor = 0xFFFFFFFF, 0x5BD1E995
    found = 0x9747B28C ^ len(key)
    whole = len(key) // 4 * 4
    for k in range(0, whole, 4):
        word = int.from_bytes(key[k : k + 4], "little") * factor & mask
        found = found * factor & mask ^ (word ^ word >> 24) * factor & mask
    if key[whole:]:
        found = (found ^ int.from_bytes(key[whole:], "little")) * factor & mask
    found = (found ^ found >> 13) * factor & mask
    return found ^ found >> 15


def test_partition_hash():
    rng = random.Random(1)
    keys = [b"", b"foobar", b"CA0000000001", "žluť".encode(), *(rng.randbytes(n) for n in range(40)), rng.randbytes(5000)]
    found = murmur2(pa.array([*keys, None], pa.binary())).tolist()
    assert found == [plain_murmur2(k) for k in [*keys, b""]]
    assert [(h & 0x7FFFFFFF) % 32 for h in found[1:3]] == [30, 10]
    assert murmur2(pa.array([], pa.binary())).tolist() == []


@pytest.mark.parametrize("block_size", [1, 3, 1 << 20])
def test_repartitioned_topic(spark, block_size):
    rng = random.Random(2)
    rows = [(p, o, rng.choice(["A", "B", "hot", "hot", "hot", None, "é"]), rng.choice([None, "{}", "not json"])) for p in range(3) for o in range(5, 25)]
    want, sizes = {}, {}
    for p, o, key, value in sorted(rows, key=lambda r: r[:2]):
        to = p % 4 if key is None else (plain_murmur2(key.encode()) & 0x7FFFFFFF) % 4
        want[p, o] = (key, value, to, sizes.get(to, 0))
        sizes[to] = sizes.get(to, 0) + 1
    copy = repartition_records(envelope(spark, rows), 4, block_size).withColumns({c: F.col(c).cast("string") for c in ("key", "value")})
    got = copy.collect()
    assert len(got) == len(rows)
    assert {(r["source_partition"], r["source_offset"]): (r["key"], r["value"], r["partition"], r["offset"]) for r in got} == want
    assert repartition_records(envelope(spark, []), 4).count() == 0


def test_history_says_what_was_current_at_any_moment(spark):
    rng = random.Random(3)
    hours = lambda: rng.choice([None, *range(0, 120, 5)])
    rows = [
        (topic, key, None if (h := hours()) is None else START + dt.timedelta(hours=h), p, o, rng.randrange(3))
        for topic in ("total_points", "daily_points") for key in ("A", "B", None) for p in range(2) for o in range(12)
    ]
    rows += rows[:9]  # delivered twice
    frame = spark.createDataFrame(rows, "topic string, key string, timestamp timestamp, partition int, offset long, rewards_point long")
    got = {}
    for r in with_ends(balance_changes(frame)).collect():
        got.setdefault((r["topic"], r["key"]), []).append((r["valid_from"], r["valid_to"], r["rewards_point"]))
    for topic, key in {r[:2] for r in rows}:
        own, want = [r for r in rows if r[:2] == (topic, key) and r[2]], []
        for at in sorted({r[2] for r in own}):
            points = max((r[3:] for r in own if r[2] <= at))[2]
            if not want or want[-1][1] != points:
                want.append((at, points))
        ends = [at for at, _ in want[1:]] + [None]
        assert sorted(got.pop((topic, key))) == [(at, end, points) for (at, points), end in zip(want, ends)]
    assert not got


def transactions(spark, rows):
    return spark.createDataFrame(
        rows, "transaction_id string, key string, account_id string, ts timestamp_ntz, timestamp timestamp, partition int, offset long, points long"
    )


def test_corrections_leave_nothing_to_correct(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, *"abcdefgh"]), rng.choice(["A", "B", None]), rng.choice("AB"), START + dt.timedelta(days=rng.randrange(2)),
         START + dt.timedelta(hours=rng.randrange(9)), 0, o, rng.randrange(-2, 9))
        for o in range(40)
    ]
    rows += [("right", "A", "A", START, START, 0, 100, 5), ("other", "B", "A", START, START, 0, 101, 5)]
    first = [tuple(r) for r in corrections(counted_points(transactions(spark, rows))).collect()]
    day = START.date()
    assert {r for r in first if r[0] in ("right", "other")} == {("other", "A", day, "A", 5), ("other", "B", day, "A", -5)}
    later = START + dt.timedelta(days=9)
    sent = [(t, key, account, dt.datetime.combine(date, dt.time()), later, 0, 200 + k, points) for k, (t, key, date, account, points) in enumerate(first)]
    assert corrections(counted_points(transactions(spark, rows + sent))).count() == 0
    assert corrections(counted_points(transactions(spark, []))).count() == 0


def test_old_transaction_ids_are_forgotten(spark, workdir):
    table, keep = last_seen(workdir), F.col("seen") >= F.lit(START)
    old, new = (
        spark.range(500).select(F.concat(F.lit(name), "id").alias("transaction_id"), F.lit(at).alias("seen"))
        for name, at in (("old", START - dt.timedelta(days=1)), ("new", START))
    )
    for batch in range(table.most_folders + 1):
        rows = new if batch else old
        table.write(rows, batch, table.touched(rows), keep)
    left = table.current(spark)
    assert left.count() == 500 and left.where("transaction_id like 'old%'").count() == 0
