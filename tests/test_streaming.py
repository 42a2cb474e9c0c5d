"""Restartable streams: F1 fed in two micro-batches with a restart between them."""

import json

import pytest
from pyspark.sql import functions as F

from rewardflow.operators import decode_transactions, latest_records, rewards_ledger, with_points
from rewardflow.schemas import DAILY, MONTHLY, TOTAL
from rewardflow.sources.topics import read_expenses, read_topic
from rewardflow.streaming import (
    published_balances,
    read_current_records,
    read_ledger,
    run_rewards,
    stream_current_records,
    stream_ledger,
)
from tests.fixtures import (
    F1_DAILY,
    F1_MONTHLY,
    F1_TOTAL,
    f1_envelope,
)


def _stage(spark, source_dir, batch):
    """Drop one batch of F1 into the source folder as its own file."""
    f1_envelope(spark, (batch,)).coalesce(1).write.mode("append").parquet(source_dir)


def _await_all(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_bad_record_fails_the_stream(spark, workdir):
    source = f"{workdir}/source"
    # A made-up record whose value is deliberately not JSON.
    bad = spark.createDataFrame(
        [(b"A", b"not json", "expenses", 0, 0, None, 0)], f1_envelope(spark).schema
    )
    bad.write.parquet(source)
    queries = run_rewards(spark, source, f"{workdir}/feeds", f"{workdir}/ckpt", grains=("total",), available_now=True)
    q = queries["total"]
    with pytest.raises(Exception):
        q.awaitTermination()


def test_ledger_stream_chains_across_restarts(spark, workdir):
    source, out, ckpt = f"{workdir}/source", f"{workdir}/ledger", f"{workdir}/ckpt"
    for batch in (1, 2):
        _stage(spark, source, batch)
        tx = decode_transactions(read_expenses(spark, source, streaming=True))
        q = stream_ledger(tx, out, ckpt, available_now=True)
        _await_all([q])
    got = read_ledger(spark, out)
    assert got.count() == 11
    want = rewards_ledger(with_points(decode_transactions(f1_envelope(spark))), TOTAL)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    rows = sorted(got.where(F.col("key") == "A").collect(), key=lambda r: r["offset"])
    assert rows[0]["balance_before"] == 0
    for prev, cur in zip(rows, rows[1:]):
        assert cur["balance_before"] == prev["balance_after"]
    assert rows[-1]["balance_after"] == 163


def test_current_table_stream(spark, workdir):
    source, table, ckpt = f"{workdir}/feed", f"{workdir}/table", f"{workdir}/ckpt"
    schema = f1_envelope(spark).schema
    # Made-up feed records: balances that rise, fall, repeat and are delivered twice.
    first = [
        (b"A", b'{"accountId":"A","rewardsPoint":10}', "total_points", 0, 1, None, 0),
        (b"A", b'{"accountId":"A","rewardsPoint":15}', "total_points", 0, 2, None, 0),
        (b"B", b'{"accountId":"B","rewardsPoint":5}', "total_points", 1, 1, None, 0),
        (b"A#2024-01", b'{"accountId":"A","month":"2024-01","rewardsPoint":15}', "monthly_points", 0, 1, None, 0),
    ]
    second = [
        (b"A", b'{"accountId":"A","rewardsPoint":12}', "total_points", 0, 3, None, 0),
        (b"B", b'{"accountId":"B","rewardsPoint":5}', "total_points", 1, 1, None, 0),
    ]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        q = stream_current_records(read_topic(spark, source, streaming=True), table, ckpt, available_now=True)
        _await_all([q])
    got = {(r["topic"], r["key"]): (r["value"], r["offset"]) for r in read_current_records(spark, table).collect()}
    assert got[("total_points", "A")] == ('{"accountId":"A","rewardsPoint":12}', 3)
    assert got[("total_points", "B")][1] == 1
    assert len(got) == 3
    batch = latest_records(spark.read.parquet(source)).collect()
    assert sorted(batch) == sorted(read_current_records(spark, table).collect())


def test_intake_stream_publishes_each_line_once(spark, workdir):
    import datetime as dt

    from rewardflow.streaming import published_lines, quarantined_lines, read_drops, stream_intake

    source, out, ckpt = f"{workdir}/drops", f"{workdir}/intake", f"{workdir}/ckpt"
    t0 = dt.datetime(2024, 9, 7, 15, 0, tzinfo=dt.timezone.utc)
    good = '{"date":"2024-09-05 05:05:50","accountId":"A","amount":1.52}'
    # Made-up drop rows: a file, then the same file received again a day later.
    first = [("inbound/p1/a.jsonl", 1, good, t0), ("inbound/p1/a.jsonl", 2, "null", t0)]
    again = [(f, n, line, t0 + dt.timedelta(days=1)) for f, n, line, _ in first]
    # The file is received twice before the first run, then a third time.
    third = [(f, n, line, t0 + dt.timedelta(days=2)) for f, n, line, _ in first]
    spark.createDataFrame(again, "file_name string, line_no bigint, line string, received_at timestamp") \
        .coalesce(1).write.mode("append").parquet(source)
    for rows in (first, third):
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp") \
            .coalesce(1).write.mode("append").parquet(source)
        q = stream_intake(read_drops(spark, source), out, ckpt, available_now=True)
        _await_all([q])
    pub = published_lines(spark, out).collect()
    bad = quarantined_lines(spark, out).collect()
    assert [(r["line_no"], r["key"], r["value"], r["received_at"].day) for r in pub] == [(1, "A", good, 7)]
    assert [(r["line_no"], r["reason"]) for r in bad] == [(2, "not_json")]


def test_intake_stream_publishes_new_lines_of_a_grown_file(spark, workdir):
    import datetime as dt

    from rewardflow.streaming import published_lines, read_drops, stream_intake

    source, out, ckpt = f"{workdir}/drops", f"{workdir}/intake", f"{workdir}/ckpt"
    t0 = dt.datetime(2024, 9, 7, 15, 0, tzinfo=dt.timezone.utc)
    line = '{"date":"2024-09-05 05:05:50","accountId":"A","amount":%d}'
    # Made-up drop rows: a file of two lines, then the same file with a third line.
    first = [("inbound/p1/a.jsonl", n, line % n, t0) for n in (1, 2)]
    grown = [("inbound/p1/a.jsonl", n, line % n, t0 + dt.timedelta(hours=1)) for n in (1, 2, 3)]
    for rows in (first, grown):
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp") \
            .coalesce(1).write.mode("append").parquet(source)
        _await_all([stream_intake(read_drops(spark, source), out, ckpt, available_now=True)])
    got = sorted((r["line_no"], r["received_at"].hour) for r in published_lines(spark, out).collect())
    assert got == [(1, 15), (2, 15), (3, 16)]


def test_answers_follow_the_published_balances(spark, workdir):
    import datetime as dt

    from rewardflow.streaming import read_answers, read_requests, stream_answers

    feeds, ckpt, requests = f"{workdir}/feeds", f"{workdir}/ckpt", f"{workdir}/requests"
    source = f"{workdir}/source"
    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    schema = "request_id bigint, account_id string, requested_at timestamp"
    _stage(spark, source, 1)
    _await_all(run_rewards(spark, source, feeds, ckpt, grains=("total",), available_now=True).values())
    def balances_now():
        return published_balances(spark, f"{feeds}/total_points", TOTAL)

    # Made-up requests: exact, padded, lower-case, unknown, empty and null ids.
    first = [(1, "A", t0), (2, " A", t0), (3, "a", t0), (4, "X", t0), (5, "", t0), (6, None, t0)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(requests)
    out, qck = f"{workdir}/answers", f"{workdir}/qck"
    _await_all([stream_answers(read_requests(spark, requests), balances_now, out, qck, available_now=True)])
    _stage(spark, source, 2)
    _await_all(run_rewards(spark, source, feeds, ckpt, grains=("total",), available_now=True).values())
    spark.createDataFrame([(7, "A", t0)], schema).coalesce(1).write.mode("append").parquet(requests)
    _await_all([stream_answers(read_requests(spark, requests), balances_now, out, qck, available_now=True)])
    got = {r["request_id"]: r["rewards_point"] for r in read_answers(spark, out).collect()}
    assert got == {1: 115, 2: None, 3: None, 4: None, 5: None, 6: None, 7: 163}


def test_stream_balances_ignore_the_session_time_zone(spark, workdir):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        source = f"{workdir}/source"
        f1_envelope(spark).coalesce(1).write.parquet(source)
        _await_all(run_rewards(spark, source, f"{workdir}/feeds", f"{workdir}/ckpt", available_now=True).values())
        for grain, expected in [(TOTAL, F1_TOTAL), (DAILY, F1_DAILY), (MONTHLY, F1_MONTHLY)]:
            got = published_balances(spark, f"{workdir}/feeds/{grain.topic}", grain).collect()
            assert {r["key"]: (r["account_id"], r["rewards_point"]) for r in got} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("seed", [3, 4])
def test_ledger_stream_chains_whatever_the_batches(spark, workdir, seed):
    import random

    from rewardflow.schemas import ENVELOPE_SCHEMA
    from tests.fixtures import F1, envelope_rows, f1_value

    rnd = random.Random(seed)
    rows = [(o, k, f1_value(t, d, a, amt)) for _, o, k, t, d, a, amt in F1]
    cuts = sorted(rnd.sample(range(1, len(rows)), 2))
    source, out = f"{workdir}/source", f"{workdir}/ledger"
    for part in (rows[:cuts[0]], rows[cuts[0]:cuts[1]], rows[cuts[1]:]):
        spark.createDataFrame(envelope_rows(part), ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    tx = decode_transactions(read_expenses(spark, source, streaming=True, max_files_per_trigger=1))
    _await_all([stream_ledger(tx, out, f"{workdir}/ckpt", available_now=True)])
    got = read_ledger(spark, out).collect()
    want = rewards_ledger(with_points(decode_transactions(f1_envelope(spark))), TOTAL)
    assert sorted(got) == sorted(want.select(*read_ledger(spark, out).columns).collect())
    for key, total in F1_TOTAL.items():
        chain = sorted((r for r in got if r["key"] == key), key=lambda r: r["offset"])
        assert chain[0]["balance_before"] == 0 and chain[-1]["balance_after"] == total[1]
        assert all(b["balance_before"] == a["balance_after"] for a, b in zip(chain, chain[1:]))


def test_batch_table_keeps_the_latest_rows(spark, workdir):
    from rewardflow.streaming.batch_state import BatchTable

    table, every = BatchTable(f"{workdir}/t", "key string, balance bigint", ("key",), parts=2, most_folders=2), {0, 1}
    steps = [{"a": 1}, {"b": 2}, {"a": 3}, {"c": 4}, {"b": 5}, {"a": 6}, {"a": 7, "c": 8}]
    want = {}
    for k, changed in enumerate(steps):
        rows = spark.createDataFrame(list(changed.items()), table.schema)
        for _ in range(2):  # every batch is run again once
            assert dict(table.before(spark, k, every).collect()) == want
            table.write(rows, k, table.touched(rows))
        want |= changed
    assert dict(table.before(spark, len(steps), every).collect()) == want


def test_ledger_batches_read_only_the_parts_of_their_keys(spark, workdir):
    from rewardflow.streaming.ledger import append_ledger, opening_balances, read_ledger

    rows = "partition int, offset bigint, key string, points bigint"
    append_ledger(spark.range(5000).selectExpr("0 AS partition", "id AS offset", "concat('k', id) AS key", "id AS points").to(
        spark.createDataFrame([], rows).schema), workdir, 0)
    table, new = opening_balances(workdir), spark.createDataFrame([(0, 5000, "k7", 3), (0, 5001, "new", 4)], rows)
    touched = table.touched(new)
    read = table.before(spark, 1, touched)
    assert len(touched) <= 2 and len(read.inputFiles()) == len(touched) and read.count() < 5000 * 3 / table.parts
    append_ledger(new, workdir, 1)
    last = {r["key"]: (r["balance_before"], r["balance_after"]) for r in read_ledger(spark, workdir).where("offset >= 5000").collect()}
    assert last == {"k7": (7, 10), "new": (0, 4)}
    assert not any("batch_id=1/" in f for f in table.before(spark, 2, set(range(table.parts)) - touched).inputFiles())
