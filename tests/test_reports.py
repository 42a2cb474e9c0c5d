"""Reports: rankings and their ties, data-quality counts, lateness, sketches."""

import datetime as dt

from pyspark.sql import functions as F

from rewardflow.operators import (
    ISSUES,
    active_accounts_per_day,
    busiest_keys,
    decode_transactions,
    keys_in_many_partitions,
    late_records,
    lateness_by_partition,
    monthly_key_balances,
    partition_positions,
    quality_report,
    require_date,
    top_keys_per_month,
    with_points,
)
from rewardflow.plans import balances as balance_jobs
from rewardflow.plans import reports as report_jobs
from tests.fixtures import envelope

V = '{"date":"2024-01-%02d 10:00:00","accountId":"%s","amount":%s}'


def test_busiest_keys_ties_and_share(spark):
    rows = []
    off = 0
    for key, n in [("b", 3), ("a", 3), ("c", 1), (None, 2), ("d", 3)]:
        for _ in range(n):
            rows.append((0, off, key, V % (1, "x", 1)))
            off += 1
    got = [(r["rank"], r["key"], r["records"], r["share"]) for r in busiest_keys(envelope(spark, rows), 3).collect()]
    assert got == [(1, "a", 3, 3 / 12), (2, "b", 3, 3 / 12), (3, "d", 3, 3 / 12)]


def test_top_keys_per_month_ties(spark):
    monthly = spark.createDataFrame(
        [("k%02d" % i, "2024-01", 100 - (i // 2)) for i in range(14)] + [("z", "2024-02", -1)],
        "key_text string, month string, rewards_point long",
    )
    got = top_keys_per_month(monthly, 10).orderBy("month", "rank").collect()
    jan = [(r["rank"], r["key"]) for r in got if r["month"] == "2024-01"]
    assert jan == [(i + 1, "k%02d" % i) for i in range(10)]
    assert [(r["month"], r["rank"], r["key"], r["rewards_point"]) for r in got if r["month"] == "2024-02"] == [
        ("2024-02", 1, "z", -1)
    ]


def test_quality_report_counts(spark):
    # Made-up records, one with a deliberately invalid UTF-8 byte in an unknown field.
    rows = [
        (0, 0, None, '{"transactionId":"t1","date":"2024-01-01 10:00:00","accountId":"A","amount":1}'),
        (0, 1, "A ", '{"transactionId":"t1","date":"2024-01-01 10:00:00","accountId":"A","amount":"0.5"}'),
        (0, 2, "11497946924", '{"date":"2024-01-01 10:00:00","accountId":11497946924,"amount":-2}'),
        (0, 3, "A", b'{"transactionId":"t2","accountId":"A","amount":3,"memo":"\xff"}'),
    ]
    got = {r["issue"]: r["records"] for r in quality_report(envelope(spark, rows)).collect()}
    assert set(got) == set(ISSUES)
    assert got == {
        "null_key": 1,
        "key_differs": 1,
        "missing_transaction_id": 1,
        "amount_as_text": 1,
        "account_as_number": 1,
        "repeated_transaction_id": 2,
        "zero_points": 1,
        "negative_points": 1,
        "invalid_utf8": 1,
    }


def test_lateness(spark):
    base = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [
        (0, 0, "A", '{"date":"2024-05-30 23:59:59","accountId":"A","amount":1}'),
        (0, 1, "A", '{"date":"2024-05-31 00:00:01","accountId":"A","amount":1}'),
        (1, 2, None, '{"date":"2024-06-02 00:00:00","accountId":"A","amount":1}'),
    ]
    env = envelope(spark, rows).withColumn("timestamp", F.lit(base))
    tx = decode_transactions(env)
    late = late_records(tx, 86400).collect()
    assert [(r["offset"], r["lateness_seconds"]) for r in late] == [(0, 86401)]
    stats = {r["partition"]: r for r in lateness_by_partition(tx).collect()}
    assert stats[0]["records"] == 2 and stats[0]["max_lateness"] == 86401
    assert stats[1]["max_lateness"] == -86400


def test_positions_and_keys_across_partitions(spark):
    rows = [(0, 5, "A", "{}"), (0, 9, "A", "{}"), (1, 3, "A", "{}"), (1, 4, "B", "{}"), (2, 1, None, "{}")]
    env = envelope(spark, rows)
    pos = {r["partition"]: (r["records"], r["first_offset"], r["last_offset"]) for r in partition_positions(env).collect()}
    assert pos == {0: (2, 5, 9), 1: (2, 3, 4), 2: (1, 1, 1)}
    assert [(r["key"], r["partitions"], r["records"]) for r in keys_in_many_partitions(env).collect()] == [("A", 2, 3)]


def test_sketches_within_stated_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    totals = [r["rewards_point"] for r in balance_jobs.total_points(spark, data_dir).collect()]
    q = balance_jobs.total_points_quantiles(spark, data_dir).first()
    n = len(totals)
    ordered = sorted(totals)
    assert q["keys"] == n and q["min_points"] == ordered[0] and q["max_points"] == ordered[-1]
    for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        lo = sum(1 for v in ordered if v < q[name])
        hi = sum(1 for v in ordered if v <= q[name])
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    exact = {r["date"]: r for r in report_jobs.daily_active_accounts(spark, data_dir).collect()}
    approx = {r["date"]: r for r in report_jobs.daily_active_accounts_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    within5 = 0
    for d, r in exact.items():
        assert approx[d]["records"] == r["records"]
        err = abs(approx[d]["accounts"] - r["accounts"]) / max(r["accounts"], 1)
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_active_accounts_keep_keyless_days(spark):
    rows = [(0, 0, None, V % (2, "A", 1)), (0, 1, "A", V % (3, "A", 1)), (0, 2, "A", V % (3, "A", 1))]
    tx = require_date(decode_transactions(envelope(spark, rows)))
    got = {str(r["date"]): (r["accounts"], r["records"]) for r in active_accounts_per_day(tx).collect()}
    assert got == {"2024-01-02": (0, 1), "2024-01-03": (1, 2)}


def test_monthly_key_balances_skip_keyless(spark):
    rows = [(0, 0, None, V % (2, "A", 5)), (0, 1, "A", V % (3, "A", 7))]
    pts = with_points(decode_transactions(envelope(spark, rows)))
    assert [(r["key_text"], r["month"], r["rewards_point"]) for r in monthly_key_balances(pts).collect()] == [
        ("A", "2024-01", 7)
    ]


def test_lateness_quantiles_within_stated_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    late = report_jobs.late_expenses(spark, data_dir, threshold_seconds=-(10**12)).collect()
    per_partition = {}
    for r in late:
        per_partition.setdefault(r["partition"], []).append(r["lateness_seconds"])
    for r in report_jobs.lateness_quantiles(spark, data_dir).collect():
        values = sorted(per_partition[r["partition"]])
        n = len(values)
        assert r["records"] == n and r["max_lateness"] == values[-1]
        for name, p in [("p50", 0.5), ("p99", 0.99)]:
            lo = sum(1 for v in values if v < r[name])
            hi = sum(1 for v in values if v <= r[name])
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_cutoff_and_lateness_boundaries(spark, workdir):
    import datetime as dt

    from rewardflow.plans import balances as jobs
    from rewardflow.plans import reports as report_jobs_
    from rewardflow.schemas import ENVELOPE_SCHEMA

    cutoff = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    one_day = dt.timedelta(days=1)
    # Made-up records at and around the statement cutoff and the lateness threshold.
    rows = [
        (b"A", b'{"date":"2024-12-30 00:00:00","accountId":"A","amount":5}', "expenses", 0, 0,
         cutoff - dt.timedelta(seconds=1), 0),
        (b"A", b'{"date":"2024-12-31 00:00:00","accountId":"A","amount":7}', "expenses", 0, 1, cutoff, 0),
        (b"B", b'{"date":"2024-12-31 00:00:00","accountId":"B","amount":1}', "expenses", 0, 2,
         cutoff + one_day, 0),
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{workdir}/expenses.parquet")
    as_of = {r["key"]: r["rewards_point"] for r in jobs.total_points_as_of(spark, workdir).collect()}
    assert as_of == {"A": 5}
    late = {r["offset"]: r["lateness_seconds"] for r in report_jobs_.late_expenses(spark, workdir).collect()}
    # Offset 1 is exactly one day late and not listed; offset 2 is two days late.
    assert late == {0: 172799, 2: 172800}


def test_busiest_keys_with_fewer_keys_than_k(spark):
    rows = [(0, i, key, V % (1, "x", 1)) for i, key in enumerate(["b", "a", "b", None])]
    got = [(r["rank"], r["key"], r["records"]) for r in busiest_keys(envelope(spark, rows), 20).collect()]
    assert got == [(1, "b", 2), (2, "a", 1)]
