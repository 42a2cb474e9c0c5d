"""Accrual rules on the hand-built F1 records: points, keys, periods, ledgers."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rewardflow.operators import (
    all_grain_sums,
    balances,
    decode_transactions,
    rewards_ledger,
    lookup_reward,
    lookup_rewards,
    require_date,
    with_points,
)
from rewardflow.schemas import DAILY, MONTHLY, TOTAL
from tests.fixtures import F1_DAILY, F1_LEDGER_A, F1_MONTHLY, F1_TOTAL, envelope, f1_envelope


def _as_map(df, period=None):
    return {r["key"]: (r["account_id"], r["rewards_point"]) for r in df.collect()}


def _points(spark, dated=False):
    tx = decode_transactions(f1_envelope(spark))
    return with_points(require_date(tx) if dated else tx)


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_f1_balances_every_grain(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        assert _as_map(balances(_points(spark), TOTAL)) == F1_TOTAL
        assert _as_map(balances(_points(spark, True), DAILY)) == F1_DAILY
        assert _as_map(balances(_points(spark, True), MONTHLY)) == F1_MONTHLY
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_period_columns_and_types(spark):
    daily = balances(_points(spark, True), DAILY)
    monthly = balances(_points(spark, True), MONTHLY)
    assert daily.columns == ["key", "account_id", "date", "rewards_point"]
    assert dict(daily.dtypes)["date"] == "date"
    assert monthly.columns == ["key", "account_id", "month", "rewards_point"]
    row = monthly.where(F.col("key") == "C#2024-03").first()
    assert row["month"] == "2024-03"


def test_points_truncate_toward_zero(spark):
    pts = {r["offset"]: r["points"] for r in _points(spark).collect()}
    assert pts[0] == 10 and pts[1] == 5 and pts[3] == 0 and pts[6] == -5 and pts[11] == 0


def test_total_ledger_of_f1(spark):
    rows = rewards_ledger(_points(spark), TOTAL).where(F.col("key") == "A").orderBy("offset").collect()
    got = [(r["offset"], r["points"], r["balance_before"], r["balance_after"]) for r in rows]
    assert got == F1_LEDGER_A


@pytest.mark.parametrize("grain, expected", [(TOTAL, F1_TOTAL), (DAILY, F1_DAILY), (MONTHLY, F1_MONTHLY)])
def test_ledger_ends_at_balance(spark, grain, expected):
    pts = _points(spark, grain.period is not None)
    rows = rewards_ledger(pts, grain).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        last[r["key"]] = r["balance_after"]
    assert last == {k: v[1] for k, v in expected.items()}
    # Keyless records appear in period ledgers only.
    assert len(rows) == (11 if grain is TOTAL else 13)


def test_lookup_exact_ids_only(spark):
    totals = balances(_points(spark), TOTAL)
    # Made-up request ids: exact, unknown, payload-only, padded, lower case, empty, null.
    requests = spark.createDataFrame(
        [("A",), ("A",), ("B",), ("D",), ("X",), (" A",), ("a",), ("",), (None,)], "account_id string"
    )
    got = {r["key"]: r["rewards_point"] for r in lookup_rewards(totals, requests).collect()}
    assert got == {"A": 163, "B": 0}
    assert {r["key"] for r in lookup_reward(totals, ["A", "W"]).collect()} == {"A"}


def test_all_grain_sums_match_separate_grains(spark):
    sums = all_grain_sums(_points(spark, True)).collect()
    by = {(r["grain"], r["key_text"], r["period"]): r["rewards_point"] for r in sums}
    assert by[("total", "A", None)] == 163
    assert ("total", "null", None) not in by
    assert by[("daily", "null", "2024-01-31")] == 9
    assert by[("monthly", "A", "2024-01")] == 65


_amounts = st.decimals(min_value=-10000, max_value=10000, places=3, allow_nan=False, allow_infinity=False)
_keys = st.sampled_from(["K1", "K2", "k1", "K1 ", None])
_days = st.dates(min_value=__import__("datetime").date(2023, 12, 1), max_value=__import__("datetime").date(2024, 3, 31))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_keys, _days, st.integers(0, 86399), _amounts), min_size=1, max_size=40))
def test_grains_agree_and_ignore_order(spark, records):
    rows = []
    for i, (key, day, sec, amount) in enumerate(records):
        ts = f"{day.isoformat()} {sec // 3600:02d}:{sec // 60 % 60:02d}:{sec % 60:02d}"
        value = '{"date":"%s","accountId":"P","amount":%s}' % (ts, amount)
        rows.append((i % 3, i, key, value))
    env = envelope(spark, rows)
    pts = with_points(require_date(decode_transactions(env)))
    total = {r["key"]: r["rewards_point"] for r in balances(pts, TOTAL).collect()}
    daily, monthly = {}, {}
    for r in balances(pts, DAILY).collect():
        k = r["key"].rsplit("#", 1)[0]
        daily[k] = daily.get(k, 0) + r["rewards_point"]
    for r in balances(pts, MONTHLY).collect():
        k = r["key"].rsplit("#", 1)[0]
        monthly[k] = monthly.get(k, 0) + r["rewards_point"]
    expected = {}
    for key, _, _, amount in records:
        if key is not None:
            expected[key] = expected.get(key, 0) + int(amount)
    assert total == expected
    for k, v in expected.items():
        assert daily[k] == v and monthly[k] == v
    shuffled = envelope(spark, list(reversed(rows)))
    again = {r["key"]: r["rewards_point"] for r in balances(with_points(decode_transactions(shuffled)), TOTAL).collect()}
    assert again == total
