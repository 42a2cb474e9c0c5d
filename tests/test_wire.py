"""Wire formats: what the decoder accepts, what fails a job, and round trips.

Payloads below are made up for the tests; some are deliberately malformed.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rewardflow.operators import (
    balances,
    decode_rewards,
    decode_transactions,
    encode_rewards,
    encode_transactions,
    require_date,
    with_points,
)
from rewardflow.schemas import DAILY, MONTHLY, TOTAL
from tests.fixtures import envelope

# Errors a failed Spark job surfaces as in Python.
JOB_FAILED = (PySparkException, Py4JJavaError)

SAMPLE = '{"transactionId":"t01","date":"2024-01-31 09:00:00","accountId":"A","amount":10.99}'


def _decode_one(spark, value, key="A"):
    return with_points(decode_transactions(envelope(spark, [(0, 0, key, value)]))).first()


@pytest.mark.parametrize(
    "value, points, account",
    [
        ('{"transactionId":"t01","date":"2024-01-31 09:00:00","accountId":"A","amount":10.99,"memo":"x"}', 10, "A"),
        ('{"date":"2024-01-31 09:00:00","accountId":"A","amount":10.99}', 10, "A"),
        ('{"date":"2024-01-31 09:00:00","accountId":"A","amount":"10.99"}', 10, "A"),
        ('{"date":"2024-01-31 09:00:00","accountId":"A","amount":1e2}', 100, "A"),
        ('{"date":"2024-01-31 09:00:00","accountId":42,"amount":1}', 1, "42"),
        ('{ "amount" : -5.75 , "accountId" : "A" , "date" : "2024-01-31 09:00:00" }', -5, "A"),
        ('{"accountId":"A","amount":3}', 3, "A"),
    ],
)
def test_accepted_payloads(spark, value, points, account):
    row = _decode_one(spark, value)
    assert row["points"] == points
    assert row["account_id"] == account


@pytest.mark.parametrize(
    "value",
    [
        '{"date":"2024-01-31 09:00:00","accountId":"A"}',
        '{"date":"2024-01-31 09:00:00","amount":1}',
        '{"date":"2024-01-31T09:00:00","accountId":"A","amount":1}',
        '{"date":"2024-01-31 09:00:00.5","accountId":"A","amount":1}',
        '{"date":"2023-02-30 10:00:00","accountId":"A","amount":1}',
        '{"date":"2024-01-31 24:00:00","accountId":"A","amount":1}',
        "{'date':'2024-01-31 09:00:00','accountId':'A','amount':1}",
        '{"date":"2024-01-31 09:00:00","accountId":"A","amount":1',
        "null",
        "",
        None,
        SAMPLE + " xyz",
        SAMPLE + SAMPLE,
        SAMPLE + "," + SAMPLE,
        SAMPLE + "]xyz",
        SAMPLE + ',{"end of text":"1"}]',
        "[" + SAMPLE + "]",
        '{"accountId":"A","amount":01}',
        '{"accountId":"A","amount":1.}',
        '{"accountId":"A","amount":"1,234.56"}',
        '{"accountId":"A","amount":true}',
        '{"accountId":{"id":"A"},"amount":1}',
        '{"accountId":["A"],"amount":1}',
        '{"accountId":true,"amount":1}',
        '{"accountId":"A","amount":1e10000000}',
        '{"date":"2024-01-31 09:00:00","accountId":"A","amount":9223372036854775808.5}',
    ],
)
def test_bad_records_fail_the_job(spark, value):
    with pytest.raises(JOB_FAILED):
        _decode_one(spark, value)


def test_missing_date_fails_only_period_grains(spark):
    env = envelope(spark, [(0, 0, "A", '{"accountId":"A","amount":3}')])
    tx = with_points(decode_transactions(env))
    assert balances(tx, TOTAL).first()["rewards_point"] == 3
    with pytest.raises(JOB_FAILED):
        balances(with_points(require_date(decode_transactions(env))), DAILY).collect()


def test_keyless_bad_record_stops_totals_too(spark):
    env = envelope(spark, [(0, 0, None, "not json"), (0, 1, "A", SAMPLE)])
    with pytest.raises(JOB_FAILED):
        balances(with_points(decode_transactions(env)), TOTAL).collect()


def test_points_are_cut_off_from_the_exact_amount(spark):
    assert _decode_one(spark, '{"accountId":"A","amount":0.9999999999999999999}')["points"] == 0
    assert _decode_one(spark, '{"accountId":"A","amount":"-7.99999999999999999999999"}')["points"] == -7


@pytest.mark.parametrize("number", ["12.50", "1e3", "-0", "0.10", "12345678901234567890123456789012345678901", "1E+2"])
def test_numeric_account_ids_keep_their_text(spark, number):
    assert _decode_one(spark, f'{{"amount":1, "accountId" : {number} }}')["account_id"] == number
    assert _decode_one(spark, f'{{"memo":"\\"accountId\\":7,","accountId":{number},"amount":1}}')["account_id"] == number


@pytest.mark.parametrize(
    "amount, points, rounded",
    [
        ("12345678901234567.89e1", 123456789012345678, "123456789012345678.9"),
        ("1.9999999999999999999", 1, "2"),
        ("19999999999999999999e-19", 1, "2"),
        ("-0.9999999999999999999e0", 0, "-1"),
        ("9223372036854775807.9", 9223372036854775807, "9223372036854775807.9"),
        ("0.0001234e5", 12, "12.34"),
        ("7e-3", 0, "0.007"),
        ("1.0000000000000000005", 1, "1.000000000000000001"),
        ('"-.5"', 0, "-0.5"),
        ('"+12."', 12, "12"),
        ('"-.5e1"', -5, "-5"),
        ('".5e-3"', 0, "0.0005"),
    ],
)
def test_points_are_exact_and_amounts_rounded(spark, amount, points, rounded):
    row = _decode_one(spark, f'{{"accountId":"A","amount":{amount}}}')
    assert (row["points"], row["amount"]) == (points, Decimal(rounded))


def test_decoding_is_compiled_by_the_jvm(spark):
    """The JVM interprets methods of more than 8000 bytes however often they run."""
    plan = decode_transactions(envelope(spark, [(0, 0, "A", SAMPLE)]))._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", debug.codegenString(plan))
    assert sizes and max(map(int, sizes)) < 8000


def test_invalid_utf8_is_replaced(spark):
    # Deliberately corrupted bytes inside an unknown field.
    raw = b'{"date":"2024-01-31 09:00:00","accountId":"A","amount":2,"terminal":"T\xff\xfe1"}'
    assert _decode_one(spark, raw)["points"] == 2


def test_eighteen_decimals_and_large_amounts(spark):
    row = _decode_one(spark, '{"accountId":"A","amount":1234567.891}')
    assert row["amount"] == Decimal("1234567.891") and row["points"] == 1234567


def test_transaction_round_trip(spark):
    tx = spark.createDataFrame(
        [
            ("A", "t1", dt.datetime(2024, 1, 31, 9, 0, 0, 999999), "A", Decimal("39.4500")),
            (None, None, dt.datetime(2021, 5, 1, 0, 0, 0), "B", Decimal("-0.5000")),
        ],
        "key string, transaction_id string, ts timestamp_ntz, account_id string, amount decimal(18,4)",
    )
    rec = encode_transactions(tx).collect()
    assert rec[0]["value"] == (
        '{"transactionId":"t1","date":"2024-01-31 09:00:00","accountId":"A","amount":39.4500}'
    )
    assert rec[1]["value"].startswith('{"transactionId":null,') and rec[1]["key"] is None
    env = envelope(spark, [(0, i, r["key"], r["value"]) for i, r in enumerate(rec)])
    back = decode_transactions(env).orderBy("offset").collect()
    assert back[0]["ts"] == dt.datetime(2024, 1, 31, 9, 0, 0)
    assert back[0]["amount"] == Decimal("39.45") and back[1]["transaction_id"] is None


@pytest.mark.parametrize("grain", [TOTAL, DAILY, MONTHLY])
def test_balance_round_trip(spark, grain):
    rows = [
        (0, 0, "A", '{"date":"2024-01-31 09:00:00","accountId":"A","amount":10.99}'),
        (0, 1, "B", '{"date":"2024-02-29 09:00:00","accountId":"X","amount":-3.5}'),
        (0, 2, None, '{"date":"2024-02-29 09:00:00","accountId":"Y","amount":4}'),
    ]
    pts = with_points(require_date(decode_transactions(envelope(spark, rows))))
    bal = balances(pts, grain)
    records = encode_rewards(bal, grain).collect()
    feed = spark.createDataFrame(
        [(r["key"].encode(), r["value"].encode(), grain.topic, 0, i, dt.datetime(2024, 1, 1), 0)
         for i, r in enumerate(records)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int",
    )
    back = decode_rewards(feed, grain).drop("partition", "offset")
    assert sorted(back.collect()) == sorted(bal.collect())
    if grain is DAILY:
        assert any(r["value"] == '{"accountId":"X","date":"2024-02-29","rewardsPoint":-3}' for r in records)


@pytest.mark.parametrize(
    "value",
    [
        '{"accountId":"A","rewardsPoint":"many"}',
        '{"accountId":"A","rewardsPoint":5} xyz',
        '{"accountId":"A","rewardsPoint":5}]xyz',
        '{"accountId":"A","rewardsPoint":5}{"accountId":"B","rewardsPoint":5}',
        '{"accountId":"A","rewardsPoint":5.0}',
        '{"accountId":{"id":"A"},"rewardsPoint":5}',
        '{"accountId":"A"}',
    ],
)
def test_bad_feed_value_fails(spark, value):
    feed = spark.createDataFrame(
        [(b"A", value.encode(), "total_points", 0, 0, dt.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int",
    )
    with pytest.raises(JOB_FAILED):
        decode_rewards(feed, TOTAL).collect()


def test_decode_parses_each_record_once(spark):
    env = envelope(spark, [(0, 0, "A", SAMPLE)])
    tx = decode_transactions(env).where(F.col("key") != F.col("account_id"))
    plan = tx._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
