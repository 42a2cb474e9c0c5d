"""Small hand-built inputs shared by the tests.

All records are made up for the tests. F1 exercises the accrual rules: truncation,
refunds, zero points, keys that differ from the payload, keyless records,
duplicates, late records and day and month boundaries.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from rewardflow.schemas import ENVELOPE_SCHEMA

UTC = dt.timezone.utc

# (batch, offset, key, transactionId, date, accountId, amount as JSON text)
F1 = [
    (1, 0, "A", "t01", "2024-01-31 09:00:00", "A", "10.99"),
    (1, 1, "A", "t02", "2024-01-31 23:59:59", "A", "5.99"),
    (1, 2, "A", "t03", "2024-02-01 00:00:00", "A", "100"),
    (1, 3, "B", "t04", "2024-02-29 12:00:00", "B", "0.999"),
    (1, 4, "C", "t05", "2024-03-10 02:30:00", "X", "20.00"),
    (1, 5, None, "t06", "2024-01-31 10:00:00", "D", "7.50"),
    (2, 6, "A", "t07", "2024-02-01 08:00:00", "A", "-5.75"),
    (2, 7, "A", "t01", "2024-01-31 09:00:00", "A", "10.99"),
    (2, 8, "A", "t08", "2023-01-15 12:00:00", "A", "3.00"),
    (2, 9, "C", "t09", "2024-03-10 01:00:00", "W", "1.00"),
    (2, 10, None, "t10", "2024-01-31 11:00:00", "E", "2.25"),
    (2, 11, "B", "t11", "2024-02-10 12:00:00", "B", "-0.50"),
    (2, 12, "A", "t12", "2024-01-05 18:00:00", "A", "40.40"),
]

# Final balances of F1 per grain: key -> (accountId, rewardsPoint).
F1_TOTAL = {"A": ("A", 163), "B": ("B", 0), "C": ("C", 21)}
F1_DAILY = {
    "A#2023-01-15": ("A", 3),
    "A#2024-01-05": ("A", 40),
    "A#2024-01-31": ("A", 25),
    "A#2024-02-01": ("A", 95),
    "B#2024-02-10": ("B", 0),
    "B#2024-02-29": ("B", 0),
    "C#2024-03-10": ("W", 21),
    "null#2024-01-31": ("E", 9),
}
F1_MONTHLY = {
    "A#2023-01": ("A", 3),
    "A#2024-01": ("A", 65),
    "A#2024-02": ("A", 95),
    "B#2024-02": ("B", 0),
    "C#2024-03": ("W", 21),
    "null#2024-01": ("E", 9),
}
# What each micro-batch of the F1 stream publishes: key -> (accountId, rewardsPoint).
F1_TOTAL_BATCHES = [
    {"A": ("A", 115), "B": ("B", 0), "C": ("C", 20)},
    {"A": ("A", 163), "B": ("B", 0), "C": ("C", 21)},
]
F1_DAILY_BATCHES = [
    {"A#2024-01-31": ("A", 15), "A#2024-02-01": ("A", 100), "B#2024-02-29": ("B", 0),
     "C#2024-03-10": ("X", 20), "null#2024-01-31": ("D", 7)},
    {"A#2023-01-15": ("A", 3), "A#2024-01-05": ("A", 40), "A#2024-01-31": ("A", 25),
     "A#2024-02-01": ("A", 95), "B#2024-02-10": ("B", 0), "C#2024-03-10": ("W", 21),
     "null#2024-01-31": ("E", 9)},
]
F1_MONTHLY_BATCHES = [
    {"A#2024-01": ("A", 15), "A#2024-02": ("A", 100), "B#2024-02": ("B", 0),
     "C#2024-03": ("X", 20), "null#2024-01": ("D", 7)},
    {"A#2023-01": ("A", 3), "A#2024-01": ("A", 65), "A#2024-02": ("A", 95),
     "B#2024-02": ("B", 0), "C#2024-03": ("W", 21), "null#2024-01": ("E", 9)},
]
# Total ledger of key A: (offset, points, balance_before, balance_after).
F1_LEDGER_A = [
    (0, 10, 0, 10),
    (1, 5, 10, 15),
    (2, 100, 15, 115),
    (6, -5, 115, 110),
    (7, 10, 110, 120),
    (8, 3, 120, 123),
    (12, 40, 123, 163),
]


def f1_value(txid: str, date: str, account: str, amount: str) -> bytes:
    return (
        '{"transactionId":' + json.dumps(txid) + ',"date":"' + date + '","accountId":'
        + json.dumps(account) + ',"amount":' + amount + "}"
    ).encode("utf-8")


def envelope_rows(records, topic: str = "expenses", partition: int = 0):
    """Envelope tuples from (offset, key, value bytes) records."""
    base = dt.datetime(2024, 6, 1, tzinfo=UTC)
    return [
        (
            None if key is None else key.encode("utf-8"),
            value,
            topic,
            partition,
            offset,
            base + dt.timedelta(seconds=offset),
            0,
        )
        for offset, key, value in records
    ]


def f1_envelope(spark: SparkSession, batches=(1, 2)) -> DataFrame:
    rows = [(o, k, f1_value(t, d, a, amt)) for b, o, k, t, d, a, amt in F1 if b in batches]
    return spark.createDataFrame(envelope_rows(rows), ENVELOPE_SCHEMA)


def envelope(spark: SparkSession, rows) -> DataFrame:
    """Envelope DataFrame from (partition, offset, key text or None, value bytes or text)."""
    base = dt.datetime(2024, 6, 1, tzinfo=UTC)
    data = []
    for partition, offset, key, value in rows:
        if isinstance(value, str):
            value = value.encode("utf-8")
        data.append((
            None if key is None else key.encode("utf-8"), value, "expenses", partition, offset,
            base + dt.timedelta(seconds=offset), 0,
        ))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)
