"""Record schemas, wire formats, topic names and balance grains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Wire formats of the JSON payloads: transaction time, balance day, balance month.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
MONTH_FORMAT = "yyyy-MM"

# Topic of raw transactions and the three published balance feeds.
EXPENSES_TOPIC = "expenses"
TOTAL_TOPIC = "total_points"
DAILY_TOPIC = "daily_points"
MONTHLY_TOPIC = "monthly_points"

# Text used in place of a missing record key inside a period balance key.
NULL_KEY_TEXT = "null"

# Amounts decode with 18 decimals, the widest scale that still leaves room for any
# 64-bit point total in a 38-digit decimal.
AMOUNT_TYPE = DecimalType(38, 18)

# What a topic source yields: the columns of Spark's Kafka source, with the
# record timestamp type in snake case as in stored topic tables.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# Typed transaction table: one row per topic record, with its position.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("transaction_id", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("account_id", StringType()),
        StructField("amount", AMOUNT_TYPE),
    ]
)

JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": DATETIME_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class Grain:
    """One balance grain: its name, feed topic and period column.

    ``period`` is ``None`` for lifetime totals, ``"date"`` for calendar days and
    ``"month"`` for calendar months. ``json_period`` is the payload field name.
    """

    name: str
    topic: str
    period: str | None
    json_period: str | None
    period_type: object | None

    @property
    def columns(self) -> list[str]:
        cols = ["key", "account_id"]
        if self.period:
            cols.append(self.period)
        return cols + ["rewards_point"]


TOTAL = Grain("total", TOTAL_TOPIC, None, None, None)
DAILY = Grain("daily", DAILY_TOPIC, "date", "date", DateType())
MONTHLY = Grain("monthly", MONTHLY_TOPIC, "month", "month", StringType())
GRAINS = {g.name: g for g in (TOTAL, DAILY, MONTHLY)}


def grain(name_or_grain: str | Grain) -> Grain:
    """Look up a grain by name ("total", "daily" or "monthly")."""
    if isinstance(name_or_grain, Grain):
        return name_or_grain
    try:
        return GRAINS[name_or_grain]
    except KeyError:
        raise ValueError(f"unknown grain {name_or_grain!r}; expected one of {sorted(GRAINS)}") from None
