"""Inputs shared by the named jobs, read from a dataset folder.

A dataset folder holds one Parquet file per table: the ``expenses`` topic, the
typed ``card_transactions`` archive, the ``points_feed`` published balances, the
partner ``expense_drops`` and the ``balance_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardflow.operators.decode import decode_transactions, require_date, with_points
from rewardflow.sources.tables import read_table, read_topic_table

EXPENSES = "expenses"
ARCHIVE = "card_transactions"
POINTS_FEED = "points_feed"
DROPS = "expense_drops"
REQUESTS = "balance_requests"


def expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the ``expenses`` topic."""
    return read_topic_table(spark, data_dir, EXPENSES)


def points_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the published balance feeds (all three topics)."""
    return read_topic_table(spark, data_dir, POINTS_FEED)


def topic_transactions(spark: SparkSession, data_dir: str, *, dated: bool = False) -> DataFrame:
    """Decoded ``expenses`` transactions with points; ``dated`` requires a date."""
    tx = decode_transactions(expenses(spark, data_dir))
    if dated:
        tx = require_date(tx)
    return with_points(tx)


def archive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed archive with points: key, transaction_id, ts, account_id,
    amount, partition, offset, points."""
    return with_points(read_table(spark, data_dir, ARCHIVE))


# DuckDB text of an ``expenses`` value: UTF-8, with each invalid byte replaced
# by '?'; only free-text fields that the jobs ignore carry such bytes.
EXPENSE_TEXT_SQL = "decode(value, 'replace')"

# DuckDB decoding of the ``expenses`` topic: one row per record with key text,
# payload fields and points (amount truncated toward zero).
DECODED_EXPENSES_SQL = f"""
SELECT "partition", "offset", "timestamp", decode(key) AS key,
       json_extract_string(j, '$.transactionId') AS transaction_id,
       strptime(json_extract_string(j, '$.date'), '%Y-%m-%d %H:%M:%S') AS ts,
       json_extract_string(j, '$.accountId') AS account_id,
       CAST(TRUNC(CAST(json_extract_string(j, '$.amount') AS DECIMAL(38, 18))) AS BIGINT) AS points
FROM (SELECT *, {EXPENSE_TEXT_SQL} AS j FROM expenses)
"""

# DuckDB view of the typed archive with points.
ARCHIVE_POINTS_SQL = """
SELECT key, transaction_id, ts, account_id, amount, "partition", "offset",
       CAST(TRUNC(amount) AS BIGINT) AS points
FROM card_transactions
"""
