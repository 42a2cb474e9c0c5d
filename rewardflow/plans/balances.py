"""Balance jobs over the ``expenses`` topic and the typed archive.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the dataset
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.operators.accrual import all_grain_sums, balances, key_by_period
from rewardflow.operators.decode import decode_transactions, transaction_points as points_of, with_points
from rewardflow.operators.ledger import rewards_ledger
from rewardflow.operators.lookup import lookup_rewards
from rewardflow.operators.reports import (
    balance_quantiles,
    closing_balances,
    monthly_key_balances,
    negative_balances as negative,
    top_keys_per_month,
)
from rewardflow.plans.common import (
    ARCHIVE_POINTS_SQL,
    DECODED_EXPENSES_SQL,
    REQUESTS,
    archive_transactions,
    expenses,
    topic_transactions,
)
from rewardflow.schemas import DAILY, MONTHLY, TOTAL, Grain
from rewardflow.sources.storage import dataset_dir, write_table
from rewardflow.sources.tables import read_table

# Statement cutoff of total_points_as_of: records that reached the topic before it.
AS_OF_CUTOFF = "2025-01-01 00:00:00"


def transaction_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each ``expenses`` record: partition, offset, key, points."""
    return points_of(decode_transactions(expenses(spark, data_dir)))


TRANSACTION_POINTS_SQL = f"""
SELECT "partition", "offset", key, points FROM ({DECODED_EXPENSES_SQL})
"""


def key_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``expenses`` record with its account-day balance key: partition,
    offset, key (``<key>#yyyy-MM-dd``), account_id, date, points."""
    return key_by_period(topic_transactions(spark, data_dir, dated=True), DAILY)


def key_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``expenses`` record with its account-month balance key: partition,
    offset, key (``<key>#yyyy-MM``), account_id, month, points."""
    return key_by_period(topic_transactions(spark, data_dir, dated=True), MONTHLY)


KEY_BY_DAY_SQL = f"""
SELECT "partition", "offset", coalesce(key, 'null') || '#' || strftime(ts, '%Y-%m-%d') AS key,
       account_id, CAST(ts AS DATE) AS date, points
FROM ({DECODED_EXPENSES_SQL})
"""

KEY_BY_MONTH_SQL = f"""
SELECT "partition", "offset", coalesce(key, 'null') || '#' || strftime(ts, '%Y-%m') AS key,
       account_id, strftime(ts, '%Y-%m') AS month, points
FROM ({DECODED_EXPENSES_SQL})
"""


def topic_balances(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Balances of ``grain`` over the whole ``expenses`` topic, in one batch."""
    return balances(topic_transactions(spark, data_dir, dated=grain.period is not None), grain)


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime points per record key of the ``expenses`` topic (batch)."""
    return topic_balances(spark, data_dir, TOTAL)


def daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per record key and day of the ``expenses`` topic (batch)."""
    return topic_balances(spark, data_dir, DAILY)


def monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per record key and month of the ``expenses`` topic (batch)."""
    return topic_balances(spark, data_dir, MONTHLY)


def _total_sql(source: str) -> str:
    return f"""
SELECT key, key AS account_id, CAST(SUM(points) AS BIGINT) AS rewards_point
FROM ({source}) WHERE key IS NOT NULL GROUP BY key
"""


def _period_sql(source: str, period_expr: str, period_name: str, period_text: str) -> str:
    return f"""
SELECT coalesce(key, 'null') || '#' || {period_text} AS key,
       arg_max(account_id, ("partition", "offset")) AS account_id,
       {period_name},
       CAST(SUM(points) AS BIGINT) AS rewards_point
FROM (SELECT *, {period_expr} AS {period_name} FROM ({source}))
GROUP BY coalesce(key, 'null'), {period_name}
"""


TOTAL_POINTS_SQL = _total_sql(DECODED_EXPENSES_SQL)
DAILY_POINTS_SQL = _period_sql(DECODED_EXPENSES_SQL, "CAST(ts AS DATE)", "date", "strftime(date, '%Y-%m-%d')")
MONTHLY_POINTS_SQL = _period_sql(DECODED_EXPENSES_SQL, "strftime(ts, '%Y-%m')", "month", "month")


def backfill(spark: SparkSession, data_dir: str, grain: Grain, out_path: str | None = None) -> DataFrame:
    """Backfill balances of ``grain`` from the typed archive into a table.

    The table is written at ``out_path`` (by default under the session's shared
    checkpoint folder), replacing an earlier run, and is returned as read back.
    """
    path = out_path or dataset_dir(spark, data_dir, "tables", f"{grain.topic}_backfill")
    write_table(balances(archive_transactions(spark, data_dir), grain), path)
    return spark.read.parquet(path).select(*grain.columns)


def total_points_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balances of the archive, written as a balance table."""
    return backfill(spark, data_dir, TOTAL)


def daily_points_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balances of the archive, written as a balance table."""
    return backfill(spark, data_dir, DAILY)


def monthly_points_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balances of the archive, written as a balance table."""
    return backfill(spark, data_dir, MONTHLY)


TOTAL_POINTS_BACKFILL_SQL = _total_sql(ARCHIVE_POINTS_SQL)
DAILY_POINTS_BACKFILL_SQL = _period_sql(ARCHIVE_POINTS_SQL, "CAST(ts AS DATE)", "date", "strftime(date, '%Y-%m-%d')")
MONTHLY_POINTS_BACKFILL_SQL = _period_sql(ARCHIVE_POINTS_SQL, "strftime(ts, '%Y-%m')", "month", "month")


def lifetime_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime points per key over the archive and the topic together.

    Nothing is de-duplicated: a transaction in both counts twice. The two inputs
    are unioned and summed in one aggregate, so there is one shuffle and no join.
    Columns: key, account_id (= key), archive_points, topic_points, rewards_point.
    """
    archive = archive_transactions(spark, data_dir).where(F.col("key").isNotNull()).select(
        "key", F.col("points").alias("_a"), F.lit(None).cast("long").alias("_t")
    )
    topic = topic_transactions(spark, data_dir).where(F.col("key").isNotNull()).select(
        "key", F.lit(None).cast("long").alias("_a"), F.col("points").alias("_t")
    )
    sums = archive.unionByName(topic).groupBy("key").agg(
        F.coalesce(F.sum("_a"), F.lit(0).cast("long")).alias("archive_points"),
        F.coalesce(F.sum("_t"), F.lit(0).cast("long")).alias("topic_points"),
    )
    return sums.select(
        "key",
        F.col("key").alias("account_id"),
        "archive_points",
        "topic_points",
        (F.col("archive_points") + F.col("topic_points")).alias("rewards_point"),
    )


LIFETIME_TOTAL_POINTS_SQL = f"""
WITH a AS (SELECT key, SUM(points) AS p FROM ({ARCHIVE_POINTS_SQL}) WHERE key IS NOT NULL GROUP BY key),
     t AS (SELECT key, SUM(points) AS p FROM ({DECODED_EXPENSES_SQL}) WHERE key IS NOT NULL GROUP BY key)
SELECT coalesce(a.key, t.key) AS key, coalesce(a.key, t.key) AS account_id,
       CAST(coalesce(a.p, 0) AS BIGINT) AS archive_points,
       CAST(coalesce(t.p, 0) AS BIGINT) AS topic_points,
       CAST(coalesce(a.p, 0) + coalesce(t.p, 0) AS BIGINT) AS rewards_point
FROM a FULL OUTER JOIN t ON a.key = t.key
"""


def total_points_as_of(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Lifetime points per key counting records that reached the topic before
    ``cutoff`` (UTC), whatever their payload date: key, rewards_point.

    The cutoff is a filter on the record timestamp, pushed into the scan.
    """
    env = expenses(spark, data_dir).where(F.col("timestamp") < F.to_timestamp(F.lit(f"{cutoff}+00:00")))
    totals = balances(with_points(decode_transactions(env)), TOTAL)
    return totals.select("key", "rewards_point")


TOTAL_POINTS_AS_OF_SQL = f"""
SELECT key, CAST(SUM(points) AS BIGINT) AS rewards_point
FROM ({DECODED_EXPENSES_SQL})
WHERE key IS NOT NULL AND "timestamp" < TIMESTAMPTZ '{AS_OF_CUTOFF}+00:00'
GROUP BY key
"""


def negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose lifetime balance is below zero: key, rewards_point."""
    return negative(total_points(spark, data_dir))


NEGATIVE_BALANCES_SQL = f"""
SELECT key, rewards_point FROM ({TOTAL_POINTS_SQL}) WHERE rewards_point < 0
"""


def grain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null record key: total_points, daily_sum and monthly_sum.

    The three grains come from one scan through grouping sets, each summed
    straight from the transactions; the per-key comparison is a second
    aggregate. Keyless records, pooled under ``null`` in the period grains, are
    left out.
    """
    sums = all_grain_sums(topic_transactions(spark, data_dir, dated=True))
    def part(g: str) -> F.Column:
        return F.sum(F.when(F.col("grain") == g, F.col("rewards_point")))
    per_key = sums.groupBy("key_text").agg(
        part(TOTAL.name).alias("total_points"),
        part(DAILY.name).alias("daily_sum"),
        part(MONTHLY.name).alias("monthly_sum"),
    )
    return per_key.where(F.col("total_points").isNotNull()).select(
        F.col("key_text").alias("key"), "total_points", "daily_sum", "monthly_sum"
    )


GRAIN_RECONCILIATION_SQL = f"""
WITH t AS ({TOTAL_POINTS_SQL}),
     d AS (SELECT coalesce(key, 'null') AS k, SUM(points) AS s FROM ({DECODED_EXPENSES_SQL}) GROUP BY 1),
     m AS (SELECT coalesce(key, 'null') AS k, SUM(points) AS s FROM ({DECODED_EXPENSES_SQL}) GROUP BY 1)
SELECT t.key, t.rewards_point AS total_points, CAST(d.s AS BIGINT) AS daily_sum, CAST(m.s AS BIGINT) AS monthly_sum
FROM t JOIN d ON t.key = d.k JOIN m ON t.key = m.k
"""


def balance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balances of the accounts in ``balance_requests``: key,
    account_id, rewards_point; one row per matched id."""
    return lookup_rewards(total_points(spark, data_dir), read_table(spark, data_dir, REQUESTS))


BALANCE_LOOKUP_SQL = f"""
SELECT t.key, t.account_id, t.rewards_point FROM ({TOTAL_POINTS_SQL}) t
WHERE t.key IN (SELECT account_id FROM balance_requests WHERE account_id IS NOT NULL AND account_id <> '')
"""


def monthly_top_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` record keys with the highest monthly points:
    month, rank, key, rewards_point."""
    monthly = monthly_key_balances(topic_transactions(spark, data_dir, dated=True))
    return top_keys_per_month(monthly, k)


MONTHLY_TOP_ACCOUNTS_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, key, rewards_point FROM (
  SELECT month, key, rewards_point,
         row_number() OVER (PARTITION BY month ORDER BY rewards_point DESC, key ASC) AS rank
  FROM (SELECT key, strftime(ts, '%Y-%m') AS month, CAST(SUM(points) AS BIGINT) AS rewards_point
        FROM ({DECODED_EXPENSES_SQL}) WHERE key IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balance of each record key at the end of each payload day on
    which it has records: key, date, day_points, closing_balance."""
    return closing_balances(topic_transactions(spark, data_dir, dated=True))


DAILY_CLOSING_BALANCES_SQL = f"""
SELECT key, date, day_points,
       CAST(SUM(day_points) OVER (PARTITION BY key ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS closing_balance
FROM (SELECT key, CAST(ts AS DATE) AS date, CAST(SUM(points) AS BIGINT) AS day_points
      FROM ({DECODED_EXPENSES_SQL}) WHERE key IS NOT NULL GROUP BY 1, 2)
"""


def total_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of lifetime balances: keys, min_points, p50, p90, p99, max_points."""
    return balance_quantiles(total_points(spark, data_dir))


def topic_ledger(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Running balance of ``grain`` per ``expenses`` record, in topic order within
    each balance key: partition, offset, key, points, balance_before, balance_after."""
    return rewards_ledger(topic_transactions(spark, data_dir, dated=grain.period is not None), grain)


def total_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running lifetime balance per record (keyless records skipped)."""
    return topic_ledger(spark, data_dir, TOTAL)


def daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per record within its account-day."""
    return topic_ledger(spark, data_dir, DAILY)


def monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per record within its account-month."""
    return topic_ledger(spark, data_dir, MONTHLY)


def _ledger_sql(key_expr: str, where: str) -> str:
    return f"""
SELECT "partition", "offset", bkey AS key, points,
       CAST(SUM(points) OVER w - points AS BIGINT) AS balance_before,
       CAST(SUM(points) OVER w AS BIGINT) AS balance_after
FROM (SELECT *, {key_expr} AS bkey FROM ({DECODED_EXPENSES_SQL}) {where})
WINDOW w AS (PARTITION BY bkey ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


TOTAL_LEDGER_SQL = _ledger_sql("key", "WHERE key IS NOT NULL")
DAILY_LEDGER_SQL = _ledger_sql("coalesce(key, 'null') || '#' || strftime(ts, '%Y-%m-%d')", "")
MONTHLY_LEDGER_SQL = _ledger_sql("coalesce(key, 'null') || '#' || strftime(ts, '%Y-%m')", "")
