"""Feed jobs: encode archive balances, decode and collapse published feeds,
find repeated feed records, reconcile a feed with the topic.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL over the dataset tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.operators.accrual import balances
from rewardflow.operators.decode import decode_rewards
from rewardflow.operators.feeds import encode_rewards, latest_rewards, repeated_records
from rewardflow.plans.balances import (
    DAILY_POINTS_BACKFILL_SQL,
    MONTHLY_POINTS_BACKFILL_SQL,
    TOTAL_POINTS_BACKFILL_SQL,
    TOTAL_POINTS_SQL,
    total_points,
)
from rewardflow.plans.common import archive_transactions, points_feed
from rewardflow.schemas import DAILY, MONTHLY, TOTAL, Grain


def encode_points(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Balances of ``grain`` over the archive as keyed JSON feed records: key, value."""
    return encode_rewards(balances(archive_transactions(spark, data_dir), grain), grain)


def encode_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lifetime balances as ``total_points`` records."""
    return encode_points(spark, data_dir, TOTAL)


def encode_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive daily balances as ``daily_points`` records."""
    return encode_points(spark, data_dir, DAILY)


def encode_monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive monthly balances as ``monthly_points`` records."""
    return encode_points(spark, data_dir, MONTHLY)


ENCODE_TOTAL_POINTS_SQL = f"""
SELECT key, '{{"accountId":' || to_json(account_id) || ',"rewardsPoint":' || CAST(rewards_point AS VARCHAR) || '}}' AS value
FROM ({TOTAL_POINTS_BACKFILL_SQL})
"""
ENCODE_DAILY_POINTS_SQL = f"""
SELECT key, '{{"accountId":' || to_json(account_id) || ',"date":"' || strftime(date, '%Y-%m-%d')
       || '","rewardsPoint":' || CAST(rewards_point AS VARCHAR) || '}}' AS value
FROM ({DAILY_POINTS_BACKFILL_SQL})
"""
ENCODE_MONTHLY_POINTS_SQL = f"""
SELECT key, '{{"accountId":' || to_json(account_id) || ',"month":"' || month
       || '","rewardsPoint":' || CAST(rewards_point AS VARCHAR) || '}}' AS value
FROM ({MONTHLY_POINTS_BACKFILL_SQL})
"""


def decode_points(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Feed records of ``grain`` as typed balances, one row per record."""
    return decode_rewards(points_feed(spark, data_dir), grain)


def decode_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``total_points`` records: partition, offset, key, account_id, rewards_point."""
    return decode_points(spark, data_dir, TOTAL)


def decode_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``daily_points`` records: partition, offset, key, account_id, date, rewards_point."""
    return decode_points(spark, data_dir, DAILY)


def decode_monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``monthly_points`` records: partition, offset, key, account_id, month, rewards_point."""
    return decode_points(spark, data_dir, MONTHLY)


def _decode_sql(topic: str, period: str) -> str:
    return f"""
SELECT "partition", "offset", decode(key) AS key, json_extract_string(v, '$.accountId') AS account_id,
       {period}CAST(json_extract(v, '$.rewardsPoint') AS BIGINT) AS rewards_point
FROM (SELECT *, decode(value) AS v FROM points_feed WHERE topic = '{topic}')
"""


DECODE_TOTAL_POINTS_SQL = _decode_sql(TOTAL.topic, "")
DECODE_DAILY_POINTS_SQL = _decode_sql(DAILY.topic, "CAST(json_extract_string(v, '$.date') AS DATE) AS date, ")
DECODE_MONTHLY_POINTS_SQL = _decode_sql(MONTHLY.topic, "json_extract_string(v, '$.month') AS month, ")


def latest_points(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Current balance per key of the ``grain`` feed: the record at the greatest
    (partition, offset)."""
    return latest_rewards(decode_points(spark, data_dir, grain), grain)


def latest_total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lifetime balance per key: key, account_id, rewards_point."""
    return latest_points(spark, data_dir, TOTAL)


def latest_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily balance per key: key, account_id, date, rewards_point."""
    return latest_points(spark, data_dir, DAILY)


def latest_monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current monthly balance per key: key, account_id, month, rewards_point."""
    return latest_points(spark, data_dir, MONTHLY)


def _latest_sql(decoded: str, cols: str) -> str:
    return f"""
SELECT key, {", ".join(f"arg_max({c}, (\"partition\", \"offset\")) AS {c}" for c in cols.split())}
FROM ({decoded}) GROUP BY key
"""


LATEST_TOTAL_POINTS_SQL = _latest_sql(DECODE_TOTAL_POINTS_SQL, "account_id rewards_point")
LATEST_DAILY_POINTS_SQL = _latest_sql(DECODE_DAILY_POINTS_SQL, "account_id date rewards_point")
LATEST_MONTHLY_POINTS_SQL = _latest_sql(DECODE_MONTHLY_POINTS_SQL, "account_id month rewards_point")


def feed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records published at two or more positions with the same key and
    value: topic, key, value, copies, first_offset, last_offset."""
    return repeated_records(points_feed(spark, data_dir))


FEED_REPEATS_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value, count(*) AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM points_feed GROUP BY topic, key, value HAVING count(*) >= 2
"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published lifetime balance per key against the balance recomputed
    from the topic: key, published, recomputed, status (match, differs,
    only_published, only_recomputed).

    Both sides are aggregates by key, so the full outer join reuses their
    partitioning and adds no shuffle.
    """
    published = latest_total_points(spark, data_dir).select("key", F.col("rewards_point").alias("published"))
    recomputed = total_points(spark, data_dir).select("key", F.col("rewards_point").alias("recomputed"))
    joined = published.join(recomputed, "key", "full_outer")
    status = (
        F.when(F.col("published").isNull(), F.lit("only_recomputed"))
        .when(F.col("recomputed").isNull(), F.lit("only_published"))
        .when(F.col("published") == F.col("recomputed"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select("key", "published", "recomputed", status.alias("status"))


FEED_RECONCILIATION_SQL = f"""
WITH p AS ({LATEST_TOTAL_POINTS_SQL}), r AS ({TOTAL_POINTS_SQL})
SELECT coalesce(p.key, r.key) AS key, p.rewards_point AS published, r.rewards_point AS recomputed,
       CASE WHEN p.key IS NULL THEN 'only_recomputed' WHEN r.key IS NULL THEN 'only_published'
            WHEN p.rewards_point = r.rewards_point THEN 'match' ELSE 'differs' END AS status
FROM p FULL OUTER JOIN r ON p.key = r.key
"""
