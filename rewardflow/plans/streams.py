"""Stream jobs over a dataset folder, run to completion.

Each job starts its streaming queries from the earliest records of the stored
topic with an available-now trigger, waits for them, and returns what they
published, read back: the current balances of a feed, the current-record table
or the appended ledger. A run gets fresh checkpoints and outputs under the
session's shared checkpoint folder; a long-running deployment calls the
``rewardflow.streaming`` functions with fixed folders instead, so a restart
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.operators.decode import decode_transactions, with_points
from rewardflow.plans.balances import (
    DAILY_LEDGER_SQL,
    DAILY_POINTS_SQL,
    MONTHLY_LEDGER_SQL,
    MONTHLY_POINTS_SQL,
    TOTAL_LEDGER_SQL,
    TOTAL_POINTS_SQL,
)
from rewardflow.plans.common import (
    ARCHIVE,
    ARCHIVE_POINTS_SQL,
    DECODED_EXPENSES_SQL,
    DROPS,
    EXPENSES,
    POINTS_FEED,
    REQUESTS,
)
from rewardflow.plans.feeds import LATEST_TOTAL_POINTS_SQL, latest_total_points
from rewardflow.plans.intake import EXPENSE_INTAKE_SQL
from rewardflow.schemas import DAILY, GRAINS, MONTHLY, TOTAL, Grain
from rewardflow.sources.storage import new_run_dir
from rewardflow.sources.tables import read_topic_table, table_path
from rewardflow.sources.topics import stream_location
from rewardflow.streaming.balances import (
    published_balances,
    read_transactions,
    run_rewards,
    stream_rewards,
    stream_transactions,
    use_rocksdb_state,
)
from rewardflow.streaming.current import read_current_records, stream_current_records
from rewardflow.streaming.intake import published_lines, read_drops, stream_intake
from rewardflow.streaming.lookup import read_answers, read_requests, stream_answers
from rewardflow.streaming.ledger import read_ledger, stream_ledger
from rewardflow.streaming.once import read_once, stream_once


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _grain_stream(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    run = new_run_dir(spark, f"{grain.topic}_stream")
    queries = run_rewards(
        spark, table_path(data_dir, EXPENSES), f"{run}/feeds", f"{run}/checkpoints",
        grains=(grain.name,), available_now=True,
    )
    _await(queries.values())
    return published_balances(spark, f"{run}/feeds/{grain.topic}", grain)


def total_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balances kept by a stream over ``expenses`` and published to the
    ``total_points`` feed; returns the feed's current balances."""
    return _grain_stream(spark, data_dir, TOTAL)


def daily_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balances kept by a stream and published to ``daily_points``."""
    return _grain_stream(spark, data_dir, DAILY)


def monthly_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balances kept by a stream and published to ``monthly_points``."""
    return _grain_stream(spark, data_dir, MONTHLY)


TOTAL_POINTS_STREAM_SQL = TOTAL_POINTS_SQL
DAILY_POINTS_STREAM_SQL = DAILY_POINTS_SQL
MONTHLY_POINTS_STREAM_SQL = MONTHLY_POINTS_SQL


def all_grains_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three balance streams from one ``expenses`` source, as three queries
    with their own names, checkpoints and feeds; returns the union of their
    current balances: grain, key, account_id, period, rewards_point."""
    run = new_run_dir(spark, "all_grains_stream")
    queries = run_rewards(
        spark, table_path(data_dir, EXPENSES), f"{run}/feeds", f"{run}/checkpoints", available_now=True,
    )
    _await(queries.values())
    return _published(spark, f"{run}/feeds")


def _published(spark: SparkSession, feeds: str) -> DataFrame:
    """The current balances of the three feeds: grain, key, account_id, period, rewards_point."""
    parts = []
    for name, g in GRAINS.items():
        bal = published_balances(spark, f"{feeds}/{g.topic}", g)
        period = F.col(g.period).cast("string") if g.period else F.lit(None).cast("string")
        parts.append(bal.select(F.lit(name).alias("grain"), "key", "account_id", period.alias("period"), "rewards_point"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ALL_GRAINS_STREAM_SQL = f"""
SELECT 'total' AS grain, key, account_id, CAST(NULL AS VARCHAR) AS period, rewards_point FROM ({TOTAL_POINTS_SQL})
UNION ALL SELECT 'daily', key, account_id, strftime(date, '%Y-%m-%d'), rewards_point FROM ({DAILY_POINTS_SQL})
UNION ALL SELECT 'monthly', key, account_id, month, rewards_point FROM ({MONTHLY_POINTS_SQL})
"""


def migrate_to_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three balance streams begun with the typed archive and carried on with the topic.

    Each stream reads both as one source with one checkpoint, so a restart neither repeats nor
    skips a record of either. The topic is decoded once for all three. Returns grain, key, account_id, period, rewards_point. A period's
    account id is that of its last topic record, or else of its last archived one.
    """
    run, columns = new_run_dir(spark, "migrate_to_streams"), ["key", "ts", "account_id", "points", "partition", "offset"]
    use_rocksdb_state(spark)
    path = table_path(data_dir, ARCHIVE)
    archive = with_points(spark.readStream.schema(spark.read.parquet(path).schema).parquet(stream_location(path)))
    # Archived records come before all others in the order of positions.
    archive = archive.withColumn("partition", F.col("partition") - F.lit(1 << 30))
    topic = read_topic_table(spark, data_dir, EXPENSES, streaming=True)
    _await([stream_transactions(topic, f"{run}/transactions", f"{run}/checkpoints/transactions", available_now=True)])
    topic = read_transactions(spark, f"{run}/transactions")
    both = archive.select(*columns).unionByName(topic.select(*columns))
    _await([
        stream_rewards(both, g, f"{run}/feeds/{g.topic}", f"{run}/checkpoints/{name}", available_now=True)
        for name, g in GRAINS.items()
    ])
    return _published(spark, f"{run}/feeds")


_BOTH_SQL = f"""(SELECT 0 AS live, "partition", "offset", key, ts, account_id, points FROM ({ARCHIVE_POINTS_SQL})
    UNION ALL SELECT 1, "partition", "offset", key, ts, account_id, points FROM ({DECODED_EXPENSES_SQL}))"""

MIGRATE_TO_STREAMS_SQL = f"""
SELECT 'total' AS grain, key, key AS account_id, CAST(NULL AS VARCHAR) AS period, CAST(sum(points) AS BIGINT) AS rewards_point
FROM {_BOTH_SQL} WHERE key IS NOT NULL GROUP BY key
""" + "".join(
    f"""UNION ALL SELECT '{grain}', coalesce(key, 'null') || '#' || strftime(ts, '{form}'), arg_max(account_id, (live, "partition", "offset")),
       strftime(ts, '{form}'), CAST(sum(points) AS BIGINT) FROM {_BOTH_SQL} GROUP BY 2, 4
"""
    for grain, form in (("daily", "%Y-%m-%d"), ("monthly", "%Y-%m"))
)


def count_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balances kept by a stream that counts a transaction sent again within seven days
    only once: key, rewards_point, repeats, repeated_points (what the repeats would have earned)."""
    run = new_run_dir(spark, "count_once_stream")
    topic = decode_transactions(read_topic_table(spark, data_dir, EXPENSES, streaming=True))
    _await([stream_once(topic, f"{run}/tables", f"{run}/feed", f"{run}/checkpoint", available_now=True)])
    return read_once(spark, f"{run}/tables")


COUNT_ONCE_STREAM_SQL = f"""
WITH d AS (SELECT *, lag("timestamp") OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") AS previous
           FROM ({DECODED_EXPENSES_SQL}) WHERE key IS NOT NULL),
     r AS (SELECT key, points, coalesce(transaction_id IS NOT NULL AND epoch_us("timestamp") - epoch_us(previous) <= 604800000000, false) AS again FROM d)
SELECT key, CAST(sum(CASE WHEN again THEN 0 ELSE points END) AS BIGINT) AS rewards_point,
       count(*) FILTER (WHERE again) AS repeats, CAST(sum(CASE WHEN again THEN points ELSE 0 END) AS BIGINT) AS repeated_points
FROM r GROUP BY key
"""


def current_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-record table of the published feeds, kept by a stream over
    ``points_feed``: topic, key, value, partition, offset."""
    run = new_run_dir(spark, "current_points_table")
    feed = read_topic_table(spark, data_dir, POINTS_FEED, streaming=True)
    q = stream_current_records(feed, f"{run}/table", f"{run}/checkpoint", available_now=True)
    _await([q])
    return read_current_records(spark, f"{run}/table")


CURRENT_POINTS_TABLE_SQL = """
SELECT topic, decode(key) AS key, arg_max(decode(value), ("partition", "offset")) AS value,
       arg_max("partition", ("partition", "offset")) AS "partition",
       arg_max("offset", ("partition", "offset")) AS "offset"
FROM points_feed GROUP BY topic, key
"""


def _ledger_stream(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    run = new_run_dir(spark, f"{grain.name}_ledger_stream")
    source = read_topic_table(spark, data_dir, EXPENSES, streaming=True)
    q = stream_ledger(decode_transactions(source), f"{run}/ledger", f"{run}/checkpoint",
                      grain=grain, available_now=True)
    _await([q])
    return read_ledger(spark, f"{run}/ledger")


def total_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running total ledger appended by a stream over ``expenses``:
    partition, offset, key, points, balance_before, balance_after."""
    return _ledger_stream(spark, data_dir, TOTAL)


def daily_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running daily ledger appended by a stream over ``expenses``."""
    return _ledger_stream(spark, data_dir, DAILY)


def monthly_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running monthly ledger appended by a stream over ``expenses``."""
    return _ledger_stream(spark, data_dir, MONTHLY)


# With every key's records in one micro-batch, a streamed ledger equals the batch
# ledger of its grain.
TOTAL_LEDGER_STREAM_SQL = TOTAL_LEDGER_SQL
DAILY_LEDGER_STREAM_SQL = DAILY_LEDGER_SQL
MONTHLY_LEDGER_STREAM_SQL = MONTHLY_LEDGER_SQL


def expense_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner drop intake run as a restartable stream over the drop rows:
    each file line judged once on its earliest copy; returns the published good
    lines (file_name, line_no, received_at, key, value)."""
    run = new_run_dir(spark, "expense_intake_stream")
    q = stream_intake(read_drops(spark, table_path(data_dir, DROPS)), f"{run}/out", f"{run}/checkpoint",
                      available_now=True)
    _await([q])
    return published_lines(spark, f"{run}/out")


# Run over the whole drop table, the stream publishes what the batch intake does.
EXPENSE_INTAKE_STREAM_SQL = EXPENSE_INTAKE_SQL


def balance_answers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance requests answered as they stream in, from the current balances of
    the published ``total_points`` feed: request_id, account_id, requested_at,
    rewards_point (null for an id that matches no key exactly)."""
    run = new_run_dir(spark, "balance_answers_stream")
    # The feed is decoded and collapsed once, not again for every micro-batch.
    latest_total_points(spark, data_dir).write.parquet(f"{run}/balances")
    q = stream_answers(read_requests(spark, table_path(data_dir, REQUESTS)),
                       lambda: spark.read.parquet(f"{run}/balances"),
                       f"{run}/answers", f"{run}/checkpoint", available_now=True)
    _await([q])
    return read_answers(spark, f"{run}/answers")


BALANCE_ANSWERS_STREAM_SQL = f"""
SELECT r.request_id, r.account_id, timezone('UTC', r.requested_at) AS requested_at, t.rewards_point
FROM balance_requests r LEFT JOIN ({LATEST_TOTAL_POINTS_SQL}) t ON r.account_id = t.key
"""
