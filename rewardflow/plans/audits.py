"""Audits and repairs: balances restated, compared and published again, and one complete
archive of transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardflow.functions.columns import balance_key, month_of
from rewardflow.functions.wire import encode_transaction
from rewardflow.operators.accrual import balances
from rewardflow.operators.decode import decode_rewards, decode_transactions, require_date, with_points
from rewardflow.operators.feeds import encode_rewards, latest_rewards
from rewardflow.plans.balances import (
    DAILY_POINTS_BACKFILL_SQL,
    LIFETIME_TOTAL_POINTS_SQL,
    MONTHLY_POINTS_BACKFILL_SQL,
    TOTAL_POINTS_BACKFILL_SQL,
    lifetime_total_points,
)
from rewardflow.plans.common import (
    ARCHIVE,
    DECODED_EXPENSES_SQL,
    REQUESTS,
    archive_transactions,
    points_feed,
    topic_transactions,
)
from rewardflow.plans.landing import LAND_EXPENSES_SQL
from rewardflow.schemas import GRAINS, MONTHLY, TOTAL, TRANSACTION_SCHEMA
from rewardflow.sources.feeds import FolderFeed
from rewardflow.sources.storage import dataset_dir, write_table
from rewardflow.sources.tables import read_table

_DAY = 86400


def replay_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances of the archive beside those of the archive sent through the topic's JSON.

    Every archive row is encoded as a topic record and decoded again. One row per grain and
    balance key of either side: grain, key, backfill_account_id, replay_account_id,
    backfill_points, replay_points. The two sides should always agree.
    """
    archive = archive_transactions(spark, data_dir)
    records = archive.select(
        "partition", "offset", F.col("key").cast("binary").alias("key"), encode_transaction().cast("binary").alias("value")
    )
    replayed = with_points(require_date(decode_transactions(records)))
    sides = []
    for name, grain in GRAINS.items():
        before = balances(archive, grain).select(
            "key", F.col("account_id").alias("backfill_account_id"), F.col("rewards_point").alias("backfill_points")
        )
        after = balances(replayed, grain).select(
            "key", F.col("account_id").alias("replay_account_id"), F.col("rewards_point").alias("replay_points")
        )
        sides.append(
            before.join(after, "key", "full").select(
                F.lit(name).alias("grain"), "key", "backfill_account_id", "replay_account_id", "backfill_points", "replay_points"
            )
        )
    return reduce(DataFrame.unionByName, sides)


REPLAY_ROUND_TRIP_SQL = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, key, account_id AS backfill_account_id, account_id AS replay_account_id,
    rewards_point AS backfill_points, rewards_point AS replay_points FROM ({sql})"""
    for grain, sql in [
        ("total", TOTAL_POINTS_BACKFILL_SQL),
        ("daily", DAILY_POINTS_BACKFILL_SQL),
        ("monthly", MONTHLY_POINTS_BACKFILL_SQL),
    ]
)


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balances that changed after their month had ended (UTC).

    Per balance key with a record that reached the topic late: key, month, points_at_end,
    late_records, late_points, rewards_point.
    """
    tx = topic_transactions(spark, data_dir, dated=True)
    first_day = F.trunc(F.col("ts").cast("date"), "month")
    late = F.unix_seconds("timestamp") >= F.unix_date(F.add_months(first_day, 1)).cast("long") * _DAY
    rows = tx.select(balance_key(MONTHLY, "key", month_of("ts")).alias("key"), month_of("ts").alias("month"), "points", late.alias("late"))
    sums = rows.groupBy("key", "month").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("points"))), F.lit(0)).cast("long").alias("points_at_end"),
        F.count_if("late").alias("late_records"),
        F.sum(F.when(F.col("late"), F.col("points"))).alias("late_points"),
        F.sum("points").alias("rewards_point"),
    )
    return sums.where(F.col("late_records") > 0)


RESTATED_MONTHS_SQL = f"""
WITH r AS (SELECT coalesce(key, 'null') || '#' || strftime(ts, '%Y-%m') AS key, strftime(ts, '%Y-%m') AS month, points,
                  timezone('UTC', "timestamp") >= date_trunc('month', ts) + INTERVAL 1 MONTH AS late
           FROM ({DECODED_EXPENSES_SQL}))
SELECT key, month, CAST(coalesce(sum(points) FILTER (WHERE NOT late), 0) AS BIGINT) AS points_at_end,
       count(*) FILTER (WHERE late) AS late_records, CAST(sum(points) FILTER (WHERE late) AS BIGINT) AS late_points,
       CAST(sum(points) AS BIGINT) AS rewards_point
FROM r GROUP BY key, month HAVING count(*) FILTER (WHERE late) > 0
"""


def balance_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published lifetime balance that was current when each request was made.

    Per request: request_id, account_id, requested_at, rewards_point and published_at, both
    null if nothing had been published for exactly that id. Requests and balances are put in
    time order day by day, and each day begins with what the days before it left, so an
    account with very many of them is spread over its days.
    """
    published = decode_rewards(points_feed(spark, data_dir), TOTAL, "timestamp").select(
        F.col("key").alias("account_id"), F.col("timestamp").alias("at"), F.lit(0).alias("is_request"),
        F.lit(None).cast("long").alias("request_id"),
        F.struct("partition", "offset", "rewards_point", F.col("timestamp").alias("published_at")).alias("balance"),
    )
    requests = read_table(spark, data_dir, REQUESTS).dropDuplicates(["request_id"])
    asked = requests.select("account_id", F.col("requested_at").alias("at"), F.lit(1).alias("is_request"), "request_id")
    events = published.unionByName(asked, allowMissingColumns=True).withColumn("day", F.floor(F.unix_seconds("at") / _DAY))
    so_far = Window.partitionBy("account_id", "day").orderBy("at", "is_request").rowsBetween(Window.unboundedPreceding, 0)
    today = events.withColumn("today", F.max("balance").over(so_far)).where(F.col("is_request") == 1)
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("account_id", "day").agg(F.max("balance").alias("last")).select(
        F.col("account_id").alias("_id"), F.col("day").alias("_day"), F.max("last").over(earlier).alias("before")
    )
    found = today.join(days, (F.col("account_id") == F.col("_id")) & (F.col("day") == F.col("_day")), "left")
    answer = F.when(F.col("before").isNull() | (F.col("today") > F.col("before")), F.col("today")).otherwise(F.col("before"))
    return found.withColumn("answer", answer).select(
        "request_id", "account_id", F.col("at").alias("requested_at"), "answer.rewards_point", "answer.published_at"
    )


BALANCE_AT_REQUEST_SQL = """
WITH f AS (SELECT decode(key) AS key, "timestamp" AS t, "partition" AS p, "offset" AS o,
                  CAST(json_extract_string(decode(value), '$.rewardsPoint') AS BIGINT) AS points
           FROM points_feed WHERE topic = 'total_points'),
     r AS (SELECT DISTINCT request_id, account_id, requested_at FROM balance_requests)
SELECT r.request_id, r.account_id, timezone('UTC', r.requested_at) AS requested_at,
       arg_max(f.points, (f.p, f.o)) AS rewards_point, timezone('UTC', arg_max(f.t, (f.p, f.o))) AS published_at
FROM r LEFT JOIN f ON r.account_id = f.key AND f.t <= r.requested_at GROUP BY ALL
"""


def extend_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive and the topic in one table, each topic position once.

    Where both hold a position, the archive's row stays. Written as a table, which another
    run over the same dataset replaces, and returned as read back.
    """
    return _extended_archive(spark, data_dir).select(*TRANSACTION_SCHEMA.fieldNames())


def _extended_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended archive with the points of each record, which a rounded amount can't give."""
    schema = T.StructType([*TRANSACTION_SCHEMA.fields, T.StructField("points", T.LongType())])
    columns = schema.fieldNames()
    archive = archive_transactions(spark, data_dir).withColumn("amount", F.col("amount").cast("decimal(38,18)"))
    topic = topic_transactions(spark, data_dir, dated=True)
    rows = archive.select(*columns, F.lit(0).alias("from_topic")).unionByName(topic.select(*columns, F.lit(1).alias("from_topic")))
    kept = rows.groupBy("partition", "offset").agg(F.min_by(F.struct(*columns[2:]), "from_topic").alias("row"))
    path = dataset_dir(spark, data_dir, "tables", "extended_archive")
    write_table(kept.select("partition", "offset", "row.*"), path)
    return spark.read.schema(schema).parquet(path)


EXTEND_ARCHIVE_SQL = f"""
SELECT DISTINCT "partition", "offset", key, transaction_id, ts, account_id, CAST(amount AS DECIMAL(38, 18)) AS amount
FROM card_transactions
UNION ALL SELECT "partition", "offset", key, transaction_id, ts, account_id, amount FROM ({LAND_EXPENSES_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM card_transactions c WHERE c."partition" = e."partition" AND c."offset" = e."offset")
"""


def corrected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime balances with each transaction counted once and credited to its payload
    account, beside the balances as the streams count them.

    A transaction sent several times counts with its first record. Per text that is a record
    key or an account id: account_id, counted_points, correct_points, difference.
    """
    records = _extended_archive(spark, data_dir).select(
        "transaction_id", "account_id", F.struct("partition", "offset").alias("place"), "points"
    )
    sent_again = records.where("transaction_id is not null").groupBy("transaction_id").agg(
        F.min_by(F.struct("account_id", "points"), "place").alias("first")
    )
    once = sent_again.select("first.*").unionByName(records.where("transaction_id is null").select("account_id", "points"))
    zero = F.lit(0).cast("long")
    counted = lifetime_total_points(spark, data_dir).select(F.col("key").alias("account_id"), F.col("rewards_point").alias("counted"), zero.alias("correct"))
    correct = once.select("account_id", zero.alias("counted"), F.col("points").alias("correct"))
    named = records.select("account_id", zero.alias("counted"), zero.alias("correct"))
    sums = counted.unionByName(correct).unionByName(named).groupBy("account_id").agg(
        F.sum("counted").alias("counted_points"), F.sum("correct").alias("correct_points")
    )
    return sums.withColumn("difference", F.col("correct_points") - F.col("counted_points"))


CORRECTED_POINTS_SQL = f"""
WITH r AS (SELECT *, CAST(trunc(amount) AS BIGINT) AS points FROM ({EXTEND_ARCHIVE_SQL})),
     once AS (SELECT arg_min(account_id, ("partition", "offset")) AS account_id, arg_min(points, ("partition", "offset")) AS points
              FROM r WHERE transaction_id IS NOT NULL GROUP BY transaction_id
              UNION ALL SELECT account_id, points FROM r WHERE transaction_id IS NULL),
     n AS (SELECT account_id FROM r UNION SELECT key FROM ({LIFETIME_TOTAL_POINTS_SQL})),
     c AS (SELECT account_id, sum(points) AS p FROM once GROUP BY 1),
     l AS ({LIFETIME_TOTAL_POINTS_SQL})
SELECT n.account_id, CAST(coalesce(l.rewards_point, 0) AS BIGINT) AS counted_points,
       CAST(coalesce(c.p, 0) AS BIGINT) AS correct_points,
       CAST(coalesce(c.p, 0) - coalesce(l.rewards_point, 0) AS BIGINT) AS difference
FROM n LEFT JOIN l ON n.account_id = l.key LEFT JOIN c ON n.account_id = c.account_id
"""


def backfill_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every balance whose published record is missing or wrong.

    All balances are computed again from the topic and compared with the current record of
    their key in each feed. The records to mend go to one feed folder per topic, which
    another run over the same dataset replaces; returned are topic, key, value.
    """
    tx = topic_transactions(spark, data_dir, dated=True)
    mended = []
    for grain in GRAINS.values():
        published = latest_rewards(decode_rewards(points_feed(spark, data_dir), grain), grain).select(*grain.columns)
        wrong = balances(tx, grain).select(*grain.columns).join(
            published, list(grain.columns), "left_anti"
        )
        feed = FolderFeed(dataset_dir(spark, data_dir, "mended_feeds", grain.topic))
        feed.write_batch(encode_rewards(wrong, grain), 0)
        mended.append(feed.read(spark).select(F.lit(grain.topic).alias("topic"), "key", "value"))
    return reduce(DataFrame.unionByName, mended)
