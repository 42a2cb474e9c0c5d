"""Jobs that mend or rewrite what the topics hold, and the history of published balances."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.functions.columns import key_text
from rewardflow.operators.corrections import corrections, counted_points
from rewardflow.operators.decode import decode_rewards
from rewardflow.operators.feeds import encode_transactions
from rewardflow.operators.history import balance_changes, with_ends
from rewardflow.operators.repartition import repartition_records
from rewardflow.plans.common import DECODED_EXPENSES_SQL, expenses, points_feed, topic_transactions
from rewardflow.schemas import GRAINS
from rewardflow.sources.feeds import FolderFeed
from rewardflow.sources.storage import dataset_dir, new_run_dir, write_table

#: Partitions of the topic that ``repartition_topic`` writes.
NEW_PARTITIONS = 32


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table at ``path`` and read back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each published balance was current, kept as a table that another run
    replaces: topic, key, rewards_point, valid_from, valid_to (null for the current one).

    A balance published again unchanged stays in its row, and records that arrived after a
    later one of their key leave no trace.
    """
    feed = points_feed(spark, data_dir)
    records = reduce(DataFrame.unionByName, (
        decode_rewards(feed, grain, "timestamp").select(
            F.lit(grain.topic).alias("topic"), "key", "timestamp", "partition", "offset", "rewards_point"
        )
        for grain in GRAINS.values()
    ))
    changes = _stored(balance_changes(records), f"{new_run_dir(spark, 'balance_history')}/changes")
    return _stored(with_ends(changes), dataset_dir(spark, data_dir, "tables", "balance_history"))


BALANCE_HISTORY_SQL = """
WITH f AS (SELECT topic, decode(key) AS key, "timestamp" AS t,
                  max(("partition", "offset", CAST(json_extract_string(decode(value), '$.rewardsPoint') AS BIGINT))) AS record
           FROM points_feed WHERE "timestamp" IS NOT NULL GROUP BY ALL),
     c AS (SELECT topic, key, t, (max(record) OVER (PARTITION BY topic, key ORDER BY t))[3] AS points FROM f),
     s AS (SELECT *, lag(points) OVER (PARTITION BY topic, key ORDER BY t) AS before FROM c)
SELECT topic, key, points AS rewards_point, timezone('UTC', t) AS valid_from,
       timezone('UTC', lead(t) OVER (PARTITION BY topic, key ORDER BY t)) AS valid_to
FROM s WHERE before IS DISTINCT FROM points
"""


def correct_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions which make all balances count each transaction once, for its
    payload account: transaction_id, key, date, account_id, points.

    They go to a feed folder that another run replaces. With them in the topic, a further run
    finds nothing to correct.
    """
    counted = counted_points(topic_transactions(spark, data_dir, dated=True))
    counted = _stored(counted, f"{new_run_dir(spark, 'correct_balances')}/counted")
    rows = _stored(corrections(counted), dataset_dir(spark, data_dir, "tables", "corrections"))
    records = rows.select("key", "transaction_id", F.col("date").cast("timestamp_ntz").alias("ts"), "account_id", F.col("points").alias("amount"))
    FolderFeed(dataset_dir(spark, data_dir, "corrections")).write_batch(encode_transactions(records), 0)
    return rows


CORRECT_BALANCES_SQL = f"""
WITH d AS (SELECT *, CAST(ts AS DATE) AS date, ("timestamp", "partition", "offset") AS place
           FROM ({DECODED_EXPENSES_SQL}) WHERE transaction_id IS NOT NULL),
     f AS (SELECT transaction_id, arg_min(account_id, place) AS account_id, arg_min(date, place) AS date,
                  arg_min(points, place) AS points FROM d GROUP BY 1),
     s AS (SELECT transaction_id, key, date, -points AS p FROM d
           UNION ALL SELECT transaction_id, account_id, date, points FROM f)
SELECT s.transaction_id, s.key, s.date, f.account_id, CAST(sum(s.p) AS BIGINT) AS points
FROM s JOIN f USING (transaction_id) GROUP BY ALL HAVING sum(s.p) != 0
"""


def repartition_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topic into one with 32 partitions in which each key has a single one.

    The copy is a topic table that another run replaces; its values are the same bytes. Returns
    where each record went: source_partition, source_offset, key, partition, offset.
    """
    copy = repartition_records(expenses(spark, data_dir), NEW_PARTITIONS)
    return _stored(copy, dataset_dir(spark, data_dir, "tables", "repartitioned_expenses")).select(
        "source_partition", "source_offset", key_text("key").alias("key"), "partition", "offset"
    )
