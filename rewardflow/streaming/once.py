"""Lifetime balances as a stream that counts a transaction sent again soon after only once.

A record is a repeat if the record before it with the same transaction id is at most
``within`` seconds older. The time at which each id was last seen is kept in a table, from
which ids too old to be repeated are left out as its parts are written anew. Within a
micro-batch records follow (timestamp, partition, offset); across micro-batches, the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardflow.operators.decode import with_points
from rewardflow.operators.feeds import encode_rewards
from rewardflow.schemas import TOTAL
from rewardflow.sources.feeds import Feed, as_feed
from rewardflow.sources.topics import KafkaTopic
from rewardflow.streaming.batch_state import BatchTable

WEEK = 7 * 86400


def last_seen(path: str) -> BatchTable:
    """When each transaction id was last seen."""
    return BatchTable(f"{path}/last_seen", "transaction_id string, seen timestamp", ("transaction_id",))


def balances_once(path: str) -> BatchTable:
    """Balances of the stream at ``path``, with the number and the points of repeats."""
    return BatchTable(f"{path}/balances", "key string, rewards_point bigint, repeats bigint, repeated_points bigint", ("key",))


def mark_repeats(named: DataFrame, opening: DataFrame, within: int) -> DataFrame:
    """``key``, ``points`` and ``again`` of records with a transaction id. ``opening`` tells when
    ids were last seen before. An id with very many records is put in order day by day."""
    named = named.withColumn("day", F.floor(F.unix_seconds("timestamp") / 86400))
    days = named.groupBy("transaction_id", "day").agg(F.max("timestamp").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("transaction_id").orderBy("day"))
    # One row for each id and day meets what was seen before, not one for each record.
    days = days.withColumn("earlier", earlier).join(opening, "transaction_id", "left").select(
        "transaction_id", "day", F.coalesce("earlier", "seen").alias("earlier")
    )
    today = Window.partitionBy("transaction_id", "day").orderBy("timestamp", "partition", "offset")
    found = named.withColumn("previous", F.lag("timestamp").over(today)).join(days, ["transaction_id", "day"])
    age = F.unix_micros("timestamp") - F.unix_micros(F.coalesce("previous", "earlier"))
    return found.select("key", "points", F.coalesce(age <= within * 1_000_000, F.lit(False)).alias("again"))


def add_once(rows: DataFrame, path: str, feed: Feed, batch_id: int, within: int = WEEK) -> None:
    """Count one micro-batch of transactions and publish the balances that it touches."""
    spark, ids, totals = rows.sparkSession, last_seen(path), balances_once(path)
    sums = ("rewards_point", "repeats", "repeated_points")
    rows = rows.persist()
    try:
        named = rows.where("transaction_id is not null")
        id_parts, key_parts = ids.touched(named), totals.touched(rows)
        opening = ids.before(spark, batch_id, id_parts)
        judged = mark_repeats(named, opening, within).unionByName(
            rows.where("transaction_id is null").select("key", "points", F.lit(False).alias("again"))
        )
        added = judged.groupBy("key").agg(
            F.sum(F.when(F.col("again"), 0).otherwise(F.col("points"))).alias("rewards_point"),
            F.count_if("again").alias("repeats"),
            F.sum(F.when(F.col("again"), F.col("points")).otherwise(0)).alias("repeated_points"),
        )
        before = totals.before(spark, batch_id, key_parts).select("key", *(F.col(name).alias(f"old_{name}") for name in sums))
        changed = added.join(before, "key", "left").select(
            "key", *(F.coalesce(F.col(name) + F.col(f"old_{name}"), name, f"old_{name}").alias(name) for name in sums)
        ).persist()
        totals.write(changed, batch_id, key_parts)
        feed.write_batch(encode_rewards(changed.withColumn("account_id", F.col("key")), TOTAL), batch_id)
        changed.unpersist()
        seen = named.groupBy("transaction_id").agg(F.max("timestamp").alias("now")).join(opening, "transaction_id", "left")
        newest = rows.agg(F.max(F.unix_seconds("timestamp"))).first()[0]
        ids.write(seen.select("transaction_id", F.greatest("now", "seen").alias("seen")), batch_id, id_parts,
                  keep=F.unix_seconds("seen") >= F.lit((newest or 0) - within))
    finally:
        rows.unpersist()


def stream_once(transactions: DataFrame, path: str, sink: str | Feed | KafkaTopic, checkpoint: str, *,
                within: int = WEEK, query_name: str = "count_once_stream", available_now: bool = False,
                processing_time: str | None = None) -> StreamingQuery:
    """Keep lifetime balances without repeats and publish every changed one to ``sink``.

    ``transactions`` is a streaming DataFrame from ``decode_transactions``; records without a key
    are skipped. The stream keeps its tables under ``path``; read them with ``read_once``.
    """
    rows = with_points(transactions).where(F.col("key").isNotNull()).select(
        "transaction_id", "key", "timestamp", "partition", "offset", "points"
    )
    feed = as_feed(sink)
    writer = rows.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: add_once(batch, path.rstrip("/"), feed, batch_id, within)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_once(spark: SparkSession, path: str) -> DataFrame:
    """The balances of such a stream: key, rewards_point, repeats, repeated_points."""
    return balances_once(path.rstrip("/")).current(spark)
