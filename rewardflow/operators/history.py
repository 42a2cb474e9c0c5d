"""From when to when each published balance was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = ("topic", "key")


def _same_day(a: DataFrame, b: DataFrame) -> F.Column:
    """Join condition on topic, key (null equals null) and day."""
    return (a["topic"] == b["_topic"]) & a["key"].eqNullSafe(b["_key"]) & (a["day"] == b["_day"])


def balance_changes(records: DataFrame) -> DataFrame:
    """When the current balance of each key changed: topic, key, day, valid_from, rewards_point.

    ``records`` has topic, key, timestamp, partition, offset and rewards_point. Current is the
    record with the greatest (partition, offset) of those with a timestamp up to then; records
    without a timestamp never are. Each day of a key is put in order by itself and begins with
    what the days before it left, so a busy key is spread over its days.
    """
    record = F.struct("partition", "offset", "rewards_point")
    moments = records.where("timestamp is not null").groupBy(*_KEY, "timestamp").agg(F.max(record).alias("record"))
    moments = moments.withColumn("day", F.floor(F.unix_seconds("timestamp") / 86400))
    earlier_days = Window.partitionBy(*_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*_KEY, "day").agg(F.max("record").alias("last")).select(
        F.col("topic").alias("_topic"), F.col("key").alias("_key"), F.col("day").alias("_day"),
        F.max("last").over(earlier_days).alias("before"),
    )
    today = Window.partitionBy(*_KEY, "day").orderBy("timestamp")
    moments = moments.withColumn("now", F.max("record").over(today.rowsBetween(Window.unboundedPreceding, 0)))
    moments = moments.withColumn("then", F.max("record").over(today.rowsBetween(Window.unboundedPreceding, -1)))
    joined = moments.join(days, _same_day(moments, days))
    joined = joined.withColumn("now", F.greatest("now", "before")).withColumn("then", F.greatest("then", "before"))
    return joined.where("then is null or now.rewards_point != then.rewards_point").select(
        *_KEY, "day", F.col("timestamp").alias("valid_from"), "now.rewards_point"
    )


def with_ends(changes: DataFrame) -> DataFrame:
    """``balance_changes`` with ``valid_to``, the next change of the key (null for the last):
    topic, key, rewards_point, valid_from, valid_to."""
    days = changes.groupBy(*_KEY, "day").agg(F.min("valid_from").alias("first")).select(
        F.col("topic").alias("_topic"), F.col("key").alias("_key"), F.col("day").alias("_day"),
        F.lead("first").over(Window.partitionBy(*_KEY).orderBy("day")).alias("next_day"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(*_KEY, "day").orderBy("valid_from"))
    changes = changes.withColumn("following", following)
    return changes.join(days, _same_day(changes, days)).select(
        *_KEY, "rewards_point", "valid_from", F.coalesce("following", "next_day").alias("valid_to")
    )
