"""Transactions that correct balances, which can be changed through the topic only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.columns import day_of


def counted_points(transactions: DataFrame) -> DataFrame:
    """Where the points of each transaction id counted: transaction_id, key, date, points, and
    ``first``, the earliest of those records by (timestamp, partition, offset)."""
    named = transactions.where("transaction_id is not null").withColumn("date", day_of("ts"))
    first = F.min(F.struct("timestamp", "partition", "offset", "account_id", "date", "points"))
    return named.groupBy("transaction_id", "key", "date").agg(F.sum("points").alias("points"), first.alias("first"))


def corrections(counted: DataFrame) -> DataFrame:
    """What to add so that each transaction counts once, with its first record, for the account
    and day in that record: transaction_id, key, date, account_id, points (never 0).

    ``counted`` comes from ``counted_points``. Transactions that are right give no row.
    """
    firsts = counted.groupBy("transaction_id").agg(F.min("first").alias("first")).select("transaction_id", "first.*")
    due = firsts.select("transaction_id", F.col("account_id").alias("key"), "date", "points")
    taken = counted.select("transaction_id", "key", "date", (-F.col("points")).alias("points"))
    wrong = due.unionByName(taken).groupBy("transaction_id", "key", "date").agg(F.sum("points").alias("points")).where("points != 0")
    return wrong.join(firsts.select("transaction_id", "account_id"), "transaction_id").select(
        "transaction_id", "key", "date", "account_id", "points"
    )
