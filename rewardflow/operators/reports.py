"""Reports over topics and balances: skew, activity, distributions, data quality.

Every report is a DataFrame plan of built-in operators. Rankings use a window with
a row-number limit, which Spark evaluates as a per-task top-k before the shuffle;
distinct counts run as two-level aggregates; quantiles use mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardflow.functions.columns import day_of, key_text, lateness_seconds, month_of
from rewardflow.schemas import MONTHLY

# Relative standard error of the distinct-count sketch of daily_active_accounts:
# at 2 %, 95 % of estimates fall within 4 % and a miss of 10 % is a five-sigma
# event, while the sketch stays at 4096 registers per group.
DISTINCT_RSD = 0.02
# Rank accuracy of percentile sketches: the rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10000


def busiest_keys(envelope: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` record keys with the most records.

    Columns: rank (1..k, no gaps), key, records, share (records over all records
    of the input, keyless ones included). Ties go to the smaller key (byte order).
    """
    total = envelope.agg(F.count(F.lit(1))).scalar()
    top = (
        envelope.where(F.col("key").isNotNull())
        .groupBy(key_text("key").alias("key"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("key"))
        .limit(k)
    )
    # The window only numbers the k rows that the top-k step kept.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("records"), F.asc("key"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / total).cast("double").alias("share"),
    )


def top_keys_per_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` record keys with the highest monthly points.

    Input: monthly balances with ``key_text`` (record key), month, rewards_point.
    Columns: month, rank (1..k, no gaps), key, rewards_point. Ties go to the
    smaller key (byte order).
    """
    w = Window.partitionBy("month").orderBy(F.desc("rewards_point"), F.asc("key_text"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "month",
            F.col("rank").cast("int").alias("rank"),
            F.col("key_text").alias("key"),
            "rewards_point",
        )
    )


def active_accounts_per_day(tx: DataFrame, approximate: bool = False) -> DataFrame:
    """Per payload day: accounts (distinct non-null record keys) and records.

    Keyless records count as records; their day still appears. With
    ``approximate=True`` the account count is a HyperLogLog++ estimate.
    """
    day = day_of("ts").alias("date")
    if approximate:
        accounts = F.approx_count_distinct("key", DISTINCT_RSD)
    else:
        accounts = F.count_distinct("key")
    return tx.groupBy(day).agg(
        accounts.cast("long").alias("accounts"),
        F.count(F.lit(1)).alias("records"),
    )


def balance_quantiles(totals: DataFrame) -> DataFrame:
    """Distribution of lifetime balances over keys.

    One row: keys, min_points, p50, p90, p99, max_points. Quantiles are sketch
    estimates whose rank is within 1/``PERCENTILE_ACCURACY`` of the exact rank;
    count, min and max are exact.
    """
    q = F.percentile_approx("rewards_point", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return totals.agg(
        F.count(F.lit(1)).alias("keys"),
        F.min("rewards_point").alias("min_points"),
        q.alias("_q"),
        F.max("rewards_point").alias("max_points"),
    ).select(
        "keys",
        "min_points",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_points",
    )


def with_lateness(tx: DataFrame) -> DataFrame:
    """Add ``lateness_seconds``: record time (UTC) minus payload time, in seconds."""
    return tx.withColumn("lateness_seconds", lateness_seconds("timestamp", "ts"))


def late_records(tx: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Records whose lateness exceeds ``threshold_seconds``.

    Columns: partition, offset, key, date (payload time), timestamp, lateness_seconds.
    """
    return (
        with_lateness(tx)
        .where(F.col("lateness_seconds") > threshold_seconds)
        .select("partition", "offset", "key", F.col("ts").alias("date"), "timestamp", "lateness_seconds")
    )


def lateness_by_partition(tx: DataFrame) -> DataFrame:
    """Per topic partition: records, p50 and p99 lateness (sketch), max_lateness."""
    q = F.percentile_approx("lateness_seconds", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        with_lateness(tx)
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            q.alias("_q"),
            F.max("lateness_seconds").alias("max_lateness"),
        )
        .select(
            "partition",
            "records",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p99"),
            "max_lateness",
        )
    )


def negative_balances(totals: DataFrame) -> DataFrame:
    """Keys whose lifetime balance is below zero: key, rewards_point."""
    return totals.where(F.col("rewards_point") < 0).select("key", "rewards_point")


def key_account_mismatches(tx: DataFrame) -> DataFrame:
    """Records whose record key differs from the payload account id (exact text).

    Keyless records are not listed. Columns: partition, offset, key, account_id.
    """
    return tx.where(F.col("key").isNotNull() & (F.col("key") != F.col("account_id"))).select(
        "partition", "offset", "key", "account_id"
    )


def repeated_transaction_ids(points: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more records: transaction_id, records, points."""
    return (
        points.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("points").alias("points"))
        .where(F.col("records") >= 2)
    )


def partition_positions(*envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): records, first_offset and last_offset."""
    rows = None
    for env in envelopes:
        part = env.select("topic", "partition", "offset")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def keys_in_many_partitions(envelope: DataFrame) -> DataFrame:
    """Record keys seen in two or more topic partitions: key, partitions, records.

    Two aggregates: per (key, partition), then per key. Both combine before their
    shuffle, so a hot key adds one row per partition and map task.
    """
    per_partition = (
        envelope.where(F.col("key").isNotNull())
        .groupBy(key_text("key").alias("key"), "partition")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_partition.groupBy("key")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("records"))
        .where(F.col("partitions") >= 2)
    )


def monthly_key_balances(points: DataFrame) -> DataFrame:
    """Monthly balances of non-null record keys, keeping the key text apart:
    key_text, month, rewards_point."""
    return (
        points.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("key_text"), month_of("ts").alias(MONTHLY.period))
        .agg(F.sum("points").alias("rewards_point"))
    )


def closing_balances(points: DataFrame) -> DataFrame:
    """Lifetime balance of each non-null record key at the end of each payload
    day with records: key, date, day_points, closing_balance.

    Records are first summed per key and day, so the running window over a key
    sees one row per active day, however many records the key has.
    """
    daily = (
        points.where(F.col("key").isNotNull())
        .groupBy("key", day_of("ts").alias("date"))
        .agg(F.sum("points").alias("day_points"))
    )
    w = Window.partitionBy("key").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("closing_balance", F.sum("day_points").over(w))
