"""Balances: lifetime, daily and monthly points per record key.

Input is a DataFrame of transactions with ``key``, ``account_id``, ``ts``,
``partition``, ``offset`` and ``points`` (see :func:`with_points`); it may be a
batch or a streaming DataFrame. Points of every record count: repeats, refunds,
zero amounts and late records alike. Periods never close.

Rules:

* balances follow the **record key**, never the payload account id;
* lifetime totals skip records without a key, while period balances pool them
  under the key text ``null``;
* a period balance reports the payload account id of its latest record, the one
  with the greatest topic position (partition, offset).

Every aggregate is a partial aggregate before the shuffle, so a hot key costs one
row per map task in the exchange, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.columns import balance_key, period_key_text, period_of, position
from rewardflow.schemas import DAILY, MONTHLY, TOTAL, Grain, grain as as_grain


def total_rewards(points: DataFrame) -> DataFrame:
    """Lifetime points per non-null record key: key, account_id (= key), rewards_point."""
    return (
        points.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("points").alias("rewards_point"))
        .select("key", F.col("key").alias("account_id"), "rewards_point")
    )


def period_balances(points: DataFrame, grain: Grain) -> DataFrame:
    """Points per record key and period of a period grain.

    Columns: key (``<key text>#<period>``), account_id (payload id of the latest
    record), the period column, rewards_point. Groups by the key text and the
    period; the joined balance key is built after the aggregate, so the shuffle
    carries the short key and no concatenated string.
    """
    g = as_grain(grain)
    per = g.period
    return (
        points.select(
            period_key_text("key").alias("_kt"),
            period_of(g, "ts").alias(per),
            "account_id",
            "points",
            position().alias("_pos"),
        )
        .groupBy("_kt", per)
        .agg(
            F.max_by("account_id", "_pos").alias("account_id"),
            F.sum("points").alias("rewards_point"),
        )
        .select(balance_key(g, "_kt", per).alias("key"), "account_id", per, "rewards_point")
    )


def daily_rewards(points: DataFrame) -> DataFrame:
    """Points per record key and calendar day: key, account_id, date, rewards_point."""
    return period_balances(points, DAILY)


def monthly_rewards(points: DataFrame) -> DataFrame:
    """Points per record key and calendar month: key, account_id, month, rewards_point."""
    return period_balances(points, MONTHLY)


def balances(points: DataFrame, grain: Grain | str) -> DataFrame:
    """Balances of ``grain`` ("total", "daily" or "monthly") with the grain's columns."""
    g = as_grain(grain)
    if g.period is None:
        return total_rewards(points)
    return period_balances(points, g)


def all_grain_sums(points: DataFrame) -> DataFrame:
    """Lifetime, daily and monthly point sums from one scan and one shuffle.

    Uses grouping sets, so each grain is aggregated straight from the
    transactions and none is derived from another. Columns: grain, key_text
    (record key; ``null`` text for keyless records in period grains), period
    (null for totals, ``yyyy-MM-dd`` or ``yyyy-MM``), rewards_point. Keyless
    records are left out of the totals.
    """
    prepared = points.select(
        period_key_text("key").alias("key_text"),
        F.col("key").isNull().alias("_no_key"),
        period_of(DAILY, "ts").cast("string").alias("_day"),
        period_of(MONTHLY, "ts").alias("_month"),
        "points",
    )
    sums = prepared.groupingSets(
        [["key_text", "_no_key"], ["key_text", "_day"], ["key_text", "_month"]],
        "key_text", "_no_key", "_day", "_month",
    ).agg(
        F.sum("points").alias("rewards_point"),
        F.grouping_id().alias("_gid"),
    )
    grain = (
        F.when(F.col("_gid") == 3, F.lit(TOTAL.name))
        .when(F.col("_gid") == 5, F.lit(DAILY.name))
        .otherwise(F.lit(MONTHLY.name))
    )
    return sums.where(~((F.col("_gid") == 3) & F.col("_no_key"))).select(
        grain.alias("grain"),
        "key_text",
        F.coalesce(F.col("_day"), F.col("_month")).alias("period"),
        "rewards_point",
    )


def key_by_period(points: DataFrame, grain: Grain | str) -> DataFrame:
    """Assign each transaction and its points to its balance key of a period grain.

    Columns: partition, offset, key (``<key text>#<period>``, a missing key giving
    ``null``), account_id, the period column, points.
    """
    g = as_grain(grain)
    if g.period is None:
        raise ValueError("key_by_period needs a daily or monthly grain")
    per = period_of(g, "ts")
    return points.select(
        "partition",
        "offset",
        balance_key(g, "key", per).alias("key"),
        "account_id",
        per.alias(g.period),
        "points",
    )


def key_by_day(points: DataFrame) -> DataFrame:
    """Each transaction keyed by account-day: ``<key>#yyyy-MM-dd``."""
    return key_by_period(points, DAILY)


def key_by_month(points: DataFrame) -> DataFrame:
    """Each transaction keyed by account-month: ``<key>#yyyy-MM``."""
    return key_by_period(points, MONTHLY)
