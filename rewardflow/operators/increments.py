"""Balances that are kept in a table and brought up to date in scheduled runs.

Each run has a folder with the balances after it and the topic positions that they cover. It
starts from the folder of the run before it and reads only later records. Running it again
replaces its own folder, so a run that failed half-way counts nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.columns import balance_key, period_of
from rewardflow.operators.decode import decode_transactions, require_date
from rewardflow.schemas import DAILY, MONTHLY, TOTAL

_POSITIONS = "partition int, offset bigint"
_BALANCES = (
    "grain string, key string, last struct<partition:int,offset:bigint,account_id:string>,"
    "points_added bigint, rewards_point bigint"
)


def points_by_grain(transactions: DataFrame) -> DataFrame:
    """Each transaction once for every balance that it changes: grain, key, points and ``last``,
    its position and account id. Lifetime balances skip keyless records."""
    last = F.struct("partition", "offset", "account_id").alias("last")
    keys = {g.name: balance_key(g, "key", period_of(g, "ts")) if g.period else F.col("key") for g in (TOTAL, DAILY, MONTHLY)}
    grains = F.array(*(F.struct(F.lit(name).alias("grain"), key.alias("key")) for name, key in keys.items()))
    return transactions.select(last, "points", F.inline(grains)).where(F.col("key").isNotNull())


def _between(start: dict[int, int], end: dict[int, int]) -> Column:
    """Records behind the positions ``start`` and up to ``end``; the scan skips other files."""
    ranges = [
        (F.col("partition") == p) & (F.col("offset") > start.get(p, -1)) & (F.col("offset") <= last)
        for p, last in end.items() if last > start.get(p, -1)
    ]
    return reduce(Column.__or__, ranges, F.lit(False))


def update_balances(records: DataFrame, path: str, run: int, before: Column | None = None) -> DataFrame:
    """Bring the balances at ``path`` up to date with the ``expenses`` records of a topic.

    Runs are numbered from 1. In each partition a run covers the records up to the last one
    for which ``before`` holds, or all. Returns what it changed: grain, key, account_id (that of
    the last record covered; the key for lifetime balances), points_added, rewards_point.
    """
    spark, own, earlier = records.sparkSession, f"{path}/run={run}", f"{path}/run={run - 1}"
    start = {}
    if run > 1:
        start = dict(map(tuple, spark.read.schema(_POSITIONS).parquet(f"{earlier}/positions").collect()))
    wanted = records if before is None else records.where(before)
    end = start | {
        p: max(last, start.get(p, -1)) for p, last in wanted.groupBy("partition").agg(F.max("offset")).collect()  # a row for each partition
    }
    added = points_by_grain(require_date(decode_transactions(records.where(_between(start, end)))))
    added = added.groupBy("grain", "key").agg(F.sum("points").alias("points_added"), F.max("last").alias("new_last"))
    if run > 1:
        old = spark.read.schema(_BALANCES).parquet(f"{earlier}/balances").drop("points_added")
    else:
        old = spark.createDataFrame([], _BALANCES).drop("points_added")
    total = F.coalesce("rewards_point", F.lit(0)) + F.coalesce("points_added", F.lit(0))
    merged = old.join(added, ["grain", "key"], "full").select(
        "grain", "key", F.greatest("last", "new_last").alias("last"), "points_added", total.alias("rewards_point")
    )
    merged.write.mode("overwrite").parquet(f"{own}/balances")
    spark.createDataFrame(list(end.items()), _POSITIONS).coalesce(1).write.mode("overwrite").parquet(f"{own}/positions")
    changed = spark.read.schema(_BALANCES).parquet(f"{own}/balances").where(F.col("points_added").isNotNull())
    account = F.when(F.col("grain") == TOTAL.name, F.col("key")).otherwise(F.col("last.account_id"))
    return changed.select("grain", "key", account.alias("account_id"), "points_added", "rewards_point")
