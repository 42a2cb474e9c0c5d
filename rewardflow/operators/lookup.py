"""Balance lookups: answer requests for the lifetime balance of accounts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_rewards(totals: DataFrame, requests: DataFrame, id_column: str = "account_id") -> DataFrame:
    """Lifetime balances of the requested accounts.

    A request matches a balance only when its id equals the record key exactly
    (no trimming, case folding or Unicode normalisation). Null, empty and unknown
    ids give no row; an account requested many times gives one row. Columns:
    key, account_id (= key), rewards_point.

    Requests are reduced to distinct ids before the semi join, so a hot account
    costs one row per map task in the shuffle.
    """
    ids = (
        requests.select(F.col(id_column).alias("_id"))
        .where(F.col("_id").isNotNull() & (F.col("_id") != F.lit("")))
        .distinct()
    )
    matched = totals.join(ids, totals["key"] == ids["_id"], "left_semi")
    return matched.select("key", F.col("key").alias("account_id"), "rewards_point")


def lookup_reward(totals: DataFrame, account_ids: str | Iterable[str]) -> DataFrame:
    """Lifetime balances of one account id or a few; unknown ids give no row.

    The ids become a filter on the key, which Spark pushes into the scan of a
    stored balance table.
    """
    ids = [account_ids] if isinstance(account_ids, str) else list(account_ids)
    return totals.where(F.col("key").isin(ids)).select("key", F.col("key").alias("account_id"), "rewards_point")
