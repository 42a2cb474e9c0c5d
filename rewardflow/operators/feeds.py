"""Feed operators: encode records, collapse update feeds, find repeated records.

A balance feed carries the new cumulative balance of a key on every update, not a
delta. Reading it back means keeping the latest record of each key, never a sum or
a maximum of balances (a refund lowers a balance; an unchanged balance repeats).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.columns import key_text
from rewardflow.functions.wire import encode_balance, encode_transaction
from rewardflow.schemas import Grain, grain as as_grain


def encode_rewards(balances: DataFrame, grain: Grain | str) -> DataFrame:
    """Keyed JSON records of balances: key (balance key) and value (JSON text)."""
    g = as_grain(grain)
    return balances.select("key", encode_balance(g).alias("value"))


def encode_transactions(tx: DataFrame) -> DataFrame:
    """Keyed JSON transaction records, one per row, ready to replay into a topic.

    key is the record key (null kept); value is
    ``{"transactionId":…,"date":"yyyy-MM-dd HH:mm:ss","accountId":…,"amount":…}``.
    """
    return tx.select("key", encode_transaction().alias("value"))


def latest(df: DataFrame, keys: list[str], order: list[str] | Column) -> DataFrame:
    """Keep, per group of ``keys``, the row with the greatest ``order``.

    ``order`` names the ordering columns (compared left to right) or is a
    column. Runs as one aggregate with a partial step before the shuffle.
    """
    order_col = F.struct(*[F.col(c) for c in order]) if isinstance(order, list) else order
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, order_col).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def latest_rewards(decoded: DataFrame, grain: Grain | str, order: list[str] | None = None) -> DataFrame:
    """Current balance per key of a decoded feed (see ``decode_rewards``).

    The current record is the one at the greatest position, (partition, offset)
    by default; for a feed stored per micro-batch, pass ``["batch_id"]``.
    Returns the grain's balance columns.
    """
    g = as_grain(grain)
    order = order or ["partition", "offset"]
    cols = [c for c in g.columns if c != "key"]
    picked = latest(decoded.select("key", *cols, *order), ["key"], order)
    return picked.select(*g.columns)


def latest_records(envelope: DataFrame) -> DataFrame:
    """The current record per (topic, key) of topic envelopes.

    Columns: topic, key (text), value (text), partition, offset; the current
    record is the one with the greatest (partition, offset). Values are copied,
    never combined.
    """
    records = envelope.select(
        "topic",
        key_text("key").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
    )
    return latest(records, ["topic", "key"], ["partition", "offset"])


def repeated_records(envelope: DataFrame) -> DataFrame:
    """Records published more than once with the same bytes of key and value.

    One row per (topic, key, value) seen at two or more positions: topic, key and
    value as text, copies, first_offset and last_offset.
    """
    return (
        envelope.groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "topic",
            key_text("key").alias("key"),
            F.col("value").cast("string").alias("value"),
            "copies",
            "first_offset",
            "last_offset",
        )
    )
