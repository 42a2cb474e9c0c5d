"""Decoding of topic envelopes into typed transactions and balances.

The decoders fail the query on a record they cannot read, as a stream processor
without an error handler stops on it: a value that is not exactly one JSON object,
a field that does not convert (a malformed date, an amount that is not a number), or
a missing amount or account id. The check sits inside the decoded columns, the key
included, so a record is judged before any filter drops it. The JSON is parsed once
per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.columns import key_text, points, utf8_text
from rewardflow.functions.wire import (
    TRANSACTION,
    balance_is_valid,
    balance_payload,
    or_fail,
    parse_payload,
    transaction_is_valid,
)
from rewardflow.schemas import Grain

_PASS_THROUGH = ("timestamp",)


def _record_error(what: str) -> F.Column:
    return F.format_string(
        f"{what} at topic position partition=%s offset=%s",
        F.col("partition"),
        F.col("offset"),
    )


def decode_transactions(envelope: DataFrame) -> DataFrame:
    """Typed transactions from ``expenses`` envelopes, one row per record.

    Columns: partition, offset, key (record key text, null kept), transaction_id,
    ts (payload wall-clock time, ``timestamp_ntz``; null when the payload has no
    date), account_id (payload text; numbers keep their text), amount
    (``decimal(38,18)``, rounded), points (the exact amount truncated toward zero), and
    the record ``timestamp`` when the envelope has one.
    Invalid UTF-8 bytes in the value become U+FFFD before parsing.
    """
    extra = [c for c in _PASS_THROUGH if c in envelope.columns]
    records = envelope.select("partition", "offset", key_text("key").alias("key"), "value", *extra)
    parsed = parse_payload(records, utf8_text("value"), TRANSACTION, "_tx")
    ok = transaction_is_valid(F.col("_tx"))
    err = _record_error("undecodable expenses record")
    return parsed.select(
        "partition",
        "offset",
        or_fail(F.col("key"), ok, err).alias("key"),
        or_fail(F.col("_tx.transactionId"), ok, err).alias("transaction_id"),
        or_fail(F.col("_tx.date"), ok, err).alias("ts"),
        or_fail(F.col("_tx.accountId"), ok, err).alias("account_id"),
        or_fail(F.col("_tx.amount"), ok, err).alias("amount"),
        points(or_fail(F.col("_tx.whole"), ok, err)).alias("points"),
        *extra,
    )


def require_date(tx: DataFrame) -> DataFrame:
    """Fail the query on a transaction without a date; period balances need one."""
    return tx.withColumn(
        "ts", or_fail(F.col("ts"), F.col("ts").isNotNull(), _record_error("expenses record without a date"))
    )


def with_points(tx: DataFrame) -> DataFrame:
    """Add ``points``: the amount truncated toward zero, per transaction. Decoded
    transactions have them already, taken from the exact amount."""
    return tx if "points" in tx.columns else tx.withColumn("points", points("amount"))


def transaction_points(tx: DataFrame) -> DataFrame:
    """Points earned by each decoded transaction: partition, offset, key, points."""
    return with_points(tx).select("partition", "offset", "key", "points")


def decode_rewards(envelope: DataFrame, grain: Grain, *extra: str) -> DataFrame:
    """Typed balances from the feed records of ``grain``, one row per record.

    Reads the envelopes whose topic is the grain's feed topic. Columns:
    partition, offset, key (text), account_id, the period column (``date`` or
    ``month``) for period grains, rewards_point, and the envelope's ``extra`` columns. Each record is a cumulative
    balance and is copied as it is. A value that does not decode fails the query.
    """
    feed = envelope.where(F.col("topic") == F.lit(grain.topic))
    records = feed.select("partition", "offset", key_text("key").alias("key"), "value", *extra)
    parsed = parse_payload(records, utf8_text("value"), balance_payload(grain), "_b")
    ok = balance_is_valid(F.col("_b"), grain)
    err = _record_error(f"undecodable {grain.topic} record")
    cols = [
        "partition",
        "offset",
        or_fail(F.col("key"), ok, err).alias("key"),
        or_fail(F.col("_b.accountId"), ok, err).alias("account_id"),
    ]
    if grain.period:
        cols.append(or_fail(F.col(f"_b.{grain.json_period}"), ok, err).alias(grain.period))
    cols.append(or_fail(F.col("_b.rewardsPoint"), ok, err).alias("rewards_point"))
    return parsed.select(*cols, *extra)
