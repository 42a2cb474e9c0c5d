"""Data-quality report of the ``expenses`` topic.

Counts the records that the decoder accepts but that a reader of the balances
should know about. The nine issues, always all present (count 0 allowed):

null_key, key_differs (key text differs from the payload accountId text),
missing_transaction_id, amount_as_text (amount sent as a JSON string),
account_as_number (accountId sent as a JSON number), repeated_transaction_id
(records whose transaction id occurs in more than one record), zero_points,
negative_points, invalid_utf8 (value bytes are not valid UTF-8).

One scan: the records are aggregated per transaction id (a partial aggregate, so
the shuffle carries one row per id and map task), then summed into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.functions.columns import key_text, points, utf8_text
from rewardflow.functions.wire import TRANSACTION, or_fail, parse_once, parse_payload, transaction_is_valid

ISSUES = (
    "null_key",
    "key_differs",
    "missing_transaction_id",
    "amount_as_text",
    "account_as_number",
    "repeated_transaction_id",
    "zero_points",
    "negative_points",
    "invalid_utf8",
)

_SHAPE_SCHEMA = "accountId VARIANT, amount VARIANT"
_NUMBER_KINDS = ("BIGINT", "DOUBLE")


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def quality_report(envelope: DataFrame) -> DataFrame:
    """Issue counts of ``expenses`` envelopes: one row per issue, columns issue, records.

    Decoding is that of the balance jobs: a record they would reject fails this
    report too.
    """
    text = utf8_text("value")
    rows = envelope.select(
        "partition",
        "offset",
        key_text("key").alias("key"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("_utf8"),
        text.alias("_text"),
        parse_once(F.from_json(text, _SHAPE_SCHEMA)).alias("_s"),
    )
    rows = parse_payload(rows, F.col("_text"), TRANSACTION, "_t")
    ok = transaction_is_valid(F.col("_t"))
    err = F.format_string("undecodable expenses record at topic position partition=%s offset=%s",
                          F.col("partition"), F.col("offset"))
    pts = points(or_fail(F.col("_t.whole"), ok, err))
    account = F.col("_t.accountId")
    account_kind = F.schema_of_variant(F.col("_s.accountId"))
    flags = rows.select(
        F.col("_t.transactionId").alias("transaction_id"),
        _flag(F.col("key").isNull()).alias("null_key"),
        _flag(F.col("key").isNotNull() & (F.col("key") != account)).alias("key_differs"),
        _flag(F.col("_t.transactionId").isNull()).alias("missing_transaction_id"),
        _flag(F.schema_of_variant(F.col("_s.amount")) == F.lit("STRING")).alias("amount_as_text"),
        _flag(account_kind.isin(*_NUMBER_KINDS) | account_kind.startswith("DECIMAL")).alias("account_as_number"),
        _flag(pts == 0).alias("zero_points"),
        _flag(pts < 0).alias("negative_points"),
        _flag(~F.col("_utf8")).alias("invalid_utf8"),
    )
    summed = [c for c in ISSUES if c != "repeated_transaction_id"]
    per_id = flags.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in summed]
    )
    repeated = F.when(F.col("transaction_id").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)
    totals = per_id.agg(
        *[F.sum(c).cast("long").alias(c) for c in summed],
        F.sum(repeated).cast("long").alias("repeated_transaction_id"),
    )
    pairs = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in ISSUES)
    return totals.selectExpr(f"stack({len(ISSUES)}, {pairs}) AS (issue, records)")
