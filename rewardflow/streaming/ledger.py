"""Running ledgers as streams: one row per record, appended as the ``expenses``
topic streams in, for any grain (lifetime, daily or monthly balance keys).

Each micro-batch gets its running balances from the batch ledger's segmented sums,
which split the records of a busy key over many tasks, and adds the balance that each
key had after the batches before it. Those balances are kept as a table beside the
ledger, of which a micro-batch reads the parts that its keys belong to. Within a micro-batch the records of a key follow topic order, (partition,
offset); across micro-batches the order in which the stream delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardflow.functions.columns import balance_key, period_of
from rewardflow.operators.decode import require_date, with_points
from rewardflow.operators.ledger import running_balance
from rewardflow.schemas import TOTAL, Grain, grain as as_grain
from rewardflow.streaming.batch_state import BatchTable

LEDGER_SCHEMA = (
    "partition int, offset bigint, key string, points bigint, balance_before bigint, balance_after bigint"
)


def keyed_points(transactions: DataFrame, grain: Grain | str) -> DataFrame:
    """The points of each transaction under its balance key.

    Lifetime ledgers skip keyless records; period ledgers key records as
    ``<key text>#<period>`` with ``null`` for a missing key, and fail on a record
    without a date.
    """
    g = as_grain(grain)
    if g.period is None:
        return with_points(transactions).where(F.col("key").isNotNull()).select("partition", "offset", "key", "points")
    return with_points(require_date(transactions)).select(
        "partition", "offset", balance_key(g, "key", period_of(g, "ts")).alias("key"), "points"
    )


def opening_balances(path: str) -> BatchTable:
    """The balance of each key of the ledger at ``path`` after its last micro-batch."""
    return BatchTable(f"{path}/balances", "key string, balance bigint", ("key",))


def append_ledger(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch of keyed points to the ledger at ``path``."""
    spark, table = rows.sparkSession, opening_balances(path)
    rows = rows.persist()
    try:
        parts = table.touched(rows)
        opening = table.before(spark, batch_id, parts)
        start = F.coalesce("balance", F.lit(0))
        ledger = running_balance(rows, ["key"]).join(opening, "key", "left").select(
            "partition", "offset", "key", "points",
            (F.col("balance_before") + start).alias("balance_before"),
            (F.col("balance_after") + start).alias("balance_after"),
        )
        ledger.write.mode("overwrite").parquet(f"{path}/ledger/batch_id={batch_id}")
        added = rows.groupBy("key").agg(F.sum("points").alias("added"))
        table.write(added.join(opening, "key", "left").select("key", (F.col("added") + start).alias("balance")), batch_id, parts)
    finally:
        rows.unpersist()


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a ledger: partition, offset, key, points, balance_before, balance_after."""
    rows = spark.read.schema(f"{LEDGER_SCHEMA}, batch_id bigint").option("basePath", f"{path}/ledger")
    return rows.parquet(f"{path}/ledger").drop("batch_id")


def stream_ledger(
    transactions: DataFrame,
    path: str,
    checkpoint: str,
    *,
    grain: Grain | str = TOTAL,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the running ledger of ``grain`` of a transaction stream to the ledger at ``path``.

    Read the source with a bound on each micro-batch (``maxOffsetsPerTrigger`` for Kafka,
    ``maxFilesPerTrigger`` for files) to have the first rows soon.
    """
    g = as_grain(grain)
    writer = (
        keyed_points(transactions, g)
        .writeStream.queryName(query_name or f"{g.name}_ledger_stream")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch_id: append_ledger(rows, path.rstrip("/"), batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
