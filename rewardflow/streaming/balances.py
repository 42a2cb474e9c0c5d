"""Restartable balance streams: the ``expenses`` topic in, balance feeds out.

Each grain is its own streaming query with its own name and checkpoint, so the
grains progress and restart independently. A query keeps the balance of every
key it has seen in the state store (RocksDB by default) and, per micro-batch,
publishes the new cumulative balance of each key the batch touched. There is no
watermark: a record of any age updates its period, and periods never close.

The transformations are the batch ones (``decode_transactions``, ``balances``,
``encode_rewards``) applied to a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardflow.functions.wire import balance_is_valid, balance_payload, or_fail, parse_payload
from rewardflow.operators.accrual import balances
from rewardflow.operators.decode import decode_transactions, require_date, with_points
from rewardflow.operators.feeds import encode_rewards, latest
from rewardflow.schemas import GRAINS, Grain, grain as as_grain
from rewardflow.sources.feeds import Feed, FolderFeed, as_feed
from rewardflow.sources.topics import KafkaTopic, read_expenses

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_TRANSACTIONS = "key string, ts timestamp_ntz, account_id string, points bigint, partition int, offset bigint"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk with checkpointed changes.

    Balances keep one state row per key and period forever, more than executor
    memory holds at scale. Takes effect for queries started afterwards; a
    checkpoint keeps the provider it was created with.
    """
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def _start(records: DataFrame, feed: Feed, *, name: str, checkpoint: str, output_mode: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (
        records.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: feed.write_batch(batch, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_transactions(envelope: DataFrame, path: str, checkpoint: str, *, available_now: bool = False) -> StreamingQuery:
    """Decode a streamed ``expenses`` topic into a table of what balances need.

    Several balance streams can read it (see :func:`read_transactions`), where each would decode
    every record by itself. A restart neither repeats nor skips a record.
    """
    decoded = decode_transactions(envelope).select("key", "ts", "account_id", "points", "partition", "offset")
    writer = decoded.writeStream.format("parquet")
    writer = writer.queryName("transactions_stream").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`stream_transactions` keeps, as a stream for :func:`stream_rewards`."""
    return spark.readStream.schema(_TRANSACTIONS).parquet(path)


def stream_rewards(
    transactions: DataFrame,
    grain: Grain | str,
    sink: str | Feed | KafkaTopic,
    checkpoint: str,
    *,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the balances of ``grain`` current and publish every changed balance.

    ``transactions`` is a streaming DataFrame from :func:`decode_transactions`.
    Each micro-batch writes one record per touched key to ``sink`` (a folder, a
    :class:`KafkaTopic` or a feed object): key = balance key, value = JSON
    balance. ``checkpoint`` must be a folder of its own for this grain.
    """
    g = as_grain(grain)
    tx = require_date(transactions) if g.period else transactions
    records = encode_rewards(balances(with_points(tx), g), g)
    return _start(
        records,
        as_feed(sink),
        name=query_name or f"{g.topic}_stream",
        checkpoint=checkpoint,
        output_mode="update",
        available_now=available_now,
        processing_time=processing_time,
    )


def publish_rewards(balances_df: DataFrame, grain: Grain | str, sink: str | Feed | KafkaTopic,
                    batch_id: int = 0) -> None:
    """Publish batch balances of ``grain`` once, as keyed JSON records.

    For a folder sink the records go to ``<folder>/batch_id=<batch_id>``; writing
    the same batch id again replaces them. Streams publish through
    :func:`stream_rewards` instead.
    """
    g = as_grain(grain)
    as_feed(sink).write_batch(encode_rewards(balances_df, g), batch_id)


def run_rewards(
    spark: SparkSession,
    source: str | KafkaTopic,
    sinks: str | dict[str, str | Feed | KafkaTopic],
    checkpoint_root: str,
    *,
    grains: tuple[str, ...] = ("total", "daily", "monthly"),
    available_now: bool = False,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    rocksdb: bool = True,
) -> dict[str, StreamingQuery]:
    """The whole balance job: one ``expenses`` source, one query per grain.

    Each query reads the source on its own, so the grains keep their own offsets
    and one can be restarted without touching the others. ``sinks`` is a folder
    (each grain publishes to ``<folder>/<topic>``) or a map from grain name to
    sink. Checkpoints go to ``<checkpoint_root>/<grain>``.
    """
    if rocksdb:
        use_rocksdb_state(spark)
    queries = {}
    for name in grains:
        g = GRAINS[name]
        sink = f"{sinks.rstrip('/')}/{g.topic}" if isinstance(sinks, str) else sinks[name]
        stream = read_expenses(
            spark,
            source,
            streaming=True,
            max_files_per_trigger=max_files_per_trigger,
            max_offsets_per_trigger=max_offsets_per_trigger,
        )
        queries[name] = stream_rewards(
            decode_transactions(stream),
            g,
            sink,
            f"{checkpoint_root.rstrip('/')}/{g.name}",
            query_name=f"{g.topic}_stream",
            available_now=available_now,
            processing_time=processing_time,
        )
    return queries


def published_balances(spark: SparkSession, feed: FolderFeed | str, grain: Grain | str,
                       snapshot: str | None = None) -> DataFrame:
    """Current balances of a feed published to a folder, with the grain's columns.

    The current record of a key is the one of the latest micro-batch; a batch
    holds at most one record per key. Values are decoded strictly. ``snapshot``
    is a folder written by ``FolderFeed.snapshot``; only later batches are read.
    """
    g = as_grain(grain)
    f = FolderFeed(feed) if isinstance(feed, str) else feed
    records = parse_payload(f.read(spark, snapshot), F.col("value"), balance_payload(g), "_b")
    ok = balance_is_valid(F.col("_b"), g)
    records = records.select("key", "batch_id", or_fail(F.col("_b"), ok, f"undecodable {g.topic} record").alias("_b"))
    current = latest(records, ["key"], ["batch_id"])
    cols = [F.col("key"), F.col("_b.accountId").alias("account_id")]
    if g.period:
        cols.append(F.col(f"_b.{g.json_period}").alias(g.period))
    cols.append(F.col("_b.rewardsPoint").alias("rewards_point"))
    return current.select(*cols)
