"""Current-record table of published feeds, kept by a restartable stream.

Each micro-batch of feed records is reduced to the latest record per (topic,
key) and upserted into the table: the table keeps, per (topic, key), the record
at the greatest (partition, offset). Values are cumulative balances and are
copied, never summed or compared.

The table is stored as one folder per micro-batch (``batch_id=<n>``) holding
that batch's latest records; a re-run batch replaces its own folder, so replays
leave the table unchanged. Reading the table keeps the greatest position per
(topic, key) across folders, which is the same upsert rule applied on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardflow.operators.feeds import latest, latest_records

TABLE_SCHEMA = "topic string, key string, value string, partition int, offset bigint, batch_id bigint"


def _upsert(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (latest_records(batch).write.mode("overwrite")
         .parquet(f"{table_path.rstrip('/')}/batch_id={int(batch_id)}"))

    return write


def stream_current_records(
    feed_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    query_name: str = "current_points_table",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of feed envelopes into the table at ``table_path``."""
    writer = (
        feed_stream.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(table_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current_records(spark: SparkSession, table_path: str, snapshot: str | None = None) -> DataFrame:
    """The current-record table: topic, key, value, partition, offset.

    Reading scans every batch folder; with ``snapshot`` (a folder written by
    :func:`snapshot_current_records`) only the batches after it are read.
    """
    rows = spark.read.schema(TABLE_SCHEMA).option("basePath", table_path).parquet(table_path)
    if snapshot is not None:
        base = spark.read.schema(TABLE_SCHEMA).parquet(snapshot)
        covered = base.agg(F.max("batch_id")).scalar()
        rows = base.unionByName(rows.where(F.col("batch_id") > F.coalesce(covered, F.lit(-1))))
    return latest(rows.drop("batch_id"), ["topic", "key"], ["partition", "offset"])


def snapshot_current_records(spark: SparkSession, table_path: str, out_path: str,
                             previous: str | None = None) -> None:
    """Write the current record of every (topic, key) to ``out_path``, a folder of
    its own, with the batch it came from, so later reads skip the batches it covers."""
    rows = spark.read.schema(TABLE_SCHEMA).option("basePath", table_path).parquet(table_path)
    if previous is not None:
        base = spark.read.schema(TABLE_SCHEMA).parquet(previous)
        covered = base.agg(F.max("batch_id")).scalar()
        rows = base.unionByName(rows.where(F.col("batch_id") > F.coalesce(covered, F.lit(-1))))
    latest(rows, ["topic", "key"], ["partition", "offset"]).select(
        "topic", "key", "value", "partition", "offset", "batch_id"
    ).write.mode("overwrite").parquet(out_path)
