"""Balance requests answered as they arrive.

A stream of requests is joined to a table of current lifetime balances (for
example the collapsed ``total_points`` feed). The balance side is built afresh
for every micro-batch by a function the caller passes, so answers follow balances
published after the stream started (a DataFrame over files keeps the file list it
was created with). Each request row gets one answer row; an id that matches no
key exactly (including null and empty ids) is answered with a null balance.
Answers are written per micro-batch (``<out>/batch_id=<n>``), so a replayed batch
replaces its own answers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardflow.sources.topics import stream_location

REQUEST_SCHEMA = "request_id bigint, account_id string, requested_at timestamp"


def read_requests(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """New balance requests of a folder (or of one ``.parquet`` file) as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(source))


def answer_requests(requests: DataFrame, balances: DataFrame) -> DataFrame:
    """Each request with the lifetime balance of the exactly matching key:
    request_id, account_id, requested_at, rewards_point (null when unknown)."""
    current = balances.select(F.col("key").alias("_key"), "rewards_point")
    return requests.join(current, requests["account_id"] == current["_key"], "left").select(
        "request_id", "account_id", "requested_at", "rewards_point"
    )


def stream_answers(
    requests: DataFrame,
    balances: Callable[[], DataFrame],
    out_path: str,
    checkpoint: str,
    *,
    query_name: str = "balance_answers",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Answer every arriving request from ``balances()``, built per micro-batch,
    and write the answers under ``out_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = answer_requests(batch, balances())
        answers.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={int(batch_id)}")

    writer = (
        requests.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    """Answers written by :func:`stream_answers`: request_id, account_id,
    requested_at, rewards_point."""
    schema = f"{REQUEST_SCHEMA}, rewards_point bigint, batch_id bigint"
    return spark.read.schema(schema).option("basePath", out_path).parquet(out_path).drop("batch_id")
