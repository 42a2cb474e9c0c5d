"""Partner drop intake as a restartable stream over new drop rows.

Drop rows (file_name, line_no, line, received_at) arrive as new Parquet files in a
folder. Each file line is judged once, on its earliest received copy: a micro-batch keeps
the copy received first and leaves out the lines that earlier batches have judged, so a
file received again adds nothing. Only what was judged of the batch's own files, and of those
that share their part of the table, is read for it.

Each micro-batch writes its good lines as keyed records and its bad lines, with
their reason, to a quarantine folder; a replayed batch replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rewardflow.operators.intake import accepted_lines, earliest_copies, judge_lines, rejected_lines
from rewardflow.sources.topics import stream_location
from rewardflow.streaming.batch_state import BatchTable

DROP_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def read_drops(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """New drop rows of a folder (or of one ``.parquet`` file) as a streaming DataFrame."""
    reader = spark.readStream.schema(DROP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_location(source))


def judged_lines(out_dir: str) -> BatchTable:
    """The file lines that have been judged, divided by file."""
    return BatchTable(f"{out_dir}/judged", "file_name string, line_no bigint", ("file_name", "line_no"), ("file_name",))


def _publish(out_dir: str):
    table = judged_lines(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = earliest_copies(batch).persist()
        parts = table.touched(new)
        known = table.before(batch.sparkSession, batch_id, parts)
        judged = judge_lines(new.join(known, ["file_name", "line_no"], "left_anti")).persist()
        try:
            for name, lines in (("accepted", accepted_lines(judged)), ("quarantine", rejected_lines(judged))):
                lines.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
            table.write(judged.select("file_name", "line_no"), batch_id, parts)
        finally:
            judged.unpersist()
            new.unpersist()

    return write


def stream_intake(
    drops: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    query_name: str = "expense_intake",
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Judge each new file line once and publish it to ``out_dir``.

    Good lines go to ``<out_dir>/accepted``, bad lines to
    ``<out_dir>/quarantine``, one folder per micro-batch.
    """
    writer = (
        drops.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(out_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def published_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Good lines published by :func:`stream_intake`: file_name, line_no,
    received_at, key, value."""
    schema = "file_name string, line_no bigint, received_at timestamp, key string, value string, batch_id bigint"
    return spark.read.schema(schema).option("basePath", f"{out_dir}/accepted").parquet(f"{out_dir}/accepted").drop(
        "batch_id"
    )


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bad lines quarantined by :func:`stream_intake`: file_name, line_no,
    received_at, line, reason."""
    schema = "file_name string, line_no bigint, received_at timestamp, line string, reason string, batch_id bigint"
    return spark.read.schema(schema).option("basePath", f"{out_dir}/quarantine").parquet(
        f"{out_dir}/quarantine"
    ).drop("batch_id")
