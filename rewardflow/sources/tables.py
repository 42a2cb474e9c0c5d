"""Tables of a dataset folder, one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardflow.sources.topics import read_topic


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder with the schema stored in the file."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic_table(spark: SparkSession, data_dir: str, name: str, *, streaming: bool = False,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored topic table (``expenses`` or ``points_feed``) as an envelope."""
    return read_topic(spark, table_path(data_dir, name), streaming=streaming,
                      max_files_per_trigger=max_files_per_trigger)
