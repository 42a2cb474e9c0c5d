"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardflow.sources.storage import new_run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A fresh shared folder for the intermediate tables of one run.

    A table written here cuts the lineage: a lost executor costs the tasks it was
    running, and nothing before the last written table is computed again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._dir, self._count = spark, new_run_dir(spark, job), 0

    def path(self, name: str) -> str:
        return f"{self._dir}/{name}"

    def save(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` and return the written table.

        Nothing reads the shuffle files again, so Spark drops them at once; else they would
        pile up on the executors' disks until the driver collects garbage.
        """
        self._count += 1
        path = self.path(f"{self._count:03d}-{name}")
        before = self._spark.conf.get(_DROP_SHUFFLES)
        self._spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_DROP_SHUFFLES, before)
        return self._spark.read.schema(df.schema).parquet(path)
