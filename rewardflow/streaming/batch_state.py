"""State that a stream keeps as a table and changes with each micro-batch.

The rows are divided into parts by a hash of their key. A micro-batch reads the parts that
its own keys belong to and no others, so its work doesn't grow with all keys ever seen. It
writes only its own folder, so a batch that is run again after a failure does no harm.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.operators.feeds import latest


@dataclass(frozen=True)
class BatchTable:
    """The latest row of each key, under ``path``.

    ``schema`` gives the columns, ``keys`` those that identify a row, and ``divide_by`` those
    whose hash tells its part (the keys, unless given). More ``parts`` make smaller ones; the
    number can't change later. A batch adds its rows to the parts that it touches; a part with
    ``most_folders`` such additions is written anew as a whole.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    divide_by: tuple[str, ...] = ()
    parts: int = 32
    most_folders: int = 16

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*(self.divide_by or self.keys)), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """The parts that the keys of ``rows`` belong to."""
        return {r[0] for r in rows.select(self.part()).distinct().collect()}

    def _folders(self, spark: SparkSession, batch_id: int) -> dict[int, list[int]]:
        """For each part the batches whose folders hold it when ``batch_id`` begins."""
        if batch_id == 0:
            return {}
        index = spark.read.schema("part int, batches array<bigint>").parquet(f"{self.path}/index/batch_id={batch_id - 1}")
        return {r["part"]: list(r["batches"]) for r in index.collect()}

    def before(self, spark: SparkSession, batch_id: int, parts: set[int]) -> DataFrame:
        """The rows of some parts as they were when ``batch_id`` began."""
        folders = self._folders(spark, batch_id)
        paths = [f"{self.path}/rows/batch_id={b}/part={p}" for p in sorted(parts) for b in folders.get(p, [])]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, batch_id bigint, part int").option("basePath", f"{self.path}/rows").parquet(*paths)
        return latest(rows.drop("part"), list(self.keys), ["batch_id"]).drop("batch_id")

    def current(self, spark: SparkSession) -> DataFrame:
        """All rows as the last batch left them."""
        index = spark.read.schema("part int, batches array<bigint>, batch_id bigint").parquet(f"{self.path}/index")
        last = index.agg(F.max("batch_id")).first()[0]
        return self.before(spark, 0 if last is None else last + 1, set(range(self.parts)))

    def write(self, changed: DataFrame, batch_id: int, parts: set[int], keep: Column | None = None) -> None:
        """Keep the rows that ``batch_id`` changes, all of them in ``parts``.

        Where a part is written anew, earlier rows for which ``keep`` is false are left out.
        """
        spark, folders = changed.sparkSession, self._folders(changed.sparkSession, batch_id)
        full = {p for p in parts if len(folders.get(p, [])) >= self.most_folders}
        if full:
            old = self.before(spark, batch_id, full)
            old = old if keep is None else old.where(keep)
            changed = changed.unionByName(old.join(changed, list(self.keys), "left_anti"))
        folders |= {p: [batch_id] if p in full else [*folders.get(p, []), batch_id] for p in parts}
        rows = changed.withColumn("part", self.part()).repartition("part")
        rows.write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/rows/batch_id={batch_id}")
        index = spark.createDataFrame(list(folders.items()), "part int, batches array<bigint>")
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/index/batch_id={batch_id}")
