"""A copy of a topic in which each key has one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardflow.functions.partitioner import producer_partition


def repartition_records(records: DataFrame, partitions: int, block_size: int = 1 << 20) -> DataFrame:
    """Envelopes of a topic with ``partitions`` partitions, made from those of another one.

    A key goes where its producers will go on writing it; records without a key are dealt by
    their old partition. Offsets count from 0 without gaps, in the order of the old positions,
    which are kept as source_partition and source_offset. Records are numbered in blocks of
    ``block_size`` old offsets, so that no task has to order a whole partition.
    """
    to = F.coalesce(producer_partition("key", partitions), F.pmod("partition", F.lit(partitions)))
    moved = (
        records.withColumn("to", to)
        .withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
        .withColumn("block", F.floor(F.col("source_offset") / block_size))
    )
    block = ["to", "source_partition", "block"]
    earlier = Window.partitionBy("to").orderBy("source_partition", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = moved.groupBy(*block).count().select(*block, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*block).orderBy("source_offset", "timestamp")) - 1
    numbered = moved.withColumn("place", place).join(starts, block)
    return numbered.withColumn("offset", F.col("start") + F.col("place")).withColumnRenamed("to", "partition").drop("block", "place", "start")
