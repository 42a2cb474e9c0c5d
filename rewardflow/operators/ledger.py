"""Per-record running balances: the ledger of every point step.

For each record of a balance key, in topic order (partition, offset), the ledger
gives the points, the balance before the record and the balance after it.

A plain window over each balance key would send every record of a key to one
task, and one key may hold a third of all records. The running sum is therefore
computed in segments: each partition's offsets are cut into blocks of
``block_size``, so a window partition holds at most ``block_size`` records.

1. Sum the points of each segment (balance key, partition, block).
2. Running sum over the segment totals of each balance key gives the balance at
   the start of each segment. This window sees one row per segment, not per record.
3. Join each record to its segment's start balance and add the running sum of
   points within the segment. The records are partitioned on (balance key,
   partition, block) once; the segment sums, the within-segment window and the
   join all use that partitioning, so the records are shuffled (and decoded) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardflow.functions.columns import balance_key, period_key_text, period_of
from rewardflow.schemas import Grain, grain as as_grain

DEFAULT_BLOCK_SIZE = 1 << 20


def running_balance(
    rows: DataFrame,
    group_cols: list[str],
    value: str = "points",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``balance_before`` and ``balance_after``, the running sum of ``value``
    over each group of ``group_cols`` in (partition, offset) order.

    ``rows`` needs non-null ``partition`` and ``offset`` and non-null group
    columns. Records that share a position keep an arbitrary order among
    themselves.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    seg_cols = [*group_cols, "partition", "_block"]
    blocked = rows.withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)).cast("long"))
    # Running sum within each segment. This is the one shuffle of the records;
    # both uses of ``within`` below read the same exchange.
    in_segment = Window.partitionBy(*seg_cols).orderBy("offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = blocked.withColumn("_run", F.sum(value).over(in_segment))
    # A segment's total is its last running sum. Taking it from ``_run`` keeps
    # the aggregate on the windowed rows, which are already partitioned and
    # sorted by segment; only the small segment table moves to the running sum
    # over the segments of each group.
    seg_totals = within.groupBy(*seg_cols).agg(F.max_by("_run", "offset").alias("_seg_total"))
    before_segment = Window.partitionBy(*group_cols).orderBy("partition", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seg_start = seg_totals.select(
        *[F.col(c).alias(f"_s{c}") for c in seg_cols],
        F.coalesce(F.sum("_seg_total").over(before_segment), F.lit(0).cast("long")).alias("_seg_start"),
    )
    # Null-safe equality (the columns are never null) keeps the optimizer from
    # adding different null filters to the two sides, so both read the one
    # exchange of the records instead of decoding them twice.
    on = [within[c].eqNullSafe(seg_start[f"_s{c}"]) for c in seg_cols]
    return (
        within.join(seg_start, on, "inner")
        .withColumn("balance_after", F.col("_seg_start") + F.col("_run"))
        .withColumn("balance_before", F.col("balance_after") - F.col(value))
        .drop("_block", "_seg_start", "_run", *[f"_s{c}" for c in seg_cols])
    )


def rewards_ledger(points: DataFrame, grain: Grain | str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The ledger of ``grain`` over transactions with points.

    One row per record (repeats included): partition, offset, key (the balance
    key: record key for totals, ``<key text>#<period>`` otherwise), points,
    balance_before, balance_after. Lifetime ledgers skip keyless records; period
    ledgers pool them under ``null``. The last balance_after of each key equals
    its balance.
    """
    g = as_grain(grain)
    if g.period is None:
        rows = points.where(F.col("key").isNotNull()).select(
            "partition", "offset", F.col("key").alias("_kt"), "points"
        )
        group = ["_kt"]
    else:
        rows = points.select(
            "partition",
            "offset",
            period_key_text("key").alias("_kt"),
            period_of(g, "ts").alias("_period"),
            "points",
        )
        group = ["_kt", "_period"]
    out = running_balance(rows, group, "points", block_size)
    key = F.col("_kt") if g.period is None else balance_key(g, "_kt", "_period")
    return out.select(
        "partition",
        "offset",
        key.alias("key"),
        "points",
        "balance_before",
        "balance_after",
    )
