"""Packing documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut; what matters then is only how long the pieces
are. Piece lengths are counted in ``BINS`` classes. From the shallow combinations of
classes that fill a sequence exactly, non-negative least squares chooses how often to
use each so that all pieces are used up; the counts are rounded down, and the few pieces
left are packed greedily, largest first. This planning sees only the histogram, never
the documents, so it costs the same for any corpus. Each piece then finds its place by
its number within its class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardflow.llm.storage import Scratch
from rewardflow.llm.pieces import text_batches
from rewardflow.llm.tokenizer import encoder

BINS = 256

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, size int, number long"
)


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The non-negative x with the least ``|ax - b|``, by Lawson and Hanson's active sets."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slack = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= slack:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (best <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x += step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
        x = best
    return x


@lru_cache(maxsize=1)
def _combinations() -> list[tuple[int, ...]]:
    """One, two or three size classes, largest first, that fill a sequence exactly."""
    pairs = [(BINS - b, b) for b in range(1, BINS // 2 + 1)]
    threes = [(BINS - b - c, b, c) for c in range(1, BINS // 3 + 1) for b in range(c, (BINS - c) // 2 + 1)]
    return [(BINS,), *pairs, *threes]


def plan(histogram: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of size classes and how many sequences to fill with each, such that
    every piece of the histogram (class: number of pieces) has exactly one place."""
    left = np.zeros(BINS + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    present = [c for c in _combinations() if all(left[size] for size in c)]
    chosen: list[tuple[tuple[int, ...], int]] = []

    def take(combination: tuple[int, ...], most: int) -> None:
        sizes, times = np.unique(combination, return_counts=True)
        count = min(most, int((left[sizes] // times).min()))
        if count > 0:
            left[sizes] -= count * times
            chosen.append((combination, count))

    if present:
        uses = np.zeros((BINS + 1, len(present)))
        for k, combination in enumerate(present):
            np.add.at(uses[:, k], list(combination), 1)
        repeats = least_squares(uses, left.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            take(present[k], int(repeats[k] + 1e-6))
    while left.any():
        combination, room, rest = [], BINS, left.copy()
        while room and (fits := np.flatnonzero(rest[: room + 1])).size:
            combination.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            room -= int(fits[-1])
        take(tuple(combination), int(left.max()))
    return chosen


def _places(histogram: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """The plan by size class: which numbers of a class go to which sequences."""
    rows, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for combination, count in plan(histogram):
        for place, size in enumerate(combination):
            rows.append((size, taken[size], taken[size] + count, sequence - taken[size], place))
            taken[size] += count
        sequence += count
    return rows


def pack_documents(docs: DataFrame, scratch: Scratch, vocabulary: str, end_id: int, length: int = 4096) -> DataFrame:
    """Tokenize all documents and give each piece of them a place in a sequence.

    Returns for each piece ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens`` (of its whole document, with ``end_id`` that closes it), ``sequence_id``
    and ``offset`` in that sequence. A document is cut only into full sequences and one
    shorter rest. A null text counts as empty and is a piece of one token; repeated rows
    are packed each; an empty table gives no rows.
    """
    if length % BINS:
        raise ValueError(f"length must be a multiple of {BINS}")
    step = length // BINS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, met = encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(BINS + 1, np.int64)
        for batch in text_batches(batches):
            ids, tokens = model.encode([t or "" for t in batch["text"].to_pylist()])
            ids = np.insert(ids, np.cumsum(tokens), end_id).astype("<u4")
            tokens = tokens + 1
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            own = np.minimum(tokens[doc] - start, length)
            data, ends = memoryview(ids).cast("B"), 4 * np.cumsum(own)
            size = -(-own // step)
            order = np.argsort(size, kind="stable")
            counts = np.bincount(size, minlength=BINS + 1)
            number = np.empty_like(size)
            number[order] = np.arange(len(size)) - (np.cumsum(counts) - counts)[size[order]]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].take(pa.array(doc)),
                    "start": start,
                    "length": own,
                    "ids_crc32": pa.array([zlib.crc32(data[b - 4 * n : b]) for b, n in zip(ends, own)], pa.int64()),
                    "doc_tokens": tokens[doc],
                    "part": pa.array(np.full(len(doc), part, np.int32)),
                    "size": size.astype(np.int32),
                    "number": number + met[size],
                }
            )
            met += counts
        model.forget()

    spark = docs.sparkSession
    pieces = scratch.save(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES), "pieces")
    counts = pieces.groupBy("size", "part").count()
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(histogram), "size int, first long, past long, sequence_shift long, place int"
    )
    numbered = pieces.join(shifts, ["size", "part"]).withColumn("number", F.col("number") + F.col("shift"))
    # The plan has at most a few entries for each pair of size classes, whatever the corpus.
    placed = numbered.join(F.broadcast(places), "size").filter("number >= first and number < past")
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", F.col("number") + F.col("sequence_shift")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )
