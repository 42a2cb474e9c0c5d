"""Token ids of a corpus in fixed-width bit packing.

A token file is a folder with two Parquet tables. ``blocks`` holds the ids, each in as
few bits as the vocabulary needs, in blocks of whole documents of about ``BLOCK`` tokens;
``parts`` holds the place of each written part in the corpus. Documents lie in ascending
``doc_id`` order. Because every id has the same width, a reader finds any token by
arithmetic, unpacks it with array operations, and skips the blocks it doesn't need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.llm.pieces import text_batches
from rewardflow.llm.tokenizer import encoder

BLOCK = 1 << 16

_BLOCKS = (
    "part int, offset long, n_tokens long, bits int, doc_ids array<long>, doc_tokens array<long>, packed binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first, without gaps."""
    if ids.size and (int(ids.min()) < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit in {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    set_bits = (ids.astype(np.int64)[:, None] >> np.arange(bits)) & 1
    return np.packbits(set_bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, reading only their bytes."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count, first * bits // 8).astype(np.uint32)
    start, end = first * bits, (first + count) * bits
    own = np.frombuffer(packed, np.uint8, -(-end // 8) - start // 8, start // 8)
    set_bits = np.unpackbits(own, bitorder="little")[start % 8 : start % 8 + count * bits]
    return set_bits.reshape(count, bits) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode all texts and write them to a new token file.

    ``vocabulary`` is a file of the ``tokenizers`` library that every worker can open.
    ``end_id`` closes each document. A null text counts as empty; repeated rows are
    written each; rows without ``doc_id`` come first. An empty table gives an empty file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, offset = encoder(vocabulary), TaskContext.get().partitionId(), 0
        bits = max(model.size - 1, end_id, 1).bit_length()
        for batch in text_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids, lengths = model.encode(texts)
            ends = np.cumsum(lengths)
            ids, lengths = np.insert(ids, ends, end_id), lengths + 1
            ends = np.cumsum(lengths)
            # A new block begins with the first document past each multiple of BLOCK tokens.
            firsts = np.flatnonzero(np.diff((ends - lengths) // BLOCK, prepend=-1))
            for a, b in zip(firsts, [*firsts[1:], len(texts)]):
                own = ids[ends[a] - lengths[a] : ends[b - 1]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "offset": [offset],
                        "n_tokens": [len(own)],
                        "bits": pa.array([bits], pa.int32()),
                        "doc_ids": pa.array([batch["doc_id"][a:b].to_pylist()], pa.list_(pa.int64())),
                        "doc_tokens": [lengths[a:b]],
                        "packed": [pack(own, bits)],
                    }
                )
                offset += len(own)
        model.forget()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _BLOCKS).write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each written part
    blocks.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select(
        "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token")
    ).write.parquet(f"{path}/parts")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    parts = spark.read.schema("part int, first_token long").parquet(f"{path}/parts")
    return blocks.join(parts, "part").withColumn("start", F.col("first_token") + F.col("offset"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers)."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(row["packed"], row["bits"], 0, row["n_tokens"]).astype("<u4")
                bounds = np.concatenate([[0], 4 * ends])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": row["start"] + ends - lengths,
                        "n_tokens": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds.astype("<i8")), pa.py_buffer(ids)]
                        ).cast(pa.binary()),
                    }
                )

    placed = _placed(spark, path).select("start", "n_tokens", "bits", "doc_ids", "doc_tokens", "packed")
    return placed.mapInArrow(unpacked, "doc_id long, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str, first: int, count: int) -> DataFrame:
    """The tokens at places ``first`` to ``first + count`` of the corpus, as ``place``
    and ``id``. Only blocks that hold some of them are unpacked, and only there."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a = max(first - row["start"], 0)
                b = min(first + count - row["start"], row["n_tokens"])
                ids = unpack(row["packed"], row["bits"], a, b - a)
                yield pa.RecordBatch.from_pydict({"place": row["start"] + np.arange(a, b), "id": ids.astype(np.int64)})

    near = _placed(spark, path).filter((F.col("start") < first + count) & (F.col("start") + F.col("n_tokens") > first))
    return near.select("start", "n_tokens", "bits", "packed").mapInArrow(unpacked, "place long, id long")
