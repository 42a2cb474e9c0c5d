"""The partition that Kafka's default producer gives to a keyed record."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SEED, _FACTOR = np.uint32(0x9747B28C), np.uint32(0x5BD1E995)


def murmur2(keys: pa.BinaryArray) -> np.ndarray:
    """32-bit MurmurHash2 of each key, as unsigned numbers; null counts as empty."""
    keys = keys.fill_null(b"")
    lengths = np.fromiter((len(k.as_py()) for k in keys), np.int64, len(keys))
    data = np.frombuffer(b"".join(keys.to_pylist()) + bytes(4), np.uint8).astype(np.uint32)
    starts = np.cumsum(lengths) - lengths
    hashes = _SEED ^ lengths.astype(np.uint32)
    long_enough = np.arange(len(keys))
    for block in range(int(lengths.max(initial=0)) // 4):
        long_enough = long_enough[lengths[long_enough] >= 4 * block + 4]
        at = starts[long_enough] + 4 * block
        word = data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24
        word *= _FACTOR
        word ^= word >> 24
        hashes[long_enough] = hashes[long_enough] * _FACTOR ^ word * _FACTOR
    left, at = lengths % 4, starts + lengths // 4 * 4
    rest = np.zeros(len(keys), np.uint32)
    for k in range(3):
        some = left > k
        rest[some] |= data[at[some] + k] << (8 * k)
    hashes = np.where(left > 0, (hashes ^ rest) * _FACTOR, hashes)
    hashes ^= hashes >> 13
    hashes *= _FACTOR
    return hashes ^ hashes >> 15


def producer_partition(key: Column | str, partitions: int) -> Column:
    """The partition of a binary key in a topic with so many ``partitions``; null for a null key."""

    @F.arrow_udf("int")
    def chosen(keys: pa.Array) -> pa.Array:
        found = (murmur2(keys) & np.uint32(0x7FFFFFFF)) % np.uint32(partitions)
        return pa.array(found.astype(np.int32), mask=keys.is_null().to_numpy(zero_copy_only=False))

    return chosen(key)
