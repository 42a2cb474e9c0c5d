"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two documents are linked if their fingerprints differ in at most ``max_bits`` bits.
Candidates come from deletion variants: the 64 bits are cut into so few segments that
one of them must differ in at most one bit. Each fingerprint is listed once for every
bit position, under its segment's value with that bit left out; linked fingerprints then
meet under an equal key. The join checks the whole distance and lets each pair through
under one key only, so it returns links, not candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.components import connected_components
from rewardflow.llm.storage import Scratch

BITS = 64


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text over shingles of words, as an unsigned number.

    Words are runs without ASCII white space, A-Z in lower case; shingles count as often
    as they occur and are hashed by XXH64 with seed 42. A bit is set if it is set in more
    than half of the hashes. A text with fewer words is one shingle; one without words,
    and null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - first] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[first - 1 :].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, per document."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        own = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(own.view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of the fewest segments of which one has at most one
    of ``max_bits`` differing bits."""
    count = max_bits // 2 + 1
    edges = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(first: int, width: int) -> int:
    """The bits of a segment as a signed 64-bit number."""
    mask = ((1 << width) - 1) << first
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def similar_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs ``a`` < ``b`` of different ``bits`` that differ in at most ``max_bits``.

    ``prints`` has the column ``bits`` without repeats. Both sides of the join are shuffled:
    Spark takes the size of the short table for that of its many variants, and would send them
    all through the driver.
    """
    segments = _segments(max_bits)

    def variants(name: str) -> DataFrame:
        keys = [
            F.struct(F.lit(first + k).cast("byte").alias("gap"), F.col("bits").bitwiseAND(F.lit(_mask(first, width) & ~_mask(first + k, 1))).alias("rest"))
            for first, width in segments
            for k in range(width)
        ]
        return prints.select(F.col("bits").alias(name), F.explode(F.array(*keys)).alias("key")).select(name, "key.gap", "key.rest")

    differing = F.col("a").bitwiseXOR(F.col("b"))
    return variants("a").join(variants("b").hint("merge"), ["gap", "rest"]).filter(
        (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & _first_key(differing, segments)
    ).select("a", "b")


def _first_key(differing: Column, segments: list[tuple[int, int]]) -> Column:
    """True under one of the keys that a pair shares: that of the first segment with at
    most one differing bit, with the differing bit left out, or else its lowest bit."""
    choice = F.lit(None)
    for first, width in reversed(segments):
        own = differing.bitwiseAND(F.lit(_mask(first, width)))
        only = F.when(own == 0, F.lit(first)).otherwise(F.length(F.bin(own)) - 1)
        choice = F.when(F.bit_count(own) <= 1, only).otherwise(choice)
    return F.col("gap") == choice


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of near-duplicates of each document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that links lead to, its own included. Equal fingerprints are
    joined before the search, so copies cost nothing there. Documents without words share
    fingerprint 0 and are linked like any others. Rows that repeat a ``doc_id`` are each
    returned; a row without ``doc_id`` is fingerprinted but leads no group.
    """
    prints = scratch.save(fingerprints(docs, shingle), "fingerprints")
    distinct = scratch.save(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    pairs = similar_fingerprints(distinct.select("bits"), max_bits)
    groups = connected_components(pairs, scratch)
    led = scratch.save(
        groups.join(distinct, groups.node == distinct.bits).select("node", "component", "first_id"), "groups"
    )
    lead = led.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = led.join(lead, "component").filter("first_id is null or first_id > component_id").select(F.col("node").alias("bits"), "component_id")
    ids = distinct.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(ids, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that lead their group in ``near_duplicates``, all columns kept.

    Rows without ``doc_id`` can't be told apart by id and stay.
    """
    others = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("__other"))
    return docs.join(others, docs["doc_id"] == others["__other"], "left_anti")
