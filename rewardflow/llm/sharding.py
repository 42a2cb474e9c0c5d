"""Consistent placement of rows on shards through a lookup table.

The table has a prime number of slots. Every shard prefers the slots in an order of its
own, a permutation that follows from its name, and the shards take turns to claim their
next free choice (Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer"). So each shard gets the same number of slots, give or take one, and adding or
removing a shard moves few slots beyond its own. A row finds its shard with one hash and
one lookup in the table, which is small and of fixed size and goes to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the default table, a prime; at least a hundred for each of up to 655 shards.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in ``shards``) of every slot. ``slots`` must be a prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be between one and the number of slots, each named once")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    turns = []
    for name in shards:
        digest = sha256(name.encode()).digest()
        first, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        turns.append([first, step])
    owner, free = [-1] * slots, slots
    while free:
        for shard, turn in enumerate(turns):
            while owner[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % slots
            owner[turn[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot(columns: Sequence[Column | str], slots: int = SLOTS) -> Column:
    """The slot of a row, from the hash of its key columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def assign_shards(rows: DataFrame, key: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The ``key`` columns of every row with its ``slot`` and ``shard``.

    Rows with equal keys share a shard, so choose a key with many values; a null counts
    as a value. Repeated rows are placed each; an empty table gives no rows. No row is
    shuffled.
    """
    owners = ",".join(map(str, lookup_table(shards, slots)))
    table = rows.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")
    ).select("slot", F.element_at(F.split(F.lit("\n".join(shards)), "\n"), F.col("owner").cast("int") + 1).alias("shard"))
    placed = rows.select(*key, slot(key, slots).alias("__slot"))
    found = placed.join(F.broadcast(table), placed["__slot"] == table["slot"])
    return found.select(*(placed[c] for c in key), table["slot"], table["shard"])
