"""How the tokens of a byte-level and of a SentencePiece vocabulary lie over each other.

Where a token of either side ends at the same byte, the text is cut into groups: the
smallest stretches that both vocabularies write with whole tokens. The two tokens that end
there are linked, and how often the corpus links a pair tells which tokens stand for each
other.

A stretch of text gives a ``Fragment``: the tokens before the first common end, the closed
groups, and the tokens after the last common end. Joining fragments is associative, so a
long text is cut into byte ranges that separate tasks encode, and their fragments are joined
in a tree of grouped stages.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.pieces import sums, text_batches
from rewardflow.llm.prefixes import WORDS, byte_letters
from rewardflow.llm.storage import Scratch

#: Characters of a byte range; longer texts are divided among tasks.
RANGE = 1 << 15
#: Fragments that one call joins.
FAN_IN = 16
#: Bytes of text that a worker aligns at a time.
PORTION = 1_000_000

#: A blank after another sign. No token of either vocabulary reaches across its start.
_WORD_START = re.compile(r" (?<=\S )")

_FRAGMENT = "ends boolean, head_a string, head_b string, body string, tail_a string, tail_b string"


class Fragment(NamedTuple):
    """The groups of a stretch of text, as decimal ids.

    ``head`` holds the tokens up to the first common end, ``body`` the groups between the
    first and the last one, ``tail`` what follows. Without a common end (``ends``), all
    tokens are in ``head``.
    """

    ends: bool = False
    head_a: str = ""
    head_b: str = ""
    body: str = ""
    tail_a: str = ""
    tail_b: str = ""

    def __add__(self, other: Fragment) -> Fragment:
        if not self.ends:
            return other._replace(head_a=_row(self.head_a, other.head_a), head_b=_row(self.head_b, other.head_b))
        open_a, open_b = _row(self.tail_a, other.head_a), _row(self.tail_b, other.head_b)
        if not other.ends:
            return self._replace(tail_a=open_a, tail_b=open_b)
        body = ";".join(filter(None, (self.body, f"{open_a}|{open_b}", other.body)))
        return Fragment(True, self.head_a, self.head_b, body, other.tail_a, other.tail_b)

    def groups(self) -> str:
        """All groups of a whole text."""
        return ";".join(filter(None, (f"{self.head_a}|{self.head_b}", self.body))) if self.ends else ""


def _row(left: str, right: str) -> str:
    return f"{left},{right}" if left and right else left or right


class Aligner:
    """Aligns texts under a byte-level file of the ``tokenizers`` library and a SentencePiece
    model that puts a blank before each text. Special strings in texts are plain text."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(byte_level, encoding="utf-8") as file:
            found = json.load(file)
        letters, special = {k: ord(v) for k, v in byte_letters().items()}, {t["content"] for t in found["added_tokens"]}
        # Ids rise in the order of the merges, so they can serve as ranks.
        ranks = {bytes(map(letters.__getitem__, s)): k for s, k in found["model"]["vocab"].items() if s not in special}
        self._a = tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self._a_bytes = {k: own for own, k in ranks.items()}
        names = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(names)]
        self._blank = self._b.piece_to_id("▁")
        self._sizes = [np.zeros(max(ranks.values()) + 1, np.int64), np.array(list(map(len, self._b_bytes)))]
        self._sizes[0][list(self._a_bytes)] = list(map(len, self._a_bytes.values()))
        # How ids are written: within a group, and as the last ones of their side.
        self._written = [f"{k}{sign}" for size, signs in zip(map(len, self._sizes), (",|", ",;")) for k in range(size) for sign in signs]

    def link(self, a: int | np.ndarray, b: int | np.ndarray) -> int | np.ndarray:
        return a * len(self._b_bytes) + b

    def _encode(self, spaced: str) -> tuple[list[int], list[int], bool]:
        """The tokens of a text given with its blank, and whether both sides spell it."""
        a, b = self._a.encode_ordinary(spaced), self._b.encode(spaced[1:]) or [self._blank]
        same = b"".join(map(self._a_bytes.__getitem__, a)) == b"".join(map(self._b_bytes.__getitem__, b)) == spaced.encode()
        return a, b, same

    def _last(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes where the tokens of both sides end, and whether they end a group."""
        a_ends, b_ends = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        ends = np.zeros((2, max(a_ends[-1:].sum(), b_ends[-1:].sum()) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        return a_ends, b_ends, ends[1, a_ends], ends[0, b_ends]

    def _write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> np.ndarray:
        """Tokens of closed groups in the order in which they are written, as places in ``_written``."""
        a_bounds, b_bounds = np.flatnonzero(a_last) + 1, np.concatenate([[0], np.flatnonzero(b_last) + 1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_bounds[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        order[np.arange(len(b)) + a_bounds[np.cumsum(b_last) - b_last]] = 2 * (len(self._sizes[0]) + b) + b_last
        return order

    def _text(self, order: np.ndarray) -> str:
        return "".join(map(self._written.__getitem__, order.tolist()))[:-1]

    def whole(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The groups of each text, the links of all texts in a row, and a row of numbers for
        each text: tokens of both sides and links. Texts without tokens have no groups."""
        found = [self._encode(" " + text) if text else ([], [], True) for text in texts]
        found = [(a, b) if same else ([], []) for a, b, same in found]
        sizes = np.array([(len(a), len(b)) for a, b in found], np.int64).reshape(-1, 2)
        a, b = (np.fromiter((k for pair in found for k in pair[side]), np.int64, sizes[:, side].sum()) for side in (0, 1))
        _, _, a_last, b_last = self._last(a, b)
        order, ends = self._write(a, b, a_last, b_last), np.cumsum(sizes.sum(axis=1))
        groups = [self._text(order[end - size : end]) for end, size in zip(ends, sizes.sum(axis=1))]
        return groups, self.link(a[a_last], b[b_last]), np.column_stack([sizes, sums(a_last, sizes[:, 0])])

    def byte_range(self, text: str, after: int, upto: int) -> tuple[Fragment, np.ndarray, np.ndarray, bool]:
        """The same for the tokens that end after byte ``after`` and up to byte ``upto`` of a
        text that starts with a blank, and whether both sides spell it."""
        a, b, same = self._encode(text)
        if not same:
            return Fragment(), np.empty(0, np.int64), np.zeros(3, np.int64), False
        sides = [np.array(a), np.array(b)]
        a_ends, b_ends, *last = self._last(*sides)
        for k, ends in enumerate((a_ends, b_ends)):
            own = slice(*np.searchsorted(ends, [after, upto], side="right"))
            sides[k], last[k] = sides[k][own], last[k][own]
        (a, b), shared = sides, [np.flatnonzero(own) + 1 for own in last]
        if not len(shared[0]):
            return Fragment(False, _ids(a), _ids(b)), np.empty(0, np.int64), np.array([len(a), len(b), 0]), True
        closed = [slice(own[0], own[-1]) for own in shared]
        body = self._write(a[closed[0]], b[closed[1]], last[0][closed[0]], last[1][closed[1]])
        heads, tails = ([_ids(s[:c.start]) for s, c in zip(sides, closed)], [_ids(s[c.stop :]) for s, c in zip(sides, closed)])
        return Fragment(True, *heads, self._text(body), *tails), self.link(a[last[0]], b[last[1]]), np.array([len(a), len(b), len(shared[0])]), True


def _ids(tokens: np.ndarray) -> str:
    return ",".join(map(str, tokens.tolist()))


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two vocabulary files, kept in the Python worker between tasks."""
    return Aligner(byte_level, pieces)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Divide a text, with a blank put before it, into byte ranges.

    Yields for each the words that it touches, and where among their bytes the range starts
    and stops. The border of two ranges can lie inside a word, which both then hold. Where the
    next word starts are more than ``size`` characters apart, ranges are longer.
    """
    text = " " + text
    start, border = 0, 0
    for at in range(size, len(text), size):
        following = _WORD_START.search(text, at, at + size)
        before = [m.start() for m in _WORD_START.finditer(text, max(border, at - size), at + 1)]
        if following and before:
            own = text[start : following.start()]
            yield own, len(text[start:border].encode()), len(text[start:at].encode())
            start, border = before[-1], at
    yield text[start:], len(text[start:border].encode()), len(text[start:].encode())


def _cut(texts: DataFrame, size: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            for row in batch.to_pylist():
                for part, (text, after, upto) in enumerate(byte_ranges(row["text"], size)):
                    yield pa.RecordBatch.from_pylist(
                        [row | {"part": part, "text": text, "after": after, "upto": upto}], _arrow_schema
                    )

    _arrow_schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("after", pa.int64()), ("upto", pa.int64())]
    )
    return texts.mapInArrow(cut, "row long, doc_id long, part int, text string, after long, upto long")


def _align(ranges: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The fragments and links of byte ranges. If they have no ``upto``, they are whole texts,
    given without the blank before them, and only the digests of their groups are kept."""
    schema = f"row long, doc_id long, part int, n_a long, n_b long, same boolean, links array<long>, digest string, {_FRAGMENT}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces)
        for batch in text_batches(batches, PORTION):
            if not batch["upto"].null_count:
                for k, row in enumerate(batch.to_pylist()):
                    fragment, links, numbers, same = own.byte_range(row["text"], row["after"], row["upto"])
                    yield _batch(batch.slice(k, 1), numbers[None], links, [None], [fragment], same)
                continue
            groups, links, numbers = own.whole(batch["text"].to_pylist())
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield _batch(batch, numbers, links, digests, [Fragment()] * len(groups), True)

    return ranges.mapInArrow(align, schema)


def _batch(
    rows: pa.RecordBatch, numbers: np.ndarray, links: np.ndarray, digests: list, fragments: list[Fragment], same: bool
) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(numbers[:, 2])]).astype(np.int32)
    columns = {name: rows[name] for name in ("row", "doc_id", "part")}
    columns |= {"n_a": numbers[:, 0], "n_b": numbers[:, 1], "same": [same] * rows.num_rows}
    columns |= {"links": pa.ListArray.from_arrays(ends, pa.array(links)), "digest": pa.array(digests, pa.string())}
    types = [pa.bool_(), *[pa.string()] * 5]
    columns |= {name: pa.array([f[k] for f in fragments], types[k]) for k, name in enumerate(Fragment._fields)}
    return pa.RecordBatch.from_pydict(columns)


def _join_fragments(parts: DataFrame, scratch: Scratch, fan_in: int) -> DataFrame:
    """``row`` and ``digest`` of texts given in parts, joined ``fan_in`` at a time."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        joined = reduce(Fragment.__add__, (Fragment(*r) for r in rows[list(Fragment._fields)].itertuples(index=False)))
        return pd.DataFrame([(rows["row"].iloc[0], rows["part"].iloc[0] // fan_in, *joined)], columns=["row", "part", *Fragment._fields])

    fragments = parts.select("row", "part", *Fragment._fields)
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        groups = fragments.groupBy("row", F.floor(F.col("part") / fan_in))
        fragments = scratch.save(groups.applyInPandas(join, f"row long, part int, {_FRAGMENT}"), "joined")
        most //= fan_in
    first = F.concat_ws("|", "head_a", "head_b")
    groups = F.when(F.col("body") == "", first).otherwise(F.concat_ws(";", first, "body"))
    return fragments.select("row", F.sha2(groups, 256).alias("digest"))


def align_documents(
    docs: DataFrame, scratch: Scratch, byte_level: str, pieces: str, size: int = RANGE, fan_in: int = FAN_IN
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two vocabularies in every text.

    Returns two written tables. The first has for each row of ``docs`` a number (``row``), its
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``links`` (for each group, the
    A id times B's vocabulary size plus the B id of its last tokens) and ``groups_sha256``,
    the digest of its groups written as ``a1,a2|b1;a3|b2,b3``. The second counts each ``link``
    of the corpus (``n``) and tells whether no link of its B id has more (``best``).

    A text that is null or empty, or that either side's tokens don't spell exactly, has no
    tokens, and an empty digest. Repeated rows are aligned each. One of two tokens that end
    together is a suffix of the other, so the second table has at most as many rows as the
    tokens of both vocabularies have bytes, however large the corpus is.
    """
    text, at = F.coalesce("text", F.lit("")), F.monotonically_increasing_id()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    short = texts.filter(F.length("text") <= size).select(
        at.alias("row"), "doc_id", F.lit(0).alias("part"), "text", F.lit(0).cast("long").alias("after"), F.lit(None).cast("long").alias("upto")
    )
    long = texts.filter(F.length("text") > size).select((-1 - at).alias("row"), "doc_id", "text")
    ranges = scratch.save(_cut(long, size), "ranges").repartition("row", "part")
    whole = scratch.save(_align(short, byte_level, pieces).drop(*Fragment._fields, "part"), "whole")
    parts = scratch.save(_align(ranges, byte_level, pieces), "parts")

    sizes = parts.groupBy("row", "doc_id").agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"), F.bool_and("same").alias("same"))
    links = parts.groupBy("row").agg(F.flatten(F.collect_list("links")).alias("links"))
    joined = sizes.join(links, "row").join(_join_fragments(parts, scratch, fan_in), "row").select(
        "row", "doc_id", *(F.when(F.col("same"), F.col(c)).otherwise(0).alias(c) for c in ("n_a", "n_b")), "same",
        F.when(F.col("same"), F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"),
        F.when(F.col("same"), F.col("digest")).otherwise("").alias("digest"),
    )
    aligned = whole.unionByName(scratch.save(joined, "long")).select(
        "row", "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links", F.col("digest").alias("groups_sha256")
    )

    size_b = aligner(byte_level, pieces).link(1, 0)
    counts = scratch.save(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "counts")
    highest = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("n").alias("highest"))
    counted = counts.join(highest, F.col("link") % size_b == F.col("b")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))
    return aligned, scratch.save(counted, "links")


def alignment_strength(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """``aligned`` with the sum of its links' corpus-wide counts (``count_sum``) and how many
    of them are the best ones of their B id (``n_best``), instead of ``links``.

    The table of links is bounded by the vocabularies, so every executor gets a copy.
    """
    each = aligned.select("row", F.explode("links").alias("link")).join(F.broadcast(links), "link")
    found = each.groupBy("row").agg(F.sum("n").alias("count_sum"), F.count_if("best").alias("n_best"))
    return aligned.drop("links").join(found, "row", "left").fillna(0, ["count_sum", "n_best"])
