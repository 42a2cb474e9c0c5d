"""Distinct text pieces and what is known about each of them.

Sub-word tokenizers never merge across certain places in a text: before a white
space, or between a letter and a following comma. Cut there, a corpus is a stream of
few distinct pieces repeated many times. ``PieceTable`` numbers the distinct pieces of
a task, works out the token ids of each piece once, and puts whole texts together from
them with array operations. The table lives in the Python worker. Beyond ``limit`` pieces
it forgets all but the most frequent ones, so its memory stays bounded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space other than the blank and the line feed; texts with it are cut slowly.
_RARE_SPACE = re.compile("[\x00\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
#: A full stop or comma that doesn't follow a Latin letter or a digit. The dotted capital
#: I is left out, as it turns into a letter and a mark in lower case.
_LOOSE_STOP = re.compile("[.,](?<![A-Za-z0-9À-ÖØ-öø-įı-ɏ][.,])")


def is_plain(text: str) -> bool:
    """True if the only white space is single blanks and line feeds, none of them
    next to another, and every full stop and comma follows a Latin letter or a digit."""
    return not (
        "  " in text or "\n" in text and ("\n\n" in text or " \n" in text or "\n " in text)
        or _RARE_SPACE.search(text) or _LOOSE_STOP.search(text)
    )


def cut(text: str) -> list[str]:
    """Cut a plain text before blanks, around line feeds and before stops and commas."""
    text = text.replace(".", "\0.").replace(",", "\0,")
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class PieceTable:
    """Token ids by distinct piece.

    ``encode`` takes a list of pieces and returns their ids, one flat array and the
    number of ids of each piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self._encode, self._limit = encode, limit
        self._hold([], np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64))

    def _hold(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray, met: np.ndarray) -> None:
        self._index = defaultdict(None, zip(pieces, range(len(pieces))))
        self._index.default_factory = self._index.__len__  # a new piece gets the next number
        self._ids, self._lengths, self._met = ids, lengths, met
        self._starts = np.cumsum(lengths) - lengths

    def forget(self) -> None:
        """Keep only the most frequent pieces, half as many as the limit. Earlier meetings
        count half each time, so pieces out of use go in the end."""
        often = np.sort(np.argsort(-self._met, kind="stable")[: self._limit // 2])
        pieces, ids = list(self._index), self._ids
        if len(ids):
            ids = gather(ids, self._starts[often], self._lengths[often])
        self._hold([pieces[k] for k in often], ids, self._lengths[often], self._met[often] // 2)

    def numbers(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every piece, all texts in a row, and the count of pieces of each text."""
        if len(self._index) > self._limit:
            self.forget()
        known, index = len(self._index), self._index.__getitem__
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(map(index, chain.from_iterable(pieces)), np.int64, int(counts.sum()))
        if len(self._index) > known:
            ids, lengths = self._encode(list(islice(self._index, known, None)))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._ids = np.concatenate([self._ids, ids])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._met = np.concatenate([self._met, np.zeros(len(lengths), np.int64)])
        self._met += np.bincount(flat, minlength=len(self._met))
        return flat, counts

    def counts(self, pieces: list[list[str]]) -> list[np.ndarray]:
        """For each text the number of tokens of every piece."""
        flat, counts = self.numbers(pieces)
        return np.split(self._lengths[flat], np.cumsum(counts)[:-1]) if pieces else []

    def ids(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row and the number of ids of each text."""
        flat, counts = self.numbers(pieces)
        lengths = self._lengths[flat]
        return gather(self._ids, self._starts[flat], lengths), sums(lengths, counts)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``values``; a run may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def portions(texts: Iterable[str], size: int = 1_000_000) -> Iterator[list[str]]:
    """Texts in lists of about ``size`` characters; a longer text makes its own list."""
    own, held = [], 0
    for text in texts:
        own.append(text)
        held += len(text)
        if held >= size:
            yield own
            own, held = [], 0
    if own:
        yield own


def text_batches(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each has about ``size`` bytes of ``text``, or one row.

    What a task holds at a time then depends on the longest text, not on how many long ones
    happen to arrive together. After the last batch, memory that Arrow keeps in reserve is freed.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        firsts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
        for a, b in zip(firsts, [*firsts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # the worker outlives its task
