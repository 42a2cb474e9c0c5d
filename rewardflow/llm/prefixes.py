"""Byte-pair encoding from left to right, with an answer for every prefix.

A byte-pair encoder joins neighbouring tokens in the order of its merges. Each prefix of
a text has exactly one encoding, and cutting the last token off it leaves the encoding of
a shorter prefix. So a table of each prefix's last token is enough to hold all of them:
of the tokens that end at a place, found by an automaton over the vocabulary, exactly one
can follow the last token of the prefix before it. Two tokens can follow each other if no
merge would have joined them, or parts of them, across the seam before the parts were
used up inside their tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import regex

#: Stands for a merge that never happens.
NEVER = 1 << 60


class MergeTable:
    """The vocabulary and merges of one tokenizer.

    ``surfaces`` maps token ids to strings of symbols. ``halves`` maps a token to the two
    tokens it is merged from. ``rank`` tells when two neighbouring tokens merge.
    """

    def __init__(self, surfaces: dict[int, str], halves: dict[int, tuple[int, int]], rank):
        self._halves, self._rank = halves, rank
        self._follows: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, surface in surfaces.items():
            self._automaton.add_word(surface, (token, len(surface)))
        self._automaton.make_automaton()
        self._singles = {s: t for t, s in surfaces.items() if len(s) == 1}

    @lru_cache(maxsize=None)
    def _edge(self, token: int, side: int) -> tuple[tuple[int, int, int], ...]:
        """The tokens that stood at one edge while ``token`` was put together, with the
        ranks at which they came and went."""
        found, gone = [], NEVER
        while True:
            halves = self._halves.get(token)
            came = self._made(token)
            found.append((token, came, gone))
            if halves is None:
                return tuple(found)
            token, gone = halves[side], came

    @lru_cache(maxsize=None)
    def _made(self, token: int) -> int:
        halves = self._halves.get(token)
        return -1 if halves is None else max(self._rank(*halves), *map(self._made, halves))

    def _can_follow(self, left: int, right: int) -> bool:
        for a, a_came, a_gone in self._edge(left, 1):
            for b, b_came, b_gone in self._edge(right, 0):
                merged = max(self._rank(a, b), a_came, b_came)
                # Equal merges are done from left to right.
                if merged < a_gone and merged <= b_gone and merged < NEVER:
                    return False
        return True

    def last_tokens(self, text: str) -> tuple[list[int], list[int]]:
        """For every prefix its last token and that token's length, from the empty prefix
        on. A symbol outside the vocabulary is a token of its own, -1."""
        size = len(text)
        last, length = [-1] * (size + 1), [0] * (size + 1)
        follows = self._follows
        for at, (token, own) in self._automaton.iter(text):
            if length[at + 1]:
                continue
            before = last[at + 1 - own]
            if before >= 0:
                pair = before << 32 | token
                if pair not in follows:
                    follows[pair] = self._can_follow(before, token)
                if not follows[pair]:
                    continue
            last[at + 1], length[at + 1] = token, own
        if length.count(0) > 1:
            for end in range(1, size + 1):
                if not length[end]:
                    if text[end - 1] in self._singles:
                        raise ValueError(f"no encoding for {text[:end]!r}")
                    length[end] = 1
        return last, length

    def counts(self, text: str) -> list[int]:
        """The number of tokens of every prefix of ``text``, from the empty one on."""
        _, length = self.last_tokens(text)
        counts = [0] * len(length)
        for end in range(1, len(length)):
            counts[end] = counts[end - length[end]] + 1
        return counts

    def count(self, text: str) -> int:
        """The number of tokens of ``text``, its longest prefix."""
        return self.counts(text)[-1]

    def tokens(self, text: str) -> list[tuple[int, int]]:
        """The tokens of ``text``, each with the place where it ends, found backwards from
        the end."""
        last, length = self.last_tokens(text)
        found, end = [], len(text)
        while end:
            found.append((last[end], end))
            end -= length[end]
        return found[::-1]


#: How byte-level tokenizers cut a text before they merge: English endings, words,
#: numbers and signs with the blank before them, and white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def byte_letters() -> dict[str, str]:
    """The letters by which byte-level vocabulary files write bytes: printable bytes as
    themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b) if b in shown else chr(256 + hidden.index(b)): chr(b) for b in range(256)}


class ByteLevelTable:
    """Prefix counts under a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        letters = str.maketrans(byte_letters())
        ids = found["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in found["model"]["merges"]]
        ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        halves = {ids[a + b]: (ids[a], ids[b]) for a, b in merges}
        special = [t["content"] for t in found["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._merges = MergeTable(
            {t: s.translate(letters) for s, t in ids.items() if s not in special},
            halves,
            lambda a, b: ranks.get((a, b), NEVER),
        )

    def _prefixes(self, word: str) -> list[int]:
        """The number of tokens of every prefix of one word, by its UTF-8 bytes."""
        return self._merges.counts(word.encode().decode("latin-1"))

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if text.lstrip(" ").isalpha() and text[:2] != "  ":
            return self._merges.count(text.encode().decode("latin-1"))
        parts = self._special.split(text)
        return len(parts) - 1 + sum(self._merges.count(word.encode().decode("latin-1")) for part in parts for word in WORDS.findall(part))

    def prefix_counts(self, text: str) -> list[int]:
        """The number of tokens of ``text[:n]`` for every n. A special token counts as
        one once it is complete, and until then as the ordinary text it is."""
        counts, at = [0], 0
        for special in self._special.finditer(text):
            counts += self._ordinary(text[at : special.end() - 1], counts[-1])
            counts.append(counts[at] + self.count(text[at : special.start()]) + 1)
            at = special.end()
        return counts + self._ordinary(text[at:], counts[-1])

    def _ordinary(self, text: str, before: int) -> list[int]:
        """Counts of the prefixes of a text without special tokens, the empty one left out."""
        counts = [before]
        for word in WORDS.findall(text):
            self._extend(counts, word, counts[-1])
        for space in regex.finditer(r"\s\s+", text):
            # A text that ends in white space has it in one piece.
            own = [counts[space.start()]]
            self._extend(own, space[0], own[0])
            counts[space.start() : space.end() + 1] = own
        return counts[1:]

    def _extend(self, counts: list[int], word: str, before: int) -> None:
        own, at = self._prefixes(word), 0
        for letter in word:
            at += len(letter.encode())
            counts.append(before + own[at])
