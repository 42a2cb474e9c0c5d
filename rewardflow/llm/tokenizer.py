"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Texts are cut where the tokenizer's own first step always cuts (see ``pieces``), and
the library encodes each distinct piece of a task once. A text that isn't plain enough
to cut so goes to the library whole. Two kinds of vocabulary file are known: byte-level
ones, where a blank belongs to the word after it, and ones that drop white space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rewardflow.llm.pieces import PieceTable, cut, gather, is_plain, portions

#: Kinds of pieces: plain words behind a blank, all that follows a blank, words, and the rest.
_PLAIN, _OPENED, _WORD, _ANY = map(re.compile, (r" [A-Za-z]+\Z", r" \S+\Z", r" ?[^\W\d_]+\Z", ""))


class TextEncoder:
    """Encodes texts with one vocabulary file, without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._keeps_space = bool(self._library([" "])[0].size)
        # A token that stands between words encoded together and occurs in none of them.
        self._between = "\n" if self._keeps_space else "0"
        self._mark = int(self._library([self._between])[0][0])
        # Byte-level files write the blank as the letter Ġ.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._opens = np.zeros(self.size, bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._model = Tokenizer(self._tokenizer.model)
        self._ways = [(_WORD, self._words), (_ANY, self._library)]
        if self._keeps_space:
            self._ways.insert(0, (_OPENED, self._opened))
            if self._leaves_plain_words(vocabulary):
                self._ways.insert(0, (_PLAIN, self._plain))
        self._table = PieceTable(self._encode, limit=300_000)

    def _leaves_plain_words(self, vocabulary: Iterable[str]) -> bool:
        """True if all that happens to plain words before the model is a cut at their blanks,
        and the model has no token that reaches from a word over the next blank."""
        first, added = self._tokenizer.pre_tokenizer, self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(first, ByteLevel) and first.use_regex and not first.add_prefix_space
            and all(re.search("[^A-Za-z ]", token.content) for token in added)
            and not any(re.search("[A-Za-z]Ġ", token) for token in vocabulary)
        )

    def forget(self) -> None:
        """Free what is kept about rare pieces. A task ends with it, as its worker lives on;
        the next task finds the common ones known."""
        self._table.forget()

    def _library(self, texts: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def _opened(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces with a blank in front, encoded as one text: each begins at a token with a blank."""
        ids, _ = self._library(["".join(pieces)])
        return ids, np.diff(np.flatnonzero(self._opens[ids]), append=len(ids))

    def _plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Plain words go straight to the library's model, which is fastest with about a hundred at a time."""
        texts = ["".join(pieces[k : k + 100]).replace(" ", "Ġ") for k in range(0, len(pieces), 100)]
        ids, _ = self._library(texts, self._model)
        return ids, np.diff(np.flatnonzero(self._opens[ids]), append=len(ids))

    def _words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words, encoded as one text with marks between them."""
        ids, _ = self._library([self._between.join(pieces)])
        ends = np.append(np.flatnonzero(ids == self._mark), len(ids))
        return ids[ids != self._mark], np.diff(ends, prepend=-1) - 1

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces, each kind encoded in its own way."""
        left, order, found = range(len(pieces)), [], []
        for kind, encode in self._ways:
            own, others = [], []
            for k in left:
                (own if kind.match(pieces[k]) else others).append(k)
            if own:
                order += own
                found.append(encode([pieces[k] for k in own]))
            left = others
        ids, lengths = (np.concatenate(x) for x in zip(*found))
        starts, order = np.cumsum(lengths) - lengths, np.argsort(order)
        return gather(ids, starts[order], lengths[order]), lengths[order]

    def _cut(self, text: str) -> list[str]:
        if not is_plain(text):
            return [text] if len(text) < 200 else [text[:0]]
        return cut(text) if self._keeps_space else cut(text.replace(" ", "\0").replace("\n", "\0"))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        all_ids, all_lengths = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for own in portions(texts):
            pieces = [self._cut(text) for text in own]
            ids, lengths = self._table.ids(pieces)
            whole = [k for k, text in enumerate(own) if text and pieces[k] == [""]]
            if whole:
                more, more_lengths = self._library([own[k] for k in whole])
                starts, from_whole = np.cumsum(lengths) - lengths, np.cumsum(more_lengths) - more_lengths
                parts = {k: more[a : a + n] for k, a, n in zip(whole, from_whole, more_lengths)}
                ids = np.concatenate([parts[k] if k in parts else ids[a : a + n] for k, (a, n) in enumerate(zip(starts, lengths))])
                lengths[whole] = more_lengths
            all_ids.append(ids)
            all_lengths.append(lengths)
        return np.concatenate(all_ids), np.concatenate(all_lengths)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept in the Python worker between tasks."""
    return TextEncoder(path)
