"""Exact token counts of texts and of all their prefixes.

The counts come from the table of last tokens in ``prefixes``: one pass over a text
tells how many tokens every prefix has, so how much of a text fits a budget, or what a
cut would cost, needs no second encoding.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.pieces import PieceTable, cut, is_plain, portions
from rewardflow.llm.prefixes import ByteLevelTable


class TextCounter:
    """Counts the tokens of texts, working out each distinct piece of a task once."""

    def __init__(self, path: str):
        self.table = ByteLevelTable(path)
        self._pieces = PieceTable(lambda new: (np.empty(0, np.int32), np.array([self.table.count(p) for p in new], np.int64)))

    def _fitting(self, text: str, limit: int) -> int:
        """How many characters of a text with more tokens than that fit in ``limit`` tokens."""
        return max(at for at, count in enumerate(self.table.prefix_counts(text)) if count <= limit)

    def measure(self, texts: list[str], limit: int) -> tuple[list[int], list[int]]:
        """The tokens of each text and the characters of its longest prefix of ``limit`` tokens."""
        totals, fitting = [], []
        for own in portions(texts):
            plain = [is_plain(text) for text in own]
            pieces = [cut(text) if ok else [] for text, ok in zip(own, plain)]
            for text, ok, parts, counts in zip(own, plain, pieces, self._pieces.counts(pieces)):
                total = int(counts.sum()) if ok else self.table.count(text)
                totals.append(total)
                if total <= limit:
                    fitting.append(len(text))
                elif ok:  # the limit falls into one piece
                    ends = np.cumsum(counts)
                    k = int(np.searchsorted(ends, limit, side="right"))
                    left = limit - int(ends[k] - counts[k])
                    fitting.append(sum(map(len, parts[:k])) + self._fitting(parts[k], left))
                else:
                    fitting.append(self._fitting(text, limit))
        return totals, fitting


@lru_cache(maxsize=2)
def counter(path: str) -> TextCounter:
    """The counter of a vocabulary file, kept in the Python worker between tasks."""
    return TextCounter(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fitting_chars`` of
    each document: how many of its characters can be kept with ``limit`` tokens.

    ``vocabulary`` is a byte-level file of the ``tokenizers`` library that every worker
    can open. Special tokens are counted where their strings stand in a text, none are
    added. A null text counts as empty; repeated rows are counted each.
    """

    @F.arrow_udf("struct<n_tokens:long,fitting_chars:long>")
    def measure(texts: pa.Array) -> pa.Array:
        found = counter(vocabulary).measure(texts.to_pylist(), limit)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["n_tokens", "fitting_chars"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), measure(text).alias("found"))
    tokens = F.col("found.n_tokens")
    return counted.select("doc_id", "n_bytes", "found.n_tokens", (tokens > limit).alias("over_limit"), "found.fitting_chars")


def prefix_counts(text: Column, vocabulary: str) -> Column:
    """The number of tokens of every prefix of a text: element n + 1 is that of the first
    n characters. A null text has the one empty prefix."""

    @F.arrow_udf("array<int>")
    def count(texts: pa.Array) -> pa.Array:
        table = counter(vocabulary).table
        return pa.array([table.prefix_counts(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return count(F.coalesce(text, F.lit("")))


def longest_prefix(counts: Column, budget: int) -> Column:
    """How many characters of a text fit in ``budget`` tokens, from its ``prefix_counts``.
    The end that is found may lie behind a shorter prefix that needs more tokens."""
    fitting = F.transform(counts, lambda n, at: F.when(n <= budget, at))
    return F.array_max(fitting)
