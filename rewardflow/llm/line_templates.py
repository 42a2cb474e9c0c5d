"""Lines and passages that documents share, recognised by template as log parsers do.

A line's template is found in a tree of fixed depth (He et al., "Drain: An Online Log Parsing
Approach with Fixed Depth Tree"): the first level is its number of words, the next ones are
its leading words. Words with a digit vary from line to line (dates, numbers, versions) and
count as equal, except in lines that are made mostly of them. Lines that reach the same leaf
share a template if enough of the words behind the leading ones are equal. A leaf can have
many templates. Lines that are alike have some stretch of those words in common, so each line
is compared with the first one that has the same stretch, and never with the whole leaf.

Sentences go through the same tree, so a passage is found wherever it stands in a paragraph
and however its lines are broken. What several documents have is boilerplate or copied text;
it stays in the first of them and is dropped from the others.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.storage import Scratch

#: Leading words that lead to a leaf; whole lines up to this length.
DEPTH = 8
#: Lines with fewer words are too common by themselves to tell anything.
LEAST_WORDS = 5
#: Shared sentences that follow each other are a passage from this many words on.
LEAST_PASSAGE = 20
#: The share of words behind the leading ones that a line has in common with its template.
ALIKE = 0.7

_DIGIT = re.compile(r"\d")
_END = re.compile(r"[.!?…\n](?:(?<=\n)\s*\n|(?<!\n)[\"')\]»”’]*\s+)")


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _short_hash(word: str) -> int:
    return xxhash.xxh32_intdigest(word.encode("utf-8", "surrogatepass")) - (1 << 31)


def _general(words: list[str]) -> tuple[list[str], bool]:
    """The words with those that vary made equal, and whether the line has a template. A line
    made mostly of words that vary has none and stays as it is."""
    general = ["<*>" if _DIGIT.search(w) else w for w in words]
    return (words, False) if 2 * general.count("<*>") > len(words) else (general, True)


def _sentences(text: str) -> list[tuple[int, int]]:
    """Where each sentence starts and ends. It can go on over a line break, not a blank line."""
    ends = [m.end() for m in _END.finditer(text)]
    return list(zip([0, *ends], [*ends, len(text)]))


def _units(text: str) -> Iterator[tuple[int, list[str], bool]]:
    """The lines (numbered from 0) and sentences (from -1 downwards) of a text that are
    compared, each with its general words and whether it has a template."""
    digits = [m.start() for m in _DIGIT.finditer(text)]
    digits.append(len(text))
    start = 0
    for k, line in enumerate(text.split("\n")):
        end = start + len(line)
        if len(words := line.split()) >= LEAST_WORDS:
            yield k, *(_general(words) if digits[bisect_left(digits, start)] < end else (words, True))
        start = end + 1
    for k, (start, end) in enumerate(_sentences(text)):
        if words := text[start:end].split():
            yield -1 - k, *(_general(words) if digits[bisect_left(digits, start)] < end else (words, True))


def _find_units(docs: DataFrame) -> DataFrame:
    """All columns but ``text``, ``unit``, and the hashes of its ``leaf`` and of all its words (``content``)."""

    @F.arrow_udf("array<struct<unit:int,leaf:long,content:long>>")
    def find(texts: pa.Array) -> pa.Array:
        units, leaves, contents, ends = [], [], [], [0]
        for text in texts:
            for unit, words, templated in _units(text.as_py() or ""):
                content = _hash(" ".join(words))
                units.append(unit)
                contents.append(content)
                leaves.append(_hash(" ".join([str(len(words)), *words[:DEPTH]])) if templated and len(words) > DEPTH else content)
            ends.append(len(units))
        items = [pa.array(units, pa.int32()), pa.array(leaves, pa.int64()), pa.array(contents, pa.int64())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(items, ["unit", "leaf", "content"]))

    return docs.select(*(c for c in docs.columns if c != "text"), F.inline(find("text")))


def _alike(docs: DataFrame, contents: DataFrame, scratch: Scratch) -> DataFrame:
    """``content``, ``last_id`` and ``first_id`` for contents that are like another one of their
    leaf, which document ``first_id`` has. Only leaves with several contents are looked at, and
    of those only the words behind the leading ones, as 32-bit hashes."""

    @F.arrow_udf("array<struct<content:long,rest:array<int>>>")
    def read(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, some in zip(texts, wanted.to_pylist()):
            some, found = set(some), {}
            for _, words, _ in _units(text.as_py() or ""):
                if len(words) > DEPTH and (content := _hash(" ".join(words))) in some:
                    found[content] = [_short_hash(w) for w in words[DEPTH:]]
            rows.append([{"content": c, "rest": r} for c, r in found.items()])
        return pa.array(rows, pa.list_(pa.struct([("content", pa.int64()), ("rest", pa.list_(pa.int32()))])))

    contents = contents.filter("leaf != content")  # the others are alone in their leaf
    leaves = contents.groupBy("leaf").agg(F.min("first_id").alias("head_id"), F.max("last_id").alias("end_id"), F.count("*").alias("n"))
    forked = contents.join(leaves.filter("n > 1 and head_id < end_id").select("leaf"), "leaf")
    forked = scratch.save(forked.select("leaf", "content", "first_id", "last_id"), "forked")
    wanted = forked.groupBy("first_id").agg(F.collect_set("content").alias("wanted"))
    texts = docs.join(wanted, docs["doc_id"] == wanted["first_id"])
    words = texts.select(F.inline(read("text", "wanted"))).dropDuplicates(["content"])
    known = scratch.save(forked.join(words, "content"), "words")
    # With so many stretches, lines that differ in the allowed number of words agree in one.
    size = F.size("rest")
    stretches = F.floor(size * round(1 - ALIKE, 9) + 1e-9).cast("int") + 1

    def stretch(k: Column) -> Column:
        start = F.floor(k * size / stretches).cast("int")
        return F.xxhash64("leaf", k, F.slice("rest", start + 1, F.floor((k + 1) * size / stretches).cast("int") - start))

    parts = scratch.save(known.filter(stretches > 1).select(
        "content", "first_id", F.explode(F.transform(F.sequence(F.lit(0), stretches - 1), stretch)).alias("part")
    ), "stretches")
    heads = parts.groupBy("part").agg(F.min(F.struct("first_id", "content")).alias("head"), F.count("*").alias("n")).filter("n > 1")
    pairs = parts.join(heads, "part").filter("content != head.content").select("content", F.col("head.content").alias("head")).distinct()
    others = known.select(F.col("content").alias("head"), F.col("first_id").alias("head_id"), F.col("rest").alias("head_rest"))
    both = pairs.join(known.select("content", "last_id", "rest"), "content").join(others, "head")
    equal = F.size(F.filter(F.zip_with("rest", "head_rest", lambda a, b: a == b), lambda same: same))
    return both.filter(equal >= ALIKE * size).select("content", "last_id", F.col("head_id").alias("first_id"))


def shared_units(docs: DataFrame, scratch: Scratch, firsts: DataFrame | None = None) -> DataFrame:
    """The lines and sentences of each document that a document with a smaller ``doc_id``
    also has: ``doc_id`` and ``units`` (lines from 0, sentences from -1 downwards).

    With ``firsts`` (see ``_first_copies``) documents with equal texts count as the first of them,
    and the result has a row for each ``doc_id`` and ``text_hash``.
    """
    text_hash = [] if firsts is None else [F.xxhash64("text").alias("text_hash")]
    docs = docs.select("doc_id", "text", *text_hash).filter("doc_id is not null")
    found = scratch.save(_find_units(docs), "units")
    contents = found.groupBy("leaf", "content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    contents = scratch.save(contents, "contents")
    several = contents.select("content", "last_id", "first_id").union(_alike(docs, contents, scratch)).filter("first_id < last_id")
    shared = scratch.save(several.groupBy("content").agg(F.min("first_id").alias("first_id")), "shared")
    # These tables grow with the documents, so none of them goes through the driver.
    again = found.join(shared.hint("merge"), "content").filter("doc_id > first_id")
    if firsts is None:
        return again.groupBy("doc_id").agg(F.collect_set("unit").alias("units"))
    again = again.join(firsts.hint("merge"), ["doc_id", "text_hash"]).filter("copy_of > first_id")
    units = again.groupBy("copy_of").agg(F.collect_set("unit").alias("units"))
    return firsts.join(units.hint("merge"), "copy_of").drop("copy_of")


def _first_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``copy_of``, the smallest ``doc_id`` with the same text."""
    keys = docs.filter("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.sha2("text", 256).alias("same")
    ).distinct()
    first = keys.groupBy("same").agg(F.min("doc_id").alias("copy_of"))
    return keys.join(first, "same").select("doc_id", "text_hash", "copy_of")


def _passages(text: str, shared: set[int]) -> list[tuple[int, int]]:
    """Where the shared sentences stand that are long enough together."""
    found, run, size = [], [], 0
    for k, (start, end) in enumerate([*_sentences(text), (0, 0)]):
        words = len(text[start:end].split())
        if -1 - k in shared:
            run.append((start, end))
            size += words
        elif words or start == end:
            found += run if size >= LEAST_PASSAGE else []
            run, size = [], 0
    return found


def _without(text: str, shared: set[int]) -> tuple[str, int]:
    """A text without its shared lines and passages, and how many lines that changes."""
    passages, next_one = _passages(text, shared), 0
    kept, changed, start = [], 0, 0
    for k, line in enumerate(text.split("\n")):
        end, at, parts = start + len(line), start, []
        while next_one < len(passages) and passages[next_one][0] < end:
            parts.append(text[at : max(at, passages[next_one][0])])
            at = min(passages[next_one][1], end)
            if passages[next_one][1] > end:
                break  # it goes on in the next line
            next_one += 1
        if k in shared or parts:
            changed += 1
            line = "" if k in shared else ("".join(parts) + text[at:end]).rstrip()
            if line:
                kept.append(line)
        else:
            kept.append(line)
        start = end + 1
    return "\n".join(kept), changed


def drop_shared_lines(docs: DataFrame, scratch: Scratch, copies_as_one: bool = False) -> DataFrame:
    """All columns of ``docs``, with ``text`` free of lines and passages that earlier documents
    have, and ``lines_dropped``, the number of lines that went or lost a part (in place of a
    column of that name).

    Lines of fewer than ``LEAST_WORDS`` words stay unless they belong to a passage, and so does
    what only repeats within its document. A passage is one or more sentences in a row with
    ``LEAST_PASSAGE`` words. Rows that share a ``doc_id`` are one document. A null text stays
    null, and rows without ``doc_id`` stay as they are. A document can end up empty.

    With ``copies_as_one`` documents with equal texts count as the first of them, so they lose
    nothing to each other and stay equal.
    """

    @F.arrow_udf("struct<text:string,changed:int>")
    def without(texts: pa.Array, units: pa.Array) -> pa.Array:
        kept, changed = [], []
        for text, shared in zip((t.as_py() for t in texts), units.to_pylist()):
            text, count = _without(text, set(shared)) if text is not None and shared else (text, 0)
            kept.append(text)
            changed.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(changed, pa.int32())], ["text", "changed"])

    firsts = scratch.save(_first_copies(docs), "firsts") if copies_as_one else None
    drops = scratch.save(shared_units(docs, scratch, firsts), "drops")
    drops = drops.select(*(F.col(c).alias(f"__{c}") for c in drops.columns))
    same = docs["doc_id"] == drops["__doc_id"]
    if copies_as_one:
        same &= F.xxhash64(docs["text"]) == drops["__text_hash"]
    joined = docs.join(drops.hint("merge"), same, "left")
    # Of a deterministic function Spark would make a copy for every filter on what it returns.
    left = joined.withColumn("__left", without.asNondeterministic()("text", "__units"))
    columns = [F.col("__left.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines_dropped"]
    return left.select(*columns, F.col("__left.changed").alias("lines_dropped"))
