"""Document fingerprints from closed syncmers of words, or of letters where words are long.

Of all runs of five words, those are kept whose smallest inner pair of words (by hash)
lies at one of their edges (Edgar, 2021). Whether a run is kept depends on its own words
alone, so two texts that share a passage share its anchors wherever it stands, and an edit
touches only the anchors that reach into it. The anchors in text order are the fingerprint.
Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
#: Mean letters of a word beyond which a text counts as written without blanks.
LONG_WORDS = 20


def _add_anchors(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the anchors of a text column, as 32-bit numbers in text order.

    A text with few words for its length, as in scripts without blanks, is taken by letters.
    """
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    words = F.when(F.size(words) * LONG_WORDS >= F.length(trimmed), words).otherwise(F.regexp_extract_all(trimmed, F.lit("(?s)."), 0))
    words = F.transform(words, lambda word: F.xxhash64(word))
    frame = frame.withColumn("__words", words)
    pairs = F.transform("__words", lambda word, k: F.xxhash64(word, F.get("__words", k + 1)))
    frame = frame.withColumn("__pairs", pairs)

    def anchor(first: Column, k: Column) -> Column:
        inner = [first, *(F.get("__pairs", k + step) for step in (1, 2, 3))]
        at_edge = F.least(inner[0], inner[3]) <= F.least(inner[1], inner[2])
        return F.when(at_edge, F.xxhash64(inner[0], inner[2], inner[3]).bitwiseAND(F.lit(0xFFFFFFFF)))

    # The last pair of a text has no second word, so four pairs from k on are five words.
    runs = F.slice("__pairs", 1, F.greatest(F.size("__pairs") - 1, F.lit(0)))
    found = F.array_compact(F.slice(F.transform(runs, anchor), 1, F.greatest(F.size("__pairs") - 4, F.lit(0))))
    whole = F.array(F.xxhash64("__words").bitwiseAND(F.lit(0xFFFFFFFF)))
    frame = frame.withColumn(name, found)
    anchors = F.when(F.size(name) > 0, F.col(name)).when(trimmed != "", whole).otherwise(F.slice(name, 1, 0))
    return frame.withColumn(name, anchors).drop("__words", "__pairs")


def as_text(anchors: Column | str) -> Column:
    """Anchors as a string of eight hexadecimal digits each."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 8, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of the anchors of either text that both have; 1 for two texts without words."""
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(both / either)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``anchors`` and ``fingerprint`` of each document.

    A text too short to have an anchor has one for the whole of it, and one without words,
    or null, has none and an empty fingerprint. Texts that differ only in ASCII white space
    are equal here. Repeated rows are fingerprinted each.
    """
    frame = _add_anchors(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "anchors")
    return frame.select("doc_id", "anchors", as_text("anchors").alias("fingerprint"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and ``next_text`` of the next document in descending order of
    ``doc_id``; after the last comes the first.

    Documents are dealt into blocks of neighbouring ids, and the first document of each
    block also goes to the end of the block before it, so every document finds the next one
    beside it. Null texts are empty. ``doc_id`` should be unique; rows that share one follow
    each other in any order, and null comes last.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / blocks for k in range(1, blocks)], 100 * blocks)).first()[0]
    cuts = sorted(set(cuts or []))
    numbered = docs.withColumn("block", _block(F.col("doc_id"), cuts))
    heads = numbered.groupBy("block").agg(F.max("doc_id").alias("head"))
    # One row for each block, and their number is fixed by the session.
    order = Window.orderBy(F.desc("block"))
    around = F.coalesce(F.lag("block").over(order), F.min("block").over(Window.partitionBy()))
    heads = heads.select(F.col("head"), around.alias("also"))
    dealt = numbered.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head")), "left").select(
        "doc_id", "text", F.explode(F.array_compact(F.array(F.struct("block", F.lit(False).alias("extra")), F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("block"), F.lit(True).alias("extra")))))).alias("to")
    ).select("doc_id", "text", "to.*")
    down = Window.partitionBy("block").orderBy("extra", F.desc("doc_id"))
    return dealt.withColumn("next_text", F.lead("text").over(down)).filter("not extra").select("doc_id", "text", "next_text")


def _block(doc_id: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are below ``doc_id``, looked up in two steps."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    rough, fine = cuts[step - 1 :: step], F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>")
    below = lambda some: F.size(F.filter(some, lambda cut: cut < doc_id))
    first = below(F.split(F.lit(",".join(map(str, rough))), ",").cast("array<long>")) * step
    return F.coalesce(first + below(F.slice(fine, first + 1, step)), F.lit(-1))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints stand an edit: each document against itself with its last third
    replaced by the start of the next document, and against that next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (see ``likeness``). The order
    of documents and the treatment of nulls are those of ``with_next``.
    """
    frame = with_next(docs).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - cut)
    frame = frame.withColumn("edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), cut)))
    for text, name in (("text", "own_anchors"), ("edited", "edited_anchors"), ("next_text", "next_anchors")):
        frame = _add_anchors(frame, text, name)
    return frame.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own_anchors").alias("fingerprint"),
        as_text("edited_anchors").alias("edited_fingerprint"),
        likeness("own_anchors", "edited_anchors").alias("near_edited"),
        likeness("own_anchors", "next_anchors").alias("near_next"),
    )
