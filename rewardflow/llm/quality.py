"""Document quality from many weak rules.

Each rule votes for or against a document or abstains. No rule is trusted by itself:
expectation-maximisation estimates how often each is right from how the rules agree over
the whole corpus (Dawid and Skene, 1979), and gives the probability that a document is
good. Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardflow.llm.storage import Scratch

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"

#: For each rule a measure of a document and the limits up to which it votes for the
#: document and from which on it votes against it.
RULES: dict[str, tuple[str, float, float]] = {
    "symbols per word": ("n_symbols / n_words", 0.02, 0.1),
    "share of words that end in a symbol": ("n_marked_words / n_words", 0.02, 0.1),
    "share of words in repeated phrases": ("n_repeat_words / n_words", 0.1, 0.3),
    "repeated lines per line": ("n_dup_lines / n_lines", 0.1, 0.5),
    "share of capital letters": ("n_capitals / word_chars", 0.1, 0.3),
    "exclamation marks per word": ("n_shouts / n_words", 0.02, 0.1),
    "distance from a usual word length": ("abs(word_chars / n_words - 6.5)", 2.5, 5.5),
    "words per different word": ("n_words / n_different_words / log2(n_words + 1)", 0.7, 1.5),
}


def _repeated_phrase_words(windows: Column, name: str, frame: DataFrame) -> DataFrame:
    """Add the number of words that lie in a window of three met twice or more.

    Equal windows are found by sorting, so long texts take little more than their length.
    """
    frame = frame.withColumn("__windows", windows)
    some = F.size(F.array_distinct("__windows")) < F.size("__windows")
    frame = frame.withColumn("__windows", F.when(some, F.col("__windows")).otherwise(F.slice("__windows", 1, 0)))
    frame = frame.withColumn("__sorted", F.array_sort(F.transform("__windows", lambda h, at: F.struct(h.alias("h"), at.alias("at")))))

    def met_twice(own: Column, k: Column) -> Column:
        beside = lambda step: F.coalesce(F.get("__sorted", k + step)["h"] == own["h"], F.lit(False))
        return beside(-1) | beside(1)

    frame = frame.withColumn("__places", F.array_sort(F.transform(F.filter("__sorted", met_twice), lambda own: own["at"])))
    new_words = F.transform("__places", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("__places", k + 1) - at, F.lit(3))))
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    return frame.withColumn(name, total).drop("__windows", "__sorted", "__places")


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each text, as whole numbers.

    ``n_words`` (runs without ASCII white space), ``n_different_words``, ``word_chars``
    (characters in words), ``n_symbols`` (``#*$%&|<>``), ``n_marked_words`` (that end in one), ``n_capitals``, ``n_shouts``
    (exclamation marks), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier
    one) and ``n_repeat_words`` (words in three-word windows met twice or more). A null
    text has none of them.
    """
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    frame = docs.withColumn("__text", text).withColumn(
        "__words", F.when(F.col("__text") == "", F.split(F.lit(None), " ")).otherwise(F.split("__text", _SPACES))
    ).withColumn("__words", F.coalesce("__words", F.array().cast("array<string>")))
    frame = frame.withColumn("__lines", F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != ""))
    next_word = lambda k: F.get("__words", k)
    windows = F.transform("__words", lambda word, k: F.xxhash64(word, next_word(k + 1), next_word(k + 2)))
    frame = _repeated_phrase_words(F.slice(windows, 1, F.greatest(F.size("__words") - 2, F.lit(0))), "n_repeat_words", frame)
    counts = {
        "n_words": F.size("__words"),
        "n_different_words": F.size(F.array_distinct("__words")),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.regexp_count("__text", F.lit(r"[#*$%&|<>]")),
        "n_marked_words": F.regexp_count("__text", F.lit(r"[#*$%&|<>](?![^\x20\x09-\x0D])")),
        "n_capitals": F.regexp_count("__text", F.lit(r"\p{Lu}")),
        "n_shouts": F.regexp_count("__text", F.lit("!")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
    }
    return frame.withColumns({name: n.cast("long") for name, n in counts.items()}).drop("__text", "__words", "__lines")


def votes() -> Column:
    """One vote per rule: 1 for the document, -1 against it, 0 for none."""
    return F.array(
        *(
            F.when(F.expr(measured) <= good, 1).when(F.expr(measured) >= bad, -1).otherwise(0).cast("byte")
            for measured, good, bad in RULES.values()
        )
    )


#: How often rules are expected to vote for, abstain and vote against, for good and for bad
#: documents, and how much that counts beside the corpus. Without it the two classes can
#: settle on some other difference, such as the length of texts.
EXPECTED = {1: (0.9, 0.55), 0: (0.09, 0.2), -1: (0.01, 0.25)}
EXPECTED_WEIGHT = 0.5


def learn(patterns: DataFrame, rounds: int = 8) -> list[dict[int, float]]:
    """How much each vote of each rule tells: the logarithm of how many times more often
    good documents get it than bad ones. The last entry holds the odds before any vote.

    ``patterns`` has a row for each way to vote, with its ``votes`` and the number ``n``
    of documents, so it stays small for any corpus. At first a document counts as bad if
    any rule votes against it. Then the accuracy of every rule follows from those
    probabilities, and the probabilities from the accuracies, until they stay the same.
    """
    against = F.array_contains("votes", F.lit(-1).cast("byte"))
    chance, weights = F.when(against, 0.1).otherwise(0.9), []
    for _ in range(rounds):
        rated = patterns.select("n", chance.alias("chance"), F.posexplode("votes").alias("rule", "vote"))
        sums = rated.groupBy("rule", "vote").agg(F.sum(F.col("n") * F.col("chance")), F.sum(F.col("n") * (1 - F.col("chance"))))
        found = {(rule, vote): (good, bad) for rule, vote, good, bad in sums.collect()}
        if not found:
            return []
        sizes = [sum(found.get((0, vote), (0, 0))[k] for vote in EXPECTED) for k in (0, 1)]
        before, extra = weights, EXPECTED_WEIGHT * sum(sizes)

        def share(rule: int, vote: int, k: int) -> float:
            return (found.get((rule, vote), (0, 0))[k] + extra * EXPECTED[vote][k]) / (sizes[k] + extra)

        weights = [{v: math.log(share(rule, v, 0) / share(rule, v, 1)) for v in EXPECTED} for rule in range(len(RULES))]
        weights.append({0: math.log((sizes[0] + 1) / (sizes[1] + 1))})
        if before and max(abs(x[v] - y[v]) for x, y in zip(before, weights) for v in x) < 0.05:
            break
        chance = probability(weights)
    return weights


def probability(weights: list[dict[int, float]]) -> Column:
    """The probability that a document with these ``votes`` is good; 0 without votes."""
    odds = F.lit(0.0)
    for rule, own in enumerate(weights[:-1]):
        vote = F.get("votes", F.lit(rule))
        odds = odds + F.when(vote == 1, own[1]).when(vote == -1, own[-1]).when(vote == 0, own[0])
    return F.coalesce(1 / (1 + F.exp(-odds - weights[-1][0])), F.lit(0.0)) if weights else F.lit(0.0)


def judge(docs: DataFrame, scratch: Scratch, least: float = 0.5) -> DataFrame:
    """All columns of ``docs`` and a struct ``quality``, in place of a column of that name.

    It holds the measures (see ``measure``), ``base_failed`` (fewer than 50 words, or more
    than half of them in repeated phrases), ``chance`` (the probability that the document
    is good) and ``kept``: true if it is at least ``least`` and the base didn't fail. A
    null text has no words and fails. Repeated rows are judged, and count, each.
    """
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("text"))
    measured = measure(own).withColumn("votes", F.when(F.col("n_words") > 0, votes()))
    measured = measured.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    saved = scratch.save(measured.drop("text"), "measured")
    patterns = scratch.save(saved.filter("votes is not null").groupBy("votes").agg(F.count("*").alias("n")), "votes")
    chance = probability(learn(patterns))
    names = [c for c in saved.columns if c not in ("row", "votes")]
    quality = F.struct(*names, chance.alias("chance"), (~F.col("base_failed") & (chance >= least)).alias("kept"))
    return saved.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "quality"), quality.alias("quality"))
