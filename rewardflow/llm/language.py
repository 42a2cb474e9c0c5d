"""The languages of documents, from letter statistics of labelled ones.

A text is taken as a mixture: each short stretch is in one language, and the shares of the
languages are unknown. Expectation-maximisation estimates the shares from how likely each
language is to write the stretches' n-grams. More languages always explain a text at least
as well, so a set of languages pays a price for its size, and the best set wins.

That only compares the learned languages with each other. Whether a text is in any of them
is told by how likely they make its stretches, against those of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams of three letters are counted in this many classes.
CLASSES = 1 << 16
#: Letters in a stretch that is taken to be in one language.
STRETCH = 24
#: The answer for texts that say nothing about their language.
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
#: Labelled texts have this share of their stretches within the limit of surprise.
_WITHIN = 0.99
#: Surprise is counted in steps of one over this.
_STEPS = 1000


def _grams(text: str) -> np.ndarray:
    """The class of every three-letter sequence; ASCII signs and digits count as blanks."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where((letters < 97) | (letters > 122) & (letters < 170), np.uint32(32), letters)
    mixed = (letters[:-2] * np.uint32(31) + letters[1:-1]) * np.uint32(1021) + letters[2:]
    return (mixed * np.uint32(2654435761)) >> np.uint32(16)


#: The class of n-grams without letters, which tell nothing.
_BLANK = _grams(" ")[0]


@dataclass(frozen=True)
class LanguageModel:
    """For each language the logarithm of the share of every n-gram class, and the number of
    n-grams that the shares are from."""

    languages: list[str]
    weights: np.ndarray
    sizes: np.ndarray

    def mixture(self, text: str | None) -> tuple[dict[str, float], float]:
        """The languages of a text with their shares, and how sure the main one is.

        Empty for null, for a text without letters and for a model without languages.
        """
        if not self.languages or not text or not _LETTER.search(text):
            return {}, 0.0
        grams = _grams(text)
        # Neighbouring n-grams share letters, so each counts for a third.
        likely = np.add.reduceat(self.weights[grams], np.arange(0, len(grams), STRETCH)) / 3
        total = likely.sum(0)
        main = int(total.argmax())
        alone = float(1 / np.exp(np.minimum(total - total[main], 700)).sum())
        price = 2 + np.log(len(likely))
        best = total[main] - price
        if likely.max(1).sum() - 2 * price <= best:  # more than any mixture can reach
            return {self.languages[main]: 1.0}, alone
        order = np.argsort(-_shares(likely), kind="stable")
        chosen, shares = np.array([main]), np.ones(1)
        for size in range(2, len(order) + 1):
            own = likely[:, order[:size]]
            found = _shares(own)
            worth = _log_sum(own + np.log(np.maximum(found, 1e-12))).sum() - price * size
            if worth <= best:
                break
            best, chosen, shares = worth, order[:size], found
        score = alone if len(chosen) == 1 else float(shares.max())
        return {self.languages[k]: float(s) for k, s in zip(chosen, shares)}, score


def _surprise(likely: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """How far each stretch is less likely than a language's usual text, in units that grow
    with the stretch as chance does. Takes the logarithms of its n-grams' shares."""
    starts = np.arange(0, max(len(likely) - STRETCH // 2, 1), STRETCH)  # a short rest joins the stretch before it
    lengths = np.diff(starts, append=len(likely))
    return np.add.reduceat(usual - likely, starts) / np.sqrt(lengths)[:, None]


@dataclass(frozen=True)
class KnownText:
    """Tells stretches in one of the model's languages from others. For each language,
    ``usual`` is the mean logarithm of its n-grams' shares and ``limits`` the surprise that
    few stretches of its labelled texts exceed."""

    model: LanguageModel
    usual: np.ndarray
    limits: np.ndarray

    def share(self, text: str | None) -> float:
        """The share of a text's stretches that are in any of the languages; 0 without letters."""
        if not self.model.languages or not text or not _LETTER.search(text):
            return 0.0
        grams = _grams(text)
        found = _surprise(self.model.weights[grams[grams != _BLANK]], self.usual)
        return float((found <= self.limits).any(1).mean())


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(1, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(1, keepdims=True)))[:, 0]


def _shares(likely: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Shares of the languages by expectation-maximisation over the stretches."""
    odds = np.exp(likely - likely.max(1, keepdims=True))
    shares = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(rounds):
        member = odds * shares
        member /= member.sum(1, keepdims=True)
        new = member.mean(0)
        if np.abs(new - shares).max() < 1e-4:
            return new
        shares = new
    return shares


def _labelled(docs: DataFrame, sample: int | None = None) -> DataFrame:
    """``lang`` and ``text`` of the documents that have both, or of about ``sample`` of each language."""
    known = docs.filter("lang is not null and text is not null")
    if sample is None:
        return known.select("lang", "text")
    share = F.lit(0.0)
    for lang, size in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, min(1.0, sample / size)).otherwise(share)
    return known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")


def train(docs: DataFrame, sample: int | None = None) -> LanguageModel:
    """Learn from all documents with a ``lang`` that isn't null.

    With ``sample``, only about that many of each language are read, the same ones at every run:
    those whose ``doc_id`` has the lowest hashes. Their whole texts count. ``lang`` should have
    few values, since the model holds a table for each.
    """
    texts = _labelled(docs, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                np.add.at(counts.setdefault(lang, np.zeros(CLASSES, np.int64)), _grams(text.as_py()), 1)
        for lang, own in counts.items():
            met = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(met), "gram": met, "n": own[met]})

    counted = texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most CLASSES rows for each language
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.full((CLASSES, len(languages)), 0.5)
    place = {lang: k for k, lang in enumerate(languages)}
    rows = np.fromiter((place[lang] for lang in found["lang"].to_pylist()), np.int64, len(found))
    counts[found["gram"].to_numpy(), rows] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), counts.sum(0))


def learn_limits(docs: DataFrame, model: LanguageModel) -> KnownText:
    """Learn how likely a language makes its own texts, from all labelled documents, which
    ``model`` was trained with. Each text is judged by what the others teach."""
    usual = (np.exp(model.weights) * model.weights).sum(0)
    place = {lang: k for k, lang in enumerate(model.languages)}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(CLASSES, np.int64)
        for batch in batches:
            surprises: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                grams, k = _grams(text.as_py()), place[lang]
                met = grams[grams != _BLANK]
                if not len(met):
                    continue
                np.add.at(own, grams, 1)
                others = np.maximum(np.exp(model.weights[met, k].astype(float)) * model.sizes[k] - own[met], 0.5)
                own[grams] = 0
                found = _surprise(np.log(others / (model.sizes[k] - len(grams)))[:, None], usual[k])[:, 0]
                surprises.setdefault(lang, []).append(found)
            for lang, found in surprises.items():
                steps, n = np.unique(np.ceil(np.concatenate(found) * _STEPS), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(n), "surprise": steps / _STEPS, "n": n})

    judged = _labelled(docs).mapInArrow(judge, "lang string, surprise double, n long")
    judged = judged.groupBy("lang", "surprise").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, judged.groupBy("lang").agg(F.percentile("surprise", _WITHIN, F.col("n"))).collect()))
    return KnownText(model, usual, np.array([found.get(lang, 0.0) for lang in model.languages]))


def known_share(text: Column, known: KnownText) -> Column:
    """The share of a text that is in any learned language, 0 to 1 (see ``KnownText``)."""

    @F.arrow_udf("double")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([known.share(text.as_py()) for text in texts], pa.float64())

    return find(text)


def detect(text: Column, model: LanguageModel) -> Column:
    """The languages of a text: ``lang`` (the main one), ``score`` (its share of the text,
    less where another language would do as well; 0 to 1) and ``shares`` of all languages found.

    Null, and a text without letters, give ``und`` with score 0 and no shares.
    """

    @F.arrow_udf("struct<lang:string,score:double,shares:map<string,double>>")
    def find(texts: pa.Array) -> pa.Array:
        langs, scores, shares = [], [], []
        for text in texts:
            own, score = model.mixture(text.as_py())
            langs.append(max(own, key=own.get) if own else UNKNOWN)
            scores.append(score)
            shares.append(list(own.items()))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
            ["lang", "score", "shares"],
        )

    return find(text)


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares`` of each document (see ``detect``)."""
    found = docs.select("doc_id", detect(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
