"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage
before it kept and the dataset folder, and returns the documents it keeps, with the columns
it was given; the last returns the packed sequences. ``run`` applies them to the
``documents`` table, writing each stage's result to the session's shared folder first, so a
lost executor never costs more than the stage at hand.

Stages that hand texts to Python workers set the session's
``spark.sql.execution.arrow.maxRecordsPerBatch`` to at most ``BATCH_ROWS``, since executor and
worker both hold a whole batch of texts in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm import language, line_templates, packing, quality, simhash
from rewardflow.llm.queries import END_ID, SEQUENCE_LENGTH, vocabulary
from rewardflow.llm.storage import Scratch
from rewardflow.sources.tables import read_table

#: A document goes if no language has a larger share of it, or all learned ones together.
LEAST_LANGUAGE_SCORE = 0.3
#: Most documents that a Python worker is sent at a time.
BATCH_ROWS = 1000


def _send_small_batches(spark: SparkSession) -> None:
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(name))
    if not 0 < rows <= BATCH_ROWS:  # without a limit it is zero or less
        spark.conf.set(name, str(BATCH_ROWS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach.

    If no document is labelled, all that have letters stay.
    """
    _send_small_batches(spark)
    model = language.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.detect(F.col("text"), model)
    known = language.known_share(F.col("text"), language.learn_limits(docs, model))
    return docs.filter((found["score"] >= LEAST_LANGUAGE_SCORE) & (known >= LEAST_LANGUAGE_SCORE))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules find bad."""
    judged = quality.judge(docs, Scratch(spark, "pipeline_quality"))
    return judged.filter("quality.kept").drop("quality")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents have, and documents that lose most of their text so.

    What is left of an edited copy is scraps, so it goes as a whole. Documents with equal texts
    count as one and stay equal, for the stage that keeps one of each group. Rows without
    ``doc_id`` or text stay as they are.
    """
    _send_small_batches(spark)
    whole = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    sized = docs.filter(whole).withColumn("__size", F.length("text"))
    found = line_templates.drop_shared_lines(sized, Scratch(spark, "pipeline_lines"), copies_as_one=True)
    kept = found.filter((F.col("lines_dropped") == 0) | (2 * F.length("text") > F.col("__size")))
    changed = {"n_chars": F.length("text").cast("long")}
    return kept.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns)).unionByName(docs.filter(~whole))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    _send_small_batches(spark)
    groups = simhash.near_duplicates(docs, Scratch(spark, "pipeline_duplicates"), 4, 4)
    return simhash.keep_one(docs, groups)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece its place in a training sequence."""
    _send_small_batches(spark)
    return packing.pack_documents(
        docs, Scratch(spark, "pipeline_packing"), vocabulary("word_bpe_49k.json"), END_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a dataset folder."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
