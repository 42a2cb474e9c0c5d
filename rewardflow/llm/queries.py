"""The corpus operators applied to the ``documents`` and ``embeddings`` of a dataset folder.

Each function takes the session and the folder and returns one row per document or vector,
or per piece of one. Vocabulary files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm import (
    alignment,
    language,
    line_templates,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    syncmers,
    token_counts,
    token_files,
    whitening,
)
from rewardflow.llm.storage import Scratch
from rewardflow.llm.vectors import sound_vectors
from rewardflow.sources.tables import read_table

#: Shards of a training run, one for each reader.
SHARDS = [f"shard-{k:03d}" for k in range(64)]
#: The id that closes a document in token files and packed sequences.
END_ID = 2
SEQUENCE_LENGTH = 4096
TOKEN_LIMIT = 512
#: Whitened components kept of each vector.
COMPONENTS = 32


def vocabulary(name: str) -> str:
    """The path of a vocabulary file; every worker has it at the same place."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", *(columns or ["text"]))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: ``doc_id``, ``slot``, ``shard``."""
    return sharding.assign_shards(_documents(spark, data_dir), ["doc_id"], SHARDS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document (see ``simhash.near_duplicates``)."""
    return simhash.near_duplicates(_documents(spark, data_dir), Scratch(spark, "near_duplicate_groups"), 4, 4)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file, read it back and return each document's place
    (``start``), ``n_tokens`` and ``ids_crc32``."""
    path = Scratch(spark, "token_file").path("tokens")
    token_files.write_tokens(_documents(spark, data_dir), path, vocabulary("byte_bpe_50k.json"), END_ID)
    read = token_files.read_documents(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have: ``doc_id``, ``text`` and
    ``lines_dropped``."""
    return line_templates.drop_shared_lines(_documents(spark, data_dir), Scratch(spark, "shared_lines"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, its ``chance`` of being
    good, and whether it is kept (see ``quality.judge``)."""
    judged = quality.judge(_documents(spark, data_dir), Scratch(spark, "document_quality"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chance"]
    return judged.select("doc_id", *(F.col("quality")[name].alias(name) for name in names))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are (see
    ``syncmers.edit_likeness``)."""
    return syncmers.edit_likeness(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences (see
    ``packing.pack_documents``)."""
    return packing.pack_documents(
        _documents(spark, data_dir), Scratch(spark, "packed_sequences"), vocabulary("word_bpe_49k.json"), END_ID, SEQUENCE_LENGTH
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never saw, to measure it on.
    """
    docs = _documents(spark, data_dir, "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    found = language.detect_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "shares")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes and tokens of every document and whether it is over ``TOKEN_LIMIT``."""
    return token_counts.token_counts(_documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), TOKEN_LIMIT)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's sentence-piece ids and of the text decoded from them."""
    return sentence_pieces.round_trip_digests(_documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document.

    Returns ``doc_id``, the tokens of each (``n_a``, ``n_b``), ``n_groups``, ``n_links``, and how
    well the links agree with the corpus (see ``alignment.alignment_strength``). Each group
    has one link, between the tokens that end it.
    """
    scratch = Scratch(spark, "token_alignment")
    aligned, links = alignment.align_documents(
        _documents(spark, data_dir), scratch, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    )
    found = alignment.alignment_strength(aligned, links).withColumn("n_links", F.col("n_groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all others: ``query_id``,
    ``rank``, ``vec_id``, ``score`` (see ``neighbours.nearest_neighbours``)."""
    vectors = read_table(spark, data_dir, "embeddings")
    is_query = F.col("vec_id") % 100 == 0
    return neighbours.nearest_neighbours(vectors, "vec_id", "embedding", is_query, 10, Scratch(spark, "nearest_vectors"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``COMPONENTS`` whitened components of every vector, a row for each.

    Entries are taken as whole 64ths from -1,000,000 on, so that sums of them are exact:
    ``deviation`` can be compared between runs to the last digit.
    """
    vectors = sound_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    stored = Scratch(spark, "whitened_vectors").save(vectors.select("vec_id", fixed.alias("entries")))
    model = whitening.fit_whitening(stored, "entries", COMPONENTS)
    error = whitening.identity_error(stored, "entries", model)
    explained = F.array(*map(F.lit, (model.variances / model.total_variance).tolist())).cast("array<double>")
    found = whitening.whiten(stored, "entries", model)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
