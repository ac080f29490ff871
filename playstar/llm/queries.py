"""The operators applied to stored tables: each takes ``(spark, tables_dir)``.

``documents`` holds ``doc_id, text, lang, source``, ``labels`` holds ``doc_id,
quality``, and ``embeddings`` holds ``vec_id, embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.importance import draw_like_target
from playstar.llm.language_id import fit_language_model, identify_languages
from playstar.llm.line_dedup import drop_repeated_lines
from playstar.llm.mixing import repetitions
from playstar.llm.nearest import top_inner_products
from playstar.llm.negatives import hard_negatives
from playstar.llm.ngram_model import score_texts
from playstar.llm.packing import pack_documents
from playstar.llm.quality import fit_quality_model, score_quality
from playstar.llm.simhash import simhash_groups
from playstar.llm.vector_groups import vector_groups
from playstar.session import read_table


def ranks_file(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary, by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _held_out(fold: int = 0) -> Column:
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the others' labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_language_model(documents.where(~_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products with every twentieth vector."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def simhash_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents, with their fingerprints in hexadecimal."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that stay, and how many it had and lost."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return repetitions(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9; the first of each is kept."""
    groups = vector_groups(read_table(spark, tables_dir, "embeddings"), 0.9)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of the others."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, tables_dir, "labels").where(~_held_out()))
    return score_quality(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a trigram model of the others."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~_held_out(1))
    return scores.select("doc_id", _held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the texts of ``benchmark``."""
    drawn = draw_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
