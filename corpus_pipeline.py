"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the
stage before kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm.language_id import fit_language_model, identify_languages
from playstar.llm.line_dedup import drop_repeated_lines
from playstar.llm.mixing import mix_sources
from playstar.llm.packing import pack_documents
from playstar.llm.queries import ranks_file
from playstar.llm.simhash import simhash_groups
from playstar.llm.store import stored
from playstar.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is one of the labelled ones."""
    known = identify_languages(docs, fit_language_model(docs))
    return known.where("accepted").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document by id of every group of nearly equal ones.

    Rows count one by one, also if they repeat an id or have none; those without
    an id come last.
    """
    # written once, so that every later step sees the same keys
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash_groups(rows, "__row").select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(
        F.min_by("__row", order).alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of full training sequences, with their token ids."""
    return pack_documents(docs, ranks_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over ``documents``, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
