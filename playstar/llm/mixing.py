"""Mix sources to target weights by repeating documents.

A source's size is the number of words in its documents.  The mix is as large
as all sources together and is shared among them by weight.  No source is
repeated more than ``most_copies`` times; what a small source cannot fill is
shared again among the others.  The target over the size is the source's
repetition rate: each document is taken ``floor(rate)`` times, and once more
with a probability equal to the fraction, decided by a seeded hash of the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.llm.store import stored
from playstar.operators.identity import assign_ordered_ids

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    The sources weigh ``weights`` in turn, by code point with null last.  Each
    target is ``weight * level`` up to ``most_copies`` times the size; raising
    the level until the targets add up to all sizes shares out the excess.
    Only sums over the sources reach the Spark driver.
    """
    ranked = assign_ordered_ids(sizes.withColumn("unnamed", F.col("source").isNull()),
                                ["unnamed", "source"], "rank")
    turn = F.array(*(F.lit(float(w)) for w in weights))
    weighed = ranked.select("source", "source_size",
                            F.get(turn, F.col("rank") % len(weights)).alias("weight"),
                            (F.col("source_size") * float(most_copies)).alias("most"))
    total, share = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (share or 1), 0
    while True:
        is_full = F.col("weight") * level > F.col("most")
        count, held, open_weight = weighed.agg(
            F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))),
            F.sum(F.when(~is_full, F.col("weight")))).first()
        if count == full or not open_weight:
            break
        level, full = (total - held) / open_weight, count
    return weighed.select("source", "source_size",
                          F.least(F.col("weight") * level, "most").alias("target"))


def _with_copies(documents: DataFrame, id_col: str, text_col: str, source_col: str,
                 seed: int, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Add the struct column ``__mix``: size, source_size, target and copies of each row."""
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(word_count(F.col(text_col))).alias("source_size"))
    # a small written table: Spark knows its size and so broadcasts it only if it is small
    targets = stored(source_targets(stored(sizes, "source-sizes"), weights, most_copies), "targets")
    targets = targets.select(F.col("source").alias("__source"), F.struct(
        "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"),
                                                 F.lit(float(most_copies))))
        .otherwise(1.0).alias("rate")).alias("__rate"))
    draw = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 52)) / float(1 << 52)
    rate = F.col("__rate.rate")
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies")
    joined = documents.join(targets, F.col(source_col).eqNullSafe(F.col("__source")))
    return joined.withColumn("__mix", F.struct(
        word_count(F.col(text_col)).alias("size"), "__rate.source_size", "__rate.target", copies)
    ).drop("__source", "__rate")


def repetitions(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 17, weights: Sequence[float] = WEIGHTS,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each row: ``doc_id, size, source_size, target, copies``.

    A null source is a source of its own, and a null text has size 0.  The
    documents of a source without any words are taken once.  Rows alike in id
    and text are taken equally often.
    """
    return _with_copies(documents, id_col, text_col, source_col, seed, weights, most_copies
                        ).select(F.col(id_col).alias("doc_id"), "__mix.*")


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 17, weights: Sequence[float] = WEIGHTS,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """The mix itself: the given columns, each row as often as :func:`repetitions` says."""
    mixed = _with_copies(documents, id_col, text_col, source_col, seed, weights, most_copies)
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies").cast("int")))
                            ).select(*(F.col(f"`{c}`") for c in documents.columns))
