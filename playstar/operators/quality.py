"""Data-quality checks: duplicates, key audits, orphans and catalogue conflicts.

Most of these are grouped aggregations with map-side partial aggregation, so a
key that holds a large share of the rows is combined inside each task before
anything is shuffled.  Where nearly every row has a key of its own, that would
only fill the tasks' memory, so the rows are brought together first
(:func:`brought_together`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.text import normalize_name
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS
from playstar.session import ensure_checkpoint_dir


#: Rows that one task groups, and the most partitions to which Spark writes rows without holding them in memory.
GROUPED_ROWS, DIRECT_PARTITIONS = 250_000, 200
#: Doubles are left out, since a grouping changes them (-0.0 to 0.0) and would move the rows again.
_RECORD_KEYS = [f.name for f in STAGING_EVENTS.schema.fields if f.dataType.typeName() != "double"]


def brought_together(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, and more partitions the more ``rows`` there are.

    A grouping by these keys then moves nothing, and the memory of its tasks hardly grows with the data.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = min(math.ceil(rows / GROUPED_ROWS), DIRECT_PARTITIONS)
    return df.repartition(wanted, *keys) if wanted > usual else df.repartition(*keys)


def _records(events: DataFrame) -> DataFrame:
    return brought_together(events.select(*STAGING_EVENTS.columns), _RECORD_KEYS, events.count())


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct record over all staging columns (NULLs equal)."""
    return _records(events).distinct()


def duplicate_events(events: DataFrame) -> DataFrame:
    """Distinct records seen at least twice, with how many copies arrived."""
    return (
        _records(events).groupBy(*STAGING_EVENTS.columns).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("userId", "sessionId", "itemInSession", "ts", "page", "copies")
    )


def key_audit(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Row count, distinct non-null keys, rows whose key repeats, rows with a NULL key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").alias("row_count"),
        F.count(F.when(F.col(key).isNotNull(), True)).alias("distinct_keys"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0))
        .alias("repeated_key_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_keys").cast("bigint"),
        F.coalesce(F.col("repeated_key_rows"), F.lit(0)).cast("bigint").alias("repeated_key_rows"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def duplicate_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in two or more rows, with the row count and distinct full rows.

    The table is read twice (rows per key, distinct rows per key), so it is
    stored once first.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    variants = df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
    rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return rows.join(variants, rows[key].eqNullSafe(variants[key])).select(
        F.lit(table_name).alias("table_name"),
        rows[key].cast("string").alias("key_value"),
        "rows",
        "variants",
    )


def orphans(dimension: str, fact: DataFrame, fact_key: str, dim: DataFrame,
            dim_key: str) -> DataFrame:
    """Fact rows whose non-null key has no dimension row, and fact rows with a NULL key."""
    keys = dim.select(F.col(dim_key).alias("__k")).distinct()
    flagged = fact.select(fact_key).join(keys, F.col(fact_key) == F.col("__k"), "left")
    return flagged.agg(
        F.count(F.when(F.col(fact_key).isNotNull() & F.col("__k").isNull(), True))
        .alias("orphan_rows"),
        F.count(F.when(F.col(fact_key).isNull(), True)).alias("null_key_rows"),
    ).select(F.lit(dimension).alias("dimension"), "orphan_rows", "null_key_rows")


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(artist, song) pairs of plays whose artist has no exact catalogue name.

    ``near_match`` tells whether the artist matches a catalogue name once
    blanks are trimmed and letter case ignored.
    """
    plays = events.where((F.col("page") == "Play") & F.col("artist").isNotNull())
    names = songs.select(F.col("artist_name").alias("__name")).where(
        F.col("__name").isNotNull()).distinct()
    missing = plays.join(names, plays.artist == names["__name"], "left_anti")
    per_pair = missing.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("userId").alias("listeners"),
    )
    normalized = names.select(normalize_name("__name").alias("__norm")).distinct()
    return per_pair.join(normalized, normalize_name(per_pair.artist) == normalized["__norm"],
                         "left").select(
        "artist", "song", "plays", "listeners",
        F.col("__norm").isNotNull().alias("near_match"),
    )


def artist_conflicts(songs: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    tuples = (songs.where(F.col("artist_id").isNotNull())
              .select("artist_id", "artist_name", "artist_location", "artist_latitude",
                      "artist_longitude").distinct())
    return tuples.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.countDistinct("artist_name").alias("names"),
        F.countDistinct("artist_location").alias("locations"),
    ).where(F.col("variants") > 1)


_CATALOG_ORDER = ("artist_id", "artist_name", "title", "duration", "year", "artist_location",
                  "artist_latitude", "artist_longitude", "num_songs")


def dedup_song_catalog(songs: DataFrame) -> DataFrame:
    """One record per song id: the one with fewest NULLs, then smallest by catalogue fields.

    Implemented as a grouped ``min_by`` (partial aggregation, no sort of a
    whole group), ordering NULLs last by pairing each field with its NULL flag.
    """
    nulls = sum(F.col(c).isNull().cast("int") for c in STAGING_SONGS.columns)
    order_key = F.struct(
        nulls.alias("__nulls"),
        *[x for c in _CATALOG_ORDER
          for x in (F.col(c).isNull().alias(f"__{c}_null"), F.col(c).alias(f"__{c}"))],
    )
    record = F.struct(*[F.col(c) for c in STAGING_SONGS.columns])
    best = (songs.where(F.col("song_id").isNotNull()).groupBy("song_id")
            .agg(F.min_by(record, order_key).alias("r")))
    return best.select("song_id", *[F.col("r")[c].alias(c) for c in STAGING_SONGS.columns
                                    if c != "song_id"])
