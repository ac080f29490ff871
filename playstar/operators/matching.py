"""Stricter song matching for plays, and the denormalised songplay view.

The warehouse fact pairs an event with every song of the same artist name.
These variants pair a ``Play`` event only with the catalogue song whose
artist, title and length agree, so counts are not inflated by the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.text import normalize_name
from playstar.functions.time import calendar_parts
from playstar.operators.identity import assign_ordered_ids, with_row_identity
from playstar.operators.joins import size_checked_join
from playstar.operators.quality import dedup_song_catalog
from playstar.operators.star import SONGPLAY_ORDER, numbered_songplays, with_texts

LENGTH_TOLERANCE = 0.001

MATCH_COLUMNS = ("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                 "session_id", "location", "user_agent")


def matched_plays(events: DataFrame, songs: DataFrame, normalized: bool = False) -> DataFrame:
    """Play events joined to the deduplicated catalogue on artist, title and length."""
    catalog = dedup_song_catalog(songs)
    events, _ = with_row_identity(events, "__ev")
    play = events.where(F.col("page") == "Play")
    if normalized:
        e = play.select("*", normalize_name("artist").alias("__a"), normalize_name("song").alias("__s"))
        c = catalog.select(normalize_name("artist_name").alias("__ca"),
                           normalize_name("title").alias("__ct"),
                           F.col("duration").alias("__dur"), F.col("song_id").alias("__song_id"),
                           F.col("artist_id").alias("__artist_id"))
    else:
        e = play.select("*", F.col("artist").alias("__a"), F.col("song").alias("__s"))
        c = catalog.select(F.col("artist_name").alias("__ca"), F.col("title").alias("__ct"),
                           F.col("duration").alias("__dur"), F.col("song_id").alias("__song_id"),
                           F.col("artist_id").alias("__artist_id"))
    e = e.where(F.col("__a").isNotNull() & F.col("__s").isNotNull())
    c = c.where(F.col("__ca").isNotNull() & F.col("__ct").isNotNull())
    joined = size_checked_join(e, c, ["__a", "__s"], ["__ca", "__ct"])
    return joined.where(F.abs(F.col("length") - F.col("__dur")) <= LENGTH_TOLERANCE)


def matched_pairs(events: DataFrame, songs: DataFrame, normalized: bool = False) -> DataFrame:
    """Matched songplays without ids, for counts; trailing ``__ev_*`` columns say where the play is stored."""
    matched = matched_plays(events, songs, normalized)
    hidden = [c for c in matched.columns if c.startswith("__ev_")]
    return matched.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("__song_id").alias("song_id"),
        F.col("__artist_id").alias("artist_id"),
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *hidden,
    )


def songplays_matched(events: DataFrame, songs: DataFrame, normalized: bool = False) -> DataFrame:
    """Matched songplays with the level of the play and ids in songplay order."""
    rows = matched_pairs(events, songs, normalized)
    hidden = [c for c in rows.columns if c.startswith("__ev_")]
    numbered = assign_ordered_ids(rows, (*SONGPLAY_ORDER, "level", *hidden), "songplay_id")
    return numbered.select(*MATCH_COLUMNS)


def songplay_wide(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Each songplay with the title, year and artist name of the song it was paired with.

    The pairing is carried through the join, so repeated catalogue rows do
    not multiply rows beyond the fact; ids follow the fact's numbering.
    """
    plays = with_texts(*numbered_songplays(events, songs, song_columns=("title", "year", "artist_name")))
    return plays.select(
        "songplay_id", "start_time", "user_id", "session_id", "song_id", "title", "year",
        "artist_id", "artist_name", "location", "user_agent",
        *[c for c in calendar_parts("start_time", year_name="year_played")],
    ).select("songplay_id", "start_time", "user_id", "session_id", "song_id", "title", "year",
             "artist_id", "artist_name", "location", "user_agent", "hour", "day", "week",
             "month", "year_played", F.col("weekday"))
