"""The star build: the songplays fact and the users, songs, artists and time dimensions.

Each function takes staging DataFrames (``staging_events`` /
``staging_songs`` columns) and returns the rows one insert would write, with
the star table's column names and types.  The semantics are those of the
warehouse statements this job replaces:

* the fact pairs every event with every song whose artist name equals the
  event's artist exactly, for any page and any user, so it over-counts when an
  artist has several songs or rows repeat;
* users and artists are whole-tuple DISTINCT, so one user seen on two levels
  keeps two rows;
* songs is neither filtered nor deduplicated;
* coordinates are deduplicated as doubles and only then rounded.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.functions.numeric import float_to_numeric
from playstar.functions.time import calendar_parts
from playstar.operators.identity import assign_ordered_ids, assign_unique_ids, running_totals, with_row_identity
from playstar.operators.joins import few_or_plain, size_checked_join
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec
from playstar.session import small_tasks, stored

SONGPLAY_ORDER = ("start_time", "user_id", "song_id", "artist_id", "session_id", "location",
                  "user_agent")
TEXTS = ("location", "user_agent")


class RequiredColumnError(RuntimeError):
    """Raised when rows bound for a table hold NULL in a required column."""


def null_guard(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail the job that evaluates ``df`` if any of ``columns`` is NULL.

    The check runs inside the same job as the write (a filter that raises),
    so it costs no extra scan and a failing write commits nothing.
    """
    if not columns:
        return df
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    message = f"NULL in a required column of {table} ({', '.join(columns)})"
    return df.where(F.when(any_null, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and order columns to a table's schema (values bind by position)."""
    fields = spec.schema.fields
    if len(df.columns) != len(fields):
        raise ValueError(f"{spec.name} takes {len(fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(src).cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, fields)])


def _plays(events: DataFrame, extra: list[str]) -> DataFrame:
    """Events with an artist, in the columns of songplays."""
    return events.where(F.col("artist").isNotNull()).select(
        "artist",
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *extra,
    )


def songplay_pairs(events: DataFrame, songs: DataFrame, with_identity: bool = False,
                   **join_options) -> DataFrame:
    """Every (event, song) pair whose artist names are equal, without ids.

    With ``with_identity`` the storage position of the event and song rows is
    kept as trailing ``__ev_*`` / ``__song_*`` columns (see
    :func:`~playstar.operators.identity.with_row_identity`).
    """
    ev, ev_ids = with_row_identity(events, "__ev") if with_identity else (events, [])
    so, so_ids = with_row_identity(songs, "__song") if with_identity else (songs, [])
    e = _plays(ev, ev_ids)
    s = so.where(F.col("artist_name").isNotNull()).select("artist_name", "song_id", "artist_id",
                                                          *so_ids)
    joined = size_checked_join(e, s, ["artist"], ["artist_name"], **join_options)
    return joined.select("start_time", "user_id", "song_id", "artist_id", "session_id",
                         "location", "user_agent", *ev_ids, *so_ids)


def number_songplays(pairs: DataFrame, start: int | Column = 0,
                     extra_order: tuple[str, ...] = ()) -> DataFrame:
    """Dense songplay ids in songplay order; trailing ``__`` columns only break ties."""
    hidden = tuple(c for c in pairs.columns if c.startswith("__"))
    numbered = assign_ordered_ids(pairs, (*SONGPLAY_ORDER, *extra_order, *hidden), "songplay_id",
                                  start=start)
    return numbered.drop(*hidden)


def numbered_songplays(events: DataFrame, songs: DataFrame, start: int | Column = 0,
                       song_columns: tuple[str, ...] = (), **join_options) -> tuple[DataFrame, DataFrame]:
    """The songplays with dense ids in (start_time, user_id, ...) order, and their texts.

    Most events are the only one of their user at their time.  The songs of such an
    event have consecutive ids in the order of the songs, so it is enough to sort
    the songs and the times.  Only songplays of events that share user and time are
    sorted themselves.

    Events share few locations and user agents, so songplays hold the number ``__text``
    of both, which takes little room when they move; :func:`with_texts` puts the
    texts in its place.  ``song_columns`` are added from the song.
    """
    ev, ev_ids = with_row_identity(events, "__ev")
    so, so_ids = with_row_identity(songs, "__song")
    order = tuple(dict.fromkeys(("artist_name", "song_id", "artist_id", *song_columns, *so_ids)))
    catalogue = assign_ordered_ids(so.where(F.col("artist_name").isNotNull()).select(*order), order, "__place")
    artists = catalogue.groupBy("artist_name").agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__songs"))
    catalogue = catalogue.join(artists.drop("__songs"), "artist_name")
    plays = size_checked_join(_plays(ev, ev_ids), artists.withColumnRenamed("__first", "__artist"),
                              ["artist"], ["artist_name"], **join_options).drop("artist", "artist_name")
    texts = assign_ordered_ids(plays.select(*TEXTS).distinct(), TEXTS, "__text")

    shared = F.count(F.lit(1)) > 1
    times = plays.groupBy(F.col("start_time").alias("__time"), F.col("user_id").alias("__user")).agg(
        shared.alias("__shared"), F.sum("__songs").alias("__all"),
        F.when(shared, F.sum("__songs")).otherwise(0).alias("__sorted"))
    times = running_totals(times, ("__time", "__user"), {"__before": "__all", "__sorted_before": "__sorted"})
    known = few_or_plain(texts.select("__text", *(F.col(c).alias(f"__{c}") for c in TEXTS)))
    plays = plays.drop("__songs").join(known, reduce(and_, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in TEXTS)))
    plays = plays.drop(*TEXTS, *(f"__{c}" for c in TEXTS)).join(
        times.drop("__all", "__sorted"), F.col("start_time").eqNullSafe(F.col("__time")) &
        F.col("user_id").eqNullSafe(F.col("__user"))).drop("__time", "__user")
    # the plays of an artist lie side by side, and so do the songplays of each song on their way to their table
    with small_tasks(plays):
        plays = stored(plays.hint("rebalance", "__artist").sortWithinPartitions("__artist", "__text", "user_id"), "plays")

    pairs = size_checked_join(plays, catalogue, ["__artist"], ["__first"], **join_options)
    first = (start if isinstance(start, Column) else F.lit(start)) + F.col("__before")
    columns = ("start_time", "user_id", "song_id", "artist_id", "session_id", "__text", *song_columns)
    alone = pairs.where(~F.col("__shared")).select(
        (first + F.col("__place") - F.col("__first")).alias("songplay_id"), *columns)
    together = assign_ordered_ids(pairs.where("__shared"), (*columns, *ev_ids, *so_ids), "__position").select(
        (first + F.col("__position") - F.col("__sorted_before")).alias("songplay_id"), *columns)
    return alone.union(together), texts


def with_texts(songplays: DataFrame, texts: DataFrame) -> DataFrame:
    """Songplays of :func:`numbered_songplays` with their location and user agent."""
    return songplays.join(few_or_plain(texts), "__text").drop("__text")


def fact_songplays(events: DataFrame, songs: DataFrame, start: int | Column = 0,
                   **join_options) -> DataFrame:
    """The songplays fact with dense ids in (start_time, user_id, ...) order."""
    return conform(with_texts(*numbered_songplays(events, songs, start, **join_options)).select(*SONGPLAYS.columns), SONGPLAYS)


def unordered_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The songplays fact with unique ids in no order, for checks that need no sort."""
    return conform(assign_unique_ids(songplay_pairs(events, songs), "songplay_id"), SONGPLAYS)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct (userId, firstName, lastName, gender, level) of events with a user."""
    rows = (
        events.where(F.col("userId").isNotNull())
        .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                F.col("lastName").alias("last_name"), "gender", "level")
        .distinct()
    )
    return conform(rows, USERS)


def dim_songs(songs: DataFrame, guard: bool = True) -> DataFrame:
    """Every staged song, duration rounded to whole seconds; fails on missing ids or titles."""
    rows = conform(songs.select("song_id", "title", "artist_id", "year",
                                float_to_numeric("duration").alias("duration")), SONGS)
    return null_guard(rows, list(SONGS.required), SONGS.name) if guard else rows


def dim_artists(songs: DataFrame, guard: bool = True) -> DataFrame:
    """Distinct artist tuples (as doubles), then coordinates rounded to whole degrees."""
    tuples = (
        songs.where(F.col("artist_id").isNotNull())
        .select("artist_id", "artist_name", "artist_location", "artist_latitude",
                "artist_longitude")
        .distinct()
    )
    rows = tuples.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        float_to_numeric("artist_latitude").alias("latitude"),
        float_to_numeric("artist_longitude").alias("longitude"),
    )
    rows = conform(rows, ARTISTS)
    return null_guard(rows, list(ARTISTS.required), ARTISTS.name) if guard else rows


def dim_time(events: DataFrame, guard: bool = True) -> DataFrame:
    """One row per distinct event timestamp with its calendar parts; fails on a NULL ts."""
    stamps = events.select(F.col("ts").alias("start_time"))
    if guard:
        stamps = null_guard(stamps, ["start_time"], TIME.name)
    stamps = stamps.distinct()
    return conform(stamps.select("start_time", *calendar_parts("start_time")), TIME)


STAR_BUILDERS = {
    "songplays": lambda events, songs: fact_songplays(events, songs),
    "users": lambda events, songs: dim_users(events),
    "songs": lambda events, songs: dim_songs(songs),
    "artists": lambda events, songs: dim_artists(songs),
    "time": lambda events, songs: dim_time(events),
}
