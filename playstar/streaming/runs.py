"""Streaming jobs over the staged event log, each taking ``(spark, tables_dir)``.

The ``listen_log`` table is read as a stream of staged rows; outputs and
checkpoints go to a fresh folder under the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.session import read_table, scratch_dir
from playstar.streaming import jobs


def listen_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as a stream, whether it is stored as one file or as a folder of part files."""
    name = "listen_log.parquet"
    if read_table(spark, tables_dir, "listen_log").inputFiles()[0].endswith(f"/{name}"):
        return jobs.read_event_stream(spark, tables_dir, file_glob=name)
    return jobs.read_event_stream(spark, f"{tables_dir.rstrip('/')}/{name}")


def _work(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, name)


def stream_plays_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per minute of event time, tolerating 4 days of lateness."""
    w = _work(spark, "plays-per-minute")
    return jobs.plays_per_minute(listen_log_stream(spark, tables_dir), f"{w}/out", f"{w}/checkpoint")


def stream_active_users_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active and paying users per hour of event time."""
    w = _work(spark, "active-users-hourly")
    return jobs.active_users_hourly(listen_log_stream(spark, tables_dir), f"{w}/out",
                                    f"{w}/checkpoint")


def stream_top_artists_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most played artists (dense rank, ties kept) in each hour."""
    w = _work(spark, "top-artists-hourly")
    return jobs.top_artists_hourly(listen_log_stream(spark, tables_dir), f"{w}/out",
                                   f"{w}/checkpoint")


def stream_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct staged record once, remembering records for 4 days of event time."""
    w = _work(spark, "dedup-events")
    return jobs.dedup_events(listen_log_stream(spark, tables_dir), f"{w}/out", f"{w}/checkpoint")


def stream_session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per known user closed after 30 idle minutes; repeats count once."""
    w = _work(spark, "session-windows")
    jobs.dedup_events(listen_log_stream(spark, tables_dir), f"{w}/deduped", f"{w}/checkpoint-dedup")
    deduped = jobs.read_event_stream(spark, f"{w}/deduped")
    return jobs.visits(deduped, f"{w}/out", f"{w}/checkpoint-visits")


def stream_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays built continuously against the song catalogue, with stable unique ids."""
    w = _work(spark, "songplays")
    songs = read_table(spark, tables_dir, "song_meta")
    return jobs.songplays(listen_log_stream(spark, tables_dir), songs, f"{w}/out", f"{w}/checkpoint")


STREAM_PLAYS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_log WHERE page = 'Play' GROUP BY 1, 2
"""

STREAM_ACTIVE_USERS_HOURLY_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users, count(*) AS events
FROM listen_log WHERE userId IS NOT NULL GROUP BY 1
"""

STREAM_TOP_ARTISTS_HOURLY_SQL = """
WITH c AS (SELECT date_trunc('hour', ts) AS hour_start, artist, count(*) AS plays
           FROM listen_log WHERE page = 'Play' AND artist IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, dense_rank() OVER (PARTITION BY hour_start ORDER BY plays DESC) AS rank FROM c)
SELECT hour_start, CAST(rank AS INT) AS rank, artist, plays FROM r WHERE rank <= 3
"""

STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT * FROM listen_log"

STREAM_SESSION_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE userId IS NOT NULL),
g AS (SELECT userId, ts, page,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS nv
      FROM r WINDOW w AS (PARTITION BY userId ORDER BY ts)),
v AS (SELECT userId, ts, page,
             sum(nv) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit_no
      FROM g)
SELECT userId AS user_id, min(ts) AS started, max(ts) + INTERVAL 30 MINUTE AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'Play') AS plays
FROM v GROUP BY userId, visit_no
"""
