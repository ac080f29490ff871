"""Sessions: the app's own session ids, and visits split by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.quality import dedup_events

GAP_SECONDS = 30 * 60


def session_summary(events: DataFrame) -> DataFrame:
    """Per (sessionId, userId): start, end, distinct events, plays and seconds listened."""
    rows = dedup_events(events)
    play = F.col("page") == "Play"
    return rows.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(play, True)).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).cast("double").alias("seconds"),
        F.max("itemInSession").alias("max_item"),
    )


CHUNK = "hour"


def _runs_by_gap(df: DataFrame, keys: list[str], start: str, end: str,
                 gap_us: int) -> tuple[Column, Window]:
    """Running visit number over rows ordered by ``start``: +1 when the gap to the previous end exceeds ``gap_us``."""
    w = Window.partitionBy(*keys).orderBy(start)
    gap = F.timestamp_diff("MICROSECOND", F.lag(end).over(w), F.col(start))
    new = F.when(gap.isNull() | (gap > F.lit(gap_us)), 1).otherwise(0)
    return new, w


def sessionize_by_gap(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Visits per known user: a new visit starts after more than ``gap_seconds`` of silence.

    Two levels, so one very active user is never sorted in a single task:
    visits are first cut inside (user, hour) chunks, then the chunk-level
    visits of each user (a few per hour at most) are stitched together where
    the silence between them is within the gap.
    """
    gap_us = gap_seconds * 1_000_000
    rows = dedup_events(events.where(F.col("userId").isNotNull()))
    rows = rows.select("userId", "ts", "page", F.date_trunc(CHUNK, "ts").alias("chunk"))
    new, w = _runs_by_gap(rows, ["userId", "chunk"], "ts", "ts", gap_us)
    local = rows.select("*", new.alias("_new")).select(
        "userId", "chunk", "ts", "page",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_local"))
    pieces = local.groupBy("userId", "chunk", "_local").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "Play", True)).alias("plays"))
    new2, w2 = _runs_by_gap(pieces, ["userId"], "started", "ended", gap_us)
    stitched = pieces.select("*", new2.alias("_new")).select(
        "userId", "started", "ended", "events", "plays",
        F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)).alias("visit_no"))
    return stitched.groupBy(F.col("userId").alias("user_id"), F.col("visit_no").cast("int")).agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
    )
