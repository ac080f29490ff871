"""Structured Streaming jobs over the event log.

Event time comes from the zone-less ``ts`` read as a UTC instant, so
watermarks and minute/hour windows follow the wall clock.  Lateness is
measured from the greatest event time seen (the watermark).  Aggregations
run in update mode into a :class:`~playstar.streaming.sinks.VersionedSink`,
whose latest row per key is the final value, so results are complete when
the input is exhausted and no window waits for a later event to be emitted.
Distinct counts are exact: state is kept per (window, user) key, spread over
all partitions, and folded into per-window counts when read.

Every job takes an optional ``trigger``: by default it processes the input
available now and stops (restartable from its checkpoint); with a
processing-time trigger the query keeps running after catching up.  Jobs
return the result as of their last committed batch; the matching
``*_result(spark, out)`` function reads it again at any later time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.functions.time import instant_to_wall_clock, wall_clock_instant
from playstar.operators.analytics import dense_top_k
from playstar.operators.identity import assign_ordered_ids
from playstar.operators.joins import size_checked_join
from playstar.operators.star import SONGPLAY_ORDER
from playstar.schemas import SONGPLAYS, STAGING_EVENTS
from playstar.streaming.sinks import ANY_AGE, BATCH, VersionedSink, run_available

EVENT_TIME = "_event_time"
DEFAULT_LATENESS = "4 days"


def with_event_time(stream: DataFrame) -> DataFrame:
    return stream.withColumn(EVENT_TIME, wall_clock_instant("ts"))


def read_event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged event rows arriving as parquet files in ``folder``."""
    reader = spark.readStream.schema(STAGING_EVENTS.schema).options(pathGlobFilter=file_glob, maxFileAge=ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_event_time(reader.parquet(folder))


def _window_start(col: str = "window") -> F.Column:
    return instant_to_wall_clock(F.col(f"{col}.start"))


def _window_end(col: str = "window") -> F.Column:
    return instant_to_wall_clock(F.col(f"{col}.end"))


# -- per-window counts -------------------------------------------------------------

def plays_per_minute(stream: DataFrame, out: str, checkpoint: str,
                     lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> DataFrame:
    """Plays and distinct listeners per one-minute event-time window."""
    sink = VersionedSink(out)
    per_user = (stream.where(F.col("page") == "Play").withWatermark(EVENT_TIME, lateness)
                .groupBy(F.window(EVENT_TIME, "1 minute"), "userId")
                .agg(F.count(F.lit(1)).alias("plays"))
                .select(_window_start().alias("window_start"), _window_end().alias("window_end"),
                        "userId", "plays"))
    run_available(per_user.writeStream.outputMode("update").foreachBatch(sink.write_batch),
                  checkpoint, trigger)
    return plays_per_minute_result(stream.sparkSession, out)


def plays_per_minute_result(spark: SparkSession, out: str) -> DataFrame:
    latest = VersionedSink(out).latest(spark, ["window_start", "userId"])
    return latest.groupBy("window_start").agg(
        F.first("window_end").alias("window_end"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.count("userId").alias("listeners"),
    )


def active_users_hourly(stream: DataFrame, out: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> DataFrame:
    """Distinct active and paying users, and events, per hour of event time."""
    sink = VersionedSink(out)
    per_user = (stream.where(F.col("userId").isNotNull()).withWatermark(EVENT_TIME, lateness)
                .groupBy(F.window(EVENT_TIME, "1 hour"), "userId")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.max((F.col("level") == "paid").cast("int")).alias("paid"))
                .select(_window_start().alias("hour_start"), "userId", "events", "paid"))
    run_available(per_user.writeStream.outputMode("update").foreachBatch(sink.write_batch),
                  checkpoint, trigger)
    return active_users_hourly_result(stream.sparkSession, out)


def active_users_hourly_result(spark: SparkSession, out: str) -> DataFrame:
    latest = VersionedSink(out).latest(spark, ["hour_start", "userId"])
    return latest.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(F.col("paid") == 1, True)).alias("paid_users"),
        F.sum("events").cast("bigint").alias("events"),
    )


def top_artists_hourly(stream: DataFrame, out: str, checkpoint: str, k: int = 3,
                       lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> DataFrame:
    """Per hour of event time, the artists whose dense rank by plays is at most k."""
    sink = VersionedSink(out)
    counts = (stream.where((F.col("page") == "Play") & F.col("artist").isNotNull())
              .withWatermark(EVENT_TIME, lateness)
              .groupBy(F.window(EVENT_TIME, "1 hour"), "artist")
              .agg(F.count(F.lit(1)).alias("plays"))
              .select(_window_start().alias("hour_start"), "artist", "plays"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(sink.write_batch),
                  checkpoint, trigger)
    return top_artists_hourly_result(stream.sparkSession, out, k)


def top_artists_hourly_result(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    latest = VersionedSink(out).latest(spark, ["hour_start", "artist"])
    top = dense_top_k(latest, "plays", k, within=["hour_start"])
    return top.select("hour_start", F.col("rank").cast("int"), "artist", "plays")


# -- deduplication -----------------------------------------------------------------

def dedup_events(stream: DataFrame, out: str, checkpoint: str,
                 retention: str = DEFAULT_LATENESS, trigger: dict | None = None) -> DataFrame:
    """Drop redelivered identical records, remembering each for ``retention`` of event time.

    The first copy is written as soon as it arrives (append mode, file sink
    with its own commit log, so each row lands exactly once).
    """
    deduped = (stream.withWatermark(EVENT_TIME, retention)
               .dropDuplicatesWithinWatermark(STAGING_EVENTS.columns)
               .select(*STAGING_EVENTS.columns))
    run_available(deduped.writeStream.outputMode("append").format("parquet").option("path", out),
                  checkpoint, trigger)
    return stream.sparkSession.read.parquet(out)


# -- visits ------------------------------------------------------------------------

VISIT = "userId int, started_us bigint, ended_us bigint, events bigint, plays bigint"


def merge_visits(pieces: DataFrame, gap_us: int) -> DataFrame:
    """Join the visits of a user that lie at most ``gap_us`` apart."""
    by_start = Window.partitionBy("userId").orderBy("started_us", "ended_us")
    before = F.max("ended_us").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(before.isNull() | (F.col("started_us") - before > gap_us), F.col("started_us"))
    visit = F.last("_first", ignorenulls=True).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    return pieces.withColumn("_first", first).withColumn("_visit", visit).groupBy("userId", F.col("_visit").alias("started_us")).agg(
        F.max("ended_us").alias("ended_us"), F.sum("events").alias("events"), F.sum("plays").alias("plays"))


def visits(stream: DataFrame, out: str, checkpoint: str, gap_minutes: int = 30,
           lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> DataFrame:
    """Visits per known user closed after ``gap_minutes`` without activity.

    Spark sums each micro-batch up to pieces of visits, and these are merged with
    the visits that were still open, one row each.  A late row can extend or join
    visits, in which case the absorbed visit is retracted in the sink.  A visit stays open
    until it ended ``lateness`` before the latest row; rows later than that are
    dropped.  Feed it de-duplicated rows when repeats must count once.
    """
    spark, gap_us = stream.sparkSession, gap_minutes * 60 * 1_000_000
    sink, still_open = VersionedSink(out), VersionedSink(f"{out}-open")
    still_open.write_batch(spark.createDataFrame([], VISIT), -1)
    late_us = F.unix_micros(F.expr(f"TIMESTAMP '1970-01-01 00:00:00 UTC' + INTERVAL {lateness}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        old = spark.read.schema(VISIT).parquet(f"{still_open.path}/{BATCH}={batch_id - 1}")
        seen = old.agg(F.max("ended_us").alias("_last"))
        # rows exactly the gap apart belong together, and a session window ends before its end
        window = F.session_window(EVENT_TIME, f"{gap_minutes} minutes 1 microsecond")
        pieces = (batch.where("userId IS NOT NULL").crossJoin(F.broadcast(seen))  # one row
                  .where(F.col("_last").isNull() | (F.unix_micros(EVENT_TIME) >= F.col("_last") - late_us))
                  .groupBy("userId", window).agg(
                      F.unix_micros(F.min(EVENT_TIME)).alias("started_us"), F.unix_micros(F.max(EVENT_TIME)).alias("ended_us"),
                      F.count(F.lit(1)).alias("events"), F.count_if(F.col("page") == "Play").alias("plays"))
                  .drop("session_window"))
        merged = merge_visits(old.unionByName(pieces), gap_us)
        absorbed = old.join(merged, ["userId", "started_us"], "left_anti")
        sink.write_batch(merged.exceptAll(old).withColumn("deleted", F.lit(False)).unionByName(
            absorbed.withColumn("deleted", F.lit(True))), batch_id)
        last = merged.agg(F.max("ended_us").alias("_last"))
        still_open.write_batch(merged.crossJoin(F.broadcast(last)).where(  # one row
            F.col("ended_us") + gap_us >= F.col("_last") - late_us).drop("_last"), batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint, trigger)
    return visits_result(spark, out, gap_minutes)


def visits_result(spark: SparkSession, out: str, gap_minutes: int = 30) -> DataFrame:
    gap_us = gap_minutes * 60 * 1_000_000
    latest = VersionedSink(out).latest(spark, ["userId", "started_us"], deleted="deleted")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return latest.select(
        F.col("userId").alias("user_id"),
        F.timestamp_add("MICROSECOND", F.col("started_us"), epoch).alias("started"),
        F.timestamp_add("MICROSECOND", F.col("ended_us") + F.lit(gap_us), epoch).alias("ended"),
        "events", "plays")


# -- songplays ---------------------------------------------------------------------

def songplays(stream: DataFrame, songs: DataFrame, out: str, checkpoint: str,
              trigger: dict | None = None) -> DataFrame:
    """Each arriving event paired with every song of the same artist name, with unique ids.

    A micro-batch's rows are numbered in songplay order after those of the
    batch before; a replayed batch starts from the same number and rewrites its
    own folder, so ids are stable across restarts and every pair lands once.
    """
    sink = VersionedSink(out)
    catalog = songs.where(F.col("artist_name").isNotNull()).select(
        "artist_name", "song_id", "artist_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        e = batch.where(F.col("artist").isNotNull()).select(
            "artist", F.col("ts").alias("start_time"), F.col("userId").alias("user_id"),
            F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
        pairs = size_checked_join(e, catalog, ["artist"], ["artist_name"]).select(
            "start_time", "user_id", "song_id", "artist_id", "session_id", "location", "user_agent")
        numbered = assign_ordered_ids(pairs, SONGPLAY_ORDER, "songplay_id",
                                      start=sink.rows_before(batch.sparkSession, batch_id))
        sink.write_batch(numbered, batch_id)
        sink.record_rows(batch.sparkSession, batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint, trigger)
    return songplays_result(stream.sparkSession, out)


def songplays_result(spark: SparkSession, out: str) -> DataFrame:
    return VersionedSink(out).read_all(spark).select(*SONGPLAYS.columns)
