"""End-to-end warehouse jobs, each taking ``(spark, tables_dir)``.

Every job works in a fresh warehouse folder under the shared checkpoint
location, runs the pipeline steps against it and returns the rows the job
reports (step outcomes, table counts, or a table read back).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.operators import star
from playstar.plans import etl
from playstar.plans.loads import split_records
from playstar.plans.warehouse import Warehouse, step_rows
from playstar.schemas import (
    ALL_TABLES,
    ARTISTS,
    QUARANTINE,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USER_PROFILES,
    USERS,
)
from playstar.session import read_table, scratch_dir
from playstar.sources import events as ev
from playstar.sources.manifest import manifest_keys


def _raw(spark: SparkSession, tables_dir: str) -> etl.RawInputs:
    return etl.RawInputs(
        event_lines=read_table(spark, tables_dir, "event_lines"),
        song_files=read_table(spark, tables_dir, "song_files"),
        manifest=read_table(spark, tables_dir, "json_paths"),
    )


def _staging(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "listen_log"), read_table(spark, tables_dir, "song_meta")


# -- pipeline steps -------------------------------------------------------------

def load_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append raw event lines and song files to the two staging tables; report each load."""
    wh = Warehouse.fresh(spark)
    return step_rows(spark, etl.load_staging(wh, _raw(spark, tables_dir)))


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the five star tables from the staged tables; report rows appended and status."""
    events, songs = _staging(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    wh.create_all(STAR_TABLES)
    return step_rows(spark, etl.build_star(wh, events, songs))


def run_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files -> staging -> star in a freshly reset warehouse; every table's rows and status."""
    wh = Warehouse.fresh(spark)
    wh.reset()
    loads = etl.load_staging(wh, _raw(spark, tables_dir))
    builds = etl.build_star(wh, wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name))
    status = {r.table_name: r.status for r in loads + builds}
    names = [STAGING_EVENTS.name, STAGING_SONGS.name] + [s.name for s in STAR_TABLES]
    return etl.table_counts(spark, wh, names, status)


def run_etl_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with bad records quarantined instead of failing their load."""
    wh = Warehouse.fresh(spark)
    wh.reset(tuple([STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES, QUARANTINE]))
    etl.run_etl(wh, _raw(spark, tables_dir), quarantine=True)
    names = [STAGING_EVENTS.name, STAGING_SONGS.name] + [s.name for s in STAR_TABLES] + [QUARANTINE.name]
    return etl.table_counts(spark, wh, names)


def rerun_build_star_without_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two star builds on unchanged staging: every table doubles, songplay ids stay unique."""
    events, songs = _staging(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    wh.create_all(STAR_TABLES)
    etl.build_star(wh, events, songs, on_error="raise")
    etl.build_star(wh, events, songs, on_error="raise")
    rows = []
    for s in STAR_TABLES:
        distinct = (wh.table(s.name).select(s.identity).distinct().count() if s.identity else None)
        rows.append((s.name, wh.count(s.name), distinct))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, distinct_ids bigint")


def restart_etl_after_stop(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Finish a star build that ended after ``k`` committed inserts.

    The restarted build skips the committed tables and re-runs the rest, so
    every table ends with exactly one build's rows; restarting again changes
    nothing.
    """
    events, songs = _staging(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    wh.create_all(STAR_TABLES)
    etl.build_star(wh, events, songs, tables=STAR_TABLES[:k])
    etl.restart_build_star(wh, events, songs)
    return spark.createDataFrame([(s.name, wh.count(s.name)) for s in STAR_TABLES],
                                 "table_name string, row_count bigint")


def reload_existing_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a warehouse, reset it and load it again, each time opened anew from its storage."""
    first = Warehouse.fresh(spark)
    first.create_all()
    etl.run_etl(first, _raw(spark, tables_dir), quarantine=True)
    loaded = {s.name: first.count(s.name) for s in ALL_TABLES}
    emptied = dict(Warehouse(spark, first.root).reset())
    last = Warehouse(spark, first.root)
    etl.run_etl(last, _raw(spark, tables_dir), quarantine=True)
    return spark.createDataFrame([(t, loaded[t], emptied[t], last.count(t)) for t in loaded],
                                 "table_name string, loaded_rows bigint, reset_rows bigint, reloaded_rows bigint")


def append_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a new songplays build to the stored fact, continuing its identity."""
    events, songs = _staging(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    wh.create(SONGPLAYS)
    wh.append(SONGPLAYS, read_table(spark, tables_dir, "songplay_hist"))
    etl.insert_rows(wh, SONGPLAYS, events, songs)
    return wh.table(SONGPLAYS.name)


def rebuild_songplays_for_days(spark: SparkSession, tables_dir: str,
                               days: list[dt.date] | None = None) -> DataFrame:
    """Replace the stored songplays of the chosen dates (default: every date of the log)."""
    events, songs = _staging(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    wh.append(SONGPLAYS, read_table(spark, tables_dir, "songplay_hist"))
    if days is None:
        days = [r.day for r in events.select(F.to_date("ts").alias("day")).distinct().collect()]  # bounded by the calendar
    stored = wh.table(SONGPLAYS.name)
    kept = stored.where(~F.coalesce(F.to_date("start_time").isin(days), F.lit(False)))
    rows, complete = etl.songplay_rows(events.where(F.to_date("ts").isin(days)), songs, etl.next_identity(kept, "songplay_id"))
    wh.replace(SONGPLAYS, rows, kept, complete)
    return wh.table(SONGPLAYS.name)


def replace_days(existing: DataFrame, pairs: DataFrame, days: DataFrame) -> DataFrame:
    """``existing`` without rows on ``days``, plus ``pairs`` on those days numbered after the rest.

    ``days`` holds one row per calendar date, so it is small (bounded by the
    calendar) and is broadcast.
    """
    kept = existing.join(F.broadcast(days), existing.start_time.cast("date") == days.day, "left_anti")
    fresh = pairs.join(F.broadcast(days), F.to_date(pairs.start_time) == days.day, "left_semi")
    top = kept.agg(F.max("songplay_id")).first()[0]
    start = 0 if top is None else int(top) + 1
    numbered = star.number_songplays(fresh, start=start)
    return star.conform(kept, SONGPLAYS).unionByName(star.conform(numbered, SONGPLAYS))


# -- layouts ------------------------------------------------------------------

def _built(spark: SparkSession, tables_dir: str, specs) -> Warehouse:
    events, songs = _staging(spark, tables_dir)
    wh = Warehouse.fresh(spark)
    wh.create_all(specs)
    for s in specs:
        etl.insert_rows(wh, s, events, songs)
    return wh


def layout_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """songplays and songs bucketed alike on song_id, time on start_time; songplays read back."""
    wh = _built(spark, tables_dir, (SONGPLAYS, SONGS, TIME))
    return wh.table(SONGPLAYS.name)


def layout_replicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users and artists stored unbucketed for broadcast joins; artists read back."""
    wh = _built(spark, tables_dir, (USERS, ARTISTS))
    return wh.table(ARTISTS.name)


def layout_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All star tables stored sorted by their keys within each file; users read back."""
    wh = _built(spark, tables_dir, STAR_TABLES)
    return wh.table(USERS.name)


def partition_events_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged events written one folder per event date; per-date rows and plays read back."""
    events, _ = _staging(spark, tables_dir)
    out = scratch_dir(spark, "events-by-day")
    write_events_by_day(events, out)
    return daily_counts(spark.read.parquet(out))


def write_events_by_day(events: DataFrame, path: str) -> None:
    """Write events into ``event_date=YYYY-MM-DD`` folders; rewriting replaces only the dates written.

    Adaptive execution gives a date as many writers as its size needs.
    """
    (events.withColumn("event_date", F.to_date("ts"))
     .hint("rebalance", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def daily_counts(events_by_day: DataFrame) -> DataFrame:
    return events_by_day.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("page") == "Play", True)).alias("plays"),
    ).select(F.col("event_date").cast("date"), "rows", "plays")


# -- checks ---------------------------------------------------------------------

def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in each required column of each star table's rows; only tables that pass are then written."""
    events, songs = _staging(spark, tables_dir)
    checks = write_checked(Warehouse.fresh(spark), events, songs)
    return spark.createDataFrame(
        checks, "table_name string, column_name string, null_rows bigint, passes boolean")


def write_checked(wh: Warehouse, events: DataFrame, songs: DataFrame) -> list[Row]:
    """Build the star tables without nulls in required columns; returns the check of every column."""
    checks = required_column_nulls(events, songs).collect()  # one row a column
    failing = {c.table_name for c in checks if not c.passes}
    etl.build_star(wh, events, songs, on_error="raise", tables=[s for s in STAR_TABLES if s.name not in failing])
    return checks


def required_column_nulls(events: DataFrame, songs: DataFrame) -> DataFrame:
    """``table_name, column_name, null_rows, passes`` for the rows that the star tables would get."""
    outputs = {
        SONGPLAYS.name: star.unordered_songplays(events, songs),
        USERS.name: star.dim_users(events),
        SONGS.name: star.dim_songs(songs, guard=False),
        ARTISTS.name: star.dim_artists(songs, guard=False),
        TIME.name: star.dim_time(events, guard=False),
    }
    parts = []
    for s in STAR_TABLES:
        df = outputs[s.name]
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in s.required])
        for c in s.required:
            parts.append(counts.select(F.lit(s.name).alias("table_name"),
                                       F.lit(c).alias("column_name"),
                                       F.col(c).alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passes", F.col("null_rows") == 0)


# -- incremental loads ---------------------------------------------------------

def incremental_load_new_files(spark: SparkSession, tables_dir: str,
                               loaded_files: DataFrame | None = None) -> DataFrame:
    """Load only event files not loaded before, append to staging, extend the star from them."""
    wh = Warehouse.fresh(spark)
    lines = read_table(spark, tables_dir, "event_lines")
    if loaded_files is None:
        loaded_files = spark.createDataFrame([], "file_path string")
    report, _ = load_new_files(wh, lines, read_table(spark, tables_dir, "json_paths"),
                               loaded_files, songs=read_table(spark, tables_dir, "song_meta"))
    return report


def load_new_files(wh: Warehouse, lines: DataFrame, manifest: DataFrame, loaded_files: DataFrame,
                   songs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load event files absent from ``loaded_files``; returns (per-file report, updated file set).

    Files that this warehouse loaded before are known as well.  Good lines are
    appended to ``staging_events``, bad ones to ``quarantine``, and, when
    ``songs`` is given, the star tables are extended from the new events and
    from the songs that ``staging_songs`` lacks.

    Files count as loaded once all of these inserts succeeded.  After a stop
    or a failed insert, which the warehouse's log reports, the next call takes
    the same files first and runs only the inserts that are missing.
    """
    wh.create_all([STAGING_EVENTS, STAGING_SONGS, QUARANTINE, *STAR_TABLES])
    keys = manifest_keys(manifest)
    known = loaded_files.select("file_path").unionByName(wh.loaded_files())
    run, done = wh.last_run("load_files")
    files = wh.run_input(run, "file_path string").join(wh.loaded_files(), "file_path", "left_anti")
    if files.isEmpty():
        run, done = uuid.uuid4().hex, set()
        wh.store_run_input(run, lines.select("file_path").distinct().join(known, "file_path", "left_anti"))
        files = wh.run_input(run, "file_path string")
    new_lines = lines.join(files, "file_path", "left_semi")
    good, bad = split_records(STAGING_EVENTS, ev.parse_event_lines(new_lines, keys), "line")
    if not files.isEmpty():
        events = good.select(*STAGING_EVENTS.columns)
        for spec, rows in ((QUARANTINE, bad), (STAGING_EVENTS, events)):
            if spec.name not in done:
                etl.run_step(wh, run, "load_files", spec.name, lambda s=spec, r=rows: wh.append(s, r), "raise")
        star_tables = [s for s in (SONGPLAYS, USERS, TIME) if songs is not None and s.name not in done]
        results = etl.build_star(wh, events, songs, step="load_files", tables=star_tables, run=run)
        if all(r.status == "ok" for r in results):
            wh.add_loaded_files(files)
            known = known.unionByName(files)
    if songs is not None:
        add_new_songs(wh, songs)
    # files with only blank lines still count as loaded
    counts = good.select("file_path", F.lit(1).alias("good"), F.lit(0).alias("bad")).unionByName(
        bad.select("file_path", F.lit(0).alias("good"), F.lit(1).alias("bad"))).unionByName(
        files.select("file_path", F.lit(0).alias("good"), F.lit(0).alias("bad")))
    report = counts.groupBy("file_path").agg(F.sum("good").alias("rows_loaded"), F.sum("bad").alias("rows_quarantined"))
    return report, known.distinct()


def add_new_songs(wh: Warehouse, songs: DataFrame) -> None:
    """Extend songs and artists from the song rows that ``staging_songs`` lacks, then stage these.

    Like event files, songs whose inserts did not all succeed are taken first the next time.
    """
    run, done = wh.last_run("load_songs")
    if run is None or STAGING_SONGS.name in done:
        run, done = uuid.uuid4().hex, set()
        wh.store_run_input(run, star.conform(songs, STAGING_SONGS).exceptAll(wh.table(STAGING_SONGS.name)))
    new = wh.run_input(run, STAGING_SONGS.ddl)
    if new.isEmpty():
        return
    left = [s for s in (SONGS, ARTISTS) if s.name not in done]
    results = etl.build_star(wh, wh.table(STAGING_EVENTS.name), new, step="load_songs", tables=left, run=run)
    if all(r.status == "ok" for r in results):
        etl.run_step(wh, run, "load_songs", STAGING_SONGS.name, lambda: wh.append(STAGING_SONGS, new), "raise")


def backfill_late_days(spark: SparkSession, tables_dir: str,
                       batch_files: list[str] | None = None) -> DataFrame:
    """Daily plays and listeners, upserted when a batch of (late) files arrives.

    By default the batch is every file of the last four file dates, the
    window in which late lines arrive; the rest of the log is loaded first.
    """
    from playstar.sources.inventory import file_date

    lines = read_table(spark, tables_dir, "event_lines")
    keys = manifest_keys(read_table(spark, tables_dir, "json_paths"))
    if batch_files is None:
        last = lines.agg(F.max(file_date())).first()[0]
        in_batch = file_date() > F.lit(last - dt.timedelta(days=4)) if last else F.lit(False)
    else:
        # an explicit list of paths, held by the caller; Spark turns it into a hash-set lookup
        in_batch = F.col("file_path").isin(list(batch_files))
    root = scratch_dir(spark, "daily-plays")
    loaded = lines.where(~in_batch).select("file_path", "line_no", "line")
    arriving = lines.where(in_batch).select("file_path", "line_no", "line")
    loaded_rows = f"{root}/staging"
    daily = f"{root}/daily"
    first = ev.good_event_rows(ev.parse_event_lines(loaded, keys))
    stage_by_date(first, loaded_rows)
    write_daily(spark.read.schema(staged_by_date(first)).parquet(loaded_rows), daily)
    upsert_daily(spark, arriving, keys, loaded_rows, daily)
    return spark.read.parquet(daily).select(F.col("event_date").cast("date"), "plays", "listeners")


def staged_by_date(rows: DataFrame) -> T.StructType:
    return T.StructType([*rows.schema.fields, T.StructField("event_date", T.DateType())])


def stage_by_date(rows: DataFrame, path: str) -> None:
    """Append loaded rows to the folders of their dates."""
    (rows.withColumn("event_date", F.to_date("ts")).hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date").parquet(path))


def daily_plays(events: DataFrame) -> DataFrame:
    return events.where("ts IS NOT NULL").groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count(F.when(F.col("page") == "Play", True)).alias("plays"),
        F.countDistinct("userId").alias("listeners"),
    )


def write_daily(events: DataFrame, path: str) -> None:
    """Write the daily table, replacing only the dates present in the output."""
    (daily_plays(events).repartition("event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def upsert_daily(spark: SparkSession, batch_lines: DataFrame, keys: list[str], staging_path: str,
                 daily_path: str) -> None:
    """Append a batch to the loaded rows and recompute only the dates it touches."""
    new_rows = ev.good_event_rows(ev.parse_event_lines(batch_lines, keys))
    new_rows = new_rows.checkpoint(eager=True)
    touched = new_rows.select(F.to_date("ts").alias("day")).where("day IS NOT NULL").distinct()
    dates = [r.day for r in touched.collect()]  # bounded by the calendar
    stage_by_date(new_rows, staging_path)
    staged = spark.read.schema(staged_by_date(new_rows)).parquet(staging_path)
    write_daily(staged.where(F.col("event_date").isin(dates)), daily_path)


def merge_users_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert one-row-per-user profiles from the event log into a users table seeded from history."""
    from playstar.operators.users import latest_user_profile, merge_latest

    hist = read_table(spark, tables_dir, "songplay_hist")
    target = hist.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("start_time").alias("last_seen")).select(
        "user_id",
        *[F.lit(None).cast("string").alias(c) for c in
          ("first_name", "last_name", "gender", "level", "location")],
        "last_seen")
    wh = Warehouse.fresh(spark)
    wh.append(USER_PROFILES, target)
    batch = latest_user_profile(read_table(spark, tables_dir, "listen_log"))
    wh.replace(USER_PROFILES, merge_latest(wh.table(USER_PROFILES.name), batch))
    return wh.table(USER_PROFILES.name)


def dedup_staged_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cleaned copy of staged events with redelivered identical rows removed."""
    from playstar.operators.quality import dedup_events

    events, _ = _staging(spark, tables_dir)
    out = scratch_dir(spark, "staging-events-clean")
    dedup_events(events).write.parquet(out)
    return spark.read.parquet(out)

