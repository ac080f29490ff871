"""The ETL pipeline: raw event lines and song files -> staging -> star tables.

Steps run in a fixed order and each commits on its own, so a failed step is
recorded and the next one still runs (``on_error="continue"``, the default
for the pipeline jobs) or stops the pipeline (``on_error="raise"``).  Tables
are only appended to; nothing here empties a table except ``reset``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators import star
from playstar.operators.joins import DEFAULT_BROADCAST_ROWS
from playstar.plans.loads import split_records
from playstar.plans.warehouse import Completion, Warehouse
from playstar.schemas import (
    QUARANTINE,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    StepResult,
    TableSpec,
)
from playstar.sources import events as ev
from playstar.sources import songs as sg
from playstar.sources.files import scan_line_files, scan_whole_files
from playstar.sources.manifest import manifest_keys, read_manifest_file


@dataclass
class RawInputs:
    """Raw files as rows: event lines, song files and the load manifest."""

    event_lines: DataFrame  # file_path, line_no, line
    song_files: DataFrame  # file_path, body
    manifest: DataFrame  # position, path


def run_step(wh: Warehouse, run: str, step: str, table: str, action, on_error: str) -> StepResult:
    wh.record_step(run, step, table, "started", rows_before=wh.count(table))
    try:
        rows = action()
    except Exception as exc:
        wh.record_step(run, step, table, "failed", message=str(exc))
        if on_error == "raise":
            raise
        return StepResult(table, 0, "failed", str(exc))
    wh.record_step(run, step, table, "ok", rows_appended=rows)
    return StepResult(table, rows, "ok")


def load_staging(wh: Warehouse, raw: RawInputs, on_error: str = "continue") -> list[StepResult]:
    """Append events (by manifest position), then songs (by key name); each all-or-nothing.

    A manifest without one valid bracket path per column is rejected before
    any data is read, and fails the events step.
    """
    wh.create_all((STAGING_EVENTS, STAGING_SONGS))
    run = uuid.uuid4().hex

    def events():
        keys = manifest_keys(raw.manifest)
        return wh.append(STAGING_EVENTS, ev.strict_event_rows(raw.event_lines, keys))

    def songs():
        return wh.append(STAGING_SONGS, sg.strict_song_rows(raw.song_files))

    return [
        run_step(wh, run, "load_staging", STAGING_EVENTS.name, events, on_error),
        run_step(wh, run, "load_staging", STAGING_SONGS.name, songs, on_error),
    ]


def load_staging_with_quarantine(wh: Warehouse, raw: RawInputs) -> list[StepResult]:
    """Load every good record; bad event lines and song files go to ``quarantine``."""
    wh.create_all((STAGING_EVENTS, STAGING_SONGS, QUARANTINE))
    run = uuid.uuid4().hex
    keys = manifest_keys(raw.manifest)
    results = []
    for spec, parsed, text in ((STAGING_EVENTS, ev.parse_event_lines(raw.event_lines, keys), "line"),
                               (STAGING_SONGS, sg.parse_song_files(raw.song_files), "body")):
        good, bad = split_records(spec, parsed, text)
        wh.append(QUARANTINE, bad)
        results.append(StepResult(spec.name, wh.append(spec, good.select(*spec.columns))))
        wh.record_step(run, "load_staging", spec.name, "ok", rows_appended=results[-1].rows)
    return results


def insert_rows(wh: Warehouse, spec: TableSpec, events: DataFrame, songs: DataFrame) -> int:
    """Append the rows of one star table; new songplay ids continue after the largest stored."""
    if spec is not SONGPLAYS:
        return wh.append(spec, star.STAR_BUILDERS[spec.name](events, songs))
    wh.create(SONGPLAYS)
    return wh.append_incomplete(SONGPLAYS, *songplay_rows(events, songs, wh.next_identity(SONGPLAYS)))


def songplay_rows(events: DataFrame, songs: DataFrame, start: int) -> tuple[DataFrame, Completion | None]:
    """Numbered songplays for an insert, and what completes them once they have moved."""
    rows, texts = star.numbered_songplays(events, songs, start)

    def complete(moved: DataFrame) -> DataFrame:
        return star.with_texts(moved, texts).select(*SONGPLAYS.columns)

    return (rows, complete) if texts.count() <= DEFAULT_BROADCAST_ROWS else (complete(rows), None)


def build_star(wh: Warehouse, events: DataFrame, songs: DataFrame, on_error: str = "continue",
               step: str = "build_star", tables: Sequence[TableSpec] = STAR_TABLES,
               run: str | None = None) -> list[StepResult]:
    """Append to songplays, users, songs, artists and time, in that order, or to some ``tables`` only.

    Every insert reads only the staging rows.  An insert whose rows would put
    NULL into a required column fails and appends nothing; the others still
    run.  New songplay ids continue after the largest id already stored.
    The inserts are logged under ``run``, by default a new one.
    """
    run = run or uuid.uuid4().hex
    wh.create_all(tables)
    results = []
    for spec in tables:
        results.append(run_step(wh, run, step, spec.name, lambda s=spec: insert_rows(wh, s, events, songs), on_error))
    return results


def next_identity(table: DataFrame, id_col: str) -> int:
    """The first unused id: largest stored id + 1, or 0 for an empty table (one writer)."""
    top = table.agg(F.max(id_col)).first()[0]
    return 0 if top is None else int(top) + 1


def restart_build_star(wh: Warehouse, events: DataFrame, songs: DataFrame,
                       step: str = "build_star") -> list[StepResult]:
    """Finish the latest star build: its committed tables are skipped, the rest re-run.

    A stopped insert never became visible (its job did not commit), so
    re-running it cannot double rows.  Running this again changes nothing.
    After a reset there is no build to finish, and a new one runs.
    """
    run, done = wh.last_run(step)
    left = [s for s in STAR_TABLES if s.name not in done]
    return build_star(wh, events, songs, step=step, tables=left, run=run)


def run_etl(wh: Warehouse, raw: RawInputs, quarantine: bool = False) -> list[StepResult]:
    """Raw files through staging into the five star tables, appending everywhere."""
    if quarantine:
        load_staging_with_quarantine(wh, raw)
    else:
        load_staging(wh, raw)
    return build_star(wh, wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name))


def load_from_storage(wh: Warehouse, log_location: str, song_location: str, manifest_file: str,
                      ) -> list[StepResult]:
    """Load all files below two storage locations, by a manifest file, and build the star tables.

    A malformed manifest or a location without files fails before any table
    changes; bad records go to the quarantine.
    """
    raw = RawInputs(manifest=read_manifest_file(wh.spark, manifest_file),
                    event_lines=scan_line_files(wh.spark, log_location),
                    song_files=scan_whole_files(wh.spark, song_location))
    return run_etl(wh, raw, quarantine=True)


def table_counts(spark: SparkSession, wh: Warehouse, names: list[str],
                 statuses: dict[str, str] | None = None) -> DataFrame:
    """``table_name, row_count[, status]`` for the given tables."""
    rows = [(n, wh.count(n)) for n in names]
    if statuses is None:
        return spark.createDataFrame(rows, "table_name string, row_count bigint")
    return spark.createDataFrame([(n, c, statuses.get(n, "ok")) for n, c in rows],
                                 "table_name string, row_count bigint, status string")
