"""Load and raw-file jobs over ``event_lines``, ``song_files`` and ``json_paths``.

``event_lines`` holds raw event log files as rows (``file_path, line_no,
line``) and ``song_files`` raw song files (``file_path, body``); on a cluster
the same rows come from :func:`playstar.sources.files.scan_line_files` and
:func:`~playstar.sources.files.scan_whole_files` over a storage prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.plans.warehouse import Warehouse
from playstar.schemas import QUARANTINE, STAGING_EVENTS, STAGING_SONGS, TableSpec
from playstar.session import read_table, scratch_dir
from playstar.sources import events as ev
from playstar.sources import inventory
from playstar.sources import songs as sg
from playstar.sources.manifest import manifest_keys
from playstar.sources.manifest import validate_manifest as _validate


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "event_lines")


def _keys(spark, tables_dir) -> list[str]:
    return manifest_keys(read_table(spark, tables_dir, "json_paths"))


def load_staging_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every non-blank line to staging_events; one bad line fails the load, which then adds nothing."""
    wh = Warehouse.fresh(spark)
    wh.append(STAGING_EVENTS, ev.strict_event_rows(_lines(spark, tables_dir), _keys(spark, tables_dir)))
    return wh.table(STAGING_EVENTS.name)


def load_staging_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every song file to staging_songs; one bad file fails the load, which then adds nothing."""
    wh = Warehouse.fresh(spark)
    wh.append(STAGING_SONGS, sg.strict_song_rows(read_table(spark, tables_dir, "song_files")))
    return wh.table(STAGING_SONGS.name)


def split_records(spec: TableSpec, parsed: DataFrame, raw: str) -> tuple[DataFrame, DataFrame]:
    """Good records with their position, and quarantine rows for the others.

    ``parsed`` holds the typed columns, the position of each record and its
    ``raw`` text.  It is computed once and stored, and both results read that.
    """
    path = scratch_dir(parsed.sparkSession, f"parsed-{spec.name}")
    is_bad = F.col(ev.REASON).isNotNull()
    parsed.withColumn(raw, F.when(is_bad, F.col(raw))).write.parquet(path)
    records = parsed.sparkSession.read.schema(parsed.schema).parquet(path)
    line_no = F.col("line_no") if "line_no" in records.columns else F.lit(None).cast("int").alias("line_no")
    bad = records.where(is_bad).select(F.lit(spec.name).alias("source"), "file_path", line_no,
                                       F.col(raw).alias("raw"), F.col(ev.REASON).alias("reason"))
    return records.where(~is_bad).drop(raw, ev.REASON), bad


def load_good_records(wh: Warehouse, spec: TableSpec, parsed: DataFrame, raw: str) -> DataFrame:
    """Append good records to ``spec``'s table and the others to the quarantine; returns the good ones."""
    good, bad = split_records(spec, parsed, raw)
    wh.append(QUARANTINE, bad)
    wh.append(spec, good.select(*spec.columns))
    return good


def load_events_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load good event lines, returned with their source position; bad lines go to the quarantine."""
    parsed = ev.parse_event_lines(_lines(spark, tables_dir), _keys(spark, tables_dir))
    return load_good_records(Warehouse.fresh(spark), STAGING_EVENTS, parsed, "line")


def quarantined_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines :func:`load_events_with_quarantine` diverts, with a reason each."""
    parsed = ev.parse_event_lines(_lines(spark, tables_dir), _keys(spark, tables_dir))
    return ev.bad_event_rows(parsed)


def load_songs_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load good song files, returned with their path; bad files go to the quarantine."""
    parsed = sg.parse_song_files(read_table(spark, tables_dir, "song_files"))
    return load_good_records(Warehouse.fresh(spark), STAGING_SONGS, parsed, "body")


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest row with the column it fills, the key it names and its validity."""
    return _validate(read_table(spark, tables_dir, "json_paths"))


def extract_manifest_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text at every manifest path of every JSON-object line, before conversion."""
    manifest = read_table(spark, tables_dir, "json_paths")
    keys = manifest_keys(manifest)
    paths = [r.path for r in manifest.orderBy("position").select("path")
             .limit(len(STAGING_EVENTS.columns)).collect()]
    return ev.manifest_field_texts(_lines(spark, tables_dir), keys, paths)


def coerce_event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value (or non-object line) that would make the event load fail."""
    return ev.unconvertible_values(_lines(spark, tables_dir), _keys(spark, tables_dir))


def epoch_millis_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's integer epoch-millisecond ts and the zone-less timestamp it denotes."""
    return ev.event_times(_lines(spark, tables_dir))


def scan_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw event file: date in its name, lines, blank lines and bytes."""
    return inventory.scan_event_files(_lines(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw event file: lines filed under a later day than their own timestamp."""
    return inventory.late_event_report(_lines(spark, tables_dir))


SCAN_EVENT_FILES_SQL = """
SELECT file_path,
       CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})[^/]*$', 1) AS DATE) AS file_date,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS blank_lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM event_lines GROUP BY file_path
"""

VALIDATE_MANIFEST_SQL = """
SELECT position, path,
       CASE WHEN position BETWEEN 1 AND 18 THEN list_extract(['artist', 'auth', 'firstName',
            'gender', 'itemInSession', 'lastName', 'length', 'level', 'location', 'method',
            'page', 'registration', 'sessionId', 'song', 'status', 'ts', 'userAgent',
            'userId'], position) END AS column_name,
       CASE WHEN regexp_matches(path, '^\\$\\[''([^''\\\\]+)''\\]$')
            THEN regexp_extract(path, '^\\$\\[''([^''\\\\]+)''\\]$', 1) END AS key_name,
       regexp_matches(path, '^\\$\\[''([^''\\\\]+)''\\]$') AND position BETWEEN 1 AND 18
         AND count(*) OVER (PARTITION BY position) = 1 AS valid
FROM json_paths
"""
