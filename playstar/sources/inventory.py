"""Inventories of raw event files: sizes per file and late delivery per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.sources.events import event_times

_FILE_DATE = r"(\d{4}-\d{2}-\d{2})[^/]*$"
_MS_PER_DAY = 86_400_000


def file_date(path_col: str = "file_path"):
    """The YYYY-MM-DD date written in a file name."""
    return F.try_to_date(F.regexp_extract(F.col(path_col), _FILE_DATE, 1), "yyyy-MM-dd")


def scan_event_files(lines: DataFrame) -> DataFrame:
    """Per file: its date, line count, blank lines and bytes (UTF-8 plus one newline per line)."""
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line") == "", True)).alias("blank_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    ).select("file_path", file_date().alias("file_date"), "lines", "blank_lines", "bytes")


def late_event_report(lines: DataFrame) -> DataFrame:
    """Per file: lines with an integer ts, lines dated before the file's day, worst lateness."""
    times = event_times(lines)
    midnight_ms = F.datediff(file_date(), F.lit("1970-01-01").cast("date")).cast("bigint") * _MS_PER_DAY
    late = F.col("ts_millis") < midnight_ms
    return times.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines_with_ts"),
        F.count(F.when(late, True)).alias("late_lines"),
        F.max(F.when(late, (midnight_ms - F.col("ts_millis")) / F.lit(3_600_000.0))
              ).alias("max_lateness_hours"),
    ).select("file_path", file_date().alias("file_date"), "lines_with_ts", "late_lines",
             "max_lateness_hours")
