"""Manifest-driven bulk load of raw event lines into typed ``staging_events`` rows.

Input rows are ``file_path, line_no, line``.  Blank lines are skipped.  Every
other line is parsed once; manifest key i fills staging column i.  A missing
key or JSON null gives NULL; '' stays '' in text columns and is NULL in
numeric ones; quoted numbers convert; ``ts`` is epoch milliseconds.  A line
that is not a JSON object, or holds a value that does not convert exactly,
is bad: the strict load fails as a whole, the quarantine load diverts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions import json as J
from playstar.schemas import STAGING_EVENTS

REASON = "__reason"


def _parsed(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Non-blank lines with their JSON parsed once into a struct column."""
    return (lines.where(~J.is_blank("line"))
            .select("file_path", "line_no", "line", J.parse_fields("line", keys).alias(J.PARSED)))


def parse_event_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Typed staging columns plus ``file_path, line_no, line`` and a reason (NULL when good)."""
    schema = STAGING_EVENTS.schema
    rows = _parsed(lines, keys)
    parsed = F.col(J.PARSED)
    is_object = J.is_json_object("line", parsed)
    values, raws, oks = J.extract_typed(parsed, keys, schema)
    reason = J.conversion_reason(STAGING_EVENTS.columns, raws, oks, is_object)
    return rows.select("file_path", "line_no", "line", *values, reason.alias(REASON))


def strict_event_rows(lines: DataFrame, keys: list[str]) -> DataFrame:
    """All staging rows, or an error when evaluated if any line is bad."""
    parsed = parse_event_lines(lines, keys)
    guard = F.when(F.col(REASON).isNotNull(),
                   F.raise_error(F.concat(F.lit("event load failed at "), F.col("file_path"),
                                          F.lit(":"), F.col("line_no").cast("string"),
                                          F.lit(": "), F.col(REASON))))
    return parsed.where(guard.otherwise(F.lit(True))).select(*STAGING_EVENTS.columns)


def good_event_rows(parsed: DataFrame) -> DataFrame:
    """Loadable rows with their source position first."""
    return parsed.where(F.col(REASON).isNull()).select("file_path", "line_no",
                                                       *STAGING_EVENTS.columns)


def bad_event_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: ``file_path, line_no, line, reason``."""
    return parsed.where(F.col(REASON).isNotNull()).select(
        "file_path", "line_no", "line", F.col(REASON).alias("reason"))


def manifest_field_texts(lines: DataFrame, keys: list[str], paths: list[str]) -> DataFrame:
    """Raw text of every manifest path in every JSON-object line, one row per position.

    Strings are unescaped, numbers are kept exactly as written in the line,
    booleans are 'true'/'false', and a missing key or null gives NULL.
    """
    rows = _parsed(lines, keys)
    parsed = F.col(J.PARSED)
    entries = []
    for i, (key, path) in enumerate(zip(keys, paths), start=1):
        text = J.field_text(parsed, key)
        written = J.number_as_written("line", key)  # of this key at any depth
        raw = F.when(written.try_cast("double") == text.try_cast("double"), written).otherwise(text)
        entries.append(F.struct(F.lit(i).alias("position"), F.lit(path).alias("path"),
                                raw.alias("raw_value")))
    return (rows.where(J.is_json_object("line", parsed))
            .select("file_path", "line_no", F.inline(F.array(*entries))))


def unconvertible_values(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Every value that blocks a load: ``file_path, line_no, column_name, raw_value``.

    A line that is not a JSON object gives one row with NULL column and value.
    """
    schema = STAGING_EVENTS.schema
    rows = _parsed(lines, keys)
    parsed = F.col(J.PARSED)
    is_object = J.is_json_object("line", parsed)
    _, raws, oks = J.extract_typed(parsed, keys, schema)
    problems = F.filter(
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), raw.alias("raw_value"),
                           ok.alias("ok"))
                  for f, raw, ok in zip(schema.fields, raws, oks)]),
        lambda s: ~s["ok"],
    )
    not_object = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                  F.lit(None).cast("string").alias("raw_value"),
                                  F.lit(False).alias("ok")))
    chosen = F.when(is_object, problems).otherwise(not_object)
    return (rows.select("file_path", "line_no", F.inline(chosen))
            .select("file_path", "line_no", "column_name", "raw_value"))


def event_times(lines: DataFrame, ts_key: str = "ts") -> DataFrame:
    """``file_path, line_no, ts_millis, ts`` for object lines whose ts is an integer."""
    from playstar.functions.time import epoch_millis_to_timestamp

    from pyspark.sql import types as T

    rows = _parsed(lines, [ts_key])
    parsed = F.col(J.PARSED)
    millis, _ = J.convert_text(J.field_text(parsed, ts_key), T.LongType())
    return (rows
            .select("file_path", "line_no", J.is_json_object("line", parsed).alias("_obj"),
                    millis.alias("ts_millis"))
            .where(F.col("_obj") & F.col("ts_millis").isNotNull())
            .select("file_path", "line_no", "ts_millis",
                    epoch_millis_to_timestamp("ts_millis").alias("ts")))
