"""Erase users from everything that the warehouse stores about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions import json as J
from playstar.operators import star
from playstar.operators.joins import few_or_plain
from playstar.plans.etl import insert_rows
from playstar.plans.warehouse import Warehouse
from playstar.schemas import EVENT_LINES, SONGPLAYS, STAGING_EVENTS, USERS
from playstar.session import read_table, stored
from playstar.sources.manifest import manifest_keys


def erase(wh: Warehouse, users: DataFrame, keys: list[str]) -> list[tuple[str, int, int, int]]:
    """Remove the ``user_id`` values of ``users`` from raw lines, staged events, users and songplays.

    Returns ``(table, rows before, rows erased, rows left)``.  Each table
    switches to its remaining rows at once, and the files that it used before are
    emptied.  Running it again finishes a stopped erasure and otherwise changes nothing.
    """
    line_user = J.convert_text(J.field_text(F.col(J.PARSED), keys[STAGING_EVENTS.columns.index("userId")]), T.IntegerType())[0]
    lines = wh.table(EVENT_LINES.name).withColumn(J.PARSED, J.parse_fields("line", keys))
    lines = lines.withColumn("_user", F.when(J.is_json_object("line", F.col(J.PARSED)), line_user))
    tables = (
        (EVENT_LINES, lines, "_user"),
        (STAGING_EVENTS, wh.table(STAGING_EVENTS.name), "userId"),
        (USERS, wh.table(USERS.name), "user_id"),
        (SONGPLAYS, wh.table(SONGPLAYS.name), "user_id"),
    )
    # stored and counted, so that few users are sent to the tables' rows, which then don't move
    erased = few_or_plain(stored(users.select(F.col("user_id").alias("_erased")).distinct(), "erased"))
    report = []
    for spec, rows, user in tables:
        before = wh.count(spec.name)
        left = rows.join(erased, F.col(user) == F.col("_erased"), "left_anti")
        wh.replace(spec, kept=left.select(*spec.columns))
        after = wh.count(spec.name)
        report.append((spec.name, before, before - after, after))
    return report


def erase_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the users who cancelled their account; rows before, erased and left of each table."""
    events, songs = read_table(spark, tables_dir, "listen_log"), read_table(spark, tables_dir, "song_meta")
    wh = Warehouse.fresh(spark)
    wh.append(EVENT_LINES, read_table(spark, tables_dir, "event_lines"))
    wh.append(STAGING_EVENTS, events)
    wh.append(USERS, star.dim_users(events))
    wh.append(SONGPLAYS, read_table(spark, tables_dir, "songplay_hist"))
    insert_rows(wh, SONGPLAYS, events, songs)
    leaving = events.where("page = 'Cancellation Confirmation' AND userId IS NOT NULL").select(
        F.col("userId").alias("user_id"))
    report = erase(wh, leaving, manifest_keys(read_table(spark, tables_dir, "json_paths")))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
