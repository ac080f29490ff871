"""Replaced tables, erased users, stopped incremental loads and loads from storage."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playstar import session
from playstar.operators import star
from playstar.plans import loads, pipeline
from playstar.plans.etl import build_star, songplay_rows
from playstar.plans.privacy import erase
from playstar.plans.warehouse import Warehouse
from playstar.schemas import EVENT_LINES, QUARANTINE, SONGPLAYS, STAGING_EVENTS, STAR_TABLES, USERS
from playstar.session import read_table, size_limit
from playstar.sources import events as ev
from playstar.sources.manifest import manifest_keys


def _good(spark, tables_dir):
    keys = manifest_keys(read_table(spark, tables_dir, "json_paths"))
    return ev.good_event_rows(ev.parse_event_lines(read_table(spark, tables_dir, "event_lines"), keys))


def test_quarantine_load_fills_both_tables(spark, sf001):
    lines = read_table(spark, sf001, "event_lines")
    keys = manifest_keys(read_table(spark, sf001, "json_paths"))
    wh = Warehouse.fresh(spark, buckets=4)
    good = loads.load_good_records(wh, STAGING_EVENTS, ev.parse_event_lines(lines, keys), "line")
    bad = wh.table(QUARANTINE.name)
    assert bad.count() and bad.where("raw IS NULL OR reason IS NULL OR line_no IS NULL").count() == 0
    assert wh.count(STAGING_EVENTS.name) == good.count()
    assert good.count() + bad.count() == lines.where("trim(line) != ''").count()


def test_failed_star_insert_keeps_the_files_open_and_doubles_nothing(spark, sf0001, monkeypatch):
    lines, manifest = read_table(spark, sf0001, "event_lines"), read_table(spark, sf0001, "json_paths")
    songs, none = read_table(spark, sf0001, "song_meta"), spark.createDataFrame([], "file_path string")
    wh = Warehouse.fresh(spark, buckets=4)
    with monkeypatch.context() as broken:
        broken.setitem(star.STAR_BUILDERS, "users", lambda events, songs: 1 / 0)
        _, seen = pipeline.load_new_files(wh, lines, manifest, none, songs=songs)
    assert seen.count() == 0 and wh.loaded_files().count() == 0
    assert wh.log().where("table_name = 'users' AND status = 'failed'").count() == 1
    later = Warehouse(spark, wh.root)
    _, seen = pipeline.load_new_files(later, lines, manifest, none, songs=songs)
    assert seen.count() == lines.select("file_path").distinct().count()
    events = _good(spark, sf0001)
    assert later.count(STAGING_EVENTS.name) == events.count()
    for spec in STAR_TABLES:
        assert later.count(spec.name) == star.STAR_BUILDERS[spec.name](events, songs).count(), spec.name


def test_erased_users_are_gone_and_others_unchanged(spark, sf0001):
    events, lines = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "event_lines")
    wh = Warehouse.fresh(spark, buckets=4)
    wh.append(EVENT_LINES, lines)
    wh.append(STAGING_EVENTS, events)
    wh.append(USERS, star.dim_users(events))
    wh.append(SONGPLAYS, read_table(spark, sf0001, "songplay_hist"))
    user = _good(spark, sf0001).where("userId IS NOT NULL").first().userId
    chosen = spark.createDataFrame([(user,), (user,)], "user_id int")
    keys = manifest_keys(read_table(spark, sf0001, "json_paths"))
    first = erase(wh, chosen, keys)
    assert all(before == erased + left for _, before, erased, left in first)
    assert first[0][2] > 0
    left = Warehouse(spark, wh.root).table(STAGING_EVENTS.name)
    expected = events.where((F.col("userId") != user) | F.col("userId").isNull())
    assert left.exceptAll(expected).count() == 0 and expected.exceptAll(left).count() == 0
    assert all(erased == 0 for _, _, erased, _ in erase(wh, chosen, keys))


def _rows_on_storage(wh):
    return sum(pq.read_metadata(f).num_rows for f in Path(wh.root, "tables").rglob("*.parquet"))


def test_no_file_keeps_rows_that_were_replaced_or_dropped(spark, sf0001):
    events = read_table(spark, sf0001, "listen_log")
    wh = Warehouse.fresh(spark, buckets=4)
    wh.append(STAGING_EVENTS, events)
    wh.append(USERS, star.dim_users(events))
    users = wh.count(USERS.name)
    wh.replace(STAGING_EVENTS, wh.table(STAGING_EVENTS.name).where("userId IS NULL"))
    assert _rows_on_storage(wh) == users + events.where("userId IS NULL").count()
    wh.drop(STAGING_EVENTS)
    assert _rows_on_storage(wh) == users and not wh.exists(STAGING_EVENTS.name)
    wh.reset()
    assert _rows_on_storage(wh) == 0


def test_next_process_empties_what_a_stopped_drop_left(spark, sf0001, monkeypatch):
    wh = Warehouse.fresh(spark, buckets=4)
    wh.append(USERS, star.dim_users(read_table(spark, sf0001, "listen_log")))
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "_empty_old_folders", lambda self: None)
        wh.drop(USERS)
    assert _rows_on_storage(wh) > 0
    assert not Warehouse(spark, wh.root).locations and _rows_on_storage(wh) == 0


def test_files_of_sorted_tables_hold_separate_key_ranges(spark, sf001):
    wh = Warehouse.fresh(spark, buckets=4)
    users = star.dim_users(read_table(spark, sf001, "listen_log"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows make one file
    try:
        wh.append(USERS, users)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    files = [pq.read_table(f, columns=["first_name"])["first_name"].drop_null().to_pylist()
             for f in Path(wh.locations[USERS.name]).glob("*.parquet")]
    ranges = sorted((min(names), max(names)) for names in files if names)
    assert len(ranges) > 3 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert all(names == sorted(names) for names in files)


def test_songplays_move_to_their_buckets_without_texts(spark, sf0001, monkeypatch):
    moved, placed = [], Warehouse.placed
    monkeypatch.setattr(Warehouse, "placed", lambda self, spec, rows, *rest: moved.append(rows.columns) or placed(self, spec, rows, *rest))
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    events = events.withColumn("location", F.when(F.col("userId") % 3 != 0, F.col("location")))
    wh = Warehouse.fresh(spark, buckets=4)
    build_star(wh, events, songs, tables=[SONGPLAYS])
    assert len(moved) == 1 and not {"location", "user_agent"} & set(moved[0])
    expected = [tuple(r)[1:] for r in star.fact_songplays(events, songs).orderBy("songplay_id").collect()]
    pairs = [tuple(r) for r in star.songplay_pairs(events, songs).collect()]
    stored = [tuple(r)[1:] for r in wh.table(SONGPLAYS.name).orderBy("songplay_id").collect()]
    assert stored == expected == sorted(pairs, key=lambda r: [(x is not None, x) for x in r])


def test_rows_that_stay_are_not_shuffled(spark, sf0001, monkeypatch):
    wh = Warehouse.fresh(spark, buckets=4)
    for spec, rows in ((EVENT_LINES, "event_lines"), (STAGING_EVENTS, "listen_log"), (SONGPLAYS, "songplay_hist")):
        wh.append(spec, read_table(spark, sf0001, rows))
    wh.append(USERS, star.dim_users(wh.table(STAGING_EVENTS.name)))
    plans, checked = {}, Warehouse._checked

    def planned(self, spec, rows):
        rows = checked(self, spec, rows)
        plans[spec.name] = rows._jdf.queryExecution().executedPlan().toString()
        return rows

    monkeypatch.setattr(Warehouse, "_checked", planned)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        erase(wh, wh.table(USERS.name).where("user_id % 2 = 0"), manifest_keys(read_table(spark, sf0001, "json_paths")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 4 and not any("hashpartitioning" in p or "SortMergeJoin" in p for p in plans.values())
    assert wh.table(SONGPLAYS.name).where("user_id % 2 = 0").join(
        wh.table(USERS.name), "user_id", "left_semi").isEmpty()


def test_rebuilding_days_moves_only_their_songplays_and_no_texts(spark, sf0001, monkeypatch):
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    day = events.select(F.to_date("ts").alias("day")).where("day IS NOT NULL").groupBy("day").count().orderBy(F.desc("count")).first().day
    moved, placed = [], Warehouse.placed
    monkeypatch.setattr(Warehouse, "placed", lambda self, spec, rows, *rest: moved.append(rows) or placed(self, spec, rows, *rest))
    rebuilt = pipeline.rebuild_songplays_for_days(spark, sf0001, [day])
    history = read_table(spark, sf0001, "songplay_hist")
    kept = history.where((F.to_date("start_time") != F.lit(day)) | F.col("start_time").isNull())
    fresh = star.songplay_pairs(events.where(F.to_date("ts") == F.lit(day)), songs).count()
    assert fresh and rebuilt.count() == kept.count() + fresh and kept.exceptAll(rebuilt).isEmpty()
    assert len(moved) == 2 and moved[1].count() == fresh and not {"location", "user_agent"} & set(moved[1].columns)


def _writing_tasks(wh, spec):
    return {f.name.split("-")[1] for f in Path(wh.locations[spec.name]).glob("*.parquet")}


def test_rows_that_stay_are_sorted_in_small_tasks(spark, sf0001):
    history = read_table(spark, sf0001, "songplay_hist")
    wh = Warehouse.fresh(spark, buckets=4)
    wh.append(SONGPLAYS, history)
    largest = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # one task may read all files, as on a large table
    try:
        wh.replace(SONGPLAYS, kept=wh.table(SONGPLAYS.name).where("user_id % 2 = 0 OR user_id IS NULL"))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(_writing_tasks(wh, SONGPLAYS)) > 1
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == largest
    left, expected = wh.table(SONGPLAYS.name), history.where("user_id % 2 = 0 OR user_id IS NULL")
    assert left.exceptAll(expected).isEmpty() and expected.exceptAll(left).isEmpty()


@pytest.fixture
def unmerged(spark, monkeypatch):
    """Tasks as on large tables: few bytes are split, and small partitions are not merged."""
    monkeypatch.setattr(session, "SORTED_BYTES", 4096)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    yield
    spark.conf.set(merging, before)


def test_new_songplays_are_sorted_in_small_tasks(spark, sf0001, unmerged):
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    wh = Warehouse.fresh(spark, buckets=2)
    build_star(wh, events, songs, tables=[SONGPLAYS])
    assert len(_writing_tasks(wh, SONGPLAYS)) > 2  # a bucket's rows go to several
    assert wh.count(SONGPLAYS.name) == star.songplay_pairs(events, songs).count() > 0


def test_songplays_that_replace_others_are_sorted_in_small_tasks(spark, sf0001, unmerged):
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    wh = Warehouse.fresh(spark, buckets=2)
    wh.append(SONGPLAYS, read_table(spark, sf0001, "songplay_hist"))
    rows, complete = songplay_rows(events, songs, 0)
    wh.replace(SONGPLAYS, rows, complete=complete)
    assert len(_writing_tasks(wh, SONGPLAYS)) > 2
    assert wh.count(SONGPLAYS.name) == star.songplay_pairs(events, songs).count() > 0


@pytest.mark.parametrize(("size", "limited"), [("64m", "1048576"), ("2097152b", "1048576"), ("1MB", "1MB"), ("4096", "4096")])
def test_size_limit_only_lowers_a_setting_and_restores_it(spark, size, limited):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        with size_limit(spark, setting, 1 << 20):
            assert spark.conf.get(setting) == limited
        assert spark.conf.get(setting) == size
    finally:
        spark.conf.set(setting, before)
