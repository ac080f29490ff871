"""Warehouse jobs: layouts, restarts, appends, incremental loads and upserts."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playstar.operators import star
from playstar.plans import etl
from playstar.plans import pipeline as P
from playstar.plans.warehouse import Warehouse
from playstar.schemas import SONGPLAYS, SONGS, STAR_TABLES, TIME, USERS
from playstar.session import read_table


def _staging(spark, d):
    return read_table(spark, d, "listen_log"), read_table(spark, d, "song_meta")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_bucketed_fact_and_songs_join_without_exchange(spark, sf0001):
    events, songs = _staging(spark, sf0001)
    wh = Warehouse.fresh(spark, buckets=4)
    for s in (SONGPLAYS, SONGS, TIME):
        wh.create(s)
        wh.append(s, star.STAR_BUILDERS[s.name](events, songs))
    with_conf = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.table("songplays").join(wh.table("songs"), "song_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_conf)
    read_back = wh.table("songplays")
    assert read_back.count() == star.fact_songplays(events, songs).count()


def test_replicated_dimensions_are_broadcast(spark, sf0001):
    events, songs = _staging(spark, sf0001)
    df = P.layout_replicated(spark, sf0001)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, star.dim_artists(songs).collect()))
    wh = Warehouse.fresh(spark, buckets=4)
    for s in (SONGPLAYS, USERS):
        wh.create(s)
        wh.append(s, star.STAR_BUILDERS[s.name](events, songs))
    with_conf = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.join_dimension(wh.table("songplays"), "users", "user_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_conf)


def test_rewriting_one_day_keeps_the_others(spark, sf0001, tmp_path):
    events = read_table(spark, sf0001, "listen_log")
    out = str(tmp_path / "by_day")
    P.write_events_by_day(events, out)
    before = {r.event_date: r.rows for r in P.daily_counts(spark.read.parquet(out)).collect()}
    day = sorted(before)[3]
    P.write_events_by_day(events.where(F.to_date("ts") == F.lit(day)).limit(1), out)
    after = {r.event_date: r.rows for r in P.daily_counts(spark.read.parquet(out)).collect()}
    assert after[day] == 1
    assert {d: n for d, n in after.items() if d != day} == {d: n for d, n in before.items() if d != day}


def test_sorted_files(spark, sf0001):
    events, songs = _staging(spark, sf0001)
    wh = Warehouse.fresh(spark, buckets=4)
    for s in STAR_TABLES:
        wh.create(s)
        wh.append(s, star.STAR_BUILDERS[s.name](events, songs))
    for s in STAR_TABLES:
        if not s.sort_by:
            continue
        table_dir = _local(wh.locations[s.name])
        files = glob.glob(os.path.join(table_dir, "*.parquet"))
        assert files
        for f in files:
            rows = pq.read_table(f, columns=list(s.sort_by)).to_pylist()
            keys = [tuple((v is not None, v) for v in (r[c] for c in s.sort_by)) for r in rows]
            assert keys == sorted(keys), (s.name, f)


@pytest.mark.parametrize("k", [0, 2, 5])
def test_restart_equals_one_build(spark, sf0001, k):
    expected = {r.table_name: r.rows_appended for r in P.build_star(spark, sf0001).collect()}
    got = {r.table_name: r.row_count for r in P.restart_etl_after_stop(spark, sf0001, k=k).collect()}
    assert got == expected


class Stopped(BaseException):
    """Ends a build as a lost process would: nothing catches it."""


@pytest.mark.parametrize("after_write", [False, True])
def test_stopped_build_is_finished_from_another_process(spark, sf0001, monkeypatch, after_write):
    events, songs = _staging(spark, sf0001)
    wh = Warehouse.fresh(spark, buckets=4)
    expected = {r.table_name: 2 * r.rows for r in etl.build_star(wh, events, songs)}
    write = wh.append

    def stopping(spec, rows):
        if spec is not SONGS:
            return write(spec, rows)
        if after_write:
            write(spec, rows)
        else:  # half-written: one task fails after others wrote
            stop = F.when(F.spark_partition_id() == 0, F.raise_error(F.lit("stopped"))).otherwise(True)
            with pytest.raises(Exception, match="stopped"):
                rows.repartition(4).where(stop).write.insertInto(wh.name(spec.name))
        raise Stopped

    monkeypatch.setattr(wh, "append", stopping)
    with pytest.raises(Stopped):
        etl.build_star(wh, events, songs)

    later = Warehouse(spark, wh.root)
    assert later.buckets == 4
    for _ in range(2):
        etl.restart_build_star(later, events, songs)
        assert {s.name: later.count(s.name) for s in STAR_TABLES} == expected
    ids = later.table("songplays").select("songplay_id")
    assert ids.distinct().count() == expected["songplays"]


def test_reset_of_an_older_warehouse_empties_it_and_forgets_its_builds(spark, sf0001):
    events, songs = _staging(spark, sf0001)
    built = {r.table_name: r.rows for r in etl.build_star(Warehouse.fresh(spark, buckets=4), events, songs)}
    old = Warehouse.fresh(spark, buckets=4)
    etl.build_star(old, events, songs)
    later = Warehouse(spark, old.root)
    assert all(rows == 0 for _, rows in later.reset())
    assert {r.table_name: r.rows for r in etl.restart_build_star(later, events, songs)} == built


def test_append_continues_identity(spark, sf0001):
    hist = read_table(spark, sf0001, "songplay_hist")
    out = P.append_songplays(spark, sf0001)
    m = hist.agg(F.max("songplay_id")).first()[0]
    new = out.where(F.col("songplay_id") > m)
    events, songs = _staging(spark, sf0001)
    fact = star.fact_songplays(events, songs)
    assert out.count() == hist.count() + fact.count()
    assert out.select("songplay_id").distinct().count() == out.count()
    shifted = fact.select((F.col("songplay_id") + m + 1).alias("songplay_id"), *fact.columns[1:])
    assert new.exceptAll(shifted).count() == 0 and shifted.exceptAll(new).count() == 0
    assert out.join(hist, "songplay_id", "left_semi").count() == hist.count()


def test_rebuild_days_is_idempotent(spark, sf0001):
    once = P.rebuild_songplays_for_days(spark, sf0001)
    events, songs = _staging(spark, sf0001)
    days = events.select(F.to_date("ts").alias("day")).distinct()
    twice = P.replace_days(once, star.songplay_pairs(events, songs), days)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_incremental_load_loads_nothing_twice(spark, sf0001):
    wh = Warehouse.fresh(spark, buckets=4)
    wh.create_all()
    lines = read_table(spark, sf0001, "event_lines")
    manifest = read_table(spark, sf0001, "json_paths")
    files = [r.file_path for r in lines.select("file_path").distinct().collect()]
    first = spark.createDataFrame([(f,) for f in files[: len(files) // 2]], "file_path string")
    report1, seen = P.load_new_files(wh, lines, manifest, first)
    report2, _ = P.load_new_files(wh, lines, manifest, seen)
    assert report1.count() == len(files) - len(files) // 2
    assert report2.count() == 0


def test_incremental_load_without_new_files_changes_no_table(spark, sf0001):
    wh = Warehouse.fresh(spark, buckets=4)
    lines, manifest = read_table(spark, sf0001, "event_lines"), read_table(spark, sf0001, "json_paths")
    songs = read_table(spark, sf0001, "song_meta").where("song_id IS NOT NULL AND title IS NOT NULL")
    none = spark.createDataFrame([], "file_path string")
    known = songs.where("year % 2 = 0")
    P.load_new_files(wh, lines, manifest, none, songs=known)
    before = {s.name: wh.count(s.name) for s in STAR_TABLES}
    assert before["songs"] == known.count() and before["songplays"]
    report, _ = P.load_new_files(Warehouse(spark, wh.root), lines, manifest, none, songs=known)
    assert report.count() == 0 and {s.name: wh.count(s.name) for s in STAR_TABLES} == before
    P.load_new_files(wh, lines, manifest, none, songs=songs)
    wh.spark.catalog.refreshTable(wh.name("songs"))
    assert wh.count("songs") == songs.count() and wh.count("users") == before["users"]


def test_backfill_equals_full_daily(spark, sf0001):
    out = P.backfill_late_days(spark, sf0001)
    from playstar.sources import events as ev
    from playstar.sources.manifest import manifest_keys

    good = ev.good_event_rows(ev.parse_event_lines(read_table(spark, sf0001, "event_lines"),
                                                   manifest_keys(read_table(spark, sf0001, "json_paths"))))
    full = P.daily_plays(good)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, full.select("event_date", "plays", "listeners").collect()))


def test_partition_by_day_counts(spark, sf0001):
    out = P.partition_events_by_day(spark, sf0001)
    events = read_table(spark, sf0001, "listen_log")
    assert out.agg(F.sum("rows")).first()[0] == events.count()
    assert out.count() == events.select(F.to_date("ts")).distinct().count()


def test_check_required_columns_all_pass(spark, sf0001):
    rows = P.check_required_columns(spark, sf0001).collect()
    assert len(rows) == sum(len(s.required) for s in STAR_TABLES)
    assert all(r.passes for r in rows)


def test_users_written_unbucketed(spark):
    assert USERS.bucket_by is None and USERS.replicated
    assert etl.next_identity(spark.createDataFrame([], "songplay_id bigint"), "songplay_id") == 0


def test_backfill_any_split_gives_the_full_daily_table(spark, sf0001):
    lines = read_table(spark, sf0001, "event_lines")
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    first = sorted(map(tuple, P.backfill_late_days(spark, sf0001, batch_files=files[::3]).collect()))
    second = sorted(map(tuple, P.backfill_late_days(spark, sf0001, batch_files=files[-2:]).collect()))
    assert first == second


def test_incremental_split_equals_single_run(spark, sf0001):
    lines = read_table(spark, sf0001, "event_lines")
    manifest = read_table(spark, sf0001, "json_paths")
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    one = Warehouse.fresh(spark, buckets=4)
    one.create_all()
    P.load_new_files(one, lines, manifest, spark.createDataFrame([], "file_path string"))
    split = Warehouse.fresh(spark, buckets=4)
    split.create_all()
    seen = spark.createDataFrame([], "file_path string")
    for part in (files[::2], files[1::2]):
        chunk = lines.where(F.col("file_path").isin(part))
        _, seen = P.load_new_files(split, chunk, manifest, seen)
        seen = seen.checkpoint(eager=True)
    a, b = one.table("staging_events"), split.table("staging_events")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert one.count("quarantine") == split.count("quarantine")
