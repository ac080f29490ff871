"""Streaming jobs: final results equal the batch answers; restarts neither lose nor repeat rows."""

import datetime
import itertools
import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from playstar.operators import star
from playstar.schemas import STAGING_EVENTS
from playstar.session import read_table
from playstar.streaming import jobs, runs
from tests.oracle import assert_same

CASES = [
    (runs.stream_plays_per_minute, runs.STREAM_PLAYS_PER_MINUTE_SQL),
    (runs.stream_active_users_hourly, runs.STREAM_ACTIVE_USERS_HOURLY_SQL),
    (runs.stream_top_artists_hourly, runs.STREAM_TOP_ARTISTS_HOURLY_SQL),
    (runs.stream_dedup_events, runs.STREAM_DEDUP_EVENTS_SQL),
    (runs.stream_session_windows, runs.STREAM_SESSION_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_batch(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_stream_songplays_same_bag_as_fact(spark, sf0001):
    out = runs.stream_songplays(spark, sf0001)
    events, songs = read_table(spark, sf0001, "listen_log"), read_table(spark, sf0001, "song_meta")
    fact = star.fact_songplays(events, songs).drop("songplay_id")
    assert out.drop("songplay_id").exceptAll(fact).count() == 0
    assert fact.exceptAll(out.drop("songplay_id")).count() == 0
    assert out.select("songplay_id").distinct().count() == out.count()
    assert out.where(F.col("songplay_id") < 0).count() == 0


def _split_into_files(spark, tables_dir, folder, parts):
    rows = read_table(spark, tables_dir, "listen_log")
    rows.repartitionByRange(parts, "ts").write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_restart_between_batches(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    source, landing = f"{work}/all", f"{work}/landing"
    files = _split_into_files(spark, sf0001, source, 4)
    os.makedirs(landing)
    for f in files[:2]:
        shutil.copy(os.path.join(source, f), landing)
    stream = jobs.read_event_stream(spark, landing, max_files_per_trigger=1)
    jobs.plays_per_minute(stream, f"{work}/out", f"{work}/ck")
    for f in files[2:]:
        shutil.copy(os.path.join(source, f), landing)
    stream = jobs.read_event_stream(spark, landing, max_files_per_trigger=1)
    final = jobs.plays_per_minute(stream, f"{work}/out", f"{work}/ck")
    again = jobs.plays_per_minute(jobs.read_event_stream(spark, landing), f"{work}/out", f"{work}/ck")
    assert_same(final, sf0001, runs.STREAM_PLAYS_PER_MINUTE_SQL)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, final.collect()))


def test_late_rows_beyond_lateness_are_dropped(spark):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="stream-late-")
    base = dt.datetime(2018, 11, 10)
    first = [("Play", 1, base), ("Play", 2, base + dt.timedelta(days=6))]
    late = [("Play", 3, base + dt.timedelta(minutes=1))]
    from playstar.schemas import STAGING_EVENTS

    def write(rows, name):
        df = spark.createDataFrame(rows, "page string, userId int, ts timestamp_ntz")
        full = df.select(*[F.col(c) if c in ("page", "userId", "ts") else F.lit(None).cast(t.dataType).alias(c)
                           for c, t in zip(STAGING_EVENTS.columns, STAGING_EVENTS.schema.fields)])
        full.coalesce(1).write.mode("overwrite").parquet(f"{work}/src/{name}")
        src = [f for f in os.listdir(f"{work}/src/{name}") if f.endswith(".parquet")][0]
        os.makedirs(f"{work}/landing", exist_ok=True)
        shutil.copy(f"{work}/src/{name}/{src}", f"{work}/landing/{name}.parquet")

    write(first, "a")
    jobs.plays_per_minute(jobs.read_event_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/ck")
    write(late, "b")
    out = jobs.plays_per_minute(jobs.read_event_stream(spark, f"{work}/landing"), f"{work}/out",
                                f"{work}/ck", lateness="4 days")
    assert out.where(F.col("window_start") == dt.datetime(2018, 11, 10, 0, 1)).count() == 0
    assert out.count() == 2


def test_continuous_trigger_keeps_running(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-live-")
    source, landing = f"{work}/all", f"{work}/landing"
    files = _split_into_files(spark, sf0001, source, 2)
    os.makedirs(landing)
    shutil.copy(os.path.join(source, files[0]), landing)
    first = jobs.plays_per_minute(jobs.read_event_stream(spark, landing), f"{work}/out",
                                  f"{work}/ck", trigger={"processingTime": "1 second"})
    try:
        query = [q for q in spark.streams.active][0]
        assert query.isActive and first.count() > 0
        shutil.copy(os.path.join(source, files[1]), landing)
        query.processAllAvailable()
        assert_same(jobs.plays_per_minute_result(spark, f"{work}/out"), sf0001,
                    runs.STREAM_PLAYS_PER_MINUTE_SQL)
    finally:
        for q in spark.streams.active:
            q.stop()


def test_late_rows_extend_and_join_visits_over_many_batches(spark, tmp_path):
    """Rows arrive shuffled; some gaps are exactly 30 minutes, which keeps a visit together."""
    rng = random.Random(6)
    minutes = {u: [rng.choice([0, 10, 30, 30, 31, 90]) for _ in range(40)] for u in (1, 2, None)}
    start = datetime.datetime(2018, 11, 1)
    rows = [(u, start + datetime.timedelta(minutes=m), rng.choice(["Play", "Home"]))
            for u, steps in minutes.items() for m in itertools.accumulate(steps)]
    rng.shuffle(rows)
    for number in range(5):
        part = spark.createDataFrame(rows[number::5], "userId int, ts timestamp_ntz, page string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_EVENTS.schema if f.name not in part.columns]
        part.select("*", *missing).coalesce(1).write.mode("append").parquet(str(tmp_path / "rows"))
    stream = jobs.read_event_stream(spark, str(tmp_path / "rows"), max_files_per_trigger=1)
    got = jobs.visits(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    gap, want = datetime.timedelta(minutes=30), []
    for user, ts, page in sorted(r for r in rows if r[0]):
        if not want or want[-1][0] != user or ts > want[-1][2]:
            want.append([user, ts, ts + gap, 0, 0])
        want[-1][2] = ts + gap
        want[-1][3] += 1
        want[-1][4] += page == "Play"
    assert sorted(map(list, got.collect())) == want
