"""Core operators: skew-salted joins, distributed ordered ids, dense top-k."""

import random
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from playstar.operators import quality, star
from playstar.operators.analytics import dense_top_k
from playstar.operators.identity import assign_ordered_ids
from playstar.operators.joins import hot_keys, salted_join, size_checked_join
from playstar.schemas import STAGING_EVENTS


def _skewed(spark):
    rnd = random.Random(3)
    # one key holds a third of the probe rows; some keys are missing on the build side
    probe = [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 50)}", i) for i in range(3000)]
    probe += [(None, -1), ("hot", 0)]
    build = [(f"k{j}", f"s{j}-{r}") for j in range(0, 40) for r in range(2)] + [("hot", "h1"), ("hot", "h2"), (None, "n")]
    p = spark.createDataFrame(probe, "key string, v int")
    b = spark.createDataFrame(build, "bkey string, song string")
    return p, b


def test_salted_join_equals_plain_join(spark):
    p, b = _skewed(spark)
    plain = p.join(b, p.key == b.bkey).select("key", "v", "bkey", "song")
    salted = salted_join(p, b, ["key"], ["bkey"], hot_share=0.01, rows_per_task=100)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    forced = size_checked_join(p, b, ["key"], ["bkey"], broadcast_rows=0, hot_share=0.01,
                               rows_per_task=100)
    assert forced.count() == plain.count()


def test_hot_keys_are_bounded_and_salted(spark):
    p, _ = _skewed(spark)
    hot = {r["key"]: r["__nsalt"] for r in hot_keys(p.select("key"), ["key"], hot_share=0.01,
                                               rows_per_task=100, min_rows=100).collect()}
    assert set(hot) == {"hot"} and hot["hot"] >= 10


def test_ordered_ids_match_global_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None, "é"]), rnd.randint(0, 3))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "x int, y string, z int").repartition(7)
    got = assign_ordered_ids(df, ["x", "y", "z"], "id", start=10)
    w = Window.orderBy(F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first(), F.col("z").asc_nulls_first())
    expected = df.select((F.row_number().over(w) + 9).alias("id"), "x", "y", "z")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.select("id").distinct().count() == 2000


def test_dense_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 2), ("e", 1)], "k string, n int")
    got = {(r.k, r["rank"]) for r in dense_top_k(df, "n", 2).collect()}
    assert got == {("a", 1), ("b", 1), ("c", 2)}
    days = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (2, "c", 1)], "d int, k string, n int")
    got = {(r.d, r.k, r["rank"]) for r in dense_top_k(days, "n", 1, within=["d"]).collect()}
    assert got == {(1, "a", 1), (1, "b", 1), (2, "c", 1)}


def test_identical_copies_get_dense_ids_and_spread(spark, tmp_path):
    from playstar.schemas import STAGING_EVENTS

    # made-up log: one record repeated 3000 times plus a few distinct ones
    base = ("Nova", "Logged In", "A", "F", 0, "B", 1.0, "free", "X, Y", "PUT", "Play", 1.0, 1, "s",
            200, None, "ua", 1)
    import datetime as dt

    copy = base[:15] + (dt.datetime(2018, 11, 1, 12),) + base[16:]
    others = [copy[:15] + (dt.datetime(2018, 11, 1, 12, i),) + copy[16:] for i in range(1, 6)]
    events = spark.createDataFrame([copy] * 3000 + others, STAGING_EVENTS.schema)
    events.repartition(6).write.parquet(str(tmp_path / "ev"))
    songs = spark.createDataFrame([("AR1", None, "", None, "Nova", 1.0, 1, "SO1", "t", 1)],
                                  "artist_id string, artist_latitude double, artist_location string, "
                                  "artist_longitude double, artist_name string, duration double, "
                                  "num_songs int, song_id string, title string, year int")
    fact = star.fact_songplays(spark.read.parquet(str(tmp_path / "ev")), songs)
    ids = sorted(r.songplay_id for r in fact.select("songplay_id").collect())
    assert ids == list(range(3005))
    assert fact.columns[0] == "songplay_id" and not any(c.startswith("__") for c in fact.columns)
    pairs = star.songplay_pairs(spark.read.parquet(str(tmp_path / "ev")), songs, with_identity=True)
    assert pairs.select("__ev_file", "__ev_row").distinct().count() == 3005


def test_songplays_take_ids_from_their_events_without_being_stored_in_order(spark):
    # made-up plays: some share user and time, some lack a user, and one artist has many songs
    plays = [(i // 3 % 700, None if i % 11 == 0 else i % 2, "A" if i % 5 else "B", i, f"agent {i % 7}" * 9) for i in range(2000)]
    events = spark.createDataFrame(plays, "t int, userId int, artist string, sessionId int, userAgent string").selectExpr(
        "cast(timestamp_seconds(t) as timestamp_ntz) ts", "userId", "artist", "sessionId", "'x' location", "userAgent")
    songs = spark.createDataFrame([("A", f"S{i % 37}", f"R{i}") for i in range(40)] + [("B", "S5", "R1"), (None, "S5", "R1")],
                                  "artist_name string, song_id string, artist_id string")
    rows = [tuple(r) for r in star.fact_songplays(events, songs, start=7).orderBy("songplay_id").collect()]
    assert [r[0] for r in rows] == list(range(7, 7 + len(rows)))
    pairs = [tuple(r) for r in star.songplay_pairs(events, songs).collect()]
    assert [r[1:] for r in rows] == sorted(pairs, key=lambda r: [(x is not None, x) for x in r])

    single = events.limit(300).selectExpr("ts", "sessionId userId", "'A' artist", "sessionId", "location", "userAgent")
    many = spark.range(300).selectExpr("'A' artist_name", "md5(string(id)) song_id", "md5(string(-id)) artist_id")
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    assert star.fact_songplays(single, many).count() == 90_000
    assert sum(f.stat().st_size for f in root.rglob("*") if f.is_file()) - before < 900_000


def test_wide_songplays_are_numbered_without_being_stored(spark):
    from playstar.operators.matching import songplay_wide

    # made-up plays of one artist with many songs
    events = spark.range(300).selectExpr("cast(timestamp_seconds(id) as timestamp_ntz) ts", "int(id) userId", "'A' artist",
                                         "int(id) sessionId", "'x' location", "'y' userAgent")
    songs = spark.range(300).selectExpr("'A' artist_name", "md5(string(id)) song_id", "md5(string(-id)) artist_id",
                                        "md5(string(id + 1)) title", "2000 year")
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    wide = songplay_wide(events, songs)
    assert wide.selectExpr("count(distinct songplay_id) n", "max(songplay_id) top").first() == (90_000, 89_999)
    assert sum(f.stat().st_size for f in root.rglob("*") if f.is_file()) - before < 200_000


def test_more_events_are_grouped_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "GROUPED_ROWS", 10)
    numbers = {"userId": lambda i: i % 150, "length": lambda i: 0.5}
    rows = [tuple(numbers[c](i) if c in numbers else None for c in STAGING_EVENTS.columns) for i in range(200)]
    events = spark.createDataFrame(rows, STAGING_EVENTS.schema)
    records = quality.dedup_events(events)
    assert records.count() == 150 and quality.duplicate_events(events).count() == 50
    # the rows move once, to one partition for every ten of them
    assert records.rdd.getNumPartitions() == 20
    plan = records._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1
