"""Values and records that look loadable but are not, all made up for the tests."""

import shutil

import pytest
from pyspark.sql import functions as F

from playstar.operators import fuzzy, graph
from playstar.schemas import STAGING_EVENTS
from playstar.session import read_table
from playstar.sources import events
from playstar.streaming import runs

BAD = ['{"ts":1,"userId":1}{"ts":2,"userId":2}', '{"ts":1} garbage', "{'ts':1}", '{"ts":1,"userId":1.0000000001}',
       '{"ts":1,"length":"5d"}', '{"ts":1,"length":"NaN"}', '{"ts":9223372036854775807}', '{"ts":1', "[1]", "null"]
GOOD = ['{"ts":1,"userId":1}', '{"ts":1541105830796,"userId":"39","length":2.5e2}', '{"ts":1.541105830796E12}',
        ' {"ts":"5","userId":"7.0"} ']


def test_bad_lines_are_told_apart(spark):
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(GOOD + BAD)],
                                  "file_path string, line_no int, line string")
    parsed = events.parse_event_lines(lines, STAGING_EVENTS.columns)
    assert {r.line for r in events.good_event_rows(parsed).join(lines, "line_no").collect()} == set(GOOD)
    assert {r.line for r in events.bad_event_rows(parsed).collect()} == set(BAD)


def test_nested_keys_are_not_read(spark):
    lines = spark.createDataFrame([("f", 1, '{"a":{"ts":3,"userId":9},"ts":"5"}')],
                                  "file_path string, line_no int, line string")
    rows = events.manifest_field_texts(lines, ["ts", "userId"], ["$['ts']", "$['userId']"]).collect()
    assert [r.raw_value for r in rows] == ["5", None]


def test_short_and_other_scripts_need_equal_names(spark):
    keys = spark.createDataFrame([("Кино",), ("宇多田ヒカル",), ("Beyoncé!",), ("??",)], "n string").select(fuzzy.name_key("n"))
    assert [r[0] for r in keys.collect()] == ["кино", "宇多田ヒカル", "beyonce", ""]
    variants = spark.range(1).select(fuzzy.deletion_variants(F.lit("u2")), fuzzy.deletion_variants(F.lit("m2"))).first()
    assert not set(variants[0]) & set(variants[1])


def test_play_without_artist_separates_its_neighbours(spark):
    rows = [(1, 1, i, artist) for i, artist in enumerate(["a", None, "b", "c"])]
    plays = spark.createDataFrame(rows, "userId int, sessionId int, itemInSession int, artist string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_EVENTS.schema.fields
               if f.name not in plays.columns and f.name != "page"]
    edges = graph.transitions(plays.select("*", F.lit("Play").alias("page"), *missing))
    assert [(r.src, r.dst, r.weight) for r in edges.collect()] == [("b", "c", 1)]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_of_several_files(spark, sf0001, tmp_path, parts):
    if parts == 1:
        shutil.copy(f"{sf0001}/listen_log.parquet", tmp_path)
    else:
        read_table(spark, sf0001, "listen_log").repartition(parts).write.parquet(f"{tmp_path}/listen_log.parquet")
    key = ["window_start", "window_end", "plays", "listeners"]
    got = runs.stream_plays_per_minute(spark, str(tmp_path)).select(*key)
    expected = runs.stream_plays_per_minute(spark, sf0001).select(*key)
    assert got.count() > 0 and sorted(got.collect()) == sorted(expected.collect())
