"""Loads from raw JSON: typed conversion, manifest handling, all-or-nothing and quarantine."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from playstar.plans import etl
from playstar.plans.warehouse import Warehouse
from playstar.schemas import STAGING_EVENTS
from playstar.sources import events as ev
from playstar.sources.manifest import ManifestError, keys_from_paths, manifest_keys

# Made-up records for the test: six songs and six events with edge cases
# (accents, commas, an empty location, a repeated song, an extra key, keys in
# another order, a missing year, quoted and empty user ids, a Sunday, both
# ISO week-year boundaries and a daylight-saving gap in New York).
SONG_BODIES = [
    '{"artist_id":"AR1","artist_name":"Nova Reed","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"song_id":"SO1","title":"First Light","duration":200.5,"num_songs":1,"year":2009}',
    '{"artist_id":"AR1","artist_name":"Nova Reed","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"song_id":"SO2","title":"Low Tide","duration":180.49,"num_songs":1,"year":0}',
    '{"artist_id":"AR2","artist_name":"Échos, Ltd","artist_location":"","artist_latitude":null,"artist_longitude":null,"song_id":"SO3","title":"Salt, Sea","duration":213.94,"num_songs":1,"year":2015}',
    '{"artist_id":"AR2","artist_name":"\\u00c9chos, Ltd","artist_location":"","artist_latitude":null,"artist_longitude":null,"song_id":"SO3","title":"Salt, Sea","duration":213.94,"num_songs":1,"year":2015}',
    '{"year":1999,"title":"Unheard","song_id":"SO4","genre":"ignored","artist_id":"AR3","artist_name":"Quiet Hours","artist_location":"Lima","artist_latitude":-12.05,"artist_longitude":-77.04,"duration":99.5,"num_songs":1}',
    '{\n  "artist_id":"AR3","artist_name":"Quiet Hours","artist_location":"Lima",\n  "artist_latitude":-12.1,"artist_longitude":-77.04,"song_id":"SO5","title":"Still","duration":"100","num_songs":1\n}',
]

EVENT_LINES = [
    '{"ts":1541105830796,"userId":"1","firstName":"Ari","lastName":"Lund","gender":"F","level":"free","artist":"Nova Reed","song":"First Light","page":"Play","sessionId":10,"location":"Reno, NV","userAgent":"\\"UA\\/1\\"","registration":1540000000123.0}',
    '{"ts":1541289600000,"userId":"1","firstName":"Ari","lastName":"Lund","gender":"F","level":"paid","artist":"\\u00c9chos, Ltd","song":"Salt, Sea","page":"Play","sessionId":11}',
    '{"ts":1541289600000,"userId":"","level":"free","artist":null,"song":null,"page":"Home","sessionId":12}',
    '',
    '{"ts":1546214400000,"userId":2,"firstName":"Kim","lastName":"Oda","gender":null,"level":"free","artist":"nova reed","song":"Low Tide","page":"Play","sessionId":13}',
    '{"ts":1609459200000,"userId":"","level":"free","artist":"Nova Reed","song":"Not Listed","page":"Home","sessionId":14}',
    '{"ts":1520735400000,"userId":"2","firstName":"Kim","lastName":"Oda","level":"free","artist":"Nobody","song":"Still","page":"Play","sessionId":15}',
]

MANIFEST = [f"$['{c}']" for c in STAGING_EVENTS.columns]


@pytest.fixture()
def raw(spark):
    lines = spark.createDataFrame(
        [("log_data/2018/11/2018-11-01-events.json", i + 1, line) for i, line in enumerate(EVENT_LINES)],
        "file_path string, line_no int, line string")
    files = spark.createDataFrame(
        [(f"song_data/A/B/C/TR{i}.json", body) for i, body in enumerate(SONG_BODIES)],
        "file_path string, body string")
    manifest = spark.createDataFrame(list(enumerate(MANIFEST, start=1)), "position int, path string")
    return etl.RawInputs(lines, files, manifest)


def test_events_convert_by_manifest(spark, raw):
    rows = ev.strict_event_rows(raw.event_lines, manifest_keys(raw.manifest)).collect()
    assert len(rows) == 6
    first = rows[0]
    assert first.ts == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
    assert first.userId == 1 and first.userAgent == '"UA/1"'
    assert first.registration == 1540000000123.0
    assert rows[1].artist == "Échos, Ltd"
    assert rows[2].userId is None and rows[2].firstName is None
    assert rows[3].userId == 2 and rows[3].gender is None


def test_manifest_is_positional(spark, raw):
    swapped = list(MANIFEST)
    swapped[2], swapped[5] = swapped[5], swapped[2]
    rows = ev.strict_event_rows(raw.event_lines, keys_from_paths(swapped)).collect()
    assert rows[0].firstName == "Lund" and rows[0].lastName == "Ari"


def test_short_manifest_rejected(spark):
    with pytest.raises(ManifestError):
        keys_from_paths(MANIFEST[:17])
    bad = spark.createDataFrame(list(enumerate(MANIFEST[:17], start=1)), "position int, path string")
    with pytest.raises(ManifestError):
        manifest_keys(bad)


# lines made up for this test: broken values, and JSON that is not exactly one object
@pytest.mark.parametrize("bad_line", [
    "{bad", '{"ts":1,"userId":"x"}', '{"ts":1,"sessionId":3000000000}', "[1]", '{"ts":1}] trailing', '{"ts":1} x',
    '{"ts":1},{"ts":2}', '{"ts":1,"x":NaN}', '{"ts":1,"x":Infinity}', '{"ts":1', '{"ts":1,}', "{'ts':1}"])
def test_bad_event_line_fails_whole_load(spark, raw, bad_line):
    lines = raw.event_lines.unionByName(spark.createDataFrame(
        [("log_data/2018/11/2018-11-02-events.json", 1, bad_line)], raw.event_lines.schema))
    with pytest.raises(Exception):
        ev.strict_event_rows(lines, manifest_keys(raw.manifest)).collect()
    parsed = ev.parse_event_lines(lines, manifest_keys(raw.manifest))
    good, bad = ev.good_event_rows(parsed).count(), ev.bad_event_rows(parsed).count()
    blank = lines.where(F.col("line") == "").count()
    assert bad == 1 and good + bad + blank == lines.count()


def test_rerun_without_reset_doubles(spark, raw):
    wh = Warehouse.fresh(spark, buckets=4)
    wh.create_all()
    etl.run_etl(wh, raw)
    etl.run_etl(wh, raw)
    counts = {n: wh.count(n) for n in ("staging_events", "staging_songs", "songplays", "users",
                                        "songs", "artists", "time")}
    assert counts == {"staging_events": 12, "staging_songs": 12, "songplays": 30, "users": 6,
                      "songs": 18, "artists": 8, "time": 10}
    ids = wh.table("songplays").select("songplay_id")
    assert ids.distinct().count() == 30


def test_manifest_fields_keep_numbers_as_written(spark, raw):
    from playstar.sources.events import manifest_field_texts

    keys = manifest_keys(raw.manifest)
    rows = manifest_field_texts(raw.event_lines, keys, MANIFEST).where("line_no = 1").collect()
    by_key = {r.path: r.raw_value for r in rows}
    assert len(rows) == 18
    assert by_key["$['registration']"] == "1540000000123.0"
    assert by_key["$['userId']"] == "1"
    assert by_key["$['userAgent']"] == '"UA/1"'
    assert by_key["$['auth']"] is None


def test_unconvertible_values_are_reported(spark, raw):
    from playstar.sources.events import unconvertible_values

    extra = spark.createDataFrame(
        [("log_data/x.json", 1, '{"ts":1,"userId":"x"}'), ("log_data/x.json", 2, "[1]"),
         ("log_data/x.json", 3, '{"ts":"1.5","sessionId":3000000000,"userId":""}'),
         ("log_data/x.json", 4, '{"ts":"12","itemInSession":"3.0","length":"","userId":"7"}')],
        raw.event_lines.schema)
    got = sorted((r.line_no, r.column_name, r.raw_value)
                 for r in unconvertible_values(raw.event_lines.unionByName(extra),
                                               manifest_keys(raw.manifest)).collect())
    assert got == [(1, "userId", "x"), (2, None, None), (3, "sessionId", "3000000000"),
                   (3, "ts", "1.5")]


def test_reset_then_run_gives_single_counts(spark, raw):
    wh = Warehouse.fresh(spark, buckets=4)
    wh.create_all()
    etl.run_etl(wh, raw)
    etl.run_etl(wh, raw)
    wh.reset()
    etl.run_etl(wh, raw)
    counts = {n: wh.count(n) for n in ("staging_events", "staging_songs", "songplays", "users",
                                        "songs", "artists", "time")}
    assert counts == {"staging_events": 6, "staging_songs": 6, "songplays": 6, "users": 3,
                      "songs": 6, "artists": 4, "time": 5}
    assert sorted(r.songplay_id for r in wh.table("songplays").collect()) == list(range(6))
