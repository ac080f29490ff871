"""Properties of the star build on generated inputs."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playstar.operators import star
from playstar.schemas import STAGING_EVENTS, STAGING_SONGS

ARTISTS = ["Nova", "nova", "Nova ", "Échos", None]

event = st.tuples(
    st.sampled_from(ARTISTS),
    st.integers(min_value=0, max_value=5),          # minute offset: repeats and ties happen
    st.sampled_from([None, 1, 2]),                  # user id
    st.sampled_from([None, "Reno, NV", "Oslo"]),    # location
)
song = st.tuples(st.sampled_from(ARTISTS), st.sampled_from(["SO1", "SO2", "SO3"]),
                 st.sampled_from(["AR1", "AR2"]))


def _events(spark, rows):
    base = dt.datetime(2018, 11, 1)
    data = []
    for artist, minute, user, location in rows:
        values = dict.fromkeys(STAGING_EVENTS.columns)
        values.update(artist=artist, ts=base + dt.timedelta(minutes=minute), userId=user,
                      location=location, page="Play", sessionId=7, auth="Logged In",
                      level="free", method="PUT", status=200, itemInSession=0)
        data.append(tuple(values[c] for c in STAGING_EVENTS.columns))
    return spark.createDataFrame(data, STAGING_EVENTS.schema)


def _songs(spark, rows):
    data = []
    for artist, song_id, artist_id in rows:
        values = dict.fromkeys(STAGING_SONGS.columns)
        values.update(artist_name=artist, song_id=song_id, artist_id=artist_id, title="t",
                      num_songs=1, duration=1.0)
        data.append(tuple(values[c] for c in STAGING_SONGS.columns))
    return spark.createDataFrame(data, STAGING_SONGS.schema)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(event, max_size=25), songs=st.lists(song, max_size=8))
def test_fact_size_ids_and_partitioning(spark, events, songs):
    ev, so = _events(spark, events), _songs(spark, songs)
    fact = star.fact_songplays(ev, so).collect()
    per_artist_events = Counter(a for a, *_ in events if a is not None)
    per_artist_songs = Counter(a for a, *_ in songs if a is not None)
    assert len(fact) == sum(n * per_artist_songs[a] for a, n in per_artist_events.items())
    assert sorted(r.songplay_id for r in fact) == list(range(len(fact)))
    again = star.fact_songplays(ev.repartition(5), so.repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, fact))
    assert star.dim_songs(so).count() == len(songs)
    times = {m for a, m, *_ in events}
    assert star.dim_time(ev).count() == len(times)
