"""Report jobs over the staged tables, each taking ``(spark, tables_dir)``.

``listen_log`` is the staged event log and ``song_meta`` the staged song
catalogue.  The ``*_SQL`` constants state each result in plain SQL over views
named after the source tables; the test suite runs them on DuckDB and
compares the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.operators import analytics, matching, quality, sessions, star, users
from playstar.session import ensure_checkpoint_dir, read_table


def _events(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "listen_log")


def _songs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "song_meta")


# -- plays ----------------------------------------------------------------------

def top_artists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most played artists by logged name, with listeners and share of all plays."""
    return analytics.top_artists(_events(spark, tables_dir), k)


def plays_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners for each of the 24 hours of the day."""
    return analytics.plays_by_hour(_events(spark, tables_dir))


def plays_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, listeners and listening seconds per subscription level."""
    return analytics.plays_by_level(_events(spark, tables_dir))


def plays_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly heat map of plays by weekday, hour and level, with subtotals."""
    return analytics.plays_by_weekday_hour(_events(spark, tables_dir))


def plays_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners by listener region and city, with subtotals."""
    return analytics.plays_by_state(_events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: active users, playing users, plays and first-seen users."""
    return analytics.daily_active_users(_events(spark, tables_dir))


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISO week: active users, paying users and plays."""
    return analytics.weekly_active_users(_events(spark, tables_dir))


def listening_time_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known user: plays, seconds, distinct songs and artists, first and last play."""
    return analytics.listening_time_per_user(_events(spark, tables_dir))


def top_songs_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per day, the most played (artist, song) pairs, ties kept."""
    return analytics.top_songs_per_day(_events(spark, tables_dir), k)


def song_chart_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, each song's plays and chart place beside those of the week before."""
    ensure_checkpoint_dir(spark)
    return analytics.song_chart_movement(_events(spark, tables_dir))


def peak_concurrent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most songs playing at the same moment, and when."""
    ensure_checkpoint_dir(spark)
    return analytics.peak_concurrent_plays(_events(spark, tables_dir))


def royalty_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's monthly share of royalties, from one pool and from each listener's own fee."""
    return analytics.royalty_shares(_events(spark, tables_dir))


def local_favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each location, the ten artists most listened to beyond their general popularity."""
    return analytics.local_favourites(_events(spark, tables_dir))


def error_rate_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of error responses per page."""
    return analytics.error_rate_by_page(_events(spark, tables_dir))


def plays_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per client operating system."""
    return analytics.plays_by_platform(_events(spark, tables_dir))


def top_songs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Most played catalogue songs over strictly matched plays."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    matched = matching.matched_pairs(events, songs)
    return analytics.top_songs(matched, quality.dedup_song_catalog(songs), k)


def plays_by_release_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which eras people listen to: strictly matched plays by the songs' release decade."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    matched = matching.matched_pairs(events, songs)
    return analytics.plays_by_release_decade(matched, quality.dedup_song_catalog(songs))


# -- matching -------------------------------------------------------------------

def dedup_song_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One well-defined catalogue record per song id."""
    return quality.dedup_song_catalog(_songs(spark, tables_dir))


def fact_songplays_strict_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays paired only with the catalogue song of equal artist, title and length."""
    return matching.songplays_matched(_events(spark, tables_dir), _songs(spark, tables_dir))


def fact_songplays_normalized_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the strict match, with artist and title compared trimmed and lower-cased."""
    return matching.songplays_matched(_events(spark, tables_dir), _songs(spark, tables_dir),
                                      normalized=True)


def songplay_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each songplay with song title, year, artist name and calendar parts."""
    return matching.songplay_wide(_events(spark, tables_dir), _songs(spark, tables_dir))


# -- sessions and users -----------------------------------------------------------

def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app session: user, start, end, events, plays, seconds, last item."""
    return sessions.session_summary(_events(spark, tables_dir))


def sessionize_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per known user split by more than 30 minutes of inactivity."""
    return sessions.sessionize_by_gap(_events(spark, tables_dir))


def latest_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per user from that user's latest event."""
    return users.latest_user_profile(_events(spark, tables_dir))


def users_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's subscription level as validity intervals."""
    return users.users_level_history(_events(spark, tables_dir))


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upgrades, downgrades and first paid time per user."""
    return users.level_transitions(users.users_level_history(_events(spark, tables_dir)))


def churned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who cancelled, with tenure and plays before leaving."""
    return users.churned_users(_events(spark, tables_dir))


def upgrade_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users reaching each stage from any visit to a submitted upgrade."""
    return users.upgrade_funnel(_events(spark, tables_dir))


def retention_by_registration_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention cohorts by registration week."""
    return users.retention_by_registration_week(_events(spark, tables_dir))


def longest_daily_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's longest run of consecutive days with a play."""
    return users.longest_daily_streak(_events(spark, tables_dir))


# -- quality ----------------------------------------------------------------------

def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged event rows delivered more than once, with copy counts."""
    return quality.duplicate_events(_events(spark, tables_dir))


def artist_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids whose catalogue records disagree."""
    return quality.artist_conflicts(_songs(spark, tables_dir))


def unmatched_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played artists and songs the catalogue lacks, with play counts."""
    return quality.unmatched_plays(_events(spark, tables_dir), _songs(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys, repeated-key rows and null keys per star and staging table."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    # every songplay has an id of its own; there are at least about as many as events
    songplays = quality.brought_together(star.unordered_songplays(events, songs), ["songplay_id"], events.count())
    parts = [
        quality.key_audit("songplays", songplays, "songplay_id"),
        quality.key_audit("users", star.dim_users(events), "user_id"),
        quality.key_audit("songs", star.dim_songs(songs, guard=False), "song_id"),
        quality.key_audit("artists", star.dim_artists(songs, guard=False), "artist_id"),
        quality.key_audit("time", star.dim_time(events, guard=False), "start_time"),
        quality.key_audit("staging_events", events, "userId"),
        quality.key_audit("staging_songs", songs, "song_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys occurring in more than one row."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    return (quality.duplicate_keys("users", star.dim_users(events), "user_id")
            .unionByName(quality.duplicate_keys("songs", star.dim_songs(songs, guard=False), "song_id"))
            .unionByName(quality.duplicate_keys("artists", star.dim_artists(songs, guard=False),
                                                "artist_id")))


def orphan_songplays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songplays whose user, song, artist or time has no dimension row."""
    events, songs = _events(spark, tables_dir), _songs(spark, tables_dir)
    # the four checks read only the fact's keys: build the pairs once and keep those
    ensure_checkpoint_dir(spark)
    fact = (star.songplay_pairs(events, songs)
            .select("user_id", "song_id", "artist_id", "start_time").checkpoint(eager=True))
    return (quality.orphans("users", fact, "user_id", star.dim_users(events), "user_id")
            .unionByName(quality.orphans("songs", fact, "song_id",
                                         star.dim_songs(songs, guard=False), "song_id"))
            .unionByName(quality.orphans("artists", fact, "artist_id",
                                         star.dim_artists(songs, guard=False), "artist_id"))
            .unionByName(quality.orphans("time", fact, "start_time",
                                         star.dim_time(events, guard=False), "start_time")))


# -- the same results stated in SQL ------------------------------------------------

PLAYS = "(SELECT * FROM listen_log WHERE page = 'Play')"

TOP_ARTISTS_SQL = f"""
WITH p AS (SELECT * FROM {PLAYS} x WHERE artist IS NOT NULL),
a AS (SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners FROM p GROUP BY artist),
r AS (SELECT *, dense_rank() OVER (ORDER BY plays DESC) AS rank FROM a)
SELECT CAST(rank AS INT) AS rank, artist, plays, listeners,
       plays / (SELECT count(*) FROM p)::DOUBLE AS share
FROM r WHERE rank <= 10
"""

PLAYS_BY_HOUR_SQL = f"""
WITH h AS (SELECT CAST(range AS INT) AS hour FROM range(24)),
p AS (SELECT CAST(hour(ts) AS INT) AS hour, count(*) AS plays, count(DISTINCT userId) AS listeners
      FROM {PLAYS} x GROUP BY 1)
SELECT h.hour, coalesce(p.plays, 0) AS plays, coalesce(p.listeners, 0) AS listeners
FROM h LEFT JOIN p ON h.hour = p.hour
"""

PLAYS_BY_LEVEL_SQL = f"""
SELECT level, count(*) AS plays, count(DISTINCT userId) AS listeners,
       CAST(sum(length) AS DOUBLE) AS seconds, CAST(sum(length) / count(length) AS DOUBLE) AS avg_seconds
FROM {PLAYS} x GROUP BY level
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT weekday, hour, level, CAST(grouping(weekday, hour, level) AS INT) AS grouping_id,
       count(*) AS plays
FROM (SELECT CAST(dayofweek(ts) AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour, level
      FROM {PLAYS} x) t
GROUP BY GROUPING SETS ((weekday, hour, level), (weekday), ())
"""

PLAYS_BY_STATE_SQL = f"""
SELECT state, city, CAST(grouping(state, city) AS INT) AS grouping_id, count(*) AS plays,
       count(DISTINCT userId) AS listeners
FROM (SELECT CASE WHEN location LIKE '%,%' THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS state,
             CASE WHEN location LIKE '%,%' THEN trim(regexp_extract(location, '^(.*),[^,]*$', 1)) END AS city,
             userId FROM {PLAYS} x) t
GROUP BY GROUPING SETS ((state, city), (state), ())
"""

DAILY_ACTIVE_USERS_SQL = """
WITH d AS (SELECT CAST(ts AS DATE) AS event_date, count(DISTINCT userId) AS active_users,
                  count(DISTINCT CASE WHEN page = 'Play' THEN userId END) AS playing_users,
                  count(*) FILTER (WHERE page = 'Play') AS plays
           FROM listen_log GROUP BY 1),
f AS (SELECT CAST(min(ts) AS DATE) AS event_date FROM listen_log WHERE userId IS NOT NULL GROUP BY userId),
n AS (SELECT event_date, count(*) AS first_seen_users FROM f GROUP BY 1)
SELECT d.event_date, active_users, playing_users, plays,
       CAST(coalesce(n.first_seen_users, 0) AS BIGINT) AS first_seen_users
FROM d LEFT JOIN n ON d.event_date = n.event_date
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(isoyear(ts) AS INT) AS iso_year, CAST(weekofyear(ts) AS INT) AS iso_week,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users,
       count(*) FILTER (WHERE page = 'Play') AS plays
FROM listen_log GROUP BY 1, 2
"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT userId AS user_id, count(*) AS plays, CAST(sum(length) AS DOUBLE) AS seconds,
       count(DISTINCT artist || chr(0) || song) AS distinct_songs,
       count(DISTINCT artist) AS distinct_artists, min(ts) AS first_play, max(ts) AS last_play
FROM {PLAYS} x WHERE userId IS NOT NULL GROUP BY userId
"""

TOP_SONGS_PER_DAY_SQL = f"""
WITH c AS (SELECT CAST(ts AS DATE) AS event_date, artist, song, count(*) AS plays
           FROM {PLAYS} x WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY event_date ORDER BY plays DESC) AS rank FROM c)
SELECT event_date, CAST(rank AS INT) AS rank, artist, song, plays FROM r WHERE rank <= 5
"""

ERROR_RATE_BY_PAGE_SQL = """
SELECT CAST(ts AS DATE) AS event_date, page, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors,
       (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*) AS error_rate
FROM listen_log GROUP BY 1, 2
"""

PLAYS_BY_PLATFORM_SQL = f"""
SELECT CASE WHEN regexp_matches(userAgent, '\\([^)]*\\)')
            THEN trim(split_part(regexp_extract(userAgent, '\\(([^)]*)\\)', 1), ';', 1)) END AS platform,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM {PLAYS} x GROUP BY 1
"""

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, userId AS user_id, min(ts) AS started, max(ts) AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'Play') AS plays,
       CAST(coalesce(sum(length) FILTER (WHERE page = 'Play'), 0) AS DOUBLE) AS seconds,
       max(itemInSession) AS max_item
FROM (SELECT DISTINCT * FROM listen_log) t GROUP BY 1, 2
"""

SESSIONIZE_BY_GAP_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE userId IS NOT NULL),
g AS (SELECT userId, ts, page,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS nv
      FROM r WINDOW w AS (PARTITION BY userId ORDER BY ts)),
v AS (SELECT userId, ts, page,
             sum(nv) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit_no
      FROM g)
SELECT userId AS user_id, CAST(visit_no AS INT) AS visit_no, min(ts) AS started, max(ts) AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'Play') AS plays
FROM v GROUP BY 1, 2
"""

LATEST_USER_PROFILE_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, location,
       ts AS last_seen
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, itemInSession DESC,
             sessionId DESC, level DESC NULLS LAST, firstName DESC NULLS LAST,
             lastName DESC NULLS LAST, gender DESC NULLS LAST, location DESC NULLS LAST) AS rn
      FROM listen_log WHERE userId IS NOT NULL) t
WHERE rn = 1
"""

_LEVEL_STRETCHES = """
r AS (SELECT DISTINCT userId, ts, itemInSession, sessionId, level FROM listen_log
      WHERE userId IS NOT NULL AND level IS NOT NULL),
c AS (SELECT userId, ts, level,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, itemInSession, sessionId, level) AS prev
      FROM r),
s AS (SELECT userId, ts, level FROM c WHERE prev IS NULL OR prev <> level),
h AS (SELECT userId AS user_id, level, ts AS valid_from,
             lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS valid_to FROM s)
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH {_LEVEL_STRETCHES}
SELECT user_id, level, valid_from, valid_to, valid_to IS NULL AS is_current FROM h
"""

LEVEL_TRANSITIONS_SQL = f"""
WITH {_LEVEL_STRETCHES},
t AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY valid_from) AS prev FROM h)
SELECT user_id, arg_min(level, valid_from) AS first_level, arg_max(level, valid_from) AS current_level,
       CAST(count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS INT) AS upgrades,
       CAST(count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS INT) AS downgrades,
       min(valid_from) FILTER (WHERE level = 'paid') AS first_paid
FROM t GROUP BY user_id
"""

CHURNED_USERS_SQL = """
WITH k AS (SELECT * FROM listen_log WHERE userId IS NOT NULL),
c AS (SELECT userId, min(ts) AS churned_at FROM k WHERE page = 'Cancellation Confirmation' GROUP BY 1),
l AS (SELECT k.userId, max(k.level) AS level_at_churn FROM k JOIN c
      ON k.userId = c.userId AND k.ts = c.churned_at
      WHERE k.page = 'Cancellation Confirmation' GROUP BY 1),
u AS (SELECT k.userId, max(k.registration) AS reg,
             count(*) FILTER (WHERE k.page = 'Play' AND k.ts < c.churned_at) AS plays_before
      FROM k JOIN c ON k.userId = c.userId GROUP BY 1)
SELECT c.userId AS user_id, c.churned_at, l.level_at_churn,
       CAST(floor((epoch_ms(c.churned_at) - u.reg) / 86400000.0) AS INT) AS days_registered,
       u.plays_before
FROM c JOIN u ON c.userId = u.userId LEFT JOIN l ON c.userId = l.userId
"""

UPGRADE_FUNNEL_SQL = """
WITH k AS (SELECT * FROM listen_log WHERE userId IS NOT NULL),
fp AS (SELECT userId, min(ts) AS t FROM k WHERE page = 'Play' GROUP BY 1),
fu AS (SELECT k.userId, min(k.ts) AS t FROM k JOIN fp ON k.userId = fp.userId
       WHERE k.page = 'Upgrade' AND k.ts > fp.t GROUP BY 1),
su AS (SELECT DISTINCT k.userId FROM k JOIN fu ON k.userId = fu.userId
       WHERE k.page = 'Submit Upgrade' AND k.ts > fu.t),
n AS (SELECT 1 AS stage_no, 'active' AS stage, (SELECT count(DISTINCT userId) FROM k) AS users
      UNION ALL SELECT 2, 'played', (SELECT count(*) FROM fp)
      UNION ALL SELECT 3, 'upgrade_page', (SELECT count(*) FROM fu)
      UNION ALL SELECT 4, 'submitted', (SELECT count(*) FROM su))
SELECT CAST(stage_no AS INT) AS stage_no, stage, CAST(users AS BIGINT) AS users,
       users::DOUBLE / (SELECT users FROM n WHERE stage_no = 1) AS rate
FROM n
"""

RETENTION_BY_REGISTRATION_WEEK_SQL = """
WITH k AS (SELECT * FROM listen_log WHERE userId IS NOT NULL),
r AS (SELECT userId, max(registration) AS reg FROM k GROUP BY 1 HAVING max(registration) IS NOT NULL),
c AS (SELECT userId, CAST(date_trunc('week', make_timestamp(CAST(reg AS BIGINT) * 1000)) AS DATE)
             AS cohort_week FROM r),
a AS (SELECT DISTINCT userId, CAST(date_trunc('week', ts) AS DATE) AS activity_week FROM k),
j AS (SELECT a.userId, a.activity_week, c.cohort_week FROM a JOIN c ON a.userId = c.userId),
s AS (SELECT cohort_week, count(DISTINCT userId) AS cohort_size FROM j GROUP BY 1)
SELECT j.cohort_week, j.activity_week,
       CAST(floor(datediff('day', j.cohort_week, j.activity_week) / 7) AS INT) AS weeks_since,
       s.cohort_size, count(DISTINCT j.userId) AS active_users
FROM j JOIN s ON j.cohort_week = s.cohort_week
GROUP BY j.cohort_week, j.activity_week, s.cohort_size
"""

LONGEST_DAILY_STREAK_SQL = f"""
WITH d AS (SELECT DISTINCT userId, CAST(ts AS DATE) AS d FROM {PLAYS} x WHERE userId IS NOT NULL),
r AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INT) AS grp FROM d),
g AS (SELECT userId, grp, count(*) AS len, min(d) AS start FROM r GROUP BY 1, 2),
b AS (SELECT userId, len, start,
             row_number() OVER (PARTITION BY userId ORDER BY len DESC, start) AS rn,
             sum(len) OVER (PARTITION BY userId) AS play_days FROM g)
SELECT userId AS user_id, CAST(len AS INT) AS streak_days, start AS streak_start,
       CAST(play_days AS INT) AS play_days
FROM b WHERE rn = 1
"""

DEDUP_SONG_CATALOG_SQL = """
SELECT song_id, artist_id, artist_latitude, artist_location, artist_longitude, artist_name,
       duration, num_songs, title, year
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY
        (CAST(artist_id IS NULL AS INT) + CAST(artist_latitude IS NULL AS INT)
         + CAST(artist_location IS NULL AS INT) + CAST(artist_longitude IS NULL AS INT)
         + CAST(artist_name IS NULL AS INT) + CAST(duration IS NULL AS INT)
         + CAST(num_songs IS NULL AS INT) + CAST(title IS NULL AS INT) + CAST(year IS NULL AS INT)),
        artist_id NULLS LAST, artist_name NULLS LAST, title NULLS LAST, duration NULLS LAST,
        year NULLS LAST, artist_location NULLS LAST, artist_latitude NULLS LAST,
        artist_longitude NULLS LAST, num_songs NULLS LAST) AS rn
      FROM song_meta WHERE song_id IS NOT NULL) t
WHERE rn = 1
"""

_MATCH_ORDER = ("start_time NULLS FIRST, user_id NULLS FIRST, song_id NULLS FIRST, "
                "artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, "
                "user_agent NULLS FIRST, level NULLS FIRST")


def _match_sql(normalize: bool) -> str:
    def norm(x: str) -> str:
        return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))" if normalize else x

    return f"""
WITH c AS ({DEDUP_SONG_CATALOG_SQL}),
m AS (SELECT l.ts AS start_time, l.userId AS user_id, l.level, c.song_id, c.artist_id,
             l.sessionId AS session_id, l.location, l.userAgent AS user_agent
      FROM listen_log l JOIN c ON {norm('l.artist')} = {norm('c.artist_name')}
        AND {norm('l.song')} = {norm('c.title')} AND abs(l.length - c.duration) <= 0.001
      WHERE l.page = 'Play')
SELECT CAST(row_number() OVER (ORDER BY {_MATCH_ORDER}) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM m
"""


FACT_SONGPLAYS_STRICT_MATCH_SQL = _match_sql(False)
FACT_SONGPLAYS_NORMALIZED_MATCH_SQL = _match_sql(True)

TOP_SONGS_SQL = f"""
WITH m AS ({FACT_SONGPLAYS_STRICT_MATCH_SQL}),
c AS ({DEDUP_SONG_CATALOG_SQL}),
a AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM m GROUP BY 1),
r AS (SELECT *, dense_rank() OVER (ORDER BY plays DESC) AS rank FROM a)
SELECT CAST(r.rank AS INT) AS rank, r.song_id, c.title, c.artist_name, r.plays, r.listeners
FROM r LEFT JOIN c ON r.song_id = c.song_id WHERE r.rank <= 10
"""

SONGPLAY_WIDE_SQL = """
WITH p AS (SELECT l.ts AS start_time, l.userId AS user_id, l.sessionId AS session_id, s.song_id,
                  s.title, s.year, s.artist_id, s.artist_name, l.location, l.userAgent AS user_agent
           FROM listen_log l JOIN song_meta s ON s.artist_name = l.artist)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST, title NULLS FIRST, year NULLS FIRST, artist_name NULLS FIRST) - 1
         AS BIGINT) AS songplay_id,
       start_time, user_id, session_id, song_id, title, year, artist_id, artist_name, location,
       user_agent, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS VARCHAR) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year_played, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM p
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT userId, sessionId, itemInSession, ts, page, count(*) AS copies
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
         page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) >= 2
"""

ARTIST_ATTRIBUTE_CONFLICTS_SQL = """
SELECT artist_id, count(*) AS variants, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) AS locations
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM song_meta WHERE artist_id IS NOT NULL) t
GROUP BY artist_id HAVING count(*) > 1
"""

UNMATCHED_PLAYS_SQL = f"""
WITH p AS (SELECT * FROM {PLAYS} x WHERE artist IS NOT NULL
           AND artist NOT IN (SELECT artist_name FROM song_meta WHERE artist_name IS NOT NULL)),
n AS (SELECT DISTINCT lower(regexp_replace(artist_name, '^\\s+|\\s+$', '', 'g')) AS norm
      FROM song_meta WHERE artist_name IS NOT NULL),
g AS (SELECT artist, song, count(*) AS plays, count(DISTINCT userId) AS listeners FROM p GROUP BY 1, 2)
SELECT g.artist, g.song, g.plays, g.listeners, n.norm IS NOT NULL AS near_match
FROM g LEFT JOIN n ON lower(regexp_replace(g.artist, '^\\s+|\\s+$', '', 'g')) = n.norm
"""

_PAIRS = """SELECT l.ts AS start_time, l.userId AS user_id, s.song_id, s.artist_id
            FROM listen_log l JOIN song_meta s ON s.artist_name = l.artist"""
_USERS = "SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM listen_log WHERE userId IS NOT NULL"
_ARTISTS = """SELECT artist_id, artist_name, artist_location,
                     CAST(artist_latitude AS DECIMAL(18,0)) AS lat, CAST(artist_longitude AS DECIMAL(18,0)) AS lon
              FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                           artist_longitude FROM song_meta WHERE artist_id IS NOT NULL) a"""
_SONGS = """SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
            FROM song_meta"""


def _audit(name: str, source: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count({key}) AS BIGINT) AS distinct_keys,
       CAST(coalesce(sum(n) FILTER (WHERE {key} IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_key_rows,
       CAST(coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS null_keys
FROM (SELECT {key}, count(*) AS n FROM ({source}) s GROUP BY {key}) g"""


LOAD_AUDIT_SQL = "\nUNION ALL\n".join([
    _audit("songplays", f"SELECT row_number() OVER () AS songplay_id FROM ({_PAIRS}) p", "songplay_id"),
    _audit("users", _USERS, "user_id"),
    _audit("songs", _SONGS, "song_id"),
    _audit("artists", _ARTISTS, "artist_id"),
    _audit("time", "SELECT DISTINCT ts AS start_time FROM listen_log", "start_time"),
    _audit("staging_events", "SELECT * FROM listen_log", "userId"),
    _audit("staging_songs", "SELECT * FROM song_meta", "song_id"),
])


def _dup_keys(name: str, source: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
       count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM ({source}) d
                          WHERE d.{key} IS NOT DISTINCT FROM o.{key}) dd) AS variants
FROM ({source}) o GROUP BY {key} HAVING count(*) >= 2"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join([
    _dup_keys("users", _USERS, "user_id"),
    _dup_keys("songs", _SONGS, "song_id"),
    _dup_keys("artists", _ARTISTS, "artist_id"),
])


def _orphans(name: str, key: str, dim: str, dim_key: str) -> str:
    return f"""SELECT '{name}' AS dimension,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {dim_key} FROM ({dim}) d
                        WHERE {dim_key} IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE f.{key} IS NULL) AS null_key_rows
FROM ({_PAIRS}) f"""


ORPHAN_SONGPLAYS_SQL = "\nUNION ALL\n".join([
    _orphans("users", "user_id", _USERS, "user_id"),
    _orphans("songs", "song_id", _SONGS, "song_id"),
    _orphans("artists", "artist_id", _ARTISTS, "artist_id"),
    _orphans("time", "start_time", "SELECT DISTINCT ts AS start_time FROM listen_log", "start_time"),
])


PLAYS_BY_RELEASE_DECADE_SQL = f"""
WITH m AS ({FACT_SONGPLAYS_STRICT_MATCH_SQL}),
c AS ({DEDUP_SONG_CATALOG_SQL})
SELECT CASE WHEN c.year > 0 THEN CAST(floor(c.year / 10) * 10 AS INT) END AS decade,
       count(*) AS plays, count(DISTINCT m.user_id) AS listeners, count(DISTINCT m.song_id) AS songs
FROM m LEFT JOIN c ON m.song_id = c.song_id GROUP BY 1
"""

SONG_CHART_MOVEMENT_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, artist, song, count(*) AS plays
           FROM listen_log WHERE page = 'Play' AND artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL
           GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INT) AS rank,
             CAST(week_start + INTERVAL 7 DAY AS DATE) AS following FROM w)
SELECT coalesce(n.week_start, p.following) AS week_start, coalesce(n.artist, p.artist) AS artist,
       coalesce(n.song, p.song) AS song, coalesce(n.plays, 0) AS plays, n.rank AS rank,
       coalesce(p.plays, 0) AS previous_plays, p.rank AS previous_rank
FROM r n FULL JOIN r p ON n.week_start = p.following AND n.artist = p.artist AND n.song = p.song
WHERE coalesce(n.week_start, p.following) <= (SELECT max(week_start) FROM w)
"""

PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'Play' AND ts IS NOT NULL),
s AS (SELECT ts AS started, ts + to_seconds(CAST(round(length) AS BIGINT)) AS ended
      FROM p WHERE isfinite(length) AND round(length) >= 1),
d AS (SELECT CAST(started AS DATE) AS event_date, count(*) AS plays FROM s GROUP BY 1),
c AS (SELECT started AS moment FROM s UNION SELECT CAST(event_date AS TIMESTAMP) FROM d),
n AS (SELECT moment, count(*) AS running FROM c JOIN s ON started <= moment AND ended > moment GROUP BY moment)
SELECT event_date, any_value(plays) AS plays, max(running) AS peak_plays, arg_min(moment, (-running, moment)) AS peak_at
FROM n JOIN d ON CAST(moment AS DATE) = event_date GROUP BY event_date
"""

ROYALTY_SHARES_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'Play' AND userId IS NOT NULL AND artist IS NOT NULL),
p AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, userId, artist, count(*) AS n FROM d GROUP BY ALL),
u AS (SELECT month, userId, sum(n) AS own FROM p GROUP BY ALL),
m AS (SELECT month, sum(own) AS total, count(*) AS users FROM u GROUP BY month)
SELECT month, artist, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(n) / any_value(total) AS pool_share,
       sum(n / own) / any_value(users) AS listener_share
FROM p JOIN u USING (month, userId) JOIN m USING (month) GROUP BY month, artist
"""

LOCAL_FAVOURITES_SQL = """
WITH d AS (SELECT DISTINCT location, artist, userId FROM listen_log WHERE page = 'Play' AND location IS NOT NULL
           AND artist IS NOT NULL AND userId IS NOT NULL),
c AS (SELECT location, artist, count(*) AS listeners FROM d GROUP BY ALL),
l AS (SELECT location, count(DISTINCT userId) AS local FROM d GROUP BY ALL),
a AS (SELECT artist, count(DISTINCT userId) AS anywhere FROM d GROUP BY ALL),
r AS (SELECT *, (SELECT count(DISTINCT userId) FROM d) AS everyone FROM c JOIN l USING (location) JOIN a USING (artist)),
n AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY listeners * everyone - local * anywhere DESC, artist) AS rank
      FROM r WHERE listeners * everyone > local * anywhere)
SELECT location, CAST(rank AS INT) AS rank, artist, listeners, local * anywhere / everyone AS expected FROM n WHERE rank <= 10
"""
