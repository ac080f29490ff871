import pytest

from playstar.plans import reports as r
from tests.oracle import assert_same

CASES = [
    (r.top_artists, r.TOP_ARTISTS_SQL),
    (r.plays_by_hour, r.PLAYS_BY_HOUR_SQL),
    (r.plays_by_level, r.PLAYS_BY_LEVEL_SQL),
    (r.plays_by_weekday_hour, r.PLAYS_BY_WEEKDAY_HOUR_SQL),
    (r.plays_by_state, r.PLAYS_BY_STATE_SQL),
    (r.daily_active_users, r.DAILY_ACTIVE_USERS_SQL),
    (r.weekly_active_users, r.WEEKLY_ACTIVE_USERS_SQL),
    (r.listening_time_per_user, r.LISTENING_TIME_PER_USER_SQL),
    (r.top_songs_per_day, r.TOP_SONGS_PER_DAY_SQL),
    (r.error_rate_by_page, r.ERROR_RATE_BY_PAGE_SQL),
    (r.plays_by_platform, r.PLAYS_BY_PLATFORM_SQL),
    (r.session_summary, r.SESSION_SUMMARY_SQL),
    (r.sessionize_by_gap, r.SESSIONIZE_BY_GAP_SQL),
    (r.latest_user_profile, r.LATEST_USER_PROFILE_SQL),
    (r.users_level_history, r.USERS_LEVEL_HISTORY_SQL),
    (r.level_transitions, r.LEVEL_TRANSITIONS_SQL),
    (r.churned_users, r.CHURNED_USERS_SQL),
    (r.upgrade_funnel, r.UPGRADE_FUNNEL_SQL),
    (r.retention_by_registration_week, r.RETENTION_BY_REGISTRATION_WEEK_SQL),
    (r.longest_daily_streak, r.LONGEST_DAILY_STREAK_SQL),
    (r.dedup_song_catalog, r.DEDUP_SONG_CATALOG_SQL),
    (r.fact_songplays_strict_match, r.FACT_SONGPLAYS_STRICT_MATCH_SQL),
    (r.fact_songplays_normalized_match, r.FACT_SONGPLAYS_NORMALIZED_MATCH_SQL),
    (r.top_songs, r.TOP_SONGS_SQL),
    (r.songplay_wide, r.SONGPLAY_WIDE_SQL),
    (r.duplicate_event_report, r.DUPLICATE_EVENT_REPORT_SQL),
    (r.artist_attribute_conflicts, r.ARTIST_ATTRIBUTE_CONFLICTS_SQL),
    (r.unmatched_plays, r.UNMATCHED_PLAYS_SQL),
    (r.load_audit, r.LOAD_AUDIT_SQL),
    (r.duplicate_key_report, r.DUPLICATE_KEY_REPORT_SQL),
    (r.orphan_songplays, r.ORPHAN_SONGPLAYS_SQL),
    (r.song_chart_movement, r.SONG_CHART_MOVEMENT_SQL),
    (r.peak_concurrent_plays, r.PEAK_CONCURRENT_PLAYS_SQL),
    (r.plays_by_release_decade, r.PLAYS_BY_RELEASE_DECADE_SQL),
    (r.royalty_shares, r.ROYALTY_SHARES_SQL),
    (r.local_favourites, r.LOCAL_FAVOURITES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_reports_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_reports_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
