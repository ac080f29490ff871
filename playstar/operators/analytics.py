"""Listening reports over the staged event log.

"Plays" are rows with ``page = 'Play'``; repeated rows are counted unless a
report says otherwise.  Distinct listener counts use non-null ``userId``.
Top-k reports rank by dense rank over the *distinct* count values (a small
table), so no global sort of all groups is needed and ties are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.text import city_of, platform_of, state_of
from playstar.functions.time import event_date, iso_week_year, week_monday, weekday_sunday_zero
from playstar.session import ensure_checkpoint_dir

def _is_play():
    return F.col("page") == "Play"


def plays(events: DataFrame) -> DataFrame:
    return events.where(_is_play())


def dense_top_k(grouped: DataFrame, value: str, k: int, within: Sequence[str] = (),
                stored: bool = False) -> DataFrame:
    """Rows of ``grouped`` whose dense rank by ``value`` (descending) is at most ``k``.

    Ranks are computed over the distinct values per ``within`` group (at most
    one row per distinct count), then joined back; ties share a rank.  The
    grouped rows feed both sides, so they are checkpointed first (one row per
    group) instead of being aggregated twice from the events; pass
    ``stored=True`` when they already come from storage.
    """
    within = list(within)
    if not stored:
        ensure_checkpoint_dir(grouped.sparkSession)
        grouped = grouped.checkpoint(eager=True)
    values = grouped.select(*within, value).distinct()
    w = Window.partitionBy(*within).orderBy(F.col(value).desc()) if within else \
        Window.orderBy(F.col(value).desc())
    ranked = values.select(*within, value, F.dense_rank().over(w).alias("rank")).where(
        F.col("rank") <= k)
    return grouped.join(F.broadcast(ranked) if not within else ranked, [*within, value])


def top_artists(events: DataFrame, k: int = 10) -> DataFrame:
    p = plays(events).where(F.col("artist").isNotNull())
    per_artist = p.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"),
                                         F.countDistinct("userId").alias("listeners"))
    ensure_checkpoint_dir(events.sparkSession)
    per_artist = per_artist.checkpoint(eager=True)
    total = per_artist.agg(F.sum("plays")).first()[0]
    top = dense_top_k(per_artist, "plays", k, stored=True)
    return top.select(F.col("rank").cast("int"), "artist", "plays", "listeners",
                      (F.col("plays") / F.lit(float(total) if total else None)).alias("share"))


def plays_by_hour(events: DataFrame) -> DataFrame:
    spark = events.sparkSession
    per_hour = plays(events).groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(per_hour, "hour", "left").select(
        "hour", F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("listeners", F.lit(0)).alias("listeners"))


def plays_by_level(events: DataFrame) -> DataFrame:
    return plays(events).groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("userId").alias("listeners"),
        F.sum("length").cast("double").alias("seconds"),
        (F.sum("length") / F.count("length")).cast("double").alias("avg_seconds"),
    )


def plays_by_weekday_hour(events: DataFrame) -> DataFrame:
    p = plays(events).select(weekday_sunday_zero("ts").alias("weekday"),
                             F.hour("ts").alias("hour"), "level")
    return p.groupingSets([["weekday", "hour", "level"], ["weekday"], []],
                          "weekday", "hour", "level").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("plays"),
    ).select("weekday", "hour", "level", "grouping_id", "plays")


def plays_by_state(events: DataFrame) -> DataFrame:
    p = plays(events).select(state_of("location").alias("state"),
                             city_of("location").alias("city"), "userId")
    return p.groupingSets([["state", "city"], ["state"], []], "state", "city").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("userId").alias("listeners"),
    ).select("state", "city", "grouping_id", "plays", "listeners")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day: active users, playing users, plays and users first seen that day.

    One pass over the events builds a (user, day) table (NULL user kept as
    its own group for the play count); the per-day figures and each user's
    first day both come from that much smaller table, stored once.
    """
    ensure_checkpoint_dir(events.sparkSession)
    user_day = (events.groupBy("userId", event_date("ts").alias("event_date"))
                .agg(F.count(F.when(_is_play(), True)).alias("plays"))
                .checkpoint(eager=True))
    per_day = user_day.groupBy("event_date").agg(
        F.count("userId").alias("active_users"),
        F.count(F.when(F.col("plays") > 0, F.col("userId"))).alias("playing_users"),
        F.sum("plays").alias("plays"),
    )
    first_seen = (user_day.where(F.col("userId").isNotNull()).groupBy("userId")
                  .agg(F.min("event_date").alias("event_date"))
                  .groupBy("event_date").agg(F.count(F.lit(1)).alias("first_seen_users")))
    return per_day.join(first_seen, "event_date", "left").select(
        "event_date", "active_users", "playing_users", F.col("plays").cast("bigint"),
        F.coalesce("first_seen_users", F.lit(0)).alias("first_seen_users"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    return events.groupBy(iso_week_year("ts").cast("int").alias("iso_year"),
                          F.weekofyear("ts").cast("int").alias("iso_week")).agg(
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
        F.count(F.when(_is_play(), True)).alias("plays"),
    )


def listening_time_per_user(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("userId").isNotNull()).groupBy(
        F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").cast("double").alias("seconds"),
        F.countDistinct("artist", "song").alias("distinct_songs"),
        F.countDistinct("artist").alias("distinct_artists"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
    )


def top_songs_per_day(events: DataFrame, k: int = 5) -> DataFrame:
    p = plays(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    per = p.groupBy(event_date("ts").alias("event_date"), "artist", "song").agg(
        F.count(F.lit(1)).alias("plays"))
    top = dense_top_k(per, "plays", k, within=["event_date"])
    return top.select("event_date", F.col("rank").cast("int"), "artist", "song", "plays")


def error_rate_by_page(events: DataFrame) -> DataFrame:
    return events.groupBy(event_date("ts").alias("event_date"), "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 400, True)).alias("errors"),
    ).withColumn("error_rate", F.col("errors") / F.col("requests"))


def plays_by_platform(events: DataFrame) -> DataFrame:
    return plays(events).groupBy(platform_of("userAgent").alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners"))


def top_songs(matched: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Top songs by strictly matched plays, with title and artist from the catalogue."""
    per_song = matched.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"),
                                              F.countDistinct("user_id").alias("listeners"))
    top = dense_top_k(per_song, "plays", k)
    names = catalog.select("song_id", "title", "artist_name")
    return top.join(names, "song_id", "left").select(
        F.col("rank").cast("int"), "song_id", "title", "artist_name", "plays", "listeners")


def plays_by_release_decade(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays and listeners by the decade the song came out (year 0 or missing: unknown)."""
    years = catalog.select("song_id", "year")
    decade = F.when(F.col("year") > 0, (F.floor(F.col("year") / 10) * 10).cast("int"))
    return matched.join(years, "song_id", "left").groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
    )


def song_chart_movement(events: DataFrame) -> DataFrame:
    """Each song's plays and dense rank per Monday week, beside those of the week before.

    A song that drops out has one more row, with no plays.
    """
    songs = plays(events).where("artist IS NOT NULL AND song IS NOT NULL AND ts IS NOT NULL")
    weekly = songs.groupBy(week_monday("ts").alias("week_start"), "artist", "song").agg(
        F.count(F.lit(1)).alias("plays")).checkpoint(eager=True)
    # few different counts occur in a week, however many songs it has
    ranks = weekly.select("week_start", "plays").distinct().withColumn("rank", F.dense_rank().over(
        Window.partitionBy("week_start").orderBy(F.desc("plays"))))
    ranked = weekly.join(ranks, ["week_start", "plays"])
    none, no_rank = F.lit(0).cast("bigint"), F.lit(None).cast("int")
    now = ranked.select("week_start", "artist", "song", "plays", "rank",
                        none.alias("previous_plays"), no_rank.alias("previous_rank"))
    later = ranked.select(F.date_add("week_start", 7).alias("week_start"), "artist", "song", none.alias("plays"),
                          no_rank.alias("rank"), F.col("plays").alias("previous_plays"), F.col("rank").alias("previous_rank"))
    last = weekly.agg(F.max("week_start")).first()[0]
    return now.unionByName(later).where(F.col("week_start") <= F.lit(last).cast("date")).groupBy(
        "week_start", "artist", "song").agg(
        *(F.max(c).alias(c) for c in ("plays", "rank", "previous_plays", "previous_rank")))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per day on which a play starts: its plays, the most that run at one instant, and the first such instant.

    A play runs for its length in whole seconds; repeated records count once.
    Starts and ends are summed per instant, then within each hour; the number
    running when an hour begins comes from the totals of the hours before, one
    row an hour.
    """
    seconds = F.round("length")
    counted = plays(events).where("ts IS NOT NULL").distinct().where((seconds >= 1) & (seconds < float("inf")))
    # no play outlasts the calendar
    seconds = F.least(seconds, F.lit(2.5e11)).cast("bigint")
    instants = ((F.col("ts"), 1, 1), (F.timestamp_add("SECOND", seconds, F.col("ts")), -1, 0),
                (F.to_date("ts").cast("timestamp_ntz"), 0, 0))
    changes = counted.select(F.inline(F.array(*(
        F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
        for at, change, starts in instants)))).groupBy("at").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    changes = changes.select("*", F.to_date("at").alias("event_date"), F.hour("at").alias("hour")).checkpoint(eager=True)
    before = Window.orderBy("event_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("event_date", "hour").agg(F.sum("change").alias("total")).select(
        "event_date", "hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("running"))
    within = Window.partitionBy("event_date", "hour").orderBy("at")
    running = changes.withColumn("so_far", F.sum("change").over(within)).join(hours, ["event_date", "hour"]).withColumn(
        "running", F.col("running") + F.col("so_far"))
    days = running.groupBy("event_date").agg(
        F.sum("starts").alias("plays"), F.max("running").alias("peak_plays"),
        F.min_by("at", F.struct(-F.col("running"), F.col("at"))).alias("peak_at"))
    return days.where("plays > 0")


def royalty_shares(events: DataFrame) -> DataFrame:
    """Each artist's share of a month's royalties under two rules: ``month, artist, plays, listeners,
    pool_share, listener_share``.

    With one pool, an artist earns its share of all plays.  If each listener's fee goes to the
    artists they play, it earns the mean of its shares of each listener's plays.  Redelivered rows count once.
    """
    known = plays(events).where("userId IS NOT NULL AND artist IS NOT NULL").distinct()
    own = known.groupBy(F.trunc("ts", "month").alias("month"), "userId", "artist").agg(F.count(F.lit(1)).alias("n"))
    own = own.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("month", "userId")))
    shares = own.groupBy("month", "artist").agg(
        F.sum("n").alias("plays"), F.count("userId").alias("listeners"), F.sum("share").alias("shares"))
    # every listener's shares sum to 1, but a count of them is exact
    months = known.groupBy(F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("all_plays"), F.countDistinct("userId").alias("all_listeners"))
    return shares.join(months, "month").select(
        "month", "artist", "plays", "listeners", (F.col("plays") / F.col("all_plays")).alias("pool_share"),
        (F.col("shares") / F.col("all_listeners")).alias("listener_share"))


def local_favourites(events: DataFrame, k: int = 10) -> DataFrame:
    """For each location the artists with the most listeners beyond what their popularity explains.

    Returns ``location, rank, artist, listeners, expected``.  ``expected`` is what the location
    would have if it listened like all users together; only artists above it appear.
    """
    heard = plays(events).select("location", "artist", "userId").na.drop().distinct()
    here = heard.groupBy("location", "artist").agg(F.count("userId").alias("listeners"))
    places = heard.groupBy("location").agg(F.countDistinct("userId").alias("local"))
    artists = heard.groupBy("artist").agg(F.countDistinct("userId").alias("anywhere"))
    everyone = heard.agg(F.countDistinct("userId").alias("everyone"))
    rows = here.join(places, "location").join(artists, "artist").crossJoin(F.broadcast(everyone))  # one row
    # compared as whole numbers, so rounding makes no ties
    local, anywhere, listeners, count = (F.col(c).cast("decimal(19,0)") for c in ("local", "anywhere", "listeners", "everyone"))
    rows = rows.withColumn("above", listeners * count - local * anywhere).where("above > 0")
    order = Window.partitionBy("location").orderBy(F.desc("above"), "artist")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "location", "rank", "artist", "listeners", (F.col("local") * F.col("anywhere") / F.col("everyone")).alias("expected"))
