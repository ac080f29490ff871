"""Match logged artist names to catalogue artists despite case, accents, word order and typos.

Names are reduced to a key (lower case, accents folded, punctuation dropped,
words sorted).  Equal keys match directly.  For single-character typos every
key also emits its one-character deletions; two keys within one edit share
such a variant, so candidates come from an equi-join on variants (work grows
with name length, never with the number of names) and are confirmed with
the Levenshtein distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Plain letter -> accented lower-case Latin letters folded onto it.
FOLDS = {
    "a": "àáâãäåāăą",
    "c": "çćč",
    "d": "ď",
    "e": "èéêëēėęě",
    "i": "ìíîïīį",
    "l": "ł",
    "n": "ñńň",
    "o": "òóôõöøōő",
    "r": "ŕř",
    "s": "śšş",
    "t": "ť",
    "u": "ùúûüūůűų",
    "y": "ýÿ",
    "z": "źżž",
}
ACCENTED = "".join(FOLDS.values())
PLAIN = "".join(plain * len(marked) for plain, marked in FOLDS.items())


# Shorter names must match exactly: one letter makes them another artist's.
SHORT_NAME = 5


def name_key(name: Column | str) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    folded = F.translate(F.lower(c), ACCENTED, PLAIN)
    words = F.split(F.trim(F.regexp_replace(folded, r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_join(F.array_sort(F.filter(words, lambda w: w != "")), " ")


def deletion_variants(key: Column) -> Column:
    """The key itself and, if it is long enough for a typo, each string with one character less."""
    n = F.length(key)
    dels = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.concat(F.substring(key, 1, i - 1), F.expr("''"),
                                          F.substring(key, i + 1, 1_000_000)))
    return F.when(n < SHORT_NAME, F.array(key)).otherwise(F.array_distinct(F.concat(F.array(key), dels)))


def fuzzy_artist_match(events: DataFrame, songs: DataFrame, max_distance: int = 1) -> DataFrame:
    """For each played artist name missing from the catalogue, its best catalogue artist."""
    plays = events.where((F.col("page") == "Play") & F.col("artist").isNotNull())
    names = songs.where(F.col("artist_name").isNotNull()).select(
        "artist_id", "artist_name").distinct()
    exact = names.select(F.col("artist_name").alias("__n")).distinct()
    missing = (plays.join(exact, plays.artist == exact["__n"], "left_anti")
               .groupBy("artist").agg(F.count(F.lit(1)).alias("plays")))
    logged = missing.select("artist", "plays", name_key("artist").alias("key"))
    catalog = names.select("artist_id", "artist_name", name_key("artist_name").alias("ckey"))
    lv = logged.select("artist", "key", F.explode(deletion_variants(F.col("key"))).alias("v"))
    cv = catalog.select("artist_id", "artist_name", "ckey",
                        F.explode(deletion_variants(F.col("ckey"))).alias("cv"))
    cands = lv.where("key != ''").join(cv.where("ckey != ''"), lv.v == cv.cv).select("artist", "key", "artist_id", "artist_name", "ckey").distinct()
    scored = cands.select("*", F.levenshtein("key", "ckey").alias("distance")).where(
        F.col("distance") <= max_distance)
    w = Window.partitionBy("artist").orderBy("distance", "artist_name", "artist_id")
    best = scored.select("*", F.row_number().over(w).alias("r")).where(F.col("r") == 1)
    return logged.join(best, "artist", "left").select(
        "artist", "plays", "artist_id", F.col("artist_name").alias("matched_name"),
        F.when(F.col("distance") == 0, "normalized").when(F.col("distance").isNotNull(), "typo")
        .alias("match_kind"),
        "distance")
