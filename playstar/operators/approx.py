"""One-pass sketches: distinct listeners, session-length percentiles, heavy-hitter artists.

* Distinct listeners use HyperLogLog sketches (``hll_sketch_agg``), which
  merge across tasks, ignore repeats and order, and count small sets exactly.
* Percentiles use ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters use ``freqItems`` (a bounded frequent-items summary holding at
  most ``1 / support`` candidates), then count only those candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.operators.sessions import session_summary

HLL_LG_K = 14
PERCENTILES = (0.5, 0.9, 0.99)


def approx_listeners_per_artist(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    plays = events.where((F.col("page") == "Play") & F.col("artist").isNotNull())
    return plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)), F.lit(0))
        .cast("double").alias("approx_listeners"),
    )


def approx_session_seconds_percentiles(events: DataFrame, percentiles=PERCENTILES,
                                       accuracy: int = 100_000) -> DataFrame:
    sessions = session_summary(events).where(F.col("plays") > 0)
    summary = sessions.agg(
        F.percentile_approx("seconds", list(percentiles), accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    probs = F.array(*[F.lit(float(p)) for p in percentiles])
    return summary.select(F.posexplode(probs).alias("i", "percentile"), "q", "n").select(
        "percentile", F.col("q")[F.col("i")].cast("double").alias("seconds"),
        F.col("n").alias("sessions"))


def approx_heavy_artists(events: DataFrame, share: float = 0.01, support: float = 0.005
                         ) -> DataFrame:
    """Artists with at least ``share`` of plays; candidates come from a frequent-items summary.

    A second pass counts the candidates and, in the same aggregate, all other
    plays together (grouped under NULL), so the result has at most
    ``1 / support + 1`` rows before the share filter.
    """
    spark = events.sparkSession
    plays = events.where((F.col("page") == "Play") & F.col("artist").isNotNull()).select("artist")
    candidates = plays.stat.freqItems(["artist"], support).first()[0] or []
    bucket = F.when(F.col("artist").isin(list(candidates)), F.col("artist"))
    counts = plays.groupBy(bucket.alias("artist")).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r.n for r in counts)
    rows = [(r.artist, float(r.n), r.n / total) for r in counts
            if r.artist is not None and total and r.n / total >= share]
    return spark.createDataFrame(rows, "artist string, est_plays double, share double")
