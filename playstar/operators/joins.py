"""Equi-joins that stay safe when one key holds a large share of the rows.

The build side is broadcast only after its row count is checked against a
bound.  Beyond that bound both sides are shuffled, and keys of the probe side
that are hot (hold at least ``hot_share`` of its rows) are salted: their probe
rows are spread over several salt values and the matching build rows are
replicated once per salt, so no single task receives a hot key whole.  The
hot-key table holds at most ``1 / hot_share`` rows, so broadcasting it is
bounded too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_HOT_SHARE = 0.001
DEFAULT_ROWS_PER_TASK = 2_000_000

_SALT = "__salt"
_NSALT = "__nsalt"


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float = DEFAULT_HOT_SHARE,
             rows_per_task: int = DEFAULT_ROWS_PER_TASK, min_rows: int = 1) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows, with a salt count for each.

    Computed with a partial (map-side) aggregate; the result has at most
    ``1 / hot_share`` rows.
    """
    total = df.count()
    threshold = max(min_rows, math.ceil(total * hot_share))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    return (
        counts.where(F.col("__rows") >= F.lit(threshold))
        .select(*keys, F.greatest(F.lit(1), F.ceil(F.col("__rows") / F.lit(rows_per_task)))
                .cast("int").alias(_NSALT))
    )


def salted_join(probe: DataFrame, build: DataFrame, probe_keys: Sequence[str],
                build_keys: Sequence[str], how: str = "inner",
                hot_share: float = DEFAULT_HOT_SHARE,
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Shuffle join with hot probe keys salted; the output has both sides' columns."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    _check_disjoint(probe, build)
    hot = hot_keys(probe.select(*probe_keys), probe_keys, hot_share, rows_per_task,
                   min_rows=rows_per_task)
    hot_probe = hot
    hot_build = hot.select([F.col(p).alias(b) for p, b in zip(probe_keys, build_keys)] + [_NSALT])
    p = probe.join(F.broadcast(hot_probe), list(probe_keys), "left")
    row_hash = F.xxhash64(*[F.col(c) for c in probe.columns])
    p = p.withColumn(_SALT, F.when(F.col(_NSALT).isNull(), F.lit(0))
                     .otherwise(F.pmod(row_hash, F.col(_NSALT))).cast("int")).drop(_NSALT)
    b = build.join(F.broadcast(hot_build), list(build_keys), "left")
    b = b.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT), F.lit(1)) - 1))
                     ).drop(_NSALT)
    cond = [p[pk] == b[bk] for pk, bk in zip(probe_keys, build_keys)] + [p[_SALT] == b[_SALT]]
    joined = p.join(b, cond, how)
    keep = [p[c] for c in probe.columns] + [b[c] for c in build.columns]
    return joined.select(*keep)


def size_checked_join(probe: DataFrame, build: DataFrame, probe_keys: Sequence[str],
                      build_keys: Sequence[str], how: str = "inner",
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      hot_share: float = DEFAULT_HOT_SHARE,
                      rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Join ``probe`` to ``build`` on equal keys.

    When ``build`` has at most ``broadcast_rows`` rows it is broadcast and the
    probe side never moves.  Otherwise a salted shuffle join is used.
    """
    _check_disjoint(probe, build)
    build_rows = build.count()
    if build_rows <= broadcast_rows:
        cond = [probe[pk] == build[bk] for pk, bk in zip(probe_keys, build_keys)]
        return probe.join(F.broadcast(build), cond, how).select(
            *[probe[c] for c in probe.columns], *[build[c] for c in build.columns])
    return salted_join(probe, build, probe_keys, build_keys, how, hot_share, rows_per_task)


def few_or_plain(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be sent to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= DEFAULT_BROADCAST_ROWS else rows


def salt_count(rows: int, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> int:
    return max(1, math.ceil(rows / rows_per_task))


def _check_disjoint(probe: DataFrame, build: DataFrame) -> None:
    shared = set(probe.columns) & set(build.columns)
    if shared:
        raise ValueError(f"join sides share column names {sorted(shared)}; rename one side first")
