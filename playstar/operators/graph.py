"""The artist transition graph: which artist users play next within a session.

Edges come from consecutive plays inside one (user, session); PageRank and
connected components then iterate over DataFrames.  Every iteration's result
is checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor costs one iteration, not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.joins import DEFAULT_BROADCAST_ROWS
from playstar.operators.quality import dedup_events
from playstar.session import ensure_checkpoint_dir, stored


CHUNK_ITEMS = 1024


def transitions(events: DataFrame, chunk_items: int = CHUNK_ITEMS) -> DataFrame:
    """Weighted edges ``src, dst, weight`` between consecutive plays of a session.

    Plays are ordered by item number, then time (then artist, to break exact
    ties).  A session is cut into chunks of ``chunk_items`` item numbers:
    edges inside a chunk come from a window over that chunk only, and each
    chunk adds one edge from its last play to the next chunk's first, so a
    very long session is never ordered in a single task.
    """
    plays = (dedup_events(events.where((F.col("page") == "Play") & F.col("userId").isNotNull()))
             .select("userId", "sessionId", "itemInSession", "ts", "artist",
                     F.floor(F.col("itemInSession") / chunk_items).alias("chunk")))
    plays = stored(plays, "plays")  # read twice below
    session = ["userId", "sessionId"]
    order = ["itemInSession", "ts", "artist"]
    w = Window.partitionBy(*session, "chunk").orderBy(*order)
    inner = plays.select(F.col("artist").alias("src"), F.lead("artist").over(w).alias("dst"))
    ends = plays.groupBy(*session, "chunk").agg(F.min(F.struct(*order)).alias("first"),
                                                F.max(F.struct(*order)).alias("last"))
    w2 = Window.partitionBy(*session).orderBy("chunk")
    across = ends.select(F.col("last.artist").alias("src"),
                         F.lead("first.artist").over(w2).alias("dst"))
    steps = inner.unionByName(across)
    # a play without an artist still separates the plays around it
    return steps.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("weight"))


def artist_nodes(events: DataFrame) -> DataFrame:
    return (events.where((F.col("page") == "Play") & F.col("artist").isNotNull())
            .select(F.col("artist").alias("node")).distinct())


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 300) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    Every iteration's ranks are checkpointed to the shared folder: the plan
    of the next iteration starts from stored ranks (the ranks feed each
    iteration twice, so without the cut the plan would double each time),
    and a lost executor costs one iteration.  The convergence test and the
    next dangling mass come from one aggregate over the stored ranks.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, pagerank double, out_weight bigint")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    norm = norm.checkpoint(eager=True)
    ranks = (nodes.join(out, nodes.node == out.src, "left")
             .select("node", F.lit(1.0 / n).alias("rank"),
                     F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))
             .checkpoint(eager=True))
    dangling = ranks.where(F.col("out_weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
    small = n <= DEFAULT_BROADCAST_ROWS
    for _ in range(max_iter):
        r = F.broadcast(ranks) if small else ranks
        contrib = norm.join(r, norm.src == r.node).groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("c"))
        new = ranks.join(contrib, ranks.node == contrib.dst, "left").select(
            "node",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0))
                                                          + F.lit(dangling / n))).alias("rank"),
            "out_weight", F.col("rank").alias("old"))
        new = new.checkpoint(eager=True)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("out_weight") == 0, F.col("rank"))).alias("dangling")
                        ).first()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return ranks.select(F.col("node"), F.col("rank").alias("pagerank"), "out_weight")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node name in its component (min-label propagation)."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        proposals = both.join(labels, both.src == labels.node).groupBy("dst").agg(
            F.min("label").alias("proposal"))
        new = labels.join(proposals, labels.node == proposals.dst, "left").select(
            "node", F.least("label", F.coalesce("proposal", F.col("label"))).alias("label"),
            (F.col("proposal") < F.col("label")).alias("changed"))
        new = new.checkpoint(eager=True)
        changed = new.where(F.col("changed")).limit(1).count()
        labels = new.drop("changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
