"""Sketch, graph, similarity, fuzzy-match and model jobs against brute-force answers."""

import datetime as dt
import math

import numpy as np
import pytest

from playstar.operators import fuzzy, graph
from playstar.schemas import STAGING_EVENTS
from playstar.session import read_table


def _events(spark, rows):
    """Staging rows from (userId, sessionId, itemInSession, artist, minute) tuples of plays."""
    base = dt.datetime(2018, 11, 1)
    data = [(a, "Logged In", None, None, item, None, 200.0, "free", None, "PUT", "Play", None, s,
             "song", 200, base + dt.timedelta(minutes=m), None, u)
            for u, s, item, a, m in rows]
    return spark.createDataFrame(data, STAGING_EVENTS.schema)


def test_pagerank_matches_power_iteration(spark):
    # Made-up sessions: plays in order give transitions a->b->c, a->c, c->a and a dangling d.
    rows = [(1, 1, 0, "a", 0), (1, 1, 1, "b", 1), (1, 1, 2, "c", 2), (1, 1, 3, "a", 3),
            (2, 5, 0, "a", 0), (2, 5, 1, "c", 1), (2, 5, 2, "d", 2), (3, 7, 0, "b", 0)]
    events = _events(spark, rows)
    edges = {(r.src, r.dst): r.weight for r in graph.transitions(events).collect()}
    nodes = sorted({r.node for r in graph.artist_nodes(events).collect()})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for (s, d), w in edges.items():
        m[idx[d], idx[s]] += w
        out[s] = out.get(s, 0) + w
    for s, w in out.items():
        m[:, idx[s]] /= w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = sum(r[idx[x]] for x in nodes if x not in out)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    got = {row.node: row.pagerank for row in graph.pagerank(graph.artist_nodes(events),
                                                            graph.transitions(events)).collect()}
    for x in nodes:
        assert got[x] == pytest.approx(r[idx[x]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_components_match_union_find(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("e", "f"), ("f", "g")], "src string, dst string")
    got = {r.node: (r.component, r.size) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 3), "f": ("e", 3), "g": ("e", 3)}


def test_fuzzy_match_case_accent_order_typo(spark):
    # Made-up artist names: the catalogue spelling and four logged variants.
    songs = spark.createDataFrame(
        [("AR1", "Café Tacvba", "s1"), ("AR2", "Nova Reed", "s2"), ("AR3", "Quiet Hours", "s3")],
        "artist_id string, artist_name string, title string")
    rows = [(1, 1, 0, "cafe tacvba", 0), (1, 1, 1, "Reed, Nova", 1), (1, 1, 2, "Quiet Hourz", 2),
            (1, 1, 3, "Nobody Here", 3), (1, 1, 4, "Nova Reed", 4)]
    out = {r.artist: r for r in fuzzy.fuzzy_artist_match(_events(spark, rows), songs).collect()}
    assert "Nova Reed" not in out
    assert out["cafe tacvba"].artist_id == "AR1" and out["cafe tacvba"].match_kind == "normalized"
    assert out["Reed, Nova"].artist_id == "AR2"
    assert out["Quiet Hourz"].artist_id == "AR3" and out["Quiet Hourz"].distance == 1
    assert out["Nobody Here"].artist_id is None
