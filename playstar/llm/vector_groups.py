"""Near-duplicate vectors by a dual traversal of cover trees.

Vectors are compared as points on the unit sphere, where a cosine of at least
``threshold`` is a distance of at most ``reach``.  A cover tree keeps nested
levels of nodes whose radii halve.  Two trees are traversed together: a pair of
nodes is dropped if even their closest points would be too far apart, counted
as a whole if even their farthest points are close enough, and split into its
children otherwise.  Every link is found, and none below the threshold.

The top level is distributed: each vector belongs to the nearest of some sampled
centres, and the vectors of a centre form shards of bounded size.  Only pairs
of shards that their covering radii cannot rule out meet in a task.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.components import connected_components
from playstar.llm.store import stored
from playstar.llm.vectors import matrix, usable_vectors

#: Vectors in a shard, and the most centres.
SHARD_SIZE, MOST_CENTRES = 8192, 4096
_BLOCK = 512


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Give each point a node number so that a node's points are within ``radius`` of its first."""
    node, centres, least = np.full(len(points), -1), np.zeros(0, np.int64), 1 - radius ** 2 / 2
    for start in range(0, len(points), _BLOCK):
        block = np.arange(start, min(start + _BLOCK, len(points)))
        if len(centres):
            near = points[block] @ points[centres].T
            best = near.argmax(axis=1)
            node[block] = np.where(near[np.arange(len(block)), best] >= least, best, -1)
        left = block[node[block] < 0]
        near = points[left] @ points[left].T >= least
        free, new = np.ones(len(left), bool), []
        for i in range(len(left)):
            if free[i]:
                near[i, i] = True
                node[left[near[i] & free]] = len(centres) + len(new)
                free &= ~near[i]
                new.append(left[i])
        centres = np.concatenate([centres, np.array(new, np.int64)])
    return node


class CoverTree:
    """Nested levels over unit vectors; the last level is the points themselves.

    The points are reordered so that every node is a range of them, and its
    centre is the first.  A level holds ``low, high, radius, child`` for its
    nodes, with ``child`` the first child in the next level.
    """

    def __init__(self, points: np.ndarray, smallest: float):
        order, groups, self.levels = np.arange(len(points)), [(0, len(points))], []
        radius = 0.5
        while radius > smallest / 2:
            split = []
            for low, high in groups:
                if high - low > 1:
                    node = _greedy_cover(points[order[low:high]], radius)
                    order[low:high] = order[low:high][np.argsort(node, kind="stable")]
                    ends = low + np.cumsum(np.bincount(node))
                    split += list(zip([low, *ends[:-1]], ends))
                elif high > low:
                    split.append((low, high))
            groups = split
            self.levels.append(np.array(groups, np.int64).reshape(-1, 2))
            radius /= 2
        single = np.arange(len(points))
        self.levels.append(np.column_stack([single, single + 1]))
        self.order, self.points = order, points[order]
        self.radii = [self._radii(level) for level in self.levels]
        self.children = [np.searchsorted(below[:, 0], np.append(level[:, 0], len(points)))
                         for level, below in zip(self.levels, self.levels[1:])]

    def _radii(self, level: np.ndarray) -> np.ndarray:
        node = np.repeat(np.arange(len(level)), level[:, 1] - level[:, 0])
        apart = ((self.points - self.points[level[node, 0]]) ** 2).sum(axis=1)
        return np.sqrt(np.maximum.reduceat(apart, level[:, 0])) if len(level) else np.zeros(0)


def linked_ranges(a: CoverTree, b: CoverTree, threshold: float):
    """Ranges of points of ``a`` and of ``b`` that are all linked with each other, in batches."""
    reach, slack = math.sqrt(2 - 2 * threshold), 1e-9
    rough = a.points[a.levels[0][:, 0]], b.points[b.levels[0][:, 0]]
    for start in range(0, len(rough[0]), _BLOCK):
        widest = reach + a.radii[0][start:start + _BLOCK].max() + b.radii[0].max(initial=0) + slack
        i, j = np.nonzero(rough[0][start:start + _BLOCK] @ rough[1].T >= 1 - widest ** 2 / 2)
        i += start
        for level in range(len(a.levels)):
            ends = a.levels[level][i, 0], b.levels[level][j, 0]
            if level == len(a.levels) - 1:
                linked = np.concatenate([
                    np.einsum("nd,nd->n", a.points[ends[0][k:k + 65536]], b.points[ends[1][k:k + 65536]])
                    for k in range(0, len(i), 65536)] or [np.zeros(0)]) >= threshold
                yield a.levels[level][i[linked]], b.levels[level][j[linked]]
                break
            apart = np.concatenate([
                np.sqrt(((a.points[ends[0][k:k + 65536]] - b.points[ends[1][k:k + 65536]]) ** 2).sum(axis=1))
                for k in range(0, len(i), 65536)] or [np.zeros(0)])
            radii = a.radii[level][i] + b.radii[level][j]
            whole = apart + radii <= reach - slack
            yield a.levels[level][i[whole]], b.levels[level][j[whole]]
            split = ~whole & (apart <= reach + radii + slack)
            i, j = _children(a.children[level], b.children[level], i[split], j[split])


def _children(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a child of ``i`` and a child of ``j``, for each pair of nodes."""
    left, right = a[i + 1] - a[i], b[j + 1] - b[j]
    pair = np.repeat(np.arange(len(i)), left * right)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(left * right) - left * right, left * right)
    return a[i][pair] + place // right[pair], b[j][pair] + place % right[pair]


class _Links:
    """Counts the links of the points of two shards and joins those linked."""

    def __init__(self, sizes: tuple[int, int], weights: tuple[np.ndarray, np.ndarray]):
        self.before = [np.concatenate([[0], np.cumsum(w)]) for w in weights]
        self.change = [np.zeros(n + 1, np.int64) for n in sizes]
        self.edges: list[np.ndarray] = []

    def add(self, own: np.ndarray, other: np.ndarray) -> None:
        for side, (x, y) in enumerate(((own, other), (other, own))):
            weight = self.before[1 - side][y[:, 1]] - self.before[1 - side][y[:, 0]]
            np.add.at(self.change[side], x[:, 0], weight)
            np.add.at(self.change[side], x[:, 1], -weight)
        self.edges.append(np.column_stack([own, other]))

    def counts(self, side: int) -> np.ndarray:
        return np.cumsum(self.change[side])[:-1]


def _joined(ids: tuple[np.ndarray, np.ndarray], ranges: np.ndarray) -> np.ndarray:
    """Few links between ids that connect what the linked ranges connect."""
    edges = [np.column_stack([ids[0][ranges[:, 0]], ids[1][ranges[:, 2]]])]
    for side in (0, 1):  # a range linked as a whole is connected through the other side
        wide = np.unique(ranges[:, 2 * side:2 * side + 2], axis=0)
        wide = wide[wide[:, 1] - wide[:, 0] > 1]
        edges += [np.column_stack([ids[side][low + 1:high], np.full(high - low - 1, ids[side][low])])
                  for low, high in wide]
    edges = np.concatenate(edges)
    edges = np.unique(np.sort(edges[edges[:, 0] != edges[:, 1]], axis=1), axis=0)
    # keep a spanning forest: link each id to the smallest of its local group
    nodes, flat = np.unique(edges, return_inverse=True)
    a, b = flat.reshape(-1, 2).T
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return np.column_stack([nodes, nodes[label]])[label != np.arange(len(nodes))]


def compare_shards(first: pa.Table, second: pa.Table | None, threshold: float) -> pa.Table:
    """Link counts of the vectors of two shards with each other's, or of one with its own.

    Rows ``vec_id, links, root`` add up over all pairs of shards; ``root`` is
    another id that the vector is connected to, or null.
    """
    tables = [first] if second is None else [first, second]
    ids = [t["vec_id"].to_numpy() for t in tables]
    smallest = math.sqrt(2 - 2 * threshold) / 2
    trees = [CoverTree(_unit(matrix(t["vector"])), smallest) for t in tables]
    ids = [i[tree.order] for i, tree in zip(ids, trees)]
    weights = [t["copies"].to_numpy()[tree.order] for t, tree in zip(tables, trees)]
    both = [0, 0] if second is None else [0, 1]
    links = _Links(tuple(len(ids[k]) for k in both), tuple(weights[k] for k in both))
    for own, other in linked_ranges(trees[0], trees[both[1]], threshold):
        if len(own):
            links.add(own, other)
    edges = _joined((ids[0], ids[both[1]]), np.concatenate(links.edges)) if links.edges else np.zeros((0, 2), np.int64)
    found = [(i, n, None) for k in set(both) for i, n in zip(ids[k].tolist(), links.counts(k).tolist()) if n]
    found += [(a, 0, b) for a, b in edges.tolist()]
    columns = list(zip(*found)) or [()] * 3
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("vec_id", "links", "root"), columns)})


def _linked(usable: DataFrame, threshold: float) -> DataFrame:
    """``vec_id, n_links, component_id`` of equally long vectors, none of them zero."""
    spark = usable.sparkSession
    distinct = stored(usable.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("vec_id").alias("copies")), "distinct-vectors")
    total = distinct.count()
    wanted = min(MOST_CENTRES, math.ceil(total / SHARD_SIZE))
    slot = F.pmod(F.xxhash64(F.lit(2), "vec_id"), F.lit(1 << 20))
    near = distinct.where(slot <= int(min(1.0, 8 * wanted / max(total, 1)) * (1 << 20)))
    centres = _unit(matrix(near.orderBy(F.xxhash64("vec_id")).limit(wanted).toArrow()["vector"]))

    def assign(batches):
        for batch in batches:
            points = _unit(matrix(batch.column(0)))
            close = points @ centres.T if len(points) else np.zeros((0, 1))
            apart = np.sqrt(np.maximum(2 - 2 * close.max(axis=1), 0)) if len(points) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(close.argmax(axis=1)), pa.array(apart)],
                [*batch.schema.names, "centre", "apart"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = stored(distinct.mapInArrow(
        assign, f"vector {kind}, vec_id long, copies long, centre long, apart double"), "placed-vectors")
    sizes = placed.groupBy("centre").agg(F.count("vec_id").alias("n"), F.max("apart").alias("radius")
                                         ).orderBy("centre").collect()
    shards = [(r.centre, part, r.radius) for r in sizes for part in range(math.ceil(r.n / SHARD_SIZE))]
    parts, first = {r.centre: math.ceil(r.n / SHARD_SIZE) for r in sizes}, {}
    for number, (centre, *_) in enumerate(shards):
        first.setdefault(centre, number)
    reach = math.sqrt(2 - 2 * threshold)
    meets = {}
    for a, (ca, _, ra) in enumerate(shards):
        for b in range(a, len(shards)):
            cb, _, rb = shards[b]
            if np.linalg.norm(centres[ca] - centres[cb]) <= ra + rb + reach + 1e-9:
                pair = a * len(shards) + b
                meets.setdefault(a, []).append(pair)
                if a != b:
                    meets.setdefault(b, []).append(pair)

    table = spark.createDataFrame(
        [(centre, part, parts[centre], number, meets[number]) for number, (centre, part, _) in enumerate(shards)],
        "centre long, part long, parts long, shard long, pairs array<long>")
    spread = F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.col("parts"))
    paired = (placed.join(table, "centre").where(spread == F.col("part"))
              .select(F.explode("pairs").alias("pair"), "shard", "vec_id", "copies", "vector"))

    def compare(group: pa.Table) -> pa.Table:
        shard = group["shard"].to_numpy()
        sides = [group.filter(pa.array(shard == s)) for s in np.unique(shard)]
        pair = group["pair"][0].as_py()
        if pair // len(shards) != pair % len(shards) and len(sides) < 2:
            return compare_shards(group.slice(0, 0), group.slice(0, 0), threshold)
        return compare_shards(sides[0], sides[1] if len(sides) > 1 else None, threshold)

    found = stored(paired.groupBy("pair").applyInArrow(compare, "vec_id long, links long, root long"), "vector-links")
    groups = connected_components(found.where("root is not null").select("vec_id", "root"))
    counts = found.groupBy("vec_id").agg((F.sum("links") - 1).alias("n_links"))
    known = (distinct.select("vector", "vec_id").join(counts, "vec_id")
             .join(groups, F.col("vec_id") == F.col("node"), "left")
             .select("vector", "n_links", F.coalesce("component", "vec_id").alias("component_id")))
    return usable.join(known, "vector").select("vec_id", "n_links", "component_id")


def vector_groups(embeddings: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold`` and group them.

    Returns ``vec_id, n_links, component_id`` for each row: how many other
    vectors it is linked with, and the smallest id reachable by links, its own
    included.  Zero vectors and those that
    :func:`playstar.llm.vectors.usable_vectors` leaves out are linked with
    nothing.  Equal vectors are compared once, however many there are, and
    vectors only with others of the same length.
    """
    usable = stored(usable_vectors(embeddings, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)), "vectors")
    lengths = [r.length for r in usable.select(F.size("vector").alias("length")).distinct().collect()]
    members = reduce(DataFrame.union, (_linked(usable.where(F.size("vector") == n), threshold) for n in lengths),
                     embeddings.sparkSession.createDataFrame([], "vec_id long, n_links long, component_id long"))
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"))
    return rows.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
