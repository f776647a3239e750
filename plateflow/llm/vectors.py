"""Approximate nearest neighbours with robust-pruned graphs.

Vectors are dealt into shards.  In each shard greedy searches propose
neighbours for every vector, and relaxed distance pruning keeps the ones that
lead in different directions.  A query walks every shard's graph with a beam
and the shards' best answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GraphSettings:
    """``shard_rows``: distinct vectors per shard, about; bounds a task's memory.
    ``degree``: neighbours kept per vector.  ``beam``: width of the searches.
    ``relax``: a candidate is dropped when a kept neighbour is nearer to it by this factor.
    ``query_block``: queries that walk a graph together in one task.
    """

    shard_rows: int = 4000
    degree: int = 32
    beam: int = 64
    relax: float = 1.2
    query_block: int = 4000


def _squared(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances from queries (q, d) to their own candidates (q, c, d)."""
    gap = points - queries[:, None, :]
    return np.einsum("qcd,qcd->qc", gap, gap)


def beam_search(vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and squared distances of the ``beam`` best nodes found for each query, nearest first.

    A search starts from the nearest of the nodes ``starts``.  All queries advance together, each expanding its nearest unexpanded node,
    until none has one left.  Missing neighbours are -1.
    """
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1)
    distances = np.full((len(queries), beam), np.inf, np.float32)
    expanded = np.ones((len(queries), beam), bool)
    first = _squared(vectors[None, starts], queries)
    nearest = np.argsort(first, axis=1, kind="stable")[:, :beam]
    used = nearest.shape[1]
    nodes[:, :used], expanded[:, :used] = starts[nearest], False
    distances[:, :used] = np.take_along_axis(first, nearest, axis=1)
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, starts] = True
    active = rows
    while len(active):
        best = np.argmin(np.where(expanded[active], np.inf, distances[active]), axis=1)
        expanded[active, best] = True
        found = graph[nodes[active, best]]
        fresh = (found >= 0) & ~seen[active[:, None], found]
        seen[np.repeat(active, fresh.sum(axis=1)), found[fresh]] = True
        gaps = np.where(fresh, _squared(vectors[found], queries[active]), np.inf).astype(np.float32)
        all_gaps = np.concatenate([distances[active], gaps], axis=1)
        order = np.argsort(all_gaps, axis=1, kind="stable")[:, :beam]
        pick = np.arange(len(active))[:, None]
        nodes[active] = np.concatenate([nodes[active], found], axis=1)[pick, order]
        distances[active] = all_gaps[pick, order]
        done = np.concatenate([expanded[active], ~fresh], axis=1)[pick, order]
        expanded[active] = done | np.isinf(distances[active])
        active = active[~expanded[active].all(axis=1)]
    return np.where(np.isinf(distances), -1, nodes), distances


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int,
                 relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point out of its candidates (-1: none).

    The nearest candidate is kept and removes every candidate that is nearer
    to it, by the factor ``relax``, than to the point; then the next one is.
    """
    candidates = np.sort(candidates, axis=1)
    usable = (candidates >= 0) & (candidates != points[:, None])
    usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    near = vectors[candidates]
    norms = np.einsum("pcd,pcd->pc", near, near)
    own = _squared(near, vectors[points])
    distance = np.where(usable, own, np.inf)
    kept = np.full((len(points), degree), -1)
    rows = np.arange(len(points))
    for slot in range(degree):
        best = np.argmin(distance, axis=1)
        alive = np.isfinite(distance[rows, best])
        if not alive.any():
            break
        kept[alive, slot] = candidates[rows, best][alive]
        shared = np.matmul(near, near[rows, best][:, :, None])[:, :, 0]
        between = norms + norms[rows, best][:, None] - 2 * shared
        distance[relax * relax * between <= own] = np.inf
        distance[rows, best] = np.inf
    return kept


def _link_back(vectors: np.ndarray, graph: np.ndarray, block: np.ndarray, relax: float) -> None:
    """Offer every node of a block as a neighbour to the nodes it links to."""
    degree = graph.shape[1]
    ends = graph[block].ravel()
    begins = np.repeat(block, degree)[ends >= 0]
    ends = ends[ends >= 0]
    order = np.argsort(ends, kind="stable")
    targets, first, size = np.unique(ends[order], return_index=True, return_counts=True)
    back = np.full((len(targets), int(size.max(initial=1))), -1)
    back[np.repeat(np.arange(len(targets)), size), np.arange(len(ends)) - np.repeat(first, size)] = begins[order]
    # Nodes with few and with many new links are pruned apart, so that one hub widens few rows.
    for few in (True, False):
        part = np.flatnonzero((size <= degree) == few)
        for at in range(0, len(part), 500):
            rows = part[at:at + 500]
            width = int(size[rows].max())
            graph[targets[rows]] = robust_prune(vectors, targets[rows], np.concatenate(
                [graph[targets[rows]], back[rows, :width]], axis=1), degree, relax)


def spread_nodes(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` nodes far from each other: the most central one, then always the farthest from all taken."""
    taken = [int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))]
    gaps = np.full(len(vectors), np.inf)
    while len(taken) < min(count, len(vectors)):
        gaps = np.minimum(gaps, ((vectors - vectors[taken[-1]]) ** 2).sum(axis=1))
        taken.append(int(np.argmax(gaps)))
    return np.array(taken)


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists of a graph over the vectors, and the nodes where searches start.

    A search cannot leave a tight group that fills its whole beam.  There are at
    most as many such groups as beams fit into the vectors, and twice as many
    well-spread starts, so every one of them is entered directly.

    Vectors join in growing blocks, each searched for in the graph so far; a
    second pass searches for every vector again in the finished graph.
    """
    count = len(vectors)
    starts = spread_nodes(vectors, 2 * count // settings.beam + 1)
    order = np.random.default_rng(11).permutation(count)
    order = np.concatenate([starts, order[~np.isin(order, starts)]])
    graph = np.full((count, settings.degree), -1)
    for relax in (1.0, settings.relax):
        at = len(starts) if relax == 1.0 else 0
        while at < count:
            block = order[at:at + (min(at, 500) if relax == 1.0 else 500)]
            found, _ = beam_search(vectors, graph, starts, vectors[block], settings.beam)
            graph[block] = robust_prune(
                vectors, block, np.concatenate([found, graph[block]], axis=1), settings.degree, relax)
            _link_back(vectors, graph, block, relax)
            at += len(block)
    return graph, starts


def usable_vector(vector: Column) -> Column:
    """Whether a vector is non-NULL, not all zero, and has only finite components."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(rows: DataFrame, neighbours: int, id_col: str, vector_col: str,
                settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Graph rows (shard, dimension, node, is_start, ids, vector, links) over all usable vectors.

    Equal vectors become one node that lists its ``neighbours`` + 1 smallest
    ids, enough to answer any query however many rows share the vector.
    """
    usable = (rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
              .where(F.col("id").isNotNull() & usable_vector(F.col("vector"))).distinct())
    by_id = Window.partitionBy("vector").orderBy("id")
    nodes = (usable.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= neighbours + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    nodes = nodes.withColumn("dimension", F.size("vector")).checkpoint()
    shards = nodes.groupBy("dimension").agg(
        F.ceil(F.count(F.lit(1)) / settings.shard_rows).alias("shards"))
    dealt = nodes.join(shards, "dimension").withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.col("shards")))

    def graph(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("ids", key=lambda ids: ids.map(lambda i: i[0])).reset_index(drop=True)
        links, starts = build_graph(np.stack(shard["vector"]).astype(np.float32), settings)
        return shard[["shard", "dimension", "ids", "vector"]].assign(
            node=np.arange(len(shard)), is_start=np.isin(np.arange(len(shard)), starts), links=list(links))

    kinds = dict(usable.dtypes)
    # A shard is little data but much work: with a fixed number of partitions, small ones are not merged.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(partitions, "dimension", "shard").groupBy("dimension", "shard").applyInPandas(
        graph, f"shard long, dimension int, ids array<{kinds['id']}>, vector {kinds['vector']}, "
               "node long, is_start boolean, links array<long>")


def nearest_neighbours(rows: DataFrame, queries: DataFrame, neighbours: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", settings: GraphSettings = GraphSettings()) -> DataFrame:
    """(query_id, rank, id, distance): the nearest rows found for each query, by Euclidean distance.

    Every row but those with the query's own id is a candidate; equal
    distances go to the smaller id.  Distances are computed in double
    precision.  Vectors that are NULL, zero or not finite take no part, nor do
    rows without an id; vectors of different lengths are never compared.
    Repeated rows count once.  No usable rows give no result.
    """
    index = build_index(rows, neighbours, id_col, vector_col, settings).checkpoint()
    asked = (queries.select(F.col(id_col).alias("query_id"), F.col(vector_col).alias("query"))
             .where(F.col("query_id").isNotNull() & usable_vector(F.col("query"))).distinct()
             .withColumn("dimension", F.size("query")))
    shards = index.groupBy("dimension").agg((F.max("shard") + 1).alias("shards"))
    blocks = asked.groupBy("dimension").agg(
        F.ceil(F.count(F.lit(1)) / settings.query_block).alias("blocks"))
    walks = (asked.join(shards, "dimension").join(blocks, "dimension")
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.col("blocks")))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
             .select("dimension", "shard", "block", "query_id", "query"))
    graphs = (index.join(blocks, "dimension")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .drop("blocks"))
    kind = dict(asked.dtypes)["query_id"]

    def walk(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "distance"]
        if graph.empty or block.empty:
            return pd.DataFrame({name: [] for name in columns})
        graph = graph.sort_values("node")
        vectors, points = np.stack(graph["vector"]), np.stack(block["query"])
        links, ids = np.stack(graph["links"]), graph["ids"].to_numpy()
        names = block["query_id"].to_numpy()
        out: list[tuple] = []
        for at in range(0, len(points), 250):
            part = points[at:at + 250]
            nodes, _ = beam_search(vectors.astype(np.float32), links, np.flatnonzero(graph["is_start"]),
                                   part.astype(np.float32), settings.beam)
            exact = np.sqrt(_squared(vectors[nodes].astype(np.float64), part.astype(np.float64)))
            for query, own, distances in zip(names[at:at + 250], nodes, exact):
                found = sorted((d, i) for n, d in zip(own, distances) if n >= 0 for i in ids[n] if i != query)
                out += [(query, i, d) for d, i in found[:neighbours]]
        return pd.DataFrame(out, columns=columns)

    keys = ("dimension", "shard", "block")
    found = (graphs.groupBy(*keys).cogroup(walks.groupBy(*keys))
             .applyInPandas(walk, f"query_id {kind}, id {kind}, distance double"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "id", "distance"))
