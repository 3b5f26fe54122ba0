"""Approximate nearest neighbours by inner product.

Vectors are dealt over shards.  Each shard gets a hierarchical navigable
small-world graph: every vector is linked to near ones, and ever fewer vectors
stand on the higher levels, where a search starts.  A graph is stored as flat
arrays in one row.  Every query searches every shard, in blocks of queries, and
the shard results are merged.

Equal vectors are one node of the graph.  A node carries the smallest ids of its
copies, one more than a result is long: further copies can't be among the
nearest, since that many equal ones come first.

Vectors of different lengths are added a component that gives them one length
and leaves products with queries as they are, so the largest inner product is
also the smallest distance, which the graph needs.

Defined results: vectors that are null, zero, or hold null, infinite or NaN
components take no part, nor do null ids.  A query is compared with vectors of
its own size.  Repeated rows count once; if an id has several vectors, each is
searched and the best score of a pair counts.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logatlas.sources.storage import freeze
from logatlas.sources.tables import read_table

LINKS = 16  # per vector and level; twice as many on the lowest
BUILD_WIDTH = 60  # vectors kept in view while linking
SEARCH_WIDTH = 100  # and while searching
MIN_SHARDS = 8
VECTORS_PER_SHARD = 200_000
QUERIES_PER_BLOCK = 20_000
TASKS_PER_SHARD = 4  # so that few shards share a task

GRAPH = "size int, shard int, ids array<array<bigint>>, vectors binary, links binary, levels array<int>"
FOUND = "query_id bigint, vec_id bigint, score double"


class Graph:
    """A small-world graph over `vectors`, all of one length.  Vectors are sorted
    by level, highest first: level k holds the first `levels[k]`, entered at 0."""

    def __init__(self, vectors: np.ndarray, levels: list[int], links: np.ndarray | None = None):
        self.vectors, self.levels = vectors, levels
        widths = [2 * LINKS, *[LINKS] * (len(levels) - 1)]
        if links is None:
            links = np.full(sum(n * w for n, w in zip(levels, widths)), -1, dtype=np.int32)
        self.links = links
        bounds = np.cumsum([0, *(n * w for n, w in zip(levels, widths))])
        self._of_level = [links[a:b].reshape(-1, w) for (a, b), w in zip(pairwise(bounds), widths)]
        self._seen = np.zeros(len(vectors), dtype=np.int64)
        self._search = 0

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        draws = -np.log(1 - np.random.default_rng(len(vectors)).random(len(vectors))) / math.log(LINKS)
        tops = np.sort(draws.astype(int))[::-1]
        graph = cls(vectors, [int((tops >= k).sum()) for k in range(tops[0] + 1)])
        for node in range(1, len(vectors)):
            graph._insert(node, int(tops[node]))
        return graph

    def _near(self, query: np.ndarray, start: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """The `width` nearest vectors that a walk from `start` finds, nearest first."""
        self._search += 1
        seen, links, vectors = self._seen, self._of_level[level], self.vectors
        seen[start] = self._search
        best = [(float(s), n) for s, n in zip(vectors[start] @ query, start)]
        open_ = [(-s, n) for s, n in best]
        heapq.heapify(best)
        heapq.heapify(open_)
        while open_:
            score, node = heapq.heappop(open_)
            if len(best) >= width and -score < best[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[seen[near] != self._search]
            seen[near] = self._search
            for s, n in zip((vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (s, n))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, n))
                else:
                    continue
                heapq.heappush(open_, (-s, n))
        return sorted(best, reverse=True)

    def _choose(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Of the vectors `found`, those nearer to the new one than to each other,
        so that links lead in all directions; then the nearest of the rest."""
        nodes = [n for _, n in found]
        between = (self.vectors[nodes] @ self.vectors[nodes].T).tolist()
        chosen: list[int] = []
        for k, (score, _) in enumerate(found):
            if len(chosen) < most and all(between[k][c] < score for c in chosen):
                chosen.append(k)
        rest = [k for k in range(len(nodes)) if k not in set(chosen)]
        return [nodes[k] for k in (chosen + rest)[:most]]

    def _insert(self, node: int, top: int) -> None:
        query, start = self.vectors[node], [0]
        for level in range(len(self.levels) - 1, -1, -1):
            if level > top:
                start = [self._near(query, start, level, 1)[0][1]]
                continue
            found = self._near(query, start, level, BUILD_WIDTH)
            links = self._of_level[level]
            chosen = self._choose(found, LINKS)
            links[node, : len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = node
                else:  # full: choose anew among its links and the new vector
                    near = [*links[other].tolist(), node]
                    scores = (self.vectors[near] @ self.vectors[other]).tolist()
                    links[other] = self._choose(sorted(zip(scores, near), reverse=True), links.shape[1])
            start = [n for _, n in found]

    def nearest(self, query: np.ndarray, count: int) -> list[int]:
        start = [0]
        for level in range(len(self.levels) - 1, 0, -1):
            start = [self._near(query, start, level, 1)[0][1]]
        return [n for _, n in self._near(query, start, 0, max(SEARCH_WIDTH, count))][:count]


def _of_one_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a component added that makes them equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)]).astype(np.float32)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(rows["embedding"].tolist(), dtype=np.float64)
    graph = Graph.build(_of_one_length(vectors))
    return pd.DataFrame([{
        "size": rows["size"].iloc[0], "shard": rows["shard"].iloc[0], "ids": rows["ids"].tolist(),
        "vectors": vectors.tobytes(), "links": graph.links.tobytes(), "levels": graph.levels,
    }])


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_graphs(vectors: DataFrame, count: int) -> DataFrame:
    """One row of `GRAPH` per shard of `vectors(vec_id, embedding)`, for results of `count` rows."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = freeze(
        vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= count + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    shards = max(MIN_SHARDS, math.ceil(nodes.count() / VECTORS_PER_SHARD))
    dealt = nodes.select("embedding", "ids", F.size("embedding").alias("size"),
                         F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"))
    # A shard is much work for few bytes: named partition counts keep small shuffles spread out.
    dealt = dealt.repartition(TASKS_PER_SHARD * shards, "size", "shard")
    return dealt.groupBy("size", "shard").applyInPandas(_build_shard, GRAPH)


def search_graphs(graphs: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` nearest found for each of
    `queries(query_id, embedding)`, without the query's own id, ties by smaller id."""

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        for row in graph.itertuples():
            vectors = np.frombuffer(row.vectors, dtype=np.float64).reshape(-1, row.size)
            shard = Graph(_of_one_length(vectors), list(row.levels), np.frombuffer(row.links, dtype=np.int32))
            for query_id, query in zip(block["query_id"].tolist(), block["embedding"]):
                query = np.asarray(query, dtype=np.float64)
                found = shard.nearest(np.append(query, 0).astype(np.float32), count + 1)
                pairs = [(-float(score), int(i)) for n, score in zip(found, (vectors[found] * query).sum(axis=1)) for i in row.ids[n]]
                out += [(query_id, i, -score) for score, i in heapq.nsmallest(count, (p for p in pairs if p[1] != query_id))]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    blocks = math.ceil(queries.count() / QUERIES_PER_BLOCK) or 1
    places = graphs.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    asked = queries.select("query_id", "embedding", F.size("embedding").alias("size"),
                           F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.join(places, "size").withColumn("shard", F.explode("shards")).drop("shards")
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["size", "shard", "block"]
    tasks = max(1, TASKS_PER_SHARD * blocks * graphs.count())
    spread, asked = spread.repartition(tasks, *keys), asked.repartition(tasks, *keys)
    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """Search `vectors(vec_id, embedding)` for the nearest of each row that
    satisfies the condition `queries`."""
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    valid = valid.select(F.col("vec_id").cast("bigint"), "embedding").distinct()
    graphs = freeze(build_graphs(valid, count))
    return search_graphs(graphs, valid.where(queries).withColumnRenamed("vec_id", "query_id"), count)


def run_nearest_neighbours(spark: SparkSession, base: str, every: int = 20) -> DataFrame:
    """The 20 nearest neighbours, among all vectors under `base`, of those whose id
    is divisible by `every`."""
    return nearest_neighbours(read_table(spark, base, "embeddings"), F.col("vec_id") % every == 0)
