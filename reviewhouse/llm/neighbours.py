"""Approximate nearest neighbours with balanced posting lists.

Vectors are clustered around centroids, and each cluster is a posting list.
Vectors near a border stand in several lists.  The lists are laid end to end and
cut into shards of equal size, so a long list lies in several of them.  The
centroids fit in memory, where a neighbour graph over them finds the lists
closest to a vector.  A query reads all lists whose centroid is not much farther
away than the nearest one, however many these are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import bounded_sample, write_and_reread

LIST_ROWS = 256         # distinct vectors per posting list aimed at
MAX_LISTS = 4096        # bounds the centroids in memory; beyond it lists grow and are split
SAMPLE_PER_LIST = 32    # vectors per list that the centroids are fitted on
SHARD_ROWS = 16384      # stored vectors, and queries, that are searched together at most
REPLICAS = 4            # lists that a vector near borders may stand in
BORDER = 1.15           # such a list's centroid is at most this much farther than the nearest
PROBE = 1.5             # a query reads lists whose centroid is at most this much farther than the nearest
LEAST_READ = 8000       # and at least as many lists as hold this many rows
DEGREE, BEAM = 24, 64   # neighbours of a centroid in the graph, and candidates kept while searching it
TOGETHER = 64           # queries whose distances are in memory at once


class CentroidGraph:
    """Finds the centroids nearest to many vectors at once by walking a neighbour graph."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.squares = (centroids ** 2).sum(1)
        n = len(centroids)
        apart = self.squares[:, None] + self.squares - 2 * centroids @ centroids.T
        self.links = np.argsort(apart, axis=1, kind="stable")[:, :min(DEGREE, n)]
        self.entries = np.arange(0, n, max(1, n // BEAM))[:BEAM]

    def distances(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.einsum("nd,nkd->nk", vectors, self.centroids[nodes])
        return np.maximum((vectors ** 2).sum(1)[:, None] + self.squares[nodes] - 2 * products, 0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``BEAM`` centroids per vector, nearest first, with their distances."""
        beam = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        far = self.distances(vectors, beam)
        order = np.argsort(far, axis=1, kind="stable")
        beam, far = np.take_along_axis(beam, order, 1), np.take_along_axis(far, order, 1)
        expanded = 0
        while True:
            # expand the front of the beam until it no longer changes
            front = self.links[beam[:, :8]].reshape(len(vectors), -1)
            nodes = np.concatenate([beam, front], axis=1)
            away = np.concatenate([far, self.distances(vectors, front)], axis=1)
            order = np.argsort(nodes, axis=1, kind="stable")
            nodes, away = np.take_along_axis(nodes, order, 1), np.take_along_axis(away, order, 1)
            away[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :min(BEAM, len(self.centroids))]
            nodes, away = np.take_along_axis(nodes, order, 1), np.take_along_axis(away, order, 1)
            same = nodes.shape == beam.shape and (nodes[:, :8] == beam[:, :8]).all()
            beam, far, expanded = nodes, away, expanded + 1
            if same or expanded > len(self.centroids):
                return beam, np.sqrt(far)

    def all_nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every centroid per vector, nearest first, with their distances."""
        far = np.maximum((vectors ** 2).sum(1)[:, None] + self.squares - 2 * vectors @ self.centroids.T, 0)
        order = np.argsort(far, axis=1, kind="stable")
        return order, np.sqrt(np.take_along_axis(far, order, 1))


def fit_centroids(vectors: DataFrame, lists: int) -> np.ndarray:
    """Cluster centres of a bounded sample of the vectors."""
    sample = bounded_sample(vectors, "vec_id", lists * SAMPLE_PER_LIST).select(array_to_vector("v").alias("features"))
    return np.array(KMeans(k=lists, seed=1, maxIter=10, initSteps=1).fit(sample).clusterCenters())


def _store(vectors: DataFrame, graph) -> DataFrame:
    """One row per vector and list that it stands in."""

    def choose(batches):
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start:start + 512]
                lists, far = graph.value.nearest(np.stack(part["v"]))
                taken = (far <= BORDER * far[:, :1]) & np.isfinite(far)
                taken[:, REPLICAS:] = False
                taken[:, 0] = True
                rows, columns = np.nonzero(taken)
                yield part.iloc[rows].assign(list=lists[rows, columns])

    schema = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes) + ", list int"
    return vectors.mapInPandas(choose, schema)


def lists_to_read(graph: CentroidGraph, vectors: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which lists (columns) each query vector (rows) reads."""

    def wanted(lists, far):
        read_before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
        return (far <= PROBE * far[:, :1]) | (read_before < LEAST_READ)

    lists, far = graph.nearest(vectors)
    taken = wanted(lists, far)
    if (taken[:, -1] | np.isinf(far[:, -1])).any():  # more lists than the beam holds may be near enough
        lists, far = graph.all_nearest(vectors)
        taken = wanted(lists, far)
    read = np.zeros((len(vectors), len(sizes)), bool)
    np.put_along_axis(read, lists, taken, axis=1)
    return read


def _ask(queries: DataFrame, graph, sizes: np.ndarray, first: np.ndarray, last: np.ndarray) -> DataFrame:
    """One row per query and shard that it visits, with the lists that it reads there."""

    def choose(batches):
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start:start + 512]
                shards: dict[tuple[int, int], list[int]] = {}
                for row, at in zip(*np.nonzero(lists_to_read(graph.value, np.stack(part["v"]), sizes))):
                    for shard in range(first[at], last[at] + 1):
                        shards.setdefault((row, shard), []).append(at)
                yield part.iloc[[row for row, _ in shards]].assign(shard=[shard for _, shard in shards], lists=list(shards.values()))

    return queries.select("vec_id", "v").mapInPandas(choose, "vec_id long, v array<double>, shard int, lists array<int>")


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k + 1`` nearest distinct vectors of each query among the rows of its lists, and all as near as the last."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "score": [], "ids": []}, dtype=object)  # lists aren't floats
    found = []
    matrix, names, ids = np.stack(rows["v"]), rows["vec_id"].to_numpy(), rows["ids"].to_numpy()
    squares = (matrix ** 2).sum(1)
    lists, list_of_row = np.unique(rows["list"], return_inverse=True)
    enough = REPLICAS * (k + 1)  # rows that hold k + 1 distinct vectors for certain
    for start in range(0, len(queries), TOGETHER):
        part = queries.iloc[start:start + TOGETHER]
        asked = np.stack(part["v"])
        own = (asked ** 2).sum(1)[:, None]
        read = np.stack([np.isin(lists, wanted) for wanted in part["lists"]])
        rough = np.where(read[:, list_of_row], own + squares - 2 * asked @ matrix.T, np.inf)
        last = np.partition(rough, enough - 1, axis=1)[:, enough - 1:enough] if len(rows) > enough else np.inf
        # products round differently from differences, so rows within that error stay until their exact distance is known
        near = (rough <= last + 1e-12 * len(matrix[0]) * (own + squares.max())) & np.isfinite(rough)
        for query_id, v, at in zip(part["vec_id"], asked, near):
            at = np.flatnonzero(at)
            at = at[np.unique(names[at], return_index=True)[1]]
            far = np.sqrt(((matrix[at] - v) ** 2).sum(1))
            if len(far) > k:
                # the query's own row may be among the nearest, and equal distances at the end must all stay
                closest = far <= np.partition(far, k)[k]
                at, far = at[closest], far[closest]
            found.append(pd.DataFrame({"query_id": query_id, "score": far, "ids": ids[at]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query about its ``k`` nearest other vectors: query_id, rank, vec_id, score (Euclidean distance).

    ``vectors`` holds vec_id and v; only vectors with equally many dimensions are
    compared.  Equal vectors are indexed once, with their smallest ids, which
    is all that a result can show of them.  Distances are exact and ties go to
    the smaller vec_id; only the choice of lists is approximate.  A query with
    fewer than ``k`` others gets them all; an empty table gives an empty result.
    """
    among_equals = Window.partitionBy("v").orderBy("vec_id")
    distinct = write_and_reread(
        vectors.withColumn("n", F.row_number().over(among_equals)).where(F.col("n") <= k + 1)
        .groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("ids")), "vectors")
    found = distinct.select(F.col("vec_id").alias("query_id"), F.lit(0.0).alias("score"), "ids").limit(0)
    for length in distinct.groupBy(F.size("v").alias("dims")).count().collect():  # usually there is one
        same = F.size("v") == length["dims"]
        found = found.unionByName(_search(distinct.where(same), vectors.where(is_query & same), length["dims"], length["count"], k))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))  # replicas are found in several shards
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(distinct: DataFrame, queries: DataFrame, dims: int, count: int, k: int) -> DataFrame:
    """query_id, score and ids of the nearest among equally long vectors, from every shard that a query visits."""
    lists = min(MAX_LISTS, count // LIST_ROWS)
    centroids = fit_centroids(distinct, lists) if lists > 1 else np.zeros((1, dims))
    graph = distinct.sparkSession.sparkContext.broadcast(CentroidGraph(centroids))

    stored = write_and_reread(_store(distinct, graph), "posting-lists")
    sizes = _rows_per(stored, "list", len(centroids))
    total = max(1, int(sizes.sum()))
    shards = -(-total // SHARD_ROWS)
    shard_rows = -(-total // shards)
    starts = np.cumsum(sizes) - sizes
    asked = write_and_reread(_ask(queries, graph, sizes, starts // shard_rows,
                                  (starts + sizes - 1) // shard_rows), "asked-shards")
    # Many queries of a shard are split into groups, each of which reads the whole shard.
    groups = -(-_rows_per(asked, "shard", shards) // SHARD_ROWS)
    of = lambda values, key: F.element_at(F.lit(np.maximum(1, values).tolist()), F.col(key) + 1)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    place = F.element_at(F.lit(starts.tolist()), F.col("list") + 1) + deal(of(sizes, "list"))
    stored = (stored.withColumn("shard", F.floor(place / shard_rows).cast("int"))
              .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), of(groups, "shard").cast("long") - 1))))
    asked = asked.withColumn("group", deal(of(groups, "shard")).cast("long"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return search_shard(queries, rows, k)

    return (asked.groupBy("shard", "group").cogroup(stored.groupBy("shard", "group"))
             .applyInPandas(search, "query_id long, score double, ids array<long>"))


def _rows_per(rows: DataFrame, key: str, values: int) -> np.ndarray:
    sizes = np.zeros(values, np.int64)
    for row in rows.groupBy(key).count().collect():
        sizes[row[key]] = row["count"]
    return sizes
