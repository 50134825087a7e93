"""Groups of vectors that point almost the same way.

Spherical k-means divides the directions into cells.  Every vector lives in the
cell of its nearest centroid and visits those other cells whose border is close.
Within a cell, cosines are computed block by block, and only what they amount to
leaves the task: how many links each vector has, and one link per vector that
keeps its group together.  So a group of n copies brings n rows, not n * n.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.common import bounded_sample, write_and_reread
from reviewhouse.llm.vectors import usable_vectors
from reviewhouse.operators.graph import connected_components

COSINE = 0.95
CELL_ROWS = 2048       # vectors per cell aimed at
MAX_CELLS = 4096       # bounds the centroids in memory; beyond it cells grow and are compared in parts
SAMPLE_PER_CELL = 32   # vectors per cell that the centroids are fitted on
PART_ROWS = 4096       # vectors of a cell that meet in one task, from each of two parts
STRIP = 512            # vectors whose cosines are in memory at once
DEVIATIONS = 4         # how far a pair may lie across a border, in standard deviations (see ``reach``)


def reach(dims: int, cosine: float = COSINE, deviations: float = DEVIATIONS) -> float:
    """How close to a cell's border a vector must be to visit it.

    Two unit vectors with the given cosine are d apart.  If their difference has
    a random direction, the part of it across the border has a standard deviation
    of d / sqrt(dims), so that four deviations miss fewer than one link in 10,000.  It
    can't exceed d: links shorter than the reach are never missed, and in few dimensions none is.
    """
    apart = (2 - 2 * cosine) ** 0.5
    return apart * min(1.0, deviations / dims ** 0.5)


def fit_cells(units: DataFrame, cells: int) -> np.ndarray:
    """Unit centroids of spherical k-means on a bounded sample of the unit vectors."""
    sample = bounded_sample(units, "vec_id", cells * SAMPLE_PER_CELL).select(array_to_vector("v").alias("features"))
    model = KMeans(k=cells, seed=1, maxIter=10, initSteps=1, distanceMeasure="cosine").fit(sample)
    centers = np.array(model.clusterCenters())
    return centers / np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-300)


def visited_cells(units: np.ndarray, centroids: np.ndarray, near: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the cells that it enters, its own included.

    Of two neighbouring cells only one sends its vectors to the other, so that a pair
    meets once.  Which one it is alternates, and so no cell has to receive all others.
    """
    cosines = units @ centroids.T
    own = cosines.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    cells = np.arange(len(centroids))
    sends = (own[:, None] < cells) ^ ((own[:, None] + cells) % 2 == 1)
    enters = sends & (cosines[np.arange(len(units)), own][:, None] - cosines <= near * apart[own])
    enters[np.arange(len(units)), own] = True
    return own, enters


def link_parts(rows: pd.DataFrame, others: pd.DataFrame, cosine: float = COSINE) -> pd.DataFrame:
    """vec_id, n_links and other for the vectors that link ``rows`` and ``others``, or ``rows`` among themselves if there are no others.

    Following ``other`` leads from every vector of a linked group to the same one.
    A link to a vector with copies counts once for each of them.
    """
    alone = others.empty
    others = rows if alone else others
    units, across = np.stack(rows["v"]), np.stack(others["v"])
    ids, other_ids = rows["vec_id"].to_numpy(), others["vec_id"].to_numpy()
    linked = np.zeros((len(rows), len(others)), bool)
    links, other_links = np.zeros(len(rows), np.int64), np.zeros(len(others), np.int64)
    for start in range(0, len(rows), STRIP):
        at = slice(start, start + STRIP)
        linked[at] = units[at] @ across.T >= cosine
        if alone:
            linked[at] &= ids[at, None] != ids
        links[at] = linked[at] @ others["copies"].to_numpy()
        if not alone:
            other_links += rows["copies"].to_numpy()[at] @ linked[at]
    first, other_first = np.full(len(rows), -1), np.full(len(others), -1)
    for start in np.flatnonzero(linked.any(1)):
        front = np.array([start]) if first[start] < 0 else np.zeros(0, np.int64)
        while len(front):  # all that can be reached from here, crossing to the others and back
            first[front] = start
            reached = np.flatnonzero(linked[front].any(0) & (other_first < 0))
            other_first[reached] = start
            front = np.flatnonzero(linked[:, reached].any(1) & (first < 0))
    return pd.concat([pd.DataFrame({"vec_id": i[f >= 0], "n_links": n[f >= 0], "other": ids[f[f >= 0]]})
                      for i, n, f in ((ids, links, first), (other_ids, other_links, other_first))])


def _meetings(units: DataFrame, dims: int, count: int, cosine: float) -> DataFrame:
    """One row per vector, cell that it enters and pair of parts that it belongs to there.

    A cell's own vectors are dealt to parts, and its visitors to further ones.
    Every part meets those of the cell's own vectors; visitors don't meet each other.
    """
    cells = min(MAX_CELLS, count // CELL_ROWS)
    centroids = fit_cells(units, cells) if cells > 1 else np.ones((1, dims))
    shared = units.sparkSession.sparkContext.broadcast(centroids)
    near = reach(dims, cosine)

    def enter(batches):
        for batch in batches:
            for start in range(0, len(batch), STRIP):
                part = batch.iloc[start:start + STRIP]
                own, enters = visited_cells(np.stack(part["v"]), shared.value, near)
                yield part.assign(own=own, cells=[np.flatnonzero(row) for row in enters])

    entered = write_and_reread(units.mapInPandas(enter, "vec_id long, copies long, v array<double>, own int, cells array<int>"), "cells")
    entered = entered.withColumn("cell", F.explode("cells")).withColumn("home", F.col("cell") == F.col("own")).drop("own", "cells")
    parts = lambda home: F.ceil(F.count(F.when(home, 1)) / PART_ROWS).cast("int")
    sizes = (entered.groupBy("cell").agg(parts(F.col("home")).alias("homes"), parts(~F.col("home")).alias("visits"))
             .where("homes > 0"))  # one row per cell
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.greatest(n, F.lit(1))).cast("int")
    return (entered.join(F.broadcast(sizes), "cell")
            .withColumn("part", F.when(F.col("home"), deal("homes")).otherwise(F.col("homes") + deal("visits")))
            .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("homes") + F.when(F.col("home"), F.col("visits")).otherwise(0) - 1)))
            .withColumn("one", F.least("part", "met")).withColumn("two", F.greatest("part", "met"))
            .select("vec_id", "copies", "v", F.lit(dims).alias("dims"), "cell", "part", "one", "two"))


def group_near_vectors(table: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``table`` (vec_id, embedding).

    Vectors link if their cosine is at least ``cosine``.  n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable by
    links, and the vector of that id is kept.  ``reach`` says which pairs a cell border may
    hide.  Equal vectors are compared once.  Null, empty, zero and non-finite vectors link
    with nothing; a repeated vec_id counts once, and each of its rows is
    returned.  Only vectors with equally many dimensions are compared.
    """
    vectors = usable_vectors(table, allow_zero=False)
    named = write_and_reread(vectors.select("vec_id", F.md5(F.array_join("v", ",")).alias("key"), "v"), "vectors")
    distinct = named.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    largest = F.array_max(F.transform("v", F.abs))  # divided out first, so that no square overflows
    scaled = distinct.withColumn("v", F.transform("v", lambda x: x / largest))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    units = write_and_reread(scaled.select("vec_id", "copies", F.transform("v", lambda x: x / length).alias("v")), "units")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["part"] == rows["one"]
        if not first.any() or (first.all() and rows["one"].iloc[0] != rows["two"].iloc[0]):
            return pd.DataFrame({"vec_id": [], "n_links": [], "other": []}, dtype=np.int64)  # the other part is empty
        return link_parts(rows[first], rows[~first], cosine)

    found = None
    for row in units.groupBy(F.size("v").alias("dims")).count().collect():  # one row per length of vectors
        meetings = _meetings(units.where(F.size("v") == row["dims"]), row["dims"], row["count"], cosine)
        found = meetings if found is None else found.unionByName(meetings)
    everything = table.select(F.col("vec_id").cast("long"))
    if found is None:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = write_and_reread(found.groupBy("dims", "cell", "one", "two").applyInPandas(link, "vec_id long, n_links long, other long"), "links")
    groups = connected_components(links.select(F.col("vec_id").alias("src"), F.col("other").alias("dst")))
    per_text = (distinct.select("key", "copies", "vec_id")
                .join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n")), "vec_id", "left")
                .join(groups.select(F.col("node").alias("vec_id"), "component"), "vec_id", "left")
                .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component_id")))
    known = named.select("vec_id", "key").join(per_text, "key").drop("key")
    return (everything.join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
