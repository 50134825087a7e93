"""Compresses vectors to one byte per part, with codebooks from ball k-means.

A vector is cut into parts, and each part is named after the nearest entry of its
position's codebook.  Once every part has an entry, few distances are needed to
assign it again.  The parts of an entry lie in a ball around it.  Only entries
less than two radii away are its neighbours.  Parts in the ball's core, closer to the entry than
half the way to any neighbour, are stable and skip all work.  The rest
of the ball falls into rings, and a ring's candidates are the neighbours up to a certain
distance.  All numbers are whole, so these bounds are exact and change no result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import write_and_reread

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 2**26          # components are clipped here, so that sums of squares fit in 64 bits
TOGETHER = 16384       # vectors assigned at once

Codebooks = dict[int, np.ndarray]  # per length of vectors: position, entry, component


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the nearest entry of each part, ties to the first, and its squared distance."""
    best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    for at, entry in enumerate(entries):
        far = ((parts - entry) ** 2).sum(1)
        closer = far < best
        best[closer], code[closer] = far[closer], at
    return code, best


def reassign(parts: np.ndarray, entries: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest_entries`` returns, found from an earlier assignment ``code`` with few distances."""
    code = code.astype(np.int64)
    best = ((parts - entries[code]) ** 2).sum(1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, code, best)
    apart = ((entries[:, None] - entries) ** 2).sum(2)
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]  # each entry's neighbours, nearest first
    apart = np.take_along_axis(apart, order, 1)
    neighbours = (apart <= 4 * radius[:, None]).sum(1)
    # A neighbour can only be as near as the own entry if it lies within twice the distance to that one.
    ball, inside = code.copy(), 4 * best
    outer = np.flatnonzero((neighbours[ball] > 0) & (apart[ball, 0] <= inside)) if len(entries) > 1 else np.zeros(0, np.int64)
    for ring in range(len(entries) - 1):
        if not len(outer):
            break
        candidate = order[ball[outer], ring]
        far = ((parts[outer] - entries[candidate]) ** 2).sum(1)
        closer = (far < best[outer]) | (far == best[outer]) & (candidate < code[outer])
        best[outer[closer]], code[outer[closer]] = far[closer], candidate[closer]
        if ring + 1 < len(entries) - 1:
            outer = outer[(ring + 1 < neighbours[ball[outer]]) & (apart[ball[outer], ring + 1] <= inside[outer])]
    return code, best


def _matrix(column: pa.Array) -> np.ndarray:
    """The whole numbers of equally long vectors, position by position."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int32).reshape(len(rows), PARTS, -1).astype(np.int64)


def _by_length(batch: pa.RecordBatch):
    """Parts of a batch with equally long vectors, of at most ``TOGETHER`` rows."""
    lengths = np.array(batch.column("dims"))
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        for start in range(0, len(rows), TOGETHER):
            yield int(dims), batch.take(pa.array(rows[start:start + TOGETHER]))


def _assign(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vectors`` with each part's nearest entry in ``code`` and the summed squared distances in ``error``."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assign(batches):
        for batch in batches:
            for dims, rows in _by_length(batch):
                matrix, before = _matrix(rows.column("v")), rows.column("code")
                before = None if before.null_count else np.frombuffer(b"".join(before.to_pylist()), np.uint8).reshape(-1, PARTS)
                codes, error = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for part, entries in enumerate(shared.value[dims]):
                    found, far = (nearest_entries(matrix[:, part], entries) if before is None
                                  else reassign(matrix[:, part], entries, before[:, part]))
                    codes[:, part] = found
                    error += far
                columns = {name: rows.column(name) for name in ("vec_id", "label", "dims", "v")}
                yield pa.RecordBatch.from_pydict({**columns, "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                                                  "error": pa.array(error)}, schema=pa.schema(
                    [*(batch.schema.field(name) for name in columns), ("code", pa.binary()), ("error", pa.int64())]))

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(assign, f"vec_id long, label {kinds['label']}, dims int, v binary, code binary, error long")


def _move_entries(assigned: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded down means of their parts; entries without any stay."""

    def add(batches):
        sums = {}
        for batch in batches:
            for dims, rows in _by_length(batch):
                matrix, codes = _matrix(rows.column("v")), np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8)
                total = sums.setdefault(dims, np.zeros((PARTS, ENTRIES, matrix.shape[2] + 1), np.int64))
                places = np.arange(PARTS)[None, :], codes.reshape(-1, PARTS)
                np.add.at(total[:, :, :-1], places, matrix)
                np.add.at(total[:, :, -1], places, 1)
        for dims, total in sums.items():
            yield pa.RecordBatch.from_pydict({"dims": pa.array([dims], pa.int32()), "sums": pa.array([total.ravel()])})

    # a row per task, and per number in a codebook after adding them up
    sums = (assigned.select("dims", "v", "code").mapInArrow(add, "dims int, sums array<long>")
            .select("dims", F.posexplode("sums")).groupBy("dims", "pos").agg(F.sum("col").alias("total")))
    totals = {dims: np.zeros((PARTS, ENTRIES, books.shape[2] + 1), np.int64) for dims, books in codebooks.items()}
    for row in sums.collect():
        totals[row["dims"]].reshape(-1)[row["pos"]] = row["total"]
    moved = {}
    for dims, books in codebooks.items():
        total, n = totals[dims][:, :books.shape[1], :-1], totals[dims][:, :books.shape[1], -1:]
        moved[dims] = np.where(n > 0, total // np.maximum(n, 1), books)
    return moved


def _whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id, label, dims and v (whole numbers as bytes) of the rows with a finite vector."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label") if "label" in table.columns else F.lit(None).cast("int").alias("label")
    rows = (table.select(F.col("vec_id").cast("long"), label, F.col("embedding").cast("array<double>").alias("v"))
            .where((F.size(v) > 0) & finite)
            .withColumn("v", F.transform(v, lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")))
            .withColumn("dims", F.size(v)))

    def as_bytes(batches):
        for batch in batches:
            packed = []
            for row in batch.column("v").to_pylist():
                packed.append(np.array(row + [0] * (-len(row) % PARTS), np.int32).tobytes())
            yield batch.set_column(batch.schema.get_field_index("v"), "v", pa.array(packed, pa.binary()))

    return rows.mapInArrow(as_bytes, f"vec_id long, label {dict(rows.dtypes)['label']}, v binary, dims int")


def compress(table: DataFrame) -> DataFrame:
    """vec_id, code (two hex digits per part), error, label_error and codebooks_sha256 per usable row.

    ``table`` has vec_id, embedding and, if wanted, label.  Components become
    floor(256 * x), clipped at ``LIMIT``.  Codebooks start as the parts of the
    ``ENTRIES`` smallest vec_ids (null last, ties by the vector) and move ``ROUNDS`` times.
    error is the squared distance between a vector and its entries, label_error its sum over the
    rows with an equal label, nulls together, and codebooks_sha256 the digest of
    all entries.  Rows whose vector is null, empty or not finite are left out; repeated ones
    are coded each.  Vectors of another length have codebooks of their own; where
    it is no multiple of ``PARTS``, zeros are added.
    """
    vectors = write_and_reread(_whole_vectors(table), "whole-vectors")
    smallest = Window.partitionBy("dims").orderBy(F.col("vec_id").asc_nulls_last(), "v")
    first = vectors.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= ENTRIES)
    entries: dict[int, list] = {}
    for row in sorted(first.select("dims", "n", "v").collect(), key=lambda r: r["n"]):
        entries.setdefault(row["dims"], []).append(row["v"])
    codebooks = {dims: _matrix(pa.array(rows, pa.binary())).transpose(1, 0, 2) for dims, rows in entries.items()}

    assigned = vectors.withColumn("code", F.lit(None).cast("binary"))
    for _ in range(ROUNDS):
        assigned = write_and_reread(_assign(assigned, codebooks), "assigned-parts")
        codebooks = _move_entries(assigned, codebooks)
    coded = write_and_reread(_assign(assigned, codebooks).drop("v"), "vector-codes")

    digests = {dims: hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest() for dims, books in codebooks.items()}
    digest = F.create_map(*(F.lit(value) for item in digests.items() for value in item)) if digests else F.create_map().cast("map<int,string>")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(per_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest[F.col("dims")].alias("codebooks_sha256")))
