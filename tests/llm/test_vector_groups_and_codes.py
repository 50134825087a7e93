"""Near-duplicate vectors against all cosines, and codes against plain rounds of k-means."""

import hashlib

import numpy as np
import pytest

from reviewhouse.llm import vector_codes as codes
from reviewhouse.llm import vector_duplicates as duplicates

SCHEMA = "vec_id long, embedding array<double>, label int, dims int"


def _linked(vectors, cosine):
    """n_links and component_id per vec_id, from all cosines."""
    ids, units = np.array(list(vectors)), np.stack([v / np.linalg.norm(v) for v in vectors.values()])
    linked = units @ units.T >= cosine
    component = ids.copy()
    for _ in ids:
        component = np.where(linked, component, ids.max()).min(1)
    return {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(1), component)}


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(duplicates, "CELL_ROWS", 60)
    monkeypatch.setattr(duplicates, "PART_ROWS", 50)


def test_groups_equal_all_cosines(spark, small_cells):
    rng = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(300, 16)))}
    for i in range(300, 500):  # a crowded group and a chain of links
        vectors[i] = vectors[7] * (i - 299) + rng.normal(size=16) * 0.05
    for i in range(500, 520):
        vectors[i] = vectors[i - 1 if i > 500 else 3] + rng.normal(size=16) * 0.2
    for i in range(520, 560):
        vectors[i] = vectors[9]
    rows = [(i, v.tolist(), 0, 1) for i, v in vectors.items()]
    odd = [(900, None, 0, 1), (901, [], 0, 1), (902, [0.0] * 16, 0, 1), (903, [float("nan")] * 16, 0, 1), (904, [None] * 16, None, 1)]
    table = spark.createDataFrame(rows + odd + rows[:1] + [(950, [1.0, 2.0], 0, 1), (951, [1e200, 2e200], 0, 1)], SCHEMA).repartition(5)
    found = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in duplicates.group_near_vectors(table).collect()]
    expected = _linked(vectors, 0.95) | {i: (0, i) for i, *_ in odd} | {950: (1, 950), 951: (1, 950)}
    assert len(found) == len(expected) + 1
    assert {i: (n, c) for i, n, c, _ in found} == expected
    assert all(kept == (i == c) for i, _, c, kept in found)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 0, 1), (None, [0.0], 0, 1)], SCHEMA)
    assert {tuple(r) for r in duplicates.group_near_vectors(table).collect()} == {(1, 0, 1, True), (None, 0, None, True)}
    assert duplicates.group_near_vectors(table.limit(0)).count() == 0
    assert codes.compress(table.where("vec_id = 1")).count() == 0


def test_pairs_meet_once_across_cells():
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    centroids, vectors = unit(rng.normal(size=(20, 32))), unit(rng.normal(size=(4000, 32)))
    # the farthest pairs that still link, in random directions
    across = rng.normal(size=vectors.shape)
    across = unit(across - (across * vectors).sum(1, keepdims=True) * vectors)
    partners = 0.95 * vectors + (1 - 0.95 ** 2) ** 0.5 * across
    near = duplicates.reach(32)
    (own, enters), (other, enters_too) = (duplicates.visited_cells(v, centroids, near) for v in (vectors, partners))
    rows = np.arange(len(vectors))
    met = np.where(own == other, 1, enters[rows, other].astype(int) + enters_too[rows, own])
    assert met.max() == 1 and (own != other).mean() > 0.2
    assert (met == 0).mean() < 1e-3


def _plain_codes(vectors):
    """Codes, errors and codebooks by computing every distance."""
    parts = np.floor(np.array(vectors) * 256).astype(np.int64).reshape(len(vectors), codes.PARTS, -1)
    books = parts[:codes.ENTRIES].transpose(1, 0, 2).copy()
    for turn in range(codes.ROUNDS + 1):
        far = ((parts[:, :, None] - books) ** 2).sum(3)
        code = far.argmin(2)
        if turn < codes.ROUNDS:
            for part, entry in np.ndindex(*books.shape[:2]):
                own = parts[code[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return code, far.min(2).sum(1), hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    # few distinct values make equal entries and equal distances common
    long, short = np.round(rng.normal(size=(700, 48)) * 4) / 256, rng.normal(size=(30, 16)) * 3
    rows = [(i, v.tolist(), i % 3 or None, 1) for i, v in enumerate(long)] + [(1000 + i, v.tolist(), 1, 1) for i, v in enumerate(short)]
    table = spark.createDataFrame(rows + [(5000, None, 1, 1), (5001, [float("inf")] * 48, 1, 1)], SCHEMA).repartition(6)
    found = {r.vec_id: r for r in codes.compress(table).collect()}
    assert len(found) == len(rows)
    per_label = {}
    for start, vectors in ((0, long), (1000, short)):
        plain, errors, digest = _plain_codes(vectors)
        for i, (code, error) in enumerate(zip(plain, errors), start):
            assert (found[i].code, found[i].error, found[i].codebooks_sha256) == (bytes(code.tolist()).hex(), error, digest)
            label = i % 3 or None if i < 1000 else 1
            per_label[label] = per_label.get(label, 0) + error
    assert all(found[i].label_error == per_label[label] for i, _, label, _ in rows)


def test_vectors_of_uneven_length_and_repeated_rows(spark):
    rows = [(1, [0.5] * 18, 1, 1), (1, [0.5] * 18, 1, 1), (None, [1e30] * 18, 1, 1)]
    found = codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "None"]
    assert {r.error for r in found} == {0}


def test_assigning_again_equals_all_distances():
    rng = np.random.default_rng(6)
    for spread in (2, 30, 4000):
        parts, entries = rng.integers(-spread, spread, (3000, 3)), rng.integers(-spread, spread, (40, 3))
        before = rng.integers(0, 40, 3000) if spread == 30 else codes.nearest_entries(parts, entries + 1)[0]
        for got, wanted in zip(codes.reassign(parts, entries, before), codes.nearest_entries(parts, entries)):
            assert (got == wanted).all()
