"""Repeated passages, near duplicates and vector searches against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import near_duplicates as near
from reviewhouse.llm import repeats
from reviewhouse.llm.exact_search import top_inner_products
from reviewhouse.llm.neighbours import PROBE, CentroidGraph, lists_to_read, nearest_neighbours
from reviewhouse.llm.suffix_array import common_prefixes, suffix_array
from reviewhouse.llm.vectors import usable_vectors


def test_suffix_arrays_equal_sorting():
    rng = random.Random(2)
    for _ in range(500):
        text = bytes(rng.choices(b"abc\xff"[:rng.randint(1, 4)], k=rng.randint(0, 60)))
        data, order = np.frombuffer(text, np.uint8), sorted(range(len(text)), key=lambda i: text[i:])
        assert list(suffix_array(data)) == order
        if len(text) > 1:
            shared = common_prefixes(data, np.array(order), 100, np.zeros(len(text), bool))
            for a, b in zip(order, order[1:]):
                same = [x == y for x, y in zip(text[a:], text[b:])]
                assert shared[b] == (same + [False]).index(False)


def _without_repeats(docs):
    """doc_id, bytes, removed bytes and kept text, by comparing all 50-byte strings."""
    first = {}
    data = [(i, (t or "").encode()) for i, t in docs]
    for i, text in data:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(i, first.get(text[at:at + 50], i))
    for i, text in data:
        gone = {b for at in range(len(text) - 49) if first[text[at:at + 50]] < i for b in range(at, at + 50)}
        yield i, len(text), len(gone), hashlib.sha256(bytes(c for b, c in enumerate(text) if b not in gone)).hexdigest()


def test_repeated_passages(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))
    shared = [words(20) for _ in range(4)]
    docs = [(i, " ".join(rng.sample([words(15), words(30), *shared], 3))) for i in range(60)]
    docs += [(60, docs[3][1]), (61, None), (62, ""), (63, "z" * 3000), (64, "z" * 49), (65, "z" * 60), (3, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, row int").repartition(3)
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.report_repeats(table).collect()]
    assert sorted(found) == sorted(_without_repeats(docs))
    cut = repeats.remove_repeats(table)
    assert cut.columns == table.columns and cut.count() == len(docs)
    assert cut.where("doc_id = 61").first().text is None and cut.where("doc_id = 60").first().text == ""
    assert repeats.report_repeats(table.limit(0)).count() == 0


def test_edit_distance_within_a_band():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(4)
    for _ in range(2000):
        a = rng.choices("abcd", k=rng.randint(0, 25))
        b = [c for c in a if rng.random() > 0.1] + rng.choices("abcd", k=rng.randint(0, 3))
        for limit in (0, 1, 3, 9):
            assert near.edit_distance(a, b, limit) == min(full(a, b), limit + 1)


def test_near_duplicates(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    base, other = words(300), words(300)
    close = [" ".join(words(1) + base[1:150] + words(1) + base[151:]) for _ in range(30)]
    docs = [(10, " ".join(base)), *((11 + i, t) for i, t in enumerate(close)), (50, " ".join(other)), (51, " ".join(other)),
            (52, " ".join(base[:100] + other[:200])), (60, None), (61, ""), (62, "a b"), (63, "a c"), (50, " ".join(other)),
            (None, " ".join(words(9)))]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, key string")
    groups = {r.doc_id: r.group_id for r in near.group_near_duplicates(table).collect()}
    assert {groups[i] for i in range(10, 41)} == {10}
    assert {i: groups[i] for i in (50, 51, 52, 60, 61, 62, 63)} == {50: 50, 51: 50, 52: 52, 60: 60, 61: 60, 62: 62, 63: 63}
    kept = near.keep_one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 10, 50, 52, 60, 62, 63]
    assert near.group_near_duplicates(table.limit(0)).count() == 0


def test_links_between_texts_of_a_crowded_band(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 20)
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    passage, texts = words(70), []
    for _ in range(60):  # all share the passage, but only the two texts of each pair are near copies
        own = words(30)
        texts += [" ".join(passage + own), " ".join(passage + own[:-1] + words(1))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near.group_near_duplicates(table).collect()}
    assert groups == {i: i - i % 2 for i in range(120)}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist(), i) for i, v in enumerate(rng.normal(0, 1, (1500, 12)) + rng.integers(0, 4, (1500, 1)))]
    rows += [(2000 + i, rows[7][1], i) for i in range(40)]
    rows += [(3000, None, 0), (3100, [], 0), (3200, [float("nan")] * 12, 0), (3300, [None] * 12, 0), (3400, [0.0] * 12, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")


def _ranked(found):
    results = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        results.setdefault(r.query_id, []).append(r.vec_id)
    return results


def test_searches(vectors):
    usable = {r.vec_id: np.array(r.embedding) for r in vectors.where("vec_id < 3000").collect()}
    ids, matrix = np.array(list(usable)), np.stack(list(usable.values()))
    found = _ranked(top_inner_products(usable_vectors(vectors), F.col("vec_id") % 100 == 0, k=5))
    assert found.keys() == {*range(0, 1500, 100), 2000, 3400}
    whole = np.floor(matrix * 64)
    for query in range(0, 1500, 100):
        score = whole @ whole[ids == query][0]
        order = [i for i in ids[np.lexsort((ids, -score))] if i != query][:5]
        assert found[query] == order
    found = _ranked(nearest_neighbours(usable_vectors(vectors, allow_zero=False), F.col("vec_id") % 20 == 0))
    hits = 0
    for query, near_ids in found.items():
        far = np.sqrt(((matrix - usable[query]) ** 2).sum(1))
        hits += len({*[i for i in ids[np.lexsort((ids, far))] if i != query][:10]} & {*near_ids})
    assert len(found) == 77 and hits >= 9 * len(found)
    assert found[2020] == [7, *range(2000, 2009)]


def test_queries_read_every_list_that_is_near_enough():
    rng = np.random.default_rng(9)
    centroids, asked = rng.normal(0, 1, (300, 40)), rng.normal(0, 1, (20, 40))
    far = np.sqrt(((asked[:, None] - centroids) ** 2).sum(2))
    near = far <= PROBE * far.min(1, keepdims=True)
    read = lists_to_read(CentroidGraph(centroids), asked, np.full(300, 3000))
    assert near.sum(1).min() > 64 and (read == near).all()


def test_searches_of_few_vectors(vectors):
    few = usable_vectors(vectors.where("vec_id < 4"))
    assert _ranked(top_inner_products(few, F.col("vec_id") == 0))[0] and len(_ranked(nearest_neighbours(few, F.col("vec_id") == 0))[0]) == 3
    assert top_inner_products(few.limit(0), F.col("vec_id") == 0).count() == nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    rows = [(i, [float(i)] * (2 + i % 3)) for i in range(40)]
    few = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), allow_zero=False)
    found = _ranked(nearest_neighbours(few, F.col("vec_id") % 10 == 0, k=2))
    assert found == {10: [7, 13], 20: [17, 23], 30: [27, 33]}
