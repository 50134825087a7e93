"""Finds near-duplicate documents with Order MinHash.

A document's shingles of five words are numbered by occurrence.  Each hash
function picks the two smallest and keeps them in the order in which they stand in the
text, so that texts agree only if they share passages in the same order, which follows
their edit similarity.  Documents that agree in a band of such sketches are candidates, and
a banded alignment of their words decides.

A band that many documents share is not expanded into all pairs.  Its members
are first compared with the band's first and last text, in an order that is the
same everywhere, and groups form by following links.  What a band then still holds
in different groups is compared across those groups, so that no link is lost.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.common import BoundedCache, write_and_reread
from reviewhouse.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, SKETCHES_PER_BAND = 12, 2
CACHED_WORDS = 400_000
BLOCK = 256     # texts of one band compared together
BLOCK_LETTERS = 10_000_000  # and their letters

_RANDOM = np.random.default_rng(7)
_SEEDS, _FACTORS = (_RANDOM.integers(0, 2**63, (BANDS * SKETCHES_PER_BAND, 1), np.uint64) * np.uint64(2) + np.uint64(1)
                    for _ in range(2))
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number whose multiples spread well over 64 bits


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE_WORDS`` words (one of all words if there are fewer), made distinct by occurrence."""
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    hashes = np.zeros(count, np.uint64)
    for at in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX + words[at:at + count]
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    if not new.all():
        places = np.arange(count)
        hashes[order] += (places - np.maximum.accumulate(np.where(new, places, 0))).astype(np.uint64) * _SEEDS[0]
    return hashes


def bands(words: np.ndarray) -> np.ndarray:
    """One hash per band of Order MinHash sketches; equal in both texts if the band's sketches agree."""
    found = shingles(words)
    order = (found ^ _SEEDS) * _FACTORS
    order ^= order >> np.uint64(32)
    rows = np.arange(len(order))
    one = order.argmin(1)
    order[rows, one] = np.iinfo(np.uint64).max
    two = order.argmin(1)
    first, second = found[np.minimum(one, two)], found[np.maximum(one, two)]
    sketch = ((first ^ (first >> np.uint64(31))) * _MIX + second) * _FACTORS[:, 0]
    return np.bitwise_xor.reduce((sketch ^ (sketch >> np.uint64(30))).reshape(BANDS, -1) * _SEEDS[:SKETCHES_PER_BAND, 0],
                                 axis=1).view(np.int64)


def edit_distance(a: list, b: list, limit: int) -> int:
    """Edits that turn ``a`` into ``b``, or ``limit`` + 1 if more than ``limit`` are needed.

    Only the band of the alignment table within ``limit`` of its diagonal is
    computed.  One column of the band is held in the bits of two whole numbers,
    which say where its values rise and fall.
    """
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    if len(a) <= limit:  # the band covers the table's whole height
        return min(_full_distance(a, b) if a else len(b), limit + 1)
    width = 2 * limit + 1
    mask, top = (1 << width) - 1, 1 << (width - 1)
    places: dict = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    rise, fall, distance = mask ^ ((1 << limit) - 1), 0, limit
    along = top >> 1
    for at, word in enumerate(b):
        shift = at - limit
        here = places.get(word, 0)
        here = (here >> shift if shift >= 0 else here << -shift) & mask
        flat = (((here & rise) + rise) ^ rise | here | fall) & mask
        up, down = fall | mask & ~(flat | rise), flat & rise
        if at < len(a) - limit:
            distance += not flat & top
        else:  # the band has reached the last row and follows it
            distance += bool(up & along) - bool(down & along)
            along >>= 1
        rise, fall = down | mask & ~(flat >> 1 | up), flat >> 1 & up
    return min(distance, limit + 1)


def _full_distance(a: list, b: list) -> int:
    """Edit distance by the same bit-wise columns over the whole height of the table."""
    mask, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    places: dict = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    rise, fall, distance = mask, 0, len(a)
    for word in b:
        here = places.get(word, 0)
        flat = (((here & rise) + rise) ^ rise | here | fall) & mask
        up, down = fall | mask & ~(flat | rise), flat & rise
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & mask, (down << 1) & mask
        rise, fall = down | mask & ~(flat | up), flat & up
    return distance


def similar(a: str, b: str) -> bool:
    """Whether the word edit similarity of two texts (1 - edits / words of the longer) is at least ``SIMILARITY``."""
    a, b = a.split(), b.split()
    limit = int((1 - SIMILARITY) * max(len(a), len(b)) + 1e-9)
    if max(len(a), len(b)) - (Counter(a) & Counter(b)).total() > limit:
        return False
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    end = 0
    while end < shorter - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    width = 16  # most copies differ in few words: try narrow bands first
    while width < limit:
        if edit_distance(a, b, width) <= width:
            return True
        width *= 4
    return edit_distance(a, b, limit) <= limit


def _sketches(docs: DataFrame) -> DataFrame:
    """doc_id, key (a digest of the text) and bands of every row."""

    @F.pandas_udf("array<long>")
    def sketch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: bands(np.fromiter(map(_WORDS.__getitem__, text.split()), np.uint64))
                         if text and not text.isspace() else np.zeros(0, np.int64))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", F.md5(text).alias("key"), sketch(text).alias("bands"))


_WORDS = BoundedCache(lambda word: xxhash.xxh3_64_intdigest(word), CACHED_WORDS)


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (src, dst) whose texts are similar."""

    @F.pandas_udf("boolean")
    def aligned(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)

    with_texts = (pairs.join(texts.select(F.col("key").alias("src"), F.col("text").alias("a")), "src")
                  .join(texts.select(F.col("key").alias("dst"), F.col("text").alias("b")), "dst"))
    return write_and_reread(with_texts.where(aligned("a", "b")).select("src", "dst"), "links")


def _word_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Dense ids of the words of all texts, made distinct by occurrence, and how many each text has."""
    found = []
    for text in texts:
        words = np.sort(np.fromiter(map(_WORDS.__getitem__, text.split()), np.uint64))
        start = np.append(True, words[1:] != words[:-1])[:len(words)]
        places = np.arange(len(words))
        nth = places - np.maximum.accumulate(np.where(start, places, 0))
        found.append(words + nth.astype(np.uint64) * _MIX)
    return np.unique(np.concatenate(found), return_inverse=True)[1], np.array(list(map(len, found)))


def link_groups(one: pd.DataFrame, two: pd.DataFrame, place: int) -> list[tuple[str, str]]:
    """Links between texts of ``one`` and ``two`` (key, group, bands, text) that join groups not joined before.

    Texts that have too few words in common can't be similar, and those that
    share an earlier band than that at ``place`` meet there.  The others are
    aligned, unless links found before have joined their groups already.
    """
    bands, other_bands = (np.stack(side["bands"])[:, :place] for side in (one, two))
    keys, texts, other_keys, other_texts = (side[name].to_numpy() for side in (one, two) for name in ("key", "text"))
    names = pd.factorize(pd.concat([one["group"], two["group"]]))[0]
    groups, other_groups = names[:len(one)].copy(), names[len(one):].copy()
    words, sizes = _word_sets([*texts, *other_texts])
    starts = np.cumsum(sizes) - sizes
    others, other_sizes, other_starts = words[starts[len(one)]:], sizes[len(one):], starts[len(one):] - starts[len(one)]
    has, found = np.zeros(words.max() + 1, bool), []
    for row in range(len(one)):
        own = words[starts[row]:starts[row] + sizes[row]]
        has[own] = True
        common = np.add.reduceat(has[others], other_starts, dtype=np.int64)  # every text in a band has words
        has[own] = False
        longer = np.maximum(sizes[row], other_sizes)
        near = (longer - common <= (1 - SIMILARITY) * longer + 1e-9) & (other_groups != groups[row])
        near &= ~(other_bands == bands[row]).any(1)
        for at in np.flatnonzero(near):
            if other_groups[at] != groups[row] and similar(texts[row], other_texts[at]):
                found.append((keys[row], other_keys[at]))
                joined = other_groups[at]
                groups[groups == joined] = groups[row]
                other_groups[other_groups == joined] = groups[row]
    return found


def _links_across_groups(candidates: DataFrame, groups: DataFrame, texts: DataFrame, bands: DataFrame) -> DataFrame:
    """Links (src, dst) between texts that share a band but no group, without those that hold an end of the band.

    The texts of a band are dealt to parts of bounded size, and every two parts
    meet in a task.  It returns fewer links than it has texts, however many are similar.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, two = (rows[rows["part"] == rows[side].iloc[0]] for side in ("one", "two"))
        return pd.DataFrame(link_groups(one, two, rows["place"].iloc[0]), columns=["src", "dst"], dtype=object)

    band = ["place", "band"]
    apart = (candidates.where("key != low and key != high").join(groups.withColumnRenamed("node", "key"), "key", "left")
             .select(*band, "key", F.coalesce("component", "key").alias("group")))
    sized = texts.select("key", "text", F.length("text").alias("letters"))
    mixed = (apart.join(sized.select("key", "letters"), "key").groupBy(*band)
             .agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("letters") / BLOCK_LETTERS)).cast("int").alias("parts"),
                  F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least < most").select(*band, "parts"))
    dealt = (apart.join(mixed, band).join(sized.select("key", "text"), "key").join(bands, "key")
             .withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other")))
    return write_and_reread(dealt.groupBy(*band, "one", "two").applyInPandas(compare, "src string, dst string"), "links")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, group_id, key (digest of the text) and component (key that names the group) for every row of ``docs``.

    Documents with the same group_id, the smallest doc_id among them, are copies
    of each other or linked by word edit similarity of at least ``SIMILARITY``.
    Two texts that share four fifths of their shingles meet in a band with a
    probability above 0.99.  Null texts count as empty, and all texts without a
    word but equal characters form one group.  Repeated rows and doc_ids are
    kept, each with its own text's group.
    """
    sketches = write_and_reread(_sketches(docs), "sketches")
    distinct = sketches.groupBy("key").agg(F.first("bands").alias("bands"))
    members = distinct.select("key", F.posexplode("bands").alias("place", "band"))
    ends = (members.groupBy("place", "band").agg(F.min("key").alias("low"), F.max("key").alias("high"))
            .where("low < high"))
    candidates = write_and_reread(members.join(ends, ["place", "band"]).select("place", "band", "key", "low", "high"),
                                  "candidates")

    pairs = (candidates.select(F.explode(F.array(F.struct(F.col("key").alias("src"), F.col("low").alias("dst")),
                                                 F.struct(F.col("high").alias("src"), F.col("key").alias("dst")))).alias("p"))
             .select("p.src", "p.dst").where("src != dst").distinct())
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("key")).distinct()
    texts = write_and_reread(
        docs.select(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("key"), "text")
        .join(wanted, "key").dropDuplicates(["key"]), "candidate-texts")

    # First one pair per text; the others are only needed where that leaves two groups apart.
    first = write_and_reread(pairs.groupBy("src").agg(F.min("dst").alias("dst")), "first-pairs")
    links = _links(first, texts)
    groups = connected_components(links).select("node", "component")
    label = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
    rest = (pairs.join(first, ["src", "dst"], "left_anti").join(label("src"), "src", "left").join(label("dst"), "dst", "left")
            .where(~F.coalesce(F.col("src_group") == F.col("dst_group"), F.lit(False))).select("src", "dst"))
    for find_more in (lambda: _links(rest, texts), lambda: _links_across_groups(candidates, groups, texts, distinct)):
        more = find_more()
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links).select("node", "component")

    labelled = sketches.select("doc_id", "key").join(groups.withColumnRenamed("node", "key"), "key", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "key"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    return labelled.join(smallest, "component").select("doc_id", "group_id", "key", "component")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id."""
    groups = write_and_reread(group_near_duplicates(docs), "groups")
    name = lambda doc_id, key: F.concat_ws(":", doc_id.cast("string"), key)
    kept = groups.groupBy("group_id", "component").agg(F.min(F.struct("doc_id", "key")).alias("k"))
    kept = kept.select(name(F.col("k.doc_id"), F.col("k.key")).alias("_row_name"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # repeated rows have the same name, and the join has already brought them together
    return (docs.withColumn("_row_name", name(F.col("doc_id"), F.md5(text))).join(kept, "_row_name", "left_semi")
            .dropDuplicates(["_row_name"]).select(*docs.columns))
