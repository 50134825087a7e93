"""Removes passages that also stand in an earlier document, with suffix arrays of shards.

Every 50-byte string contains an anchor: the 24-byte string in it with the
smallest hash.  Equal strings have equal anchors, so only anchors found in more
than one document matter, and all surroundings of one anchor go to the same
shard.  A shard's suffix array with its common prefixes then shows which
50-byte strings are equal, and in which document each comes first.  Whole copies
of an earlier document need no search: all their strings stand in that one.

Texts are read in batches of rows, named by file and row number, so that what
the shards find goes back to the batch it came from.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.common import write_and_reread
from reviewhouse.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 50                         # bytes that a repeated string has at least
GRAM = 24                           # bytes of an anchor
STARTS = LENGTH - GRAM + 1          # strings of LENGTH bytes around an anchor
AROUND = LENGTH + STARTS - 1        # bytes that those strings cover together
HASH_BYTES = 5
BATCH_ROWS = 512
SHARD_BYTES = 8_000_000             # bytes of text per shard
BORDER = 0xFF                       # never occurs in UTF-8
LAST = np.iinfo(np.int64).max       # stands for a missing doc_id: such documents come last
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number whose multiples spread well over 64 bits
_FACTORS = np.random.default_rng(11).integers(0, 2**63, GRAM.bit_length(), np.uint64) * np.uint64(2) + np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, after their number."""
    data = values.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True) if size else b"", kind)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size, found = 1, values
    while 2 * size <= width:
        found, size = pick(found[:-size], found[size:]), 2 * size
    return pick(found[:len(values) - width + 1], found[width - size:]) if size < width else found


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text given as bytes."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, size, grams, done = text.astype(np.uint64) + np.uint64(1), 1, None, 0
    count = len(text) - GRAM + 1
    for factor in _FACTORS:
        if GRAM & size:  # strings of GRAM bytes are put together from those of a power of two
            part = hashes[done:done + count]
            grams, done = part if grams is None else (grams ^ (grams >> np.uint64(32))) * _MIX + part, done + size
        if 2 * size <= GRAM:
            hashes = hashes[:-size] * factor + hashes[size:]
        size *= 2
    grams = (grams ^ (grams >> np.uint64(32))) * _MIX
    smallest = np.zeros(count + STARTS - 1, np.uint64)
    smallest[STARTS - 1:count] = _sliding(grams, STARTS, np.minimum)
    at = np.flatnonzero(_sliding(smallest, STARTS, np.maximum) == grams)
    return at, grams[at]


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _dealt(batch: str, values: dict[str, np.ndarray], shard: np.ndarray, pack=_pack) -> pa.Table:
    """One row per shard with its share of the values, as bytes."""
    order = np.argsort(shard, kind="stable")
    shards, starts = np.unique(shard[order], return_index=True)
    columns = {name: np.split(v[order], starts[1:]) for name, v in values.items()}
    return pa.table({"shard": pa.array(shards, pa.int64()), "batch": pa.array([batch] * len(shards), pa.string()),
                     **{name: pa.array([pack(v) for v in parts], pa.binary()) for name, parts in columns.items()}})


def _short(hashes: np.ndarray, shards: int) -> np.ndarray:
    """What names a hash within its shard, ``HASH_BYTES`` each.  Rare mix-ups only cost a needless comparison."""
    rest = hashes // np.uint64(shards)
    return rest.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]


def _whole(short: bytes) -> np.ndarray:
    """The numbers that ``_short`` wrote."""
    return np.pad(np.frombuffer(short, np.uint8).reshape(-1, HASH_BYTES), ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64).ravel()


def _copies(rows: DataFrame) -> DataFrame:
    """Per batch, the rows whose text is that of a document with a smaller doc_id."""
    named = rows.where(F.octet_length("text") >= LENGTH).select("batch", "row", "doc", F.md5("text").alias("digest"))
    first = named.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return (named.join(first, "digest").where("doc > first").groupBy("batch").agg(F.collect_list("row").alias("copies")))


def _shared_anchors(rows: DataFrame, shards: int) -> DataFrame:
    """Per batch, the hashes of its anchors that occur in more than one row."""

    def collect(batches):
        for table in batches:
            names = table.column("batch").to_pylist()
            texts = table.column("text")
            borders = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for start, end in zip(borders, borders[1:]):
                if end > start:
                    found = np.concatenate([np.unique(anchors(_bytes_of(t.as_py()))[1]) for t in texts[start:end]])
                    # a hash that two rows of the batch share is listed twice, others once
                    hashes, counts = np.unique(found, return_counts=True)
                    hashes = np.repeat(hashes, np.minimum(counts, 2))
                    yield from _dealt(names[start], {"hashes": _short(hashes, shards)}, hashes % np.uint64(shards),
                                      np.ndarray.tobytes).to_batches()  # hashes don't get shorter

    def select(table: pa.Table) -> pa.Table:
        own = [_whole(b) for b in table.column("hashes").to_pylist()]
        _, place, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        shared = np.split(counts[place] > 1, np.cumsum([len(h) for h in own])[:-1])
        found = [np.unique(h[s]) for h, s in zip(own, shared)]
        return pa.table({"batch": table.column("batch"),
                         "shared": pa.array([_short(h, 1).tobytes() for h in found], pa.binary())}).filter(
            pa.array([len(h) > 0 for h in found]))

    return (rows.select("batch", "text").mapInArrow(collect, "shard long, batch string, hashes binary")
            .groupBy("shard").applyInArrow(select, "batch string, shared binary"))


def _surroundings(rows: DataFrame, shared: DataFrame, shards: int) -> DataFrame:
    """The bytes around every shared anchor, dealt to shards by the anchor's hash.

    Within a batch, equal surroundings are sent only for the smallest doc_id.  For
    the others it is certain that an earlier document has the same bytes.
    """
    kinds = "shard long, batch string, around binary, doc binary, row binary, at binary, sure_row binary, sure_at binary"

    def cut(texts: pa.Table, hashes: pa.Table) -> pa.Table:
        wanted = np.unique(np.concatenate([np.zeros(0, np.uint64),
                                           *(_whole(b) for b in hashes.column("shared").to_pylist() if b)]))
        copies = {row for rows in hashes.column("copies").to_pylist() for row in rows or ()}
        found = []
        for doc, row, text in zip(*(texts.column(c).to_pylist() for c in ("doc", "row", "text"))) if len(wanted) else ():
            if row in copies:
                continue
            data = _bytes_of(text)
            at, own = anchors(data)
            short = _whole(_short(own, shards).tobytes())
            kept = wanted[np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)] == short
            if kept.any():
                at, own = at[kept], own[kept]
                padded = np.full(len(data) + 2 * STARTS, BORDER, np.uint8)
                padded[STARTS - 1:STARTS - 1 + len(data)] = data
                found.append((np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at], np.full(len(at), doc),
                              np.full(len(at), row), at, own))
        if not found:
            return pa.schema([("shard", pa.int64()), ("batch", pa.string())] + [
                (name, pa.binary()) for name in ("around", "doc", "row", "at", "sure_row", "sure_at")]).empty_table()
        around, doc, row, at, own = map(np.concatenate, zip(*found))
        _, same = np.unique(around.view(f"V{AROUND}").ravel(), return_inverse=True)
        first = np.full(same.max() + 1, LAST)
        np.minimum.at(first, same, doc)
        sure = doc > first[same]
        shard, batch = own % np.uint64(shards), texts.column("batch")[0].as_py()
        values = {"around": around, "doc": doc, "row": row, "at": at}
        sent = _dealt(batch, {k: v[~sure] for k, v in values.items()}, shard[~sure])
        # what is certain already travels with the first of the batch's rows
        sure_of = lambda v: pa.array([_pack(v[sure]), *[_pack(v[:0])] * (len(sent) - 1)], pa.binary())
        return sent.append_column("sure_row", sure_of(row)).append_column("sure_at", sure_of(at))

    return rows.select("batch", "doc", "row", "text").groupBy("batch").cogroup(shared.groupBy("batch")).applyInArrow(cut, kinds)


def first_documents(around: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of ``AROUND`` bytes, and each start in them, the smallest doc with the same ``LENGTH`` bytes.

    Also returns which starts have that many bytes of text.
    """
    _, first, same = np.unique(around.view(f"V{AROUND}").ravel(), return_index=True, return_inverse=True)
    smallest = np.full(len(first), LAST)
    np.minimum.at(smallest, same, doc)
    rows = around[first]
    inside = np.cumsum(np.pad(rows == BORDER, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    valid = inside[:, LENGTH:LENGTH + STARTS] == inside[:, :STARTS]
    earliest = np.repeat(smallest[:, None], STARTS, axis=1)
    compared = np.flatnonzero(_may_match(rows))
    if len(compared):
        text = np.full((len(compared), AROUND + 1), BORDER, np.uint8)
        text[:, :-1] = rows[compared]
        text = text.ravel()
        order = suffix_array(text)
        borders = np.zeros(len(text), bool)
        borders[::AROUND + 1] = True
        runs = np.flatnonzero(common_prefixes(text, order, AROUND, borders)[order] < LENGTH)
        found = np.empty(len(text), np.int64)
        found[order] = np.repeat(np.minimum.reduceat(smallest[compared[order // (AROUND + 1)]], runs),
                                 np.diff(np.append(runs, len(order))))
        earliest[compared] = found.reshape(-1, AROUND + 1)[:, :STARTS]
    return earliest[same], valid[same]


def _may_match(rows: np.ndarray) -> np.ndarray:
    """Which of some distinct surroundings can have ``LENGTH`` bytes around their anchor in common with others.

    Those bytes reach at least ``STARTS // 2`` bytes beyond the anchor on one side.
    """
    more, anchor = STARTS // 2, STARTS - 1
    found = np.zeros(len(rows), bool)
    for start, end in ((anchor - more, anchor + GRAM), (anchor, anchor + GRAM + more)):
        part = np.ascontiguousarray(rows[:, start:end]).view(f"V{end - start}").ravel()
        _, same, counts = np.unique(part, return_inverse=True, return_counts=True)
        found |= counts[same] > 1
    return found


def _repeated_starts(surroundings: DataFrame) -> DataFrame:
    """Per batch: row, position of an anchor, and which of the strings around it an earlier document has."""

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [_unpack(b, kind) for b in table.column(name).to_pylist()]
        around, doc = np.concatenate(column("around", np.uint8)).reshape(-1, AROUND), column("doc", np.int64)
        lengths = np.cumsum([len(d) for d in doc])[:-1]
        doc = np.concatenate(doc)
        earliest, valid = first_documents(around, doc)
        repeated = np.split(valid & (earliest < doc[:, None]), lengths)
        rows, ats, bits = [], [], []
        for found, row, at, sure_row, sure_at in zip(repeated, *(column(c, np.int64) for c in ("row", "at", "sure_row", "sure_at"))):
            kept = found.any(1)
            rows.append(_pack(np.concatenate([row[kept], sure_row])))
            ats.append(_pack(np.concatenate([at[kept], sure_at])))
            bits.append(_pack(np.packbits(np.concatenate([found[kept], np.ones((len(sure_row), STARTS), bool)]))))
        return pa.table({"batch": table.column("batch"), "rows": pa.array(rows, pa.binary()), "ats": pa.array(ats, pa.binary()),
                         "starts": pa.array(bits, pa.binary())})

    return surroundings.groupBy("shard").applyInArrow(compare, "batch string, rows binary, ats binary, starts binary")


def mark_repeats(docs: DataFrame, finish, columns: str) -> DataFrame:
    """Apply ``finish(table, removed)`` to batches of ``docs``; ``removed`` has a mask over the bytes of each text.

    A byte is removed if a string of ``LENGTH`` bytes over it also starts in a
    document with a smaller doc_id.  Null texts count as empty; rows with the same
    doc_id are not earlier than each other, and rows without one come last.
    """
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:  # not read from files that number their rows
        docs = write_and_reread(docs, "documents")
        rows = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    rows = rows.withColumn("_batch", F.concat_ws(":", "_file", F.floor(F.col("_row") / BATCH_ROWS).cast("string"))).drop("_file")
    slim = rows.select(F.col("_batch").alias("batch"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                       F.col("_row").alias("row"), F.col("text").cast("string"))
    shards = (docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // SHARD_BYTES + 1
    copies = write_and_reread(_copies(slim), "copies")
    shared = _shared_anchors(slim, shards).unionByName(copies, allowMissingColumns=True)
    found = _repeated_starts(_surroundings(slim, shared, shards)).unionByName(copies, allowMissingColumns=True)

    def apply(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        starts: dict[int, list] = {}
        copies: set[int] = set()
        for rows, ats, bits, whole in zip(*(repeats.column(c).to_pylist() for c in ("rows", "ats", "starts", "copies"))):
            if rows is None:
                copies.update(whole)
                continue
            rows, ats = _unpack(rows, np.int64), _unpack(ats, np.int64)
            bits = np.unpackbits(_unpack(bits, np.uint8), count=len(rows) * STARTS).reshape(-1, STARTS)
            which, offset = np.nonzero(bits)
            where = ats[which] + offset - (STARTS - 1)
            order = np.argsort(rows[which], kind="stable")
            names, borders = np.unique(rows[which][order], return_index=True)
            for name, own in zip(names.tolist(), np.split(where[order], borders[1:])):
                starts.setdefault(name, []).append(own)
        removed = []
        for row, text in zip(texts.column("_row").to_pylist(), texts.column("text").to_pylist()):
            size = len(_bytes_of(text))
            if row in copies:
                removed.append(np.ones(size, bool))
                continue
            change = np.zeros(size + 1, np.int64)
            if row in starts:
                at = np.concatenate(starts[row])
                at = np.unique(at[(at >= 0) & (at + LENGTH <= size)])
                change[at] += 1
                change[at + LENGTH] -= 1
            removed.append(np.cumsum(change[:-1]) > 0)
        return finish(texts, removed)

    return rows.groupBy("_batch").cogroup(found.groupBy("batch")).applyInArrow(apply, columns)


def report_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256."""

    def digest(texts: pa.Table, removed: list[np.ndarray]) -> pa.Table:
        data = [_bytes_of(t) for t in texts.column("text").to_pylist()]
        return pa.table({
            "doc_id": texts.column("doc_id").cast(pa.int64()), "n_bytes": pa.array(map(len, data), pa.int64()),
            "n_removed": pa.array([int(r.sum()) for r in removed], pa.int64()),
            "n_spans": pa.array([int((np.diff(r.astype(np.int8), prepend=0) == 1).sum()) for r in removed], pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(d[~r].tobytes()).hexdigest() for d, r in zip(data, removed)], pa.string())})

    return mark_repeats(docs.select("doc_id", "text"), digest,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated bytes of their texts; letters cut in the middle go too, null texts stay null."""

    def shorten(texts: pa.Table, removed: list[np.ndarray]) -> pa.Table:
        kept = [t if t is None or not r.any() else _bytes_of(t)[~r].tobytes().decode("utf-8", "ignore")
                for t, r in zip(texts.column("text").to_pylist(), removed)]
        place = texts.schema.get_field_index("text")
        return texts.set_column(place, "text", pa.array(kept, pa.string())).drop_columns(["_row", "_batch"])

    return mark_repeats(docs, shorten, docs.schema)
