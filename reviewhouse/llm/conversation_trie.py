"""Statistics of the shared beginnings of conversations, from double-array tries.

A conversation is a path of turns.  Paths are sorted and cut into shards, which
thus hold neighbouring paths.  Each shard packs its paths into a trie of two
arrays: from the node in slot s, the turn with the dense id t leads to slot
BASE[s] + t, provided that CHECK there names s.  Walking the arrays counts what
passes each node.

Only nodes on a shard's first or last path can stand in another shard too.  These
few border nodes are merged afterwards; all others are finished in their shard.  So
no beginning, however common, has to fit in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.common import write_and_reread

TURN_BYTES = 24          # of a path: 16 for the digest of a turn, 8 for the length of its text
SHARD_BYTES = 4_000_000  # of paths that one trie holds, unless a single path is longer
TRIES = 64               # places tried for the children of a node before the search moves on for good
_NOTHING = hashlib.sha256().hexdigest()
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")


def turn_paths(turns: DataFrame) -> DataFrame:
    """conv_id and path (binary, ``TURN_BYTES`` per turn) for every conv_id of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by their number, null first; equal numbers by role, then
    the first letters of the text, then its digest.  Null roles and texts count as
    empty, repeated rows each, and rows without conv_id are left out.  One
    conversation's digests must fit in a task, its texts need not.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("start"),
                    F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 16, "0")).alias("key"))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["key"]), "")).alias("path")))


def first_turns(path: Column, turns: Column) -> Column:
    """The first ``turns`` turns of a path, all of it if it has fewer."""
    return path.substr(F.lit(1), (turns * TURN_BYTES).cast("int"))


def later_turns(path: Column, turns: Column) -> Column:
    """What follows the first ``turns`` turns of a path."""
    return path.substr((turns * TURN_BYTES + 1).cast("int"), F.length(path))


class DoubleArray:
    """A trie of sorted distinct paths, given as arrays of dense turn ids.

    ``base`` and ``check`` are its arrays; slot 0 is the root.  ``slots`` holds
    the slot of each node in preorder, ``parents`` the place of its parent there.
    """

    def __init__(self, paths: list[np.ndarray]):
        parents, labels, depths, open_nodes, before = [-1], [0], [0], [0], []
        for path in paths:
            path, shared = path.tolist(), 0
            while shared < min(len(path), len(before)) and path[shared] == before[shared]:
                shared += 1
            del open_nodes[shared + 1:]
            for label in path[shared:]:
                parents.append(open_nodes[-1])
                open_nodes.append(len(labels))
                labels.append(label)
                depths.append(len(open_nodes) - 1)
            before = path
        self.parents, self.depths = np.array(parents), np.array(depths)
        # Turn ids follow the levels of the trie, so that siblings have ids close together and fit in small gaps.
        by_level = np.array(labels)[np.argsort(self.depths, kind="stable")][1:]
        known, first = np.unique(by_level, return_index=True)
        self.ids = np.zeros(int(known.max(initial=0)) + 1, np.int64)
        self.ids[known[np.argsort(first)]] = np.arange(1, len(known) + 1)
        self._pack(self.ids[np.array(labels)])

    def _pack(self, labels: np.ndarray) -> None:
        """Give every node's children the first free slots that lie apart as their turn ids do."""
        count = len(labels)
        children = np.lexsort((labels[1:], self.parents[1:])) + 1
        nodes, starts = np.unique(self.parents[children], return_index=True)
        ends = np.append(starts[1:], len(children)).tolist()
        wanted, children = labels[children].tolist(), children.tolist()
        slots, base, check = [0] * count, {}, {0: -1}
        used, free, spread = bytearray(b"\1"), 1, 1  # where single children, and several, are tried first
        for node, start, end in zip(nodes.tolist(), starts.tolist(), ends):
            own = [label - wanted[start] for label in wanted[start:end]]
            at, tried = (free if len(own) == 1 else max(free, spread)), 0
            while True:
                at = used.find(0, at)
                if at < 0:
                    at = len(used)
                if all(at + step >= len(used) or not used[at + step] for step in own):
                    break
                at, tried = at + 1, tried + 1
                if tried == TRIES:
                    spread = at
            if at + own[-1] >= len(used):
                used.extend(bytes(at + own[-1] + 1 - len(used)))
            base[slots[node]] = at - wanted[start]
            for child, step in zip(children[start:end], own):
                used[at + step], slots[child], check[at + step] = 1, at + step, slots[node]
            free = used.find(0, free)
            free = len(used) if free < 0 else free
        self.slots = np.array(slots)
        self.base, self.check = np.zeros(len(used), np.int64), np.full(len(used), -1)
        self.base[list(base)] = list(base.values())
        self.check[list(check)] = list(check.values())

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Where the given turns lead from the given slots; -1 where the trie has no such turn."""
        ids = np.where(turns < len(self.ids), self.ids[np.minimum(turns, len(self.ids) - 1)], 0)
        there = self.base[slots] + ids
        inside = (ids > 0) & (there > 0) & (there < len(self.check))
        return np.where(inside & (self.check[np.where(inside, there, 0)] == slots), there, -1)


def count_nodes(paths: list[bytes], counts: np.ndarray, members: np.ndarray, ends: list[str], shard: str) -> pa.Table:
    """All nodes of the trie of some sorted distinct paths, with what ``_merge_borders`` needs for the border ones.

    ``counts`` says how many conversations have each path, ``members`` the smallest
    of them, and ``ends`` the digest of them all.
    """
    lengths = np.array([len(path) // TURN_BYTES for path in paths])
    turns = np.frombuffer(b"".join(paths), np.dtype((np.void, TURN_BYTES)))
    _, where, dense = np.unique(turns, return_index=True, return_inverse=True)
    sizes = np.frombuffer(b"".join(paths), ">i8").reshape(-1, 3)[where, 2].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    trie = DoubleArray(np.split(dense, starts[1:]))

    size = len(trie.check)
    n_convs, smallest, text, digests = (np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max),
                                        np.zeros(size, np.int64), np.full(size, _NOTHING, object))
    border, chains = np.zeros(size, bool), ([0], [0])
    at, walking, depth = np.zeros(len(paths), np.int64), np.arange(len(paths)), 0
    levels = []
    while len(walking):
        np.add.at(n_convs, at, counts[walking])
        np.minimum.at(smallest, at, members[walking])
        done = lengths[walking] == depth
        digests[at[done]] = np.array(ends, object)[walking[done]]
        at, walking = at[~done], walking[~done]
        if len(walking):
            turn = dense[starts[walking] + depth]
            at = trie.step(at, turn)
            text[at] = sizes[turn]
            levels.append(np.unique(at))
            for chain, path in zip(chains, (0, len(paths) - 1)):
                chain.extend(at[walking == path].tolist())
        depth += 1
    for chain in chains:
        border[chain] = True

    # Sums over subtrees, from the deepest level up.  What lies below a border node stops there.
    n_children, n_leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for level in reversed(levels):
        level = level[~border[level]]
        n_leaves[level] += n_children[level] == 0
        saved[level] += (n_convs[level] - 1) * text[level]
        above = trie.check[level]
        np.add.at(n_children, above, 1)
        np.add.at(n_leaves, above, n_leaves[level])
        np.add.at(saved, above, saved[level])

    names, chain_rows = {}, []
    for number, (chain, path) in enumerate(zip(chains, (paths[0], paths[-1]))):
        digest = hashlib.md5()
        for place, slot in enumerate(chain):
            digest.update(path[(place - 1) * TURN_BYTES:place * TURN_BYTES] if place else b"")
            counted = slot in names  # a node on both paths brings its figures only once
            names[slot] = digest.copy().digest()
            chain_rows.append((slot, place, number, counted))
    done = np.flatnonzero(~border & (n_convs > 0))
    slots = np.concatenate([done, np.array([row[0] for row in chain_rows], np.int64)])
    fresh = np.concatenate([np.ones(len(done), np.int64), np.array([not row[3] for row in chain_rows], np.int64)])
    depths = np.zeros(size, np.int64)
    depths[trie.slots] = trie.depths
    parent = trie.check[slots]
    inner = (parent >= 0) & ~border[parent]
    long = lambda values, mask=None: pa.array(values, pa.int64(), mask=mask)
    return pa.table({
        "conv_id": long(smallest[slots]), "depth": long(depths[slots]),
        "parent_conv_id": long(smallest[parent], ~inner), "n_convs": long(n_convs[slots] * fresh),
        "n_children": long(n_children[slots] * fresh), "n_leaves": long(n_leaves[slots] * fresh),
        "saved_tokens": long(saved[slots] * fresh), "ends_sha256": pa.array(digests[slots], pa.string()),
        "shard": pa.array([shard] * len(slots), pa.string()),
        "above": pa.array([names.get(p) if not i else None for p, i in zip(parent.tolist(), inner.tolist())], pa.binary()),
        "node": pa.array([None] * len(done) + [names[row[0]] for row in chain_rows], pa.binary()),
        "chain": pa.array([None] * len(done) + [f"{shard}:{row[2]}" for row in chain_rows], pa.string()),
        "size": long(text[slots])})


_SHARD_NODES = f"{_NODES}, shard string, above binary, node binary, chain string, size long"


def _list_members(batches):
    """Rows of equal paths next to each other become one, with their conv_ids as text."""
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
        borders = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]] + [len(paths)]
        runs = list(zip(borders, borders[1:]))
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([paths[start] for start, _ in runs], pa.binary()),
            "conv_id": pa.array([ids[start] for start, _ in runs], pa.int64()),
            "n": pa.array([end - start for start, end in runs], pa.int64()),
            "members": pa.array([",".join(map(str, ids[start:end])) for start, end in runs], pa.string())})


def _trie_builder(shard_bytes: int):
    """What collects sorted paths up to ``shard_bytes`` and yields the nodes of their tries."""

    def build(batches):
        task, shards = TaskContext.get().partitionId(), 0
        paths, counts, members, digests, size = [], [], [], [], 0

        def nodes():
            ends = [digest.hexdigest() for digest in digests]
            return count_nodes(paths, np.array(counts), np.array(members), ends, f"{task}-{shards}").to_batches()

        for batch in batches:
            for path, conv_id, n, listed in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "n", "members"))):
                if paths and paths[-1] == path:
                    counts[-1] += n
                    digests[-1].update(b"," + listed.encode())
                    continue
                if size > shard_bytes:
                    yield from nodes()
                    shards += 1
                    paths, counts, members, digests, size = [], [], [], [], 0
                paths.append(path)
                counts.append(n)
                members.append(conv_id)
                digests.append(hashlib.sha256(listed.encode()))
                size += len(path) + TURN_BYTES
        if paths:
            yield from nodes()

    return build


def _merge_borders(parts: DataFrame) -> DataFrame:
    """The border nodes of all shards, each once with its figures complete: node and the columns of the result.

    Each node's own share is counted on one of the paths that it lies on.  Summed
    from the end of every path, and then over the paths through a node, the shares
    give the sum over its subtree without listing any node's ancestors.
    """
    merged = parts.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("conv_id", "depth", "above", "chain")), F.max("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max(F.when(F.col("ends_sha256") != _NOTHING, F.col("ends_sha256"))).alias("ends_sha256"))
    below = merged.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("more"))
    merged = write_and_reread(
        merged.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")), "border-nodes")
    up = Window.partitionBy("chain").orderBy(F.desc("depth"))
    sums = (parts.select("chain", "node", "depth").join(merged.select("chain", "node", "n_leaves", "saved_tokens"), ["chain", "node"], "left")
            .select("node", *(F.sum(F.coalesce(c, F.lit(0))).over(up).alias(c) for c in ("n_leaves", "saved_tokens")))
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens"))))
    parents = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (merged.drop("n_leaves", "saved_tokens").join(sums, "node").join(parents, "above", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING))))


def prefix_nodes(paths: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (conv_id, path; see ``turn_paths``).

    A beginning of d turns is a node of depth d, and the root has none.  Columns:
    conv_id (the smallest that starts so), depth, parent_conv_id (null at the
    root), n_convs, n_children, n_leaves (in its subtree), saved_tokens (summed
    over its subtree: the bytes of a node's last text for each conversation but
    one) and ends_sha256 (of the sorted conv_ids that end there, comma-joined).
    Null paths count as empty; they end at the root.  An empty table has no nodes.
    """
    paths = write_and_reread(paths.select(F.col("conv_id").cast("long"), F.coalesce("path", F.lit(b"")).alias("path")), "paths")
    # A path that very many conversations have is first shortened to few rows, in as many tasks as it takes.
    listed = write_and_reread(
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_list_members, "path binary, conv_id long, n long, members string"), "listed-paths")
    nodes = write_and_reread(listed.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
                             .mapInArrow(_trie_builder(shard_bytes), _SHARD_NODES), "trie-nodes")
    parts, done = nodes.where("node is not null"), nodes.where("node is null")
    borders = write_and_reread(_merge_borders(parts), "merged-nodes")
    names = [field.split()[0] for field in _NODES.split(", ")]
    # a node right below a border node takes its parent's name from the merged figures
    parents = (parts.select("shard", "node").distinct().join(borders.select("node", F.col("conv_id").alias("parent")), "node")
               .withColumnRenamed("node", "above"))
    hanging = (done.where("above is not null").join(parents, ["shard", "above"]).withColumn("parent_conv_id", F.col("parent")))
    return done.where("above is null").select(*names).unionByName(hanging.select(*names)).unionByName(borders.select(*names))
