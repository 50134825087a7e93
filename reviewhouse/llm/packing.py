"""Packs tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces; everything else stays
whole.  What matters for packing is only how many pieces there are of each
length, a table no longer than the sequence.  ``plan_bins`` fills bins from
those counts, and every piece finds its place from its rank among the pieces of
its length.  So the packing is global, yet no task or driver ever holds a list
of pieces.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewhouse.llm.common import BoundedCache, write_and_reread

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
CACHED_WORDS = 800_000


# Words that need no more normalising than lower case: Latin letters, digits and marks, without | as special tokens have it.
_PLAIN = re.compile(r"[\t\n\r -{}~\u00a1-\u012f\u0131-\u024f]*").fullmatch


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones are themselves, others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}


def _plain_encoder(tokenizer_json: str):
    """Encodes plain words as the tokenizer does, only faster; None if the vocabulary has another form.

    A zero byte stands for the end of a word.  The vocabulary lists single bytes
    first, then those at word ends, then merges in order, so its ids are ranks.
    """
    parts = json.loads(tokenizer_json)
    if parts["model"].get("end_of_word_suffix") != "</w>" or parts["pre_tokenizer"]["type"] != "Sequence":
        return None
    letters, special = _byte_letters(), {token["content"] for token in parts["added_tokens"]}
    ranks = {}
    for token, rank in parts["model"]["vocab"].items():
        if token not in special:
            start = token.removesuffix("</w>")
            ranks[bytes(map(letters.__getitem__, start)) + b"\0" * (start != token)] = rank
    encode = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    return lambda word: encode("\0".join([*split(word.lower()), ""]))


@lru_cache(maxsize=2)
def _words(tokenizer_json: str) -> BoundedCache:
    tokenizer, plain = Tokenizer.from_str(tokenizer_json), _plain_encoder(tokenizer_json)

    def ids(word: str) -> bytes:
        found = plain(word) if plain and _PLAIN(word) else tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    return BoundedCache(ids, CACHED_WORDS)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each text (null: empty), end it with token 0 and cut it into pieces of at most ``size`` tokens.

    The tokenizer must drop white space, as word tokenizers do: a text is then
    encoded word by word, and words seen before come from a bounded cache.
    Columns: doc_id, piece, start, length, ids_crc32, and task and nth, which
    number the pieces of one length within a task.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches):
        words, seen, task = _words(tokenizer.value), Counter(), TaskContext.get().partitionId()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = b"".join(map(words.__getitem__, (text or "").split(" "))) + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            table = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
            yield table.astype({"doc_id": "Int64"})

    # ids travel as nullable integers, so that a missing doc_id doesn't turn the others into floats
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def plan_bins(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, list[int]]]:
    """Fill bins of ``size`` from ``counts`` (pieces per length): pairs of how many bins, and what lies in each.

    Best-two-fit: a bin takes the longest piece left and then, again and again,
    the longest that still fits.  If a gap remains, the bin's shortest piece
    goes back if two others fill its room and the gap more tightly.  A filled
    bin is repeated as long as its lengths last, so the work depends on the
    number of lengths and not of pieces.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        free, inside, gap = left.copy(), [], size
        while gap and len(fitting := np.flatnonzero(free[:gap + 1])):
            inside.append(int(fitting[-1]))
            free[inside[-1]] -= 1
            gap -= inside[-1]
        while gap and len(inside) > 1:
            pair = _tightest_pair(free, gap + inside[-1])
            if sum(pair) <= inside[-1]:
                break
            gap += inside[-1] - sum(pair)
            free[inside.pop()] += 1
            for length in pair:
                free[length] -= 1
            inside = sorted([*inside, *pair], reverse=True)
        need = Counter(inside)
        times = min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * times
        plan.append((times, inside))
    return plan


def _tightest_pair(free: np.ndarray, room: int) -> tuple[int, ...]:
    """The two free lengths with the largest sum up to ``room``; empty if no two fit."""
    lengths = np.flatnonzero(free[:room])
    if not len(lengths):
        return ()
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    partner = np.where(at >= 0, lengths[at], 0)
    single = (partner == lengths) & (free[lengths] < 2)  # the same piece can't be taken twice
    partner = np.where(single, np.where(at > 0, lengths[np.maximum(at - 1, 0)], 0), partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] else ()


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document: adds sequence_id and offset to the columns of the pieces.

    Null and empty texts are one end token.  Repeated rows and repeated doc_ids
    are packed each; an empty table gives an empty result.  Sequences are
    gapless from offset 0, and their ids run from 0.
    """
    pieces = write_and_reread(cut_into_pieces(docs, tokenizer_path, size), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    slots, used, sequence = [], Counter(), 0  # a slot: the pieces of one length, from a rank on, in one place of their bins
    for times, inside in plan_bins(counts, size):
        offset = 0
        for length in inside:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots.sort()
    length, rank, first, offset = np.array(slots, np.int64).reshape(-1, 4).T
    keys = length * 2**48 + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        ranks = ranks.to_numpy()
        slot = np.searchsorted(keys, lengths.to_numpy() * 2**48 + ranks, side="right") - 1
        return pd.DataFrame({"sequence_id": first[slot] + ranks - rank[slot], "offset": offset[slot]})

    placed = pieces.join(per_task, ["length", "task"]).withColumn("p", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "p.sequence_id", "p.offset")
