"""Byte-level BPE by dynamic programming over prefixes.

Byte-pair encoding has a useful property: for every prefix of a byte string
there is exactly one token that can end a valid encoding of that prefix.  The
encoder stores that last token for each prefix.  The ids of the whole string
follow by walking back from its end, appended bytes extend the table without
touching it, and after an edit only the prefixes from the edit on change.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.common import BoundedCache

# The published split pattern of the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_WORDS = 800_000


class PrefixEncoder:
    """Encodes single pieces with a rank table (bytes to id, lower ids merge first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int]] = {}  # the merge that makes a token; absent for single bytes
        for token in sorted(self.tokens):
            text = self.tokens[token]
            for cut in range(1, len(text)):
                left, right = ranks.get(text[:cut]), ranks.get(text[cut:])
                if left is not None and right is not None and max(left, right) < token and self._stays(left, right, token):
                    self.halves[token] = left, right
                    break
        self.endings = ahocorasick.Automaton()  # finds every token that ends at a position
        for text, token in ranks.items():
            self.endings.add_word(text.decode("latin-1"), (token, len(text)))
        self.endings.make_automaton()

    def _stays(self, left: int, right: int, below: float = float("inf")) -> bool:
        """Whether merging leaves a token border between the two, looking only at merges before ``below``.

        The merges that built both tokens are undone latest first.  If the two
        parts then facing each other have a merge that comes earlier than the
        one just undone, encoding would have merged across the border.
        """
        tokens, ranks, halves = self.tokens, self.ranks, self.halves
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < below:
                return False
            if left in halves and (left > right or right not in halves):
                below, left = left, halves[left][1]
            elif right in halves:
                # at equal rank the leftmost merge happens first
                below, right = right + 1, halves[right][0]
            else:
                return True

    def extend(self, text: bytes, last: list[int], start: int, settled=None) -> None:
        """Fill ``last[i]`` (the last token of ``text[:i]``) for the prefixes longer than ``start``."""
        pairs, filled = self.pairs, start
        for at, (token, length) in self.endings.iter(text.decode("latin-1"), max(0, start + 1 - self.longest)):
            if at < filled:
                continue  # this prefix has its token already
            if at + 1 > length:
                pair = last[at + 1 - length], token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) > 1_000_000:
                        pairs.clear()
                    fits = pairs[pair] = self._stays(*pair)
                if not fits:
                    continue
            last.append(token)
            filled = at + 1
            if settled and settled(filled):
                return

    def walk_back(self, text: bytes, last: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode(self, text: bytes) -> list[int]:
        whole = self.ranks.get(text)
        if whole is not None:
            return [whole]
        last = [-1]
        self.extend(text, last, 0)
        return self.walk_back(text, last)


class EditablePiece:
    """A piece whose encoding is kept up to date while its bytes change."""

    def __init__(self, encoder: PrefixEncoder, text: bytes = b""):
        self.encoder, self.text, self.last = encoder, b"", [-1]
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return self.encoder.walk_back(self.text, self.last)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the stored prefixes stay valid."""
        start, self.text = len(self.text), self.text + more
        self.encoder.extend(self.text, self.last, start)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace ``text[start:end]``; prefixes are computed anew only until they agree with the old ones again.

        A prefix's last token depends on at most ``longest`` earlier entries,
        so once that many in a row are as before, the rest is too.
        """
        old, shift = self.last, len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        self.last = old[: start + 1]
        same = 0

        def settled(at: int) -> bool:
            nonlocal same
            before = at - shift
            same = same + 1 if before > end and old[before] == self.last[at] else 0
            return same >= self.encoder.longest

        self.encoder.extend(self.text, self.last, start, settled)
        self.last += old[len(self.last) - shift:]


def read_ranks(lines: str) -> dict[bytes, int]:
    """The rank table of a ``.tiktoken`` file: base64 bytes and id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


class TextCodec:
    """Encodes whole texts by the split pattern and decodes ids; words seen before come from a bounded cache."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = PrefixEncoder(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.word_gap = regex.compile(r"(?<=\S) (?=\S)").split
        self.double_space = regex.compile(r"\s\s").search
        self.piece = BoundedCache(lambda p: " ".join(map(str, self.encoder.encode(p.encode()))), CACHED_WORDS)
        self.spaced = BoundedCache(lambda w: " ".join([self.piece[p] for p in self.split(" " + w)]), CACHED_WORDS)
        self.bytes_of = {str(i): b for i, b in self.encoder.tokens.items()}

    def encode(self, text: str) -> str:
        """The ids, as decimals joined by one space.

        No piece crosses a single space between two words but the space itself,
        which starts the next piece.  So the text is cut there and each word
        with its leading space is encoded once.
        """
        if not text:
            return ""
        first, *rest = self.word_gap(text) if self.double_space(text) else self._plain_words(text)
        # texts that start or end in white space keep it in their first or last word
        return " ".join([" ".join([self.piece[p] for p in self.split(first)]), *map(self.spaced.__getitem__, rest)])

    def _plain_words(self, text: str) -> list[str]:
        body = text.strip(" ")
        if len(body) == len(text):
            return text.split(" ")
        return self.word_gap(text)

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(" "))) if ids else b""


@lru_cache(maxsize=2)
def _codec(lines: str) -> TextCodec:
    return TextCodec(read_ranks(lines))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text of ``docs``.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.  A null text counts
    as empty: no tokens, and the hashes of the empty string.  Repeated rows are
    encoded each; other columns are ignored.
    """
    with open(ranks_path, encoding="ascii") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        codec, rows = _codec(table.value), []
        for text in texts:
            ids = codec.encode(text or "")
            rows.append((ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                         hashlib.sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", encoded("text").alias("e")).select("doc_id", "e.*")
