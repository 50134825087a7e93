"""Byte-level BPE and sequence packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewhouse.llm import byte_bpe, packing
from reviewhouse.llm.common import BoundedCache
from reviewhouse.llm.queries import tokenizer_file

PIECES = ["a", "b", " ", "  ", "\n", "'s", "é", "漢", "the", "ing", "123", ".", "!!", "\t", " \n ", "'ll", "x" * 40]


@pytest.fixture(scope="module")
def ranks():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return byte_bpe.read_ranks(file.read())


def test_ids_equal_the_library_and_decode_back(ranks):
    import tiktoken
    library = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_bpe.TextCodec(ranks), random.Random(4)
    for text in ["", " ", "a" * 50_000, *("".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(2000))]:
        ids = codec.encode(text)
        assert ids == " ".join(map(str, library.encode_ordinary(text))), text
        assert codec.decode(ids).decode() == text


def test_appends_and_edits_equal_encoding_anew(ranks):
    encoder, rng = byte_bpe.PrefixEncoder(ranks), random.Random(5)
    for _ in range(200):
        text = "".join(rng.choices(PIECES, k=60)).encode()
        start = rng.randint(0, len(text))
        end = rng.randint(start, min(len(text), start + 9))
        piece = byte_bpe.EditablePiece(encoder, text)
        piece.replace(start, end, b"then")
        piece.append(b"ing")
        assert piece.text == text[:start] + b"then" + text[end:] + b"ing"
        assert piece.ids == encoder.encode(piece.text)


def test_bins_hold_every_piece_once_and_leave_few_gaps():
    rng = np.random.default_rng(6)
    for lengths in (rng.integers(1, 101, 3000), rng.integers(34, 60, 500), np.full(7, 100), np.array([60, 50, 50, 40]), []):
        counts = dict(zip(*np.unique(lengths, return_counts=True)))
        plan = packing.plan_bins(counts, 100)
        assert all(sum(inside) <= 100 for _, inside in plan)
        assert sorted(x for times, inside in plan for x in inside * times) == sorted(lengths)
    assert sum(times for times, _ in packing.plan_bins({60: 1, 50: 2, 40: 1}, 100)) == 2


def test_packed_documents(spark):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["Hello there,  world!\nIt's 42 ÉCOLE", None, "", "word " * 500, "same", "same", "\t x y "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id long, text string, offset string").repartition(3)
    rows, used = packing.pack(docs, path, size=64).collect(), defaultdict(list)
    for row in rows:
        if row.doc_id is not None:
            ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
            assert row.start == 64 * row.piece and (row.length == 64 or row.start + row.length == len(ids))
        used[row.sequence_id].append((row.offset, row.length))
    for places in used.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(docs.limit(0), path).count() == 0
    assert "TOKENIZER_DIR" in os.environ


@pytest.mark.parametrize("letters", ["abcdefghij'st", "aéñÇÜßłŃžʼn.,-’ \n\t", "a|<>endoftxΣσİ2½ªº³漢字", "".join(map(chr, range(1, 0x250)))])
def test_words_are_encoded_as_the_tokenizer_does(letters):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        vocabulary = file.read()
    words, tokenizer, rng = packing._words(vocabulary), Tokenizer.from_str(vocabulary), random.Random(len(letters))
    for _ in range(3000):
        word = "".join(rng.choices(letters, k=rng.randint(0, 14))).replace(" ", "")
        assert words[word] == np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes(), repr(word)


def test_long_words_do_not_fill_the_caches():
    computed = BoundedCache(len, 1000)
    assert [computed["x" * n] for n in (3, 5000, 5000)] == [3, 5000, 5000]
    assert list(computed) == ["xxx"]
