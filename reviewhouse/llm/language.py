"""Language identification of whole texts, span by span.

Every word gets a log-probability per language from its character trigrams.
The scripts of its letters narrow which languages are possible at all.  Viterbi
then labels the words of a text, with a penalty for each change of language, so
that single odd words don't break a span while real changes of language show.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.common import LONGEST_CACHED, bounded_sample

TRAINING_ROWS = 4_000       # labelled documents that the trigram counts are taken from, about
SWITCH_PENALTY = 12.0       # natural-log units that a change of language costs
SCRIPT_SHARE = 0.01         # a script belongs to a language if it writes at least this share of its words
WORDS_AT_ONCE = 1_000_000   # words labelled together in one task
CACHED_WORDS = 500_000
UNDETERMINED = "und"

# First code points of the ranges that tell scripts apart; a range ends where the next begins.
SCRIPT_STARTS = {0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
                 0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian",
                 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other",
                 0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other"}
_STARTS, _SCRIPTS = np.array(list(SCRIPT_STARTS)), list(SCRIPT_STARTS.values())
_LETTERS = re.compile(r"[^\W\d_]+")


def script_of(word: str) -> str:
    """Script of the word's first letter."""
    return _SCRIPTS[int(np.searchsorted(_STARTS, ord(word[0]), side="right")) - 1]


def letters_of(chunk: str) -> str:
    """Lower-case letters of a blank-separated chunk."""
    if chunk.isalpha():
        return chunk.lower()
    return "".join(c for c in "".join(_LETTERS.findall(chunk)) if c.isalpha()).lower()


def _trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


class LanguageModel:
    """Trigram log-probabilities and scripts per language, from (lang, kind, item, n) counts."""

    def __init__(self, counts: list[tuple[str, str, str, int]]):
        grams, scripts = defaultdict(Counter), defaultdict(Counter)
        for lang, kind, item, n in counts:
            (grams if kind == "gram" else scripts)[lang][item] += n
        self.languages = sorted(grams)
        vocabulary = sorted(set().union(*grams.values())) if grams else []
        table = np.array([[grams[lang][g] for lang in self.languages] for g in vocabulary], float)
        table = table.reshape(len(vocabulary), len(self.languages)) + 0.5
        totals = table.sum(0) + 0.5 if len(vocabulary) else np.ones(len(self.languages))
        self.grams = {gram: at for at, gram in enumerate(vocabulary)}
        self.log_share = np.log(np.vstack([table, np.full(len(self.languages), 0.5)]) / totals)  # last row: unseen
        written = {s: np.array([scripts[lang][s] >= SCRIPT_SHARE * scripts[lang].total() for lang in self.languages])
                   for s in set().union(*scripts.values())}
        self.narrowed = {s: possible for s, possible in written.items() if possible.any() and not possible.all()}

    def scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, relative to its best one.

        Languages that are not written in the word's script are ruled out.
        """
        grams = [_trigrams(word) for word in words]
        unseen = len(self.grams)
        at = np.array([self.grams.get(gram, unseen) for own in grams for gram in own])
        starts = np.cumsum([0, *map(len, grams[:-1])])
        total = np.add.reduceat(self.log_share[at], starts)
        for row, word in enumerate(words):
            possible = self.narrowed.get("latin" if word[0] < "\u0370" else script_of(word))
            if possible is not None:
                total[row, ~possible] -= 1000.0
        return total - total.max(1, keepdims=True)


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of every word of several texts at once.

    ``scores`` holds the words of all texts one after the other, ``lengths`` how
    many each text has.  All texts take their n-th word in the same step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    n_lang = scores.shape[1]
    came_from = np.zeros(scores.shape, np.uint8 if n_lang < 256 else np.int32)
    best = np.zeros((len(lengths), n_lang))
    own = np.arange(n_lang)
    for step, n in enumerate(alive):
        rows, now = starts[:n] + step, best[:n]
        top = now.argmax(1)
        changed = now[np.arange(n), top][:, None] - penalty
        switch = changed > now
        came_from[rows] = np.where(switch, top[:, None], own)
        best[:n] = np.where(switch, changed, now) + scores[rows]
    labels = np.zeros(len(scores), np.int64)
    state = best.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        rows = starts[:n] + step
        labels[rows] = state[:n]
        state[:n] = came_from[rows, state[:n]]
    return labels


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from text and lang of about ``rows`` labelled documents; rows without either are left out."""
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def count(batches):
        found = Counter()
        for batch in batches:
            chunks = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"]):
                chunks[lang].update(text.split())
            for lang, counted in chunks.items():
                for chunk, n in counted.items():
                    if word := letters_of(chunk):
                        found[lang, "script", script_of(word)] += n
                        for gram in _trigrams(word):
                            found[lang, "gram", gram] += n
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "kind", "item", "n"])

    counts = (bounded_sample(known, "doc_id", rows).mapInPandas(count, "lang string, kind string, item string, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    return LanguageModel([tuple(row) for row in counts.collect()])


class _Labeller:
    """Labels batches of texts; one per task."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows = np.zeros((CACHED_WORDS + 1, len(model.languages)), np.float32)
        self.letters = np.zeros(CACHED_WORDS + 1, np.int32)  # place 0 stands for chunks without a letter
        self.places: dict[str, int] = {}
        self.used = 0

    def learn(self, chunks: list[str]) -> None:
        """Score chunks not seen before."""
        if self.used + len(chunks) > CACHED_WORDS:
            self.places.clear()
            self.used = 0
        words = {chunk: letters_of(chunk) for chunk in chunks}
        self.places |= dict.fromkeys(chunks, 0)
        words = {chunk: word for chunk, word in words.items() if word}
        if words:
            first, self.used = self.used + 1, self.used + len(words)
            self.rows[first:self.used + 1] = self.model.scores(list(words.values()))
            self.letters[first:self.used + 1] = list(map(len, words.values()))
            self.places |= zip(words, range(first, self.used + 1))

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Scores and letters of the text's words."""
        chunks, scores, letters = text.split(), [], []
        for start in range(0, len(chunks), CACHED_WORDS // 2):
            part = chunks[start:start + CACHED_WORDS // 2]
            at = list(map(self.places.get, part))
            if None in at:
                self.learn(list({chunk for chunk, place in zip(part, at) if place is None}))
                at = list(map(self.places.get, part))
                if None in at:  # the cache has just been emptied
                    self.learn(list(set(part) - self.places.keys()))
                    at = list(map(self.places.__getitem__, part))
                for chunk in part:
                    if len(chunk) > LONGEST_CACHED:
                        self.places.pop(chunk, None)
            at = np.array(at)
            at = at[at > 0]
            scores.append(self.rows[at])
            letters.append(self.letters[at])
        return (np.concatenate(scores), np.concatenate(letters)) if scores else (self.rows[:0], self.letters[:0])

    def label(self, texts: list[str]) -> list[tuple[str, float, list]]:
        if not self.model.languages:
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        found = [self.words(text) for text in texts]
        lengths = np.array([len(letters) for _, letters in found])
        labels = viterbi(np.concatenate([s for s, _ in found]), lengths)
        results, names = [], self.model.languages
        for (_, letters), own in zip(found, np.split(labels, np.cumsum(lengths)[:-1])):
            if not len(own):
                results.append((UNDETERMINED, 0.0, []))
                continue
            per_language = np.bincount(own, letters, len(names))
            best = int(per_language.argmax())
            borders = np.flatnonzero(np.diff(own)) + 1
            spans = [{"first_word": int(a), "words": int(b - a), "lang": names[own[a]]}
                     for a, b in zip([0, *borders], [*borders, len(own)])]
            results.append((names[best], float(per_language[best] / per_language.sum()), spans))
        return results


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and spans to doc_id for every row of ``docs``.

    lang_pred is the language with the most letters, score their share of all
    letters, and spans lists runs of words (counted over words with letters) in
    one language.  A null text, or one without a letter, is ``und`` with score 0,
    as is every text if the model has seen no labelled row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, "
                  "spans array<struct<first_word:int,words:int,lang:string>>")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = _Labeller(shared.value)
        for texts in batches:
            results, waiting, size = [], [], 0
            for text in texts:
                waiting.append(text or "")
                size += len(text or "")
                if size > 6 * WORDS_AT_ONCE:
                    results += labeller.label(waiting)
                    waiting, size = [], 0
            results += labeller.label(waiting) if waiting else []
            yield pd.DataFrame(results, columns=["lang_pred", "score", "spans"])

    return docs.select("doc_id", labelled(F.col("text").cast("string")).alias("l")).select("doc_id", "l.*")
