"""Finds e-mail addresses, IP addresses, card and phone numbers in texts.

Strict patterns find the plain forms.  Looser patterns propose further spans
(an address written with "at" and "dot", a number without country code).  For
those, several labelers vote: the shape, lists of known endings and prefixes,
and the words around.  Expectation-maximisation estimates from all votes in the
corpus how reliable each labeler is, without any labels; a logistic classifier
trained on the resulting probabilities then decides each span.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9][A-Za-z0-9._%+-]{0,63} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                        r"(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]{1,63}){1,5}\b", re.I),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w.])"),
    "phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
}
# Words near a span that speak for its kind.
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach)\b", re.I),
    "ip": re.compile(r"\b(?:ip|ipv6|host|server|address|login)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|payment|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|mobile|fax|cell|telefon|téléphone|teléfono)\b", re.I),
}
# Words near a span that speak against personal data.
_AGAINST = re.compile(r"\b(?:isbn|issn|order|invoice|version|part|serial|model|figure|table|page)\b", re.I)
_ENDINGS = {"com", "org", "net", "edu", "gov", "io", "info", "de", "fr", "es", "it", "uk", "eu", "ch", "at", "nl"}
LABELERS = 4


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost, non-overlapping addresses; every ``@`` is looked at once, so long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def base_spans(text: str) -> dict[str, list[Span]]:
    """Spans of the plain forms, by kind."""
    digits = lambda m: re.sub(r"[^0-9]", "", m.group())
    return {
        "email": emails(text),
        "ip": [m.span() for m in _IP.finditer(text)
               if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else [],
    }


def _votes(kind: str, text: str, start: int, end: int) -> tuple[int, ...]:
    """What each labeler says about a proposed span: 1 for, -1 against, 0 nothing."""
    span, around = text[start:end], text[max(0, start - 40):start] + " | " + text[end:end + 40]
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "email":
        shape, known = 1 if re.search(r"[(\[]", span) else -1, 1 if re.split(r"\W+", span.lower().rstrip(")]"))[-1] in _ENDINGS else -1
    elif kind == "ip":
        shape, known = 1, 1 if span[:1] in "2fF" else -1
    elif kind == "card":
        shape, known = 1 if luhn(digits) else -1, 1 if digits[0] in "3456" else -1
    else:
        shape, known = 1 if span.startswith("(") else 0, 1 if digits[0] not in "01" and digits[3] not in "01" else -1
    return shape, known, int(bool(_CONTEXT[kind].search(around))), -int(bool(_AGAINST.search(around)))


def proposals(text: str) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """Further spans from the looser patterns, with the labelers' votes."""
    return [(kind, *m.span(), _votes(kind, text, *m.span()))
            for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with each row of votes are personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  The start, more votes for
    than against, settles which of the two classes is which.
    """
    truth = 1 / (1 + np.exp(-1.5 * votes.sum(1)))
    for _ in range(rounds):
        share = np.clip((truth * counts).sum() / counts.sum(), 0.01, 0.99)
        logs = np.tile(np.log([1 - share, share]), (len(votes), 1))
        for labeler in votes.T:
            for side, weight in enumerate(((1 - truth) * counts, truth * counts)):
                says = np.array([weight[labeler == v].sum() + 1.0 for v in (-1, 0, 1)])
                logs[:, side] += np.log(says / says.sum())[labeler + 1]
        truth = 1 / (1 + np.exp(logs[:, 0] - logs[:, 1]))
    return truth


def train(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> Callable[[str, tuple], bool]:
    """A logistic classifier over kind and votes, fitted to the estimated probabilities by gradient descent."""
    inputs = lambda kind, v: np.concatenate([[kind == k for k in KINDS], v]).astype(float)
    rows = np.array([inputs(k, v) for k, v in zip(kinds, votes)]).reshape(-1, len(KINDS) + LABELERS)
    weights, share = np.concatenate([np.zeros(len(KINDS)), np.ones(LABELERS)]), counts / max(1, counts.sum())
    for _ in range(2000 if len(rows) else 0):
        weights -= rows.T @ (share * (1 / (1 + np.exp(-rows @ weights)) - truth)) + 1e-3 * weights
    return lambda kind, v: bool(inputs(kind, v) @ weights > 0)


def fit(docs: DataFrame) -> Callable[[str, tuple], bool]:
    """Learn from the votes on all proposed spans of ``docs``; only counts per combination of votes are gathered."""

    @F.pandas_udf("array<string>")
    def cast_votes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [f"{kind} {' '.join(map(str, v))}" for kind, _, _, v in proposals(text or "")])

    counted = (docs.select(F.explode(cast_votes(F.col("text").cast("string"))).alias("votes"))
               .groupBy("votes").count().orderBy("votes").collect())
    kinds = np.array([row["votes"].split()[0] for row in counted])
    votes = np.array([row["votes"].split()[1:] for row in counted], int).reshape(-1, LABELERS)
    counts = np.array([row["count"] for row in counted], float)
    return train(votes, kinds, counts, estimate(votes, counts) if len(votes) else np.zeros(0))


def find_spans(text: str | None, accept: Callable[[str, tuple], bool]) -> tuple[dict, dict]:
    """Plain spans and all spans of a text, by kind; accepted proposals never overlap a plain span."""
    text = text or ""
    base = base_spans(text)
    taken = sorted(span for spans in base.values() for span in spans)
    spans = {kind: list(found) for kind, found in base.items()}
    for kind, start, end, votes in proposals(text):
        before = bisect_right(taken, (end - 1, len(text)))
        if accept(kind, votes) and all(e <= start for _, e in taken[max(0, before - len(KINDS)):before]):
            spans[kind].append((start, end))
    return base, {kind: sorted(found) for kind, found in spans.items()}


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def report(docs: DataFrame, accept: Callable[[str, tuple], bool]) -> DataFrame:
    """Per row of ``docs``: doc_id, plain spans per kind (n_email, n_ip, n_card, n_phone), their hash, and all spans.

    Spans are written kind:start:end in code points, by kind and then start,
    joined by commas.  Null and empty texts have none.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, spans = find_spans(text, accept)
            rows.append((*(len(base[kind]) for kind in KINDS), _listed(base), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return docs.select("doc_id", found(F.col("text").cast("string")).alias("f")).select(
        "doc_id", "f.n_email", "f.n_ip", "f.n_card", "f.n_phone", F.sha2("f.base", 256).alias("base_sha256"), "f.spans")


def redact(docs: DataFrame, accept: Callable[[str, tuple], bool]) -> DataFrame:
    """``docs`` with each found span replaced by its kind in angle brackets; null texts stay null."""

    def cleaned(text: str | None) -> str | None:
        if not text:
            return text
        _, spans = find_spans(text, accept)
        parts, free = [], 0
        for start, end, kind in sorted((s, e, kind) for kind, found in spans.items() for s, e in found):
            if start >= free:
                parts += [text[free:start], f"<{kind}>"]
            free = max(free, end)
        return "".join([*parts, text[free:]])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(cleaned)

    return docs.withColumn("text", clean(F.col("text").cast("string")))
