"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags each word as beginning a secret, inside one or outside, by the word's shape,
the words around it and how much the text looks like a configuration file.  It learns from
the secrets that the patterns find and from random ones of other forms that are put into the same
texts, beside harmless words that look alike.  The surroundings are hidden for half of them, so that
it also knows a secret without the telling name before it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.chain_field import ChainField, fit_chain_field, viterbi
from spendscope.llm.spans import MARKS, SPAN_TYPE, SPANS, WORD, Span, apart, sample_texts, word_span
from spendscope.llm.words import by_slices, once, sums, words_of

KINDS = ("assign", "access", "hex")
FOUND = "learned"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key", "credential", "bearer", "authorization")
WINDOW = 12
# Windows around unusual shapes that one text gives for learning.
WINDOWS = 3
# Windows that a field learns from at most.
LEARNED_WINDOWS = 2000
# Values of each feature: shape, sign before, sign two before, sign after, kind of text, restlessness.
SIZES = [37, 5, 5, 5, 3, 4]
HIDDEN = 4
CAPITALS, SMALL, DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
# Random secrets to learn from, as letters to draw from and shortest and longest length.
FORMS = (
    (SMALL + CAPITALS + DIGITS, 16, 48),
    (SMALL + CAPITALS + DIGITS + "+/-_", 24, 64),
    (CAPITALS + DIGITS, 16, 32),
    (SMALL + DIGITS, 16, 40),
    ("abcdef" + DIGITS, 16, 23),
)
# What may stand before a secret, and words that look like one but are none; # is a digit.
BEFORE = ("", "", "", "key", "key:", "login:", "credential", "bearer", "password is", "use")
HARMLESS = (
    "20##-0#-1#T0#:2#:4#Z", "report_20##_final.pdf", "v#.##.#-beta#", "order-####-##-open", "www.example.com/en/###", "chapter##section#", "IMG_20##0#1#_##.JPG",
    "release-20##.0#", "covid19-related", "/usr/lib/python3.#/site-packages", "ISO-####-1:20##", "(555)-010-####x##", "1##,###,###km",
)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind."""
    found = [Span("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def shape(word: str) -> int:
    """Number of a word's shape, from its length and kinds of characters; 0 for short or plain words."""
    inner = word.strip(MARKS)
    if len(inner) < 12 or not inner.isascii() or "@" in inner or "://" in inner:
        return 0
    digits = sum(c.isdigit() for c in inner)
    upper, lower = any(c.isupper() for c in inner), any(c.islower() for c in inner)
    if not digits or digits == len(inner):
        return 1 + (digits > 0)
    kind = 4 * (not set(inner) <= set("0123456789abcdef")) + 2 * (upper and lower) + (not inner.isalnum())
    return 3 + 8 * min(3, (len(inner) - 12) // 8) + kind


def sign(word: str) -> int:
    """What a word says about the next: 1 a name of secrets, 2 an assignment, 3 both, 0 nothing."""
    inner = word.lower()
    return int(any(n in inner for n in NAMES)) + 2 * inner.endswith(("=", ":", "=>"))


def restlessness(word: str) -> int:
    """How often a word changes between capitals, small letters, digits and signs: 0 seldom to 3 nearly always."""
    kinds = ["A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else "-" for c in word.strip(MARKS)]
    return min(3, 7 * sum(a != b for a, b in pairwise(kinds)) // len(kinds))


def with_planted_word(text: str, random: np.random.Generator) -> tuple[str, list[Span]]:
    """``text`` with a random secret or a harmless word put between two of its words, and the secret's span."""
    places = [m.end() for m in WORD.finditer(text)] or [len(text)]
    at = places[int(random.integers(len(places)))]
    if random.random() < 0.5:
        word = re.sub("#", lambda _: str(random.integers(10)), HARMLESS[int(random.integers(len(HARMLESS)))])
        return f"{text[:at]} {word}{text[at:]}", []
    letters, least, most = FORMS[int(random.integers(len(FORMS)))]
    word = "".join(random.choice(list(letters), int(random.integers(least, most + 1))))
    before = f"{text[:at]} {BEFORE[int(random.integers(len(BEFORE)))]} "
    return f"{before}{word}{text[at:]}", [Span("", len(before), len(before) + len(word))]


class TextFeatures(NamedTuple):
    """Features of each word, and where texts begin."""

    values: np.ndarray
    offsets: np.ndarray


def text_features(texts: pa.Array) -> TextFeatures:
    """Features of all words of non-null texts, computed once for each distinct word."""
    words = words_of(texts)
    distinct = words.distinct.to_pylist()
    known = [shape(w) if len(w) >= 12 else 0 for w in distinct]
    shapes = np.array(known, np.int8)[words.index]
    restless = np.array([restlessness(w) if s else 0 for w, s in zip(distinct, known, strict=True)], np.int8)[words.index]
    signs = np.array([sign(w) for w in distinct], np.int8)[words.index]
    values = np.zeros((len(shapes), len(SIZES)), np.int8)
    values[:, 0], values[:, 5] = shapes, restless
    values[1:, 1], values[2:, 2], values[:-1, 3] = signs[:-1], signs[:-2], signs[1:]
    firsts = words.offsets[:-1][np.diff(words.offsets) > 0]
    values[firsts, 1] = values[firsts, 2] = 0
    values[np.minimum(firsts + 1, len(values) - 1), 2] = 0
    values[firsts[1:] - 1, 3] = 0
    count = np.diff(words.offsets)
    part = sums((signs >= 2).astype(np.int64), words.offsets) / np.maximum(count, 1)
    values[:, 4] = np.repeat(np.digitize(part, (0.02, 0.1)), count)
    return TextFeatures(values, words.offsets)


def fit_secret_field(texts: Sequence[str]) -> ChainField:
    """Learn from the pattern spans of ``texts`` and from planted words, in windows of words around unusual shapes."""
    random, rows, tags = np.random.default_rng(5), [], []
    for whole in texts:
        text, planted = with_planted_word(whole, random)
        values, _ = text_features(pa.array([text], pa.string()))
        places = [m.span() for m in WORD.finditer(text)]
        secret = planted + [Span("", *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] + [s for s in pattern_spans(text) if s.kind != "assign"]
        inside = np.array([bool(secret) and any(a < s.end and b > s.start for s in secret) for a, b in places], np.int64)
        labels = inside + (inside & np.concatenate([[0], inside[:-1]])) if len(inside) else inside
        for centre in {*random.permutation(np.flatnonzero(values[:, 0] > 0))[:WINDOWS].tolist(), int(random.integers(0, len(places) + 1))}:
            first = max(0, min(centre - WINDOW // 2, len(places) - WINDOW))
            if len(places) - first >= WINDOW:
                window = values[first : first + WINDOW].copy()
                if random.random() < 0.5:
                    window[:, 1:4] = HIDDEN
                rows.append(window)
                tags.append(labels[first : first + WINDOW])
    features, labels = np.array(rows, np.int64).reshape(-1, WINDOW, len(SIZES)), np.array(tags, np.int64).reshape(-1, WINDOW)
    chosen = random.permutation(len(labels))[:LEARNED_WINDOWS]
    return fit_chain_field(features[chosen], labels[chosen], SIZES, 3)


def tag_words(field: ChainField, features: TextFeatures) -> np.ndarray:
    """Best label of each word: 0 outside, 1 beginning, 2 inside.

    A word that stays outside whatever surrounds it parts the sequence without changing the
    best labelling, so only the words between such ones go through the search.
    """
    lead = lambda w: (w[:, 1:] - w[:, :1]).max(axis=1)
    reach = sum(max(0.0, lead(w).max()) for w in field.weights[1:5]) + 2 * (field.steps.max() - field.steps.min())
    open_word = np.add.outer(lead(field.weights[0]), lead(field.weights[5])) + reach >= 0
    open_at = np.flatnonzero(open_word[features.values[:, 0], features.values[:, 5]])
    labels = np.zeros(len(features.values), np.int64)
    if len(open_at):
        text = np.searchsorted(features.offsets, open_at, side="right")
        begins = np.flatnonzero((np.diff(open_at, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0))
        scores = field.scores(features.values[open_at].astype(np.int64))
        labels[open_at] = viterbi(field, scores, begins)
    return labels


def learned_spans(text: str, labels: np.ndarray) -> list[Span]:
    """The spans of a text's words that are tagged as secrets."""
    places, found, at = [m.span() for m in WORD.finditer(text)], [], 0
    while at < len(labels):
        if labels[at]:
            last = at
            while last + 1 < len(labels) and labels[last + 1] == 2:
                last += 1
            found.append(word_span(text, places, at, last, FOUND))
            at = last
        at += 1
    return [s for s in found if s.end > s.start]


def find_secrets(df: DataFrame, field: ChainField, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``df`` with the spans of secrets in each whole text, by start.

    Their kinds are those of the patterns and ``learned`` for what the field adds; learned spans
    overlap no others.  A null or empty text has none.  A column of ``df`` named as ``spans`` is
    replaced.
    """

    def search(texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        labels = tag_words(field, features)
        tagged = sums(labels, features.offsets)
        rows = []
        for number, whole in enumerate(texts.to_pylist()):
            known = pattern_spans(whole)
            if tagged[number]:
                more = learned_spans(whole, labels[features.offsets[number] : features.offsets[number + 1]])
                known = sorted([*known, *apart(more, known)], key=lambda s: s.start)
            rows.append([s._asdict() for s in known])
        return pa.array(rows, SPAN_TYPE)

    @once
    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return by_slices(texts, search, SPAN_TYPE)

    return df.withColumn(spans, found(F.col(text)))


def learn_secrets(df: DataFrame, text: str = "text") -> ChainField:
    """A field that has learned from a sample of the texts of ``df``."""
    words = ("password", "secret", "token", "api_key", "AKIA")
    signs = F.greatest(*[F.col(text).contains(w) for w in words])
    return fit_secret_field(sample_texts(df, text, signs))


def redact(df: DataFrame, spans: str = "secrets", text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``df`` with each of the ``spans`` in ``text`` replaced by ``mask``; overlapping spans become one."""

    @once
    @F.arrow_udf("string")
    def masked(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for whole, found in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
            parts, at = [], 0
            for span in found or []:
                if span["start"] >= at:
                    parts += [whole[at : span["start"]], mask]
                at = max(at, span["end"])
            rows.append(whole if whole is None or not parts else "".join([*parts, whole[at:]]))
        return pa.array(rows, pa.string())

    return df.withColumn(text, F.when(F.size(spans) > 0, masked(F.col(text), F.col(spans))).otherwise(F.col(text)))
