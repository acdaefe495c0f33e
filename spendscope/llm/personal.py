"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

The field labels words by their shape and surroundings.  Besides the links between
neighbouring words, all words of a document that are the same, or hold the same digits, are
linked to one shared node, however many and far apart they are; belief propagation makes their
labels agree.  So a number that one place presents as a phone is also known wherever it stands bare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.spans import MARKS, SPAN_TYPE, SPANS, WORD, Span, apart, sample_texts, word_span
from spendscope.llm.words import by_slices, once, sums, words_of

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

SHAPES, AROUND = 40, 6
ROUNDS = 8
# Chance of a label from which a word counts as personal data.
SURE = 0.9
# A link between like words multiplies the odds that they share a label by up to this.
LIKE = 20.0


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, looked for around each @ so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield Span("email", start, match.end())
            done = match.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start."""
    found = list(_emails(text)) if "@" in text else []
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split("."))]
    digits = lambda m: NOT_DIGIT.sub("", m[0])
    found += [Span("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits(m)) <= 19 and luhn(d)]
    return found + [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else found


def shape(word: str) -> int:
    """Number of a word's shape; 0 for words that hold neither enough digits nor an @."""
    inner = word.strip(MARKS + "+-")
    if "@" in inner:
        return 1 + ("." in inner.rpartition("@")[2])
    digits = NOT_DIGIT.sub("", inner)
    if len(digits) < 3 or any(c.isalpha() for c in inner):
        return 3 if word[:1] == "+" and digits else 0
    if inner.count(".") == 3:
        return 4
    if 13 <= len(digits) <= 19:
        return 5 + luhn(digits)
    return 7 + min(len(digits), 15) + 16 * (len(digits) != len(inner))


def surroundings(word: str) -> int:
    """What a word says about its neighbour: a dialling code, digits in brackets, other digits, a label such as ``tel:``, or nothing."""
    if re.match(r"\+[0-9]", word):
        return 1
    if re.match(r"\([0-9]+\)", word):
        return 2
    if any(c.isdigit() for c in word):
        return 3
    return 4 if word.endswith(":") else 0


class Field(NamedTuple):
    """Chances of each label by shape, word before and word after, and how far neighbours' labels attract."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    chain: np.ndarray


class Marked(NamedTuple):
    """The words of some texts that have a shape: features, text, place in it, and what they are like."""

    shape: np.ndarray
    before: np.ndarray
    after: np.ndarray
    text: np.ndarray
    place: np.ndarray
    like: np.ndarray


def marked_words(texts: pa.Array) -> Marked:
    """The words of non-null texts whose shape may be personal data."""
    words = words_of(texts)
    distinct = words.distinct.to_pylist()
    telling = [i for i, w in enumerate(distinct) if "@" in w or not w.isalpha() and any(c.isdigit() for c in w)]
    shapes, around, like = np.zeros((3, len(distinct)), np.int64)
    around[[i for i, w in enumerate(distinct) if w[-1] == ":"]] = 4
    names: dict[str, int] = {}
    for i in telling:
        word = distinct[i]
        shapes[i], around[i] = shape(word), surroundings(word)
        like[i] = names.setdefault(NOT_DIGIT.sub("", word) if "@" not in word else word.strip(MARKS).lower(), len(names))
    at = np.flatnonzero(shapes[words.index] > 0)
    text = np.searchsorted(words.offsets, at, side="right") - 1
    inside = lambda near: np.where((near >= words.offsets[text]) & (near < words.offsets[text + 1]), around[words.index[np.clip(near, 0, max(0, len(words.index) - 1))]], 5)
    own = words.index[at]
    return Marked(shapes[own], inside(at - 1), inside(at + 1), text, at - words.offsets[text], like[own])


def _beside(words: Marked) -> np.ndarray:
    """Words whose next one is marked too."""
    return np.flatnonzero((np.diff(words.text) == 0) & (np.diff(words.place) == 1))


def _alike(words: Marked) -> tuple[np.ndarray, np.ndarray]:
    """The words that have their like in their text, group by group, and the number of each one's group."""
    order = np.lexsort((words.place, words.like, words.text))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(words.text[order]) != 0) | (np.diff(words.like[order]) != 0)
    group = np.cumsum(first) - 1
    several = np.bincount(group, minlength=1)[group] > 1
    return order[several], np.unique(group[several], return_inverse=True)[1]


def _from_others(shown: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each row and column of ``shown``, the most that another row of its group has there."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    most = np.maximum.reduceat(shown, starts)[group]
    top = shown == most
    shared = np.add.reduceat(top, starts, dtype=np.int64)[group] > 1
    second = np.maximum.reduceat(np.where(top, -np.inf, shown), starts)[group]
    return np.where(top & ~shared, second, most)


def beliefs(field: Field, words: Marked) -> np.ndarray:
    """Chance of each label for each word after some rounds of loopy belief propagation.

    A group of like words passes on the strongest sign of each label that any of them shows.
    Places that show nothing are silent, so they don't outvote the one that does.
    """
    own = field.own[words.shape] * field.before[words.before] * field.after[words.after]
    own /= own.sum(axis=1, keepdims=True)
    a = _beside(words)
    b = a + 1
    alike, group = _alike(words)
    labels = own.shape[1]
    like = np.ones((labels, labels)) + (LIKE - 1) * np.eye(labels)
    share = lambda t: t / t.sum(axis=1, keepdims=True)
    ahead, back = np.full((2, len(a), labels), 1.0 / labels)
    told = np.full((len(alike), labels), 1.0 / labels)
    now = own
    for _ in range(ROUNDS if len(a) or len(alike) else 0):
        new_ahead, new_back = share(now[a] / back @ field.chain), share(now[b] / ahead @ field.chain.T)
        if len(alike):
            shown = np.log(now[alike] / told)
            others = np.maximum(_from_others(shown - shown[:, :1], group), 0)
            told = (told + share(share(np.exp(others - others.max(axis=1, keepdims=True))) @ like)) / 2
        ahead, back = (ahead + new_ahead) / 2, (back + new_back) / 2
        sent = np.zeros_like(own)
        np.add.at(sent, b, np.log(ahead))
        np.add.at(sent, a, np.log(back))
        sent[alike] += np.log(told)
        power = np.log(own) + sent
        power = np.exp(power - power.max(axis=1, keepdims=True))
        now = np.maximum(power / power.sum(axis=1, keepdims=True), 1e-12)
    return now


def fit_personal_field(texts: Sequence[str]) -> Field:
    """Learn each factor of the field on its own from the pattern spans of ``texts``."""
    labels = len(KINDS) + 1
    own, before, after, chain = np.full((SHAPES, labels), 0.02), np.ones((AROUND, labels)), np.ones((AROUND, labels)), np.ones((labels, labels))
    own[:, 0] = 1.0
    for text in texts:
        words, spans = marked_words(pa.array([text], pa.string())), pattern_spans(text)
        places = [m.span() for m in WORD.finditer(text)] if len(words.place) else []
        label = np.array([next((1 + KINDS.index(s.kind) for s in spans if places[p][0] < s.end and places[p][1] > s.start), 0) for p in words.place], np.int64)
        for table, values in ((own, words.shape), (before, words.before), (after, words.after)):
            np.add.at(table, (values, label), 1)
        beside = _beside(words)
        np.add.at(chain, (label[beside], label[beside + 1]), 1)
    rows = lambda t: t / t.sum(axis=1, keepdims=True)
    share = before.sum(axis=0) / before.sum()
    pull = chain / chain.sum() / np.outer(chain.sum(axis=1), chain.sum(axis=0)) * chain.sum() ** 2
    return Field(rows(own), np.sqrt(rows(before) / share), np.sqrt(rows(after) / share), np.clip(pull, 0.05, LIKE))


def _joined(places: list[int], labels: list[int]) -> list[tuple[int, int, int]]:
    """First word, last word and label of what is tagged; a phone number may take several words."""
    found: list[tuple[int, int, int]] = []
    phone = 1 + KINDS.index("phone")
    for place, label in zip(places, labels, strict=True):
        if label == phone and found and found[-1][1:] == (place - 1, phone):
            found[-1] = (found[-1][0], place, phone)
        elif label:
            found.append((place, place, label))
    return found


def find_personal_data(df: DataFrame, field: Field, text: str = "text", spans: str = "personal") -> DataFrame:
    """``df`` with the spans of personal data in each whole text, by kind, then start.

    Those that the field adds follow those of the patterns, with kinds such as ``phone+``, and
    overlap none of them.  A null or empty text has none.  A column of ``df`` named as
    ``spans`` is replaced.
    """

    def search(texts: pa.Array) -> pa.Array:
        words = marked_words(texts)
        chances = beliefs(field, words)
        label = np.where(chances.max(axis=1) >= SURE, chances.argmax(axis=1), 0) if len(chances) else np.zeros(0, np.int64)
        starts = np.searchsorted(words.text, np.arange(len(texts) + 1))
        tagged = sums(label, starts)
        rows = []
        for number, whole in enumerate(texts.to_pylist()):
            found = pattern_spans(whole)
            if tagged[number]:
                places = [m.span() for m in WORD.finditer(whole)]
                own = slice(starts[number], starts[number + 1])
                more = [word_span(whole, places, first, last, f"{KINDS[k - 1]}+") for first, last, k in _joined(words.place[own].tolist(), label[own].tolist())]
                found += sorted(apart(more, found), key=lambda s: (KINDS.index(s.kind[:-1]), s.start))
            rows.append([s._asdict() for s in found])
        return pa.array(rows, SPAN_TYPE)

    @once
    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return by_slices(texts, search, SPAN_TYPE)

    return df.withColumn(spans, found(F.col(text)))


def learn_personal_data(df: DataFrame, text: str = "text") -> Field:
    """A field that has learned from a sample of the texts of ``df``."""
    return fit_personal_field(sample_texts(df, text, F.col(text).contains("@") | F.col(text).contains("+")))
