"""Language identification from averaged embeddings of hashed subwords.

A text is the mean embedding of all its subwords (runs of 2 to 4 bytes within a word and its
edges), put through a linear softmax.  Embeddings and softmax are trained together by
stochastic gradient descent.  As both steps are linear, a trained model gives each subword a
fixed share of every language's score, and a text is scored by adding up its words.

The best of the learned languages says little about a text in another one, so each language also
knows how common every subword is in it.  A text whose subwords are rarer than in held-back texts of
the language, and as rare as in those of the others, is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.words import by_slices, once, sums, words_of

UNKNOWN = "und"
BUCKETS = 1 << 13
DIMENSION = 16
# Labelled rows that a model learns from, about, and the length in characters up to which a text may be one.
SAMPLE_ROWS = 2000
SAMPLE_LENGTH = 50_000
WORDS_AT_ONCE = 10_000
TOLD = pa.struct([("language", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
# A share of subwords so small that a subword never seen counts as having it.
UNSEEN = 1e-5
# Texts with fewer subwords vary more and have limits of their own.
FEW_SUBWORDS = 200


class LanguageModel(NamedTuple):
    """What each subword bucket adds to the languages' scores, and how common it is in each, as a logarithm.

    Predictions are not to be trusted under the score ``reject_below``, nor where the mean commonness
    is under the language's limit: ``strange_below[0]`` for texts of few subwords, ``[1]`` for others.
    """

    languages: list[str]
    shares: np.ndarray
    bias: np.ndarray
    common: np.ndarray
    reject_below: float
    strange_below: np.ndarray


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of lower-case words, and the number of each word's."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(marked.to_pylist()).encode(), np.uint8).astype(np.uint32)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    code, buckets, owners = letters.copy(), [], []
    owner = np.repeat(np.arange(len(words)), lengths)
    for size in (2, 3, 4):
        code = code[: len(letters) - size + 1] * np.uint32(0x01000193) ^ letters[size - 1 :]
        code = code[: max(0, len(letters) - size + 1)]
        inside = left[: len(code)] >= size
        mixed = (code[inside] ^ (code[inside] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        buckets.append((mixed >> np.uint32(32 - 13)).astype(np.int64))
        owners.append(owner[: len(code)][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(buckets)[order], np.bincount(np.concatenate(owners), minlength=len(words))


def _examples(texts: list[str], random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean subword counts of whole texts and of short passages from them, the text that each row is from, and whether it has few subwords."""
    rows, source, few = [], [], []
    for number, text in enumerate(texts):
        words = text.split()
        starts = random.integers(0, max(1, len(words)), 2)
        for part in (words, *(words[s : s + int(random.integers(1, 12))] for s in starts)):
            buckets, _ = subwords(pa.array([w.lower() for w in part], pa.string()))
            if len(buckets):
                rows.append(np.bincount(buckets, minlength=BUCKETS).astype(np.float32) / len(buckets))
                source.append(number)
                few.append(len(buckets) < FEW_SUBWORDS)
    return np.array(rows, np.float32).reshape(-1, BUCKETS), np.array(source, np.int64), np.array(few, bool)


def _doubtful_score(scores: np.ndarray, right: np.ndarray) -> float:
    """The score up to which at least half of the predictions are wrong; 0 if there is none."""
    order = np.argsort(scores, kind="stable")
    wrong = np.cumsum(~right[order]) * 2 >= np.arange(1, len(order) + 1)
    return float(scores[order][wrong].max(initial=0.0))


def _strange_limits(commonness: np.ndarray, label: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Limits of each language for texts of few and of many subwords.

    They lie halfway between its least common texts and the middle of the other languages' texts,
    which stand for languages that were not learned; without a gap, or without others, at the former.
    """
    limits = np.full((2, commonness.shape[1]), -np.inf)
    for size, rows in enumerate((few, ~few)):
        for language, values in enumerate(commonness[rows].T):
            own, others = values[label[rows] == language], values[label[rows] != language]
            if len(own):
                least = np.quantile(own, 0.001)
                limits[size, language] = least - max(0.0, least - np.median(others)) / 2 if len(others) else least
    return limits


def fit_language_model(texts: list[str], languages: list[str], steps: int = 2500, rate: float = 20.0) -> LanguageModel:
    """Train on labelled texts; every fifth is kept back to calibrate the scores."""
    random = np.random.default_rng(3)
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros((BUCKETS, 0)), 1.0, np.zeros((2, 0)))
    rows, source, few = _examples(texts, random)
    label = np.array([names.index(x) for x in languages], np.int64)[source]
    table = random.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    soft, bias = np.zeros((DIMENSION, len(names)), np.float32), np.zeros(len(names), np.float32)
    learning, judging = np.flatnonzero(source % 5 > 0), np.flatnonzero(source % 5 == 0)
    epochs = max(5, 1 + 32 * steps // max(1, len(learning)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(learning), max(1, len(learning) // 32)):
            mean = rows[batch] @ table
            error = _softmax(mean @ soft + bias)
            error[np.arange(len(batch)), label[batch]] -= 1
            error /= max(1, len(batch))
            seen = np.flatnonzero(rows[batch].any(axis=0))
            table[seen] -= step * (rows[batch][:, seen].T @ (error @ soft.T))
            soft -= step / 20 * (mean.T @ error)
            bias -= step / 20 * error.sum(axis=0)
    judged = judging if len(judging) else learning
    scores = rows[judged] @ table @ soft + bias
    heat = min((0.25, 0.5, 0.75, 1, 1.5, 2, 3, 4), key=lambda t: -np.log(_softmax(scores / t)[np.arange(len(judged)), label[judged]] + 1e-9).sum())
    sure = _softmax(scores / heat)
    reject = _doubtful_score(sure.max(axis=1), sure.argmax(axis=1) == label[judged])
    own = [rows[learning[label[learning] == n]] for n in range(len(names))]
    common = np.log(np.stack([r.mean(axis=0) if len(r) else np.zeros(BUCKETS) for r in own], axis=1) + UNSEEN).astype(np.float32)
    limits = _strange_limits(rows[judged] @ common, label[judged], few[judged])
    return LanguageModel(names, (table @ soft / heat).astype(np.float32), bias / heat, common, reject, limits)


def _softmax(scores: np.ndarray) -> np.ndarray:
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Language and score of each non-null text, and whether to reject it."""
    words = words_of(texts)
    lowered, each = pc.utf8_lower(words.distinct), np.hstack([model.shares, model.common])
    shares, sizes = [np.zeros((0, each.shape[1]), np.float32)], [np.zeros(0, np.int64)]
    for at in range(0, len(lowered), WORDS_AT_ONCE):
        buckets, size = subwords(lowered.slice(at, WORDS_AT_ONCE))
        shares.append(sums(each[buckets].astype(np.float64), np.concatenate([[0], np.cumsum(size)])).astype(np.float32))
        sizes.append(size)
    total = sums(np.concatenate(shares)[words.index].astype(np.float64), words.offsets)
    count = sums(np.concatenate(sizes)[words.index], words.offsets)
    lettered = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False).astype(np.int64)
    known = (sums(lettered[words.index], words.offsets) > 0) & bool(model.languages)
    names, best = np.array([*model.languages, UNKNOWN], object), np.full(len(texts), len(model.languages))
    score, rejected = np.zeros(len(texts)), np.ones(len(texts), bool)
    if known.any():
        mean, n = total[known] / np.maximum(count[known], 1)[:, None], len(model.languages)
        chance = _softmax(mean[:, :n] + model.bias)
        found = chance.argmax(axis=1)
        best[known], score[known] = found, np.minimum(chance.max(axis=1), 1.0)
        strange = mean[np.arange(len(found)), n + found] < model.strange_below[(count[known] >= FEW_SUBWORDS).astype(int), found]
        rejected[known] = strange | (score[known] <= model.reject_below)
    return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], names=["language", "score", "rejected"])


def sample_labelled(df: DataFrame, doc_id: str, text: str, language: str, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[str]]:
    """About ``rows`` texts with their labels, chosen by a hash of the id; all of them if there are fewer."""
    labelled = df.where(F.col(language).isNotNull() & F.col(text).isNotNull() & (F.length(text) <= SAMPLE_LENGTH))
    parts = max(1, df.where(F.col(language).isNotNull()).count() // rows)
    chosen = labelled.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(parts)) == 0).select(doc_id, text, language).limit(2 * rows)
    found = sorted(map(tuple, chosen.collect()), key=lambda r: (r[0] is None, r))
    return [r[1] for r in found], [r[2] for r in found]


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0 and rejected, as all are if the
    model learned no language.  Other texts are rejected if the model doubts its choice, or if their
    subwords are strange to the language found.  Columns of ``df`` with these names are replaced.
    """

    @once
    @F.arrow_udf("language string, score double, rejected boolean")
    def told(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: predict(model, part), TOLD)

    judged = df.withColumn("_told", told(F.col(text)))
    return judged.withColumns({"lang_pred": F.col("_told.language"), "score": F.col("_told.score"), "rejected": F.col("_told.rejected")}).drop("_told")
