"""Character spans in texts, and the sample of texts that taggers learn from."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Marks around a word that are not part of what it says.
MARKS = "\"'`,;:.!?()[]{}<>*#&$%|"
# Texts that a tagger learns from, about: with a sign of what it looks for, and others.
SAMPLE_ROWS = 1000
SAMPLE_LENGTH = 50_000
SPANS = "array<struct<kind string, start int, end int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Span(NamedTuple):
    """``text[start:end]``, in code points, is of a kind."""

    kind: str
    start: int
    end: int


def apart(spans: Iterable[Span], known: Sequence[Span]) -> list[Span]:
    """The spans that overlap none of the ``known`` ones."""
    return [s for s in spans if all(s.end <= k.start or s.start >= k.end for k in known)]


def word_span(text: str, words: Sequence[tuple[int, int]], first: int, last: int, kind: str) -> Span:
    """The span of some words of a text without the marks around them."""
    start, end = words[first][0], words[last][1]
    inner = text[start:end]
    return Span(kind, start + len(inner) - len(inner.lstrip(MARKS)), end - len(inner) + len(inner.rstrip(MARKS)))


def digest(spans: Sequence[Span]) -> str:
    """SHA-256 of the spans, written as kind:start:end with commas between."""
    return hashlib.sha256(",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans).encode()).hexdigest()


def written(spans: Column) -> Column:
    """An array of spans as kind:start:end with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sample_texts(df: DataFrame, text: str, signs: Column, rows: int = SAMPLE_ROWS) -> list[str]:
    """About ``rows`` distinct texts where ``signs`` holds and as many others, chosen by a hash of the text."""
    usable = df.select(F.col(text).alias("text"), F.coalesce(signs, F.lit(False)).alias("sign")).where(F.col("text").isNotNull() & (F.length("text") <= SAMPLE_LENGTH))
    coded = usable.withColumn("code", F.xxhash64("text"))
    sizes = {r["sign"]: r["count"] for r in usable.groupBy("sign").count().collect()}
    found: set[str] = set()
    for sign in (False, True):
        chosen = coded.where((F.col("sign") == sign) & (F.pmod("code", F.lit(max(1, sizes.get(sign, 0) // rows))) == 0))
        found |= {r["text"] for r in chosen.select("text").limit(2 * rows).collect()}
    return sorted(found)
