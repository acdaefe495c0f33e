"""Quality rules for documents: a table of thresholds compiled into column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it not of on or that the this to was with "
    "au avec ce dans de des du elle en est et il la le les mais ne pas par pour que qui sur un une "
    "als auf das dem den der die ein eine er es für im ist mit nicht sich sie und von werden wie zu "
    "como con del el ella las lo los más no o para pero por se si su sus y"
).split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


class Rule(NamedTuple):
    """A document of ``from_words`` words or more fails if ``count / by`` lies outside ``least`` to ``most``."""

    count: str
    by: str
    least: float
    most: float
    from_words: int = 0


# The first two hold for every document; the others judge its style.
BASE_RULES = (Rule("n_words", "1", 10, float("inf")), Rule("n_repeat_words", "n_words", 0, 0.2))
RULES = (
    Rule("word_chars", "n_words", 2, 25),
    Rule("n_symbols", "n_words", 0, 1),
    Rule("n_dup_lines", "n_lines", 0, 0.5),
    Rule("n_stop_words", "n_words", 0.02, 1, from_words=50),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Number of words in windows that occur twice or more, each window known by its hash."""

    def covered(codes: Column) -> Column:
        """Sort (window, place) pairs, keep places of windows equal to a neighbour, and add up the words that each place is first to cover from the right."""
        pairs = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("place"))))
        after = lambda p: F.slice(p, 2, F.size(p))
        before = lambda p: F.concat(F.slice(p, 1, 1), p)
        same = lambda p: F.filter(
            F.arrays_zip(p.alias("own"), after(p).alias("next"), before(p).alias("last")),
            lambda x: x["own"].isNotNull() & ((x["own"]["code"] == x["next"]["code"]) | ((x["own"]["code"] == x["last"]["code"]) & (x["own"]["place"] != x["last"]["place"]))),
        )
        places = _let(pairs, lambda p: F.array_sort(F.transform(same(p), lambda x: x["own"]["place"])))
        steps = lambda p: F.zip_with(p, after(p), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return _let(places, lambda p: F.aggregate(steps(p), F.lit(0), lambda s, n: s + n))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    columns = lambda h: F.arrays_zip(*[F.slice(h, k + 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))).alias(f"w{k}") for k in range(WINDOW)])
    windows = _let(hashed, lambda h: F.transform(columns(h), lambda w: F.xxhash64(w)))
    return _let(windows, lambda c: F.when(F.size(F.array_distinct(c)) == F.size(c), 0).otherwise(covered(c)))


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Struct of the counts of a text that rules can use; a null text has none of anything."""
    listed = sorted({*stop_words, *(w.capitalize() for w in stop_words)})
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, f"{SPACE}+"), lambda w: w != "")
    lines = F.transform(F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    by_word = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            _repeated(w).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(listed))).cast("bigint").alias("n_stop_words"),
        ),
    )
    by_line = _let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    length = F.length(whole)
    return F.struct(
        by_word.alias("by_word"),
        by_line.alias("by_line"),
        F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
        (length - F.length(F.translate(whole, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
    )


def _fails(rule: Rule) -> Column:
    count, by = F.col(rule.count), F.lit(1) if rule.by == "1" else F.col(rule.by)
    low, high = count < rule.least * by, (count > rule.most * by) if rule.most != float("inf") else F.lit(False)
    return (F.col("n_words") >= rule.from_words) & (low | high)


def judge_quality(df: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES, text: str = "text") -> DataFrame:
    """``df`` with the counts of each whole text, ``base_failed`` and ``kept``.

    ``kept`` is true if no rule fails.  A null, empty or blank text has zero words and fails.
    Columns of ``df`` with these names are replaced.
    """
    source = [c for c in df.columns if c not in (*COUNTS, "base_failed", "kept")]
    counted = df.select(*source, text_counts(F.col(text)).alias("_counts"))
    places = {"n_words": "by_word.", "n_repeat_words": "by_word.", "n_stop_words": "by_word.", "n_lines": "by_line.", "n_dup_lines": "by_line."}
    flat = counted.select(*source, *[F.col(f"_counts.{places.get(c, '')}{c}").alias(c) for c in COUNTS])
    failed = lambda some: F.greatest(F.lit(False), *map(_fails, some))
    return flat.withColumn("base_failed", failed(base_rules)).withColumn("kept", ~F.col("base_failed") & ~failed(rules))
