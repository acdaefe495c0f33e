"""URL filter rules, looked up by a literal token of the URL before any regular expression runs.

Every match of a rule contains its literal tokens.  The rule is filed under the one that is
rarest among the URLs, so a URL meets few rules besides those that fit.  For a list of rules the
lookup is part of the row's own expression: no join, no shuffle.  A table of rules may hold any
number of them; URLs then meet its rules in a join on the token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.shared import kept

TOKEN = "[A-Za-z0-9]+"
NOT_TOKEN = "[^A-Za-z0-9]+"
SPARK_SEED = 42
# Rules of a table that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_RULES = 100_000
# Parts into which the URLs of each token are dealt in that shuffle, as one token may be in most of them.
TOKEN_PARTS = 32


class UrlRule(NamedTuple):
    """``pattern`` is searched in the host with the path; ``tokens`` are whole runs of letters and digits that every match contains.

    The fitting rule of highest ``weight`` decides.  ``site`` names a site rule.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    weight: int = 0
    site: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains and all paths that begin as given, such as ``example.org/es/``; longer ones win."""
    closed = re.sub(f"{TOKEN}$", "", site)
    return UrlRule(rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(re.findall(TOKEN, closed)), verdict, len(site), site)


def host_word_rule(word: str, verdict: str = "block") -> UrlRule:
    """A rule for hosts with a word between dots and hyphens."""
    return UrlRule(rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,), verdict)


# Words in the names of hosts that serve advertising, gambling, adult content and spam.
UNWANTED_HOST_WORDS = ("ads", "adserver", "bets", "casino", "doubleclick", "payday", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
HOST_RULES = tuple(map(host_word_rule, UNWANTED_HOST_WORDS))


def with_url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` (A-Z in lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    lowered = F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return df.withColumns({"host": lowered, "path": found(2)})


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, NOT_TOKEN))


def token_counts(urls: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """In how many rows of ``urls`` (with ``host`` and ``path``) each of the rules' ``tokens`` occurs."""
    listed = sorted(set(tokens))
    found = urls.select(F.explode(_tokens(F.concat("host", "path"))).alias("token")).where(F.col("token").isin(listed))
    return dict.fromkeys(listed, 0) | {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def _index(rules: Sequence[UrlRule], counts: dict[str, int]) -> tuple[Column, int]:
    """The rules as a constant array of slots by the hash of their rarest token, and its size."""
    size = 1 << (2 * len(rules)).bit_length()
    slots: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.pattern!r} names no token to file it under")
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
        slots[xxhash.xxh64_intdigest(token, SPARK_SEED) % size].append(rule._asdict() | {"token": token})
    kind = "array<array<struct<token string, pattern string, verdict string, weight int, site string>>>"
    return F.from_json(F.lit(json.dumps(slots)), kind), size


def filter_urls(df: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` (the deciding site rule or null) and ``verdict``.

    Where no rule fits, for a null or malformed URL too, the verdict is ``default``.  Columns
    of ``df`` with these names are replaced.
    """
    parted = with_url_parts(df, url)
    index, size = _index(rules, token_counts(parted, (t for r in rules for t in r.tokens)))
    address = F.concat("host", "path")
    slot = lambda t: F.get(index, F.xxhash64(t).bitwiseAND(F.lit(size - 1)).cast("int"))
    candidates = F.flatten(F.transform(_tokens(address), lambda t: F.filter(slot(t), lambda r: r["token"] == t)))
    fitting = F.filter(candidates, lambda r: F.rlike(address, r["pattern"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["weight"], r["site"], r["verdict"])))
    judged = parted.withColumn("_best", best)
    return judged.withColumns({"rule": F.col("_best.site"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best")


def site_rule_table(df: DataFrame, site: str = "site", verdict: str = "verdict") -> DataFrame:
    """Site rules, as :func:`site_rule` makes them, from a table of sites and verdicts.

    Rows without a site or verdict are left out.  A site that names no whole token, such as ``org``
    without its slash, is an error.
    """
    sites = df.where(F.col(site).isNotNull() & F.col(verdict).isNotNull()).select(F.col(site).alias("site"), F.col(verdict).alias("verdict")).distinct()
    tokens = F.regexp_extract_all(F.regexp_replace("site", f"{TOKEN}$", ""), F.lit(TOKEN), F.lit(0))
    missing = F.raise_error(F.concat(F.lit("site names no whole token to file it under: "), "site")).cast("array<string>")
    # Quoted as a literal; a quote's own end mark within a site is taken apart.
    quoted = F.concat(F.lit(r"\Q"), F.replace("site", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return sites.select(
        F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted).alias("pattern"), F.when(F.size(tokens) > 0, tokens).otherwise(missing).alias("tokens"), "verdict", F.length("site").alias("weight"), "site"
    )


def filter_urls_by_table(df: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """As :func:`filter_urls`, with the fields of :class:`UrlRule` as the columns of a table of ``rules``.

    Each different address is judged once.  Only addresses that a rule fits are joined back.
    """
    parted = with_url_parts(df, url).withColumn("_address", F.concat("host", "path"))
    met = parted.select("_address").distinct().select("_address", F.explode(_tokens(F.col("_address"))).alias("token"))
    named = rules.select("pattern", "verdict", "weight", "site", F.explode(F.array_distinct("tokens")).alias("token"))
    counts = met.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("urls"), "token")).alias("rarest")
    filed = named.join(counts, "token", "left").groupBy("pattern", "verdict", "weight", "site").agg(rarest)
    # A rule with a token that no URL holds fits none.
    filed = kept(filed.where("rarest.urls > 0").select("pattern", "verdict", "weight", "site", "rarest.token"), "url-rules")
    if filed.count() <= broadcast_rules:
        candidates = met.join(F.broadcast(filed), "token")
    else:
        part = F.pmod(F.xxhash64("_address"), F.lit(TOKEN_PARTS)).cast("int")
        parts = F.explode(F.sequence(F.lit(0), F.lit(TOKEN_PARTS - 1)))
        candidates = met.withColumn("part", part).join(filed.withColumn("part", parts).hint("merge"), ["token", "part"])
    fitting = candidates.where(F.rlike("_address", F.col("pattern")))
    best = fitting.groupBy("_address").agg(F.max(F.struct("weight", "site", "verdict")).alias("_best"))
    judged = parted.join(best, "_address", "left")
    return judged.withColumns({"rule": F.col("_best.site"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best", "_address")
