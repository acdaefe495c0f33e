"""URL rules and nearest neighbours against plain searches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm.neighbours import in_parts, nearest_neighbours
from spendscope.llm.url_filter import UrlRule, filter_urls, filter_urls_by_table, host_word_rule, site_rule, site_rule_table


def test_longest_site_rule_wins(spark):
    rules = [site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"), host_word_rule("casino")]
    cases = {
        "http://A.Example.org/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://my-casino.net/x": ("my-casino.net", "/x", None, "block"),
        "http://casinos.net/org/": ("casinos.net", "/org/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "mine") for u in cases], "url string, host string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(df, rules).collect()}
    assert found == cases
    assert filter_urls(df.where(F.lit(False)), rules).count() == 0


@pytest.mark.parametrize("broadcast_rules", [10**6, 0])
def test_a_table_of_many_rules_judges_as_a_list_does(spark, broadcast_rules):
    own = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("a.b/(x)\\E+/", "block"), ("net/", "allow")]
    others = spark.range(100_000).select(F.concat(F.lit("site"), "id", F.lit(".example.net/")).alias("site"), F.lit("block").alias("verdict"))
    sites = spark.createDataFrame([*own, *own, (None, "block"), ("x.y/", None)], "site string, verdict string").union(others)
    urls = ["http://A.Example.org/es/1?x", "http://example.org/en/19", "http://notexample.org/es/1", "http://my.site7.example.net/q", "http://site7x.example.net/", "http://a.b/(x)\\E+/1", "http://a.b/x", "no scheme", None]
    df = spark.createDataFrame([(n, u, "mine") for n, u in enumerate(urls * 3)], "id int, url string, verdict string")
    few = [site_rule(s, v) for s, v in [*own, ("site7.example.net/", "block")]]
    found = filter_urls_by_table(df, site_rule_table(sites), broadcast_rules=broadcast_rules)
    assert sorted(map(tuple, found.select("id", "host", "path", F.coalesce("rule", F.lit("")), "verdict").collect())) == sorted(map(tuple, filter_urls(df, few).select("id", "host", "path", F.coalesce("rule", F.lit("")), "verdict").collect()))
    assert found.where("rule = 'site7.example.net/'").count() == 3
    assert filter_urls_by_table(df, site_rule_table(sites.where("site = 'none'")), broadcast_rules=broadcast_rules).where("verdict = 'allow' and rule is null").count() == len(urls) * 3


def test_a_rule_needs_a_token(spark):
    with pytest.raises(Exception, match="no whole token"):
        site_rule_table(spark.createDataFrame([("org", "block")], "site string, verdict string")).collect()
    with pytest.raises(ValueError, match="token"):
        filter_urls(spark.createDataFrame([("x",)], "url string"), [UrlRule(".*", (), "block")])


def test_neighbours_reach_high_recall_and_exact_scores(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector has many copies
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 24), (2040, [None, *[1.0] * 23]), (2060, [float("nan")] * 24), (2080, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for row in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=20, block_rows=400, searched=3000).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row)
    assert set(found) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for query, near in found.items():
        scores = exact @ exact[query]
        assert [r["rank"] for r in near] == list(range(1, 21)) and query not in {r["vec_id"] for r in near}
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in near)
        best = [n for n in np.lexsort((np.arange(1500), -scores)) if n != query][:20]
        hits += len({r["vec_id"] for r in near} & set(best))
    assert hits >= 0.9 * 20 * len(found)
    assert [r["vec_id"] for r in found[100]] == list(range(101, 121))


def test_queries_are_searched_in_parts_of_bounded_size(spark):
    random = np.random.default_rng(8)
    df = spark.createDataFrame([(n, random.normal(size=8).tolist()) for n in range(600)], "vec_id long, embedding array<double>")
    dealt, parts = in_parts(df, blocks=3, part_queries=50)
    sizes = [r["count"] for r in dealt.groupBy("block", "part").count().collect()]
    assert parts == 12 and len(sizes) == 36 and sum(sizes) == 3 * 600 and max(sizes) < 100
    search = lambda **limits: sorted(map(tuple, nearest_neighbours(df, F.col("vec_id") % 2 == 0, k=5, block_rows=200, **limits).collect()))
    assert search(part_queries=50) == search()
