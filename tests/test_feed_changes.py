"""Changes of the anomaly feed against two full feeds."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from spendscope.operators.enrich import cost_z_score
from spendscope.operators.feed_changes import anomaly_feed_changes, rows_to_score
from spendscope.operators.reports import cost_anomalies
from tests.logs import T0, narrow


def _requests(rnd, count, first, last):
    """Made-up requests between two minutes; now and then one is dear."""
    cost = lambda: None if rnd.random() < 0.03 else rnd.choice([0.001] * 5 + [0.002] * 3 + [0.05])
    at = lambda: None if rnd.random() < 0.02 else T0 + timedelta(minutes=rnd.randrange(first, last))
    return [(at(), rnd.choice(["hot", "hot", "hot", "mail", None]), "INFO", 200, 1.0, cost()) for _ in range(count)]


@pytest.mark.parametrize(("seed", "chunk_rows", "spans"), [(1, 20, [(0, 100)]), (2, 7, [(400, 420), (900, 901)]), (3, 1000, [(0, 1000)]), (4, 60, [(990, 1400)])])
def test_changes_equal_the_difference_of_two_feeds(spark, seed, chunk_rows, spans):
    rnd = random.Random(seed)
    old, new = _requests(rnd, 900, 0, 1000), [r for first, last in spans for r in _requests(rnd, 40, first, last)]
    new += old[:3]  # repeats count too
    feed = lambda rows: Counter(map(tuple, cost_anomalies(cost_z_score(narrow(spark, rows))).collect()))
    before, after = feed(old), feed(old + new)
    found = {"withdrawn": Counter(), "raised": Counter()}
    for change, *row in anomaly_feed_changes(narrow(spark, old), narrow(spark, new), chunk_rows=chunk_rows).collect():
        found[change][tuple(row)] += 1
    assert found == {"withdrawn": before - after, "raised": after - before}
    assert found["raised"]


def test_only_rows_near_added_ones_are_scored(spark):
    old = [(T0 + timedelta(minutes=n), "api", "INFO", 200, 1.0, 0.001) for n in range(3000)]
    new = [(T0 + timedelta(minutes=1500, seconds=30), "api", "INFO", 200, 1.0, 0.5)]
    rows = rows_to_score(narrow(spark, old), narrow(spark, new), frame=50, chunk_rows=30, max_broadcast_rows=1000)
    assert 99 <= rows.count() <= 99 + 4 * 30
    assert anomaly_feed_changes(narrow(spark, old), narrow(spark, [])).count() == 0
