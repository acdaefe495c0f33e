"""Outages and incidents against plain loops over made-up requests, and against DuckDB on whole tables."""

from __future__ import annotations

import random
from datetime import timedelta

import duckdb
import pytest

from spendscope.operators.outages import SERVICE_OUTAGES_SQL, incident_timeline, service_outages
from spendscope.sources.logs import read_log_table
from tests.frames import diff
from tests.logs import T0, narrow


def _last(value):
    return (value is None, value)


def plain_outages(rows, min_failures):
    """Outages found by walking through each service's requests."""
    found = []
    for service in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == service and r[0] is not None), key=lambda r: tuple(map(_last, (r[0], r[5], r[4], r[3], r[2]))))
        number, run = 0, []
        for at, row in enumerate([*own, None]):
            if row and row[3] is not None and row[3] >= 500:
                run.append(row)
                continue
            if len(run) >= min_failures:
                number += 1
                costs = [r[5] for r in run if r[5] is not None]
                found.append((service, number, run[0][0], run[-1][0], own[at][0] if row else None, len(run), round(sum(costs), 6) if costs else None))
            run = []
    return found


def plain_incidents(outages):
    """Groups of overlapping outages, by merging them in order of their start."""
    merged = []
    for o in sorted(outages, key=lambda o: (o[2], _last(o[0]), o[1])):
        if merged and o[2] <= merged[-1]["end"]:
            merged[-1]["all"].append(o)
            merged[-1]["end"] = max(merged[-1]["end"], o[3])
        else:
            merged.append({"end": o[3], "all": [o]})
    waste = lambda group: [o[6] for o in group if o[6] is not None]
    return sorted(
        (g["all"][0][2], g["end"], g["all"][0][0], len({o[0] for o in g["all"]}), len(g["all"]), sum(o[5] for o in g["all"]), round(sum(waste(g["all"])), 6) if waste(g["all"]) else None)
        for g in merged
    )


def _requests(seed, count=600):
    """Made-up requests: a hot service, one without a name, ties, gaps, and phases in which most requests fail."""
    rnd, rows = random.Random(seed), []
    for n in range(count):
        service = rnd.choice(["hot"] * 6 + ["mail", "cart", None])
        failing = (n // 40) % 3 == 0
        status = rnd.choice([500, 503, 502, 500, 200] if failing else [200, 200, 404, 500, None])
        at = None if rnd.random() < 0.03 else T0 + timedelta(minutes=rnd.choice([n, n, n // 5 * 5]))
        rows.append((at, service, rnd.choice(["INFO", None]), status, rnd.choice([1.0, 2.0, None]), rnd.choice([0.001, 0.002, None])))
    return rows


@pytest.mark.parametrize("chunk_rows", [1_000_000, 30, 2])
def test_outages_equal_a_plain_walk_however_services_are_cut(spark, chunk_rows):
    rows = _requests(chunk_rows)
    found = service_outages(narrow(spark, rows), min_failures=3, chunk_rows=chunk_rows)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_outages(rows, 3), key=repr)


def test_an_outage_may_span_many_chunks_and_have_no_end(spark):
    rows = [(T0 + timedelta(minutes=n), "api", "ERROR", 503 if n >= 5 else 200, 1.0, 0.001) for n in range(60)]
    [only] = service_outages(narrow(spark, rows), chunk_rows=4).collect()
    assert tuple(only) == ("api", 1, rows[5][0], rows[59][0], None, 55, 0.055)


def test_incidents_equal_a_plain_merge(spark):
    outages = plain_outages(_requests(5, 900), 2)
    df = spark.createDataFrame(outages, "service_name string, outage_number long, started_at timestamp_ntz, last_failure_at timestamp_ntz, recovered_at timestamp_ntz, failed_requests long, wasted_cost_usd double")
    found = sorted(map(tuple, incident_timeline(df).collect()))
    assert found == plain_incidents(outages) and sum(i[4] for i in found) == len(outages)
    assert incident_timeline(df.where("outage_number < 0")).count() == 0


def test_outages_of_whole_tables_equal_sql(spark, sf001):
    path = f"{sf001}/raw_logs.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_logs AS SELECT * FROM '{path}'")
    only_here, only_there = diff(service_outages(read_log_table(spark, path), chunk_rows=500).toPandas(), con.execute(SERVICE_OUTAGES_SQL).df())
    assert not only_here and not only_there
