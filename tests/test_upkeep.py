"""Table changes that fail midway, the upkeep jobs over them, and stored views."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from spendscope.operators.enrich import enrich_logs
from spendscope.operators.quality import diff_tables
from spendscope.plans import upkeep as U
from spendscope.plans.stored_views import store_log_views
from spendscope.schema import ENRICHED_COLUMNS, LOG_COLUMNS
from spendscope.sources import changes as C
from spendscope.sources import tables as TB
from spendscope.sources.logs import read_log_table
from spendscope.streaming.ingest import ingest_batch, REJECTED_SCHEMA
from tests.logs import T0, narrow, outage_rows, wide


@pytest.fixture()
def db(spark, tmp_path):
    name = f"u_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    return name


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _failing(monkeypatch, module, name):
    """Let a step fail as if the process had died there."""

    def crash(*args, **kwargs):
        raise RuntimeError(f"died at {name}")

    monkeypatch.setattr(module, name, crash)


def _requests(seed, count=400):
    """Made-up requests with many exact repeats, of two services and one without a name."""
    rnd = random.Random(seed)
    one = lambda: (T0 + timedelta(hours=rnd.randrange(60)), rnd.choice(["api", "mail", None]), None, rnd.choice([200, 503]), rnd.choice([1.5, None]), rnd.choice([1.0, None]), 2.0, rnd.choice([0.25, None]))
    return [one() if rnd.random() < 0.9 else (None, "api", "INFO", 200, 1.0, 1.0, 1.0, 0.5) for _ in range(count)]


def test_a_table_can_be_replaced_from_itself_and_written_again(spark, db):
    table = f"{db}.logs"
    TB.replace_logs(narrow(spark, outage_rows()), table)
    assert TB.replace_logs(spark.table(table).where("service_name = 'catalog'"), table) == 20
    TB.append_logs(narrow(spark, outage_rows()[:3]), table)
    assert spark.table(table).count() == 23 and TB.replace_logs(spark.table(table).limit(2), table) == 2


@pytest.mark.parametrize("step", ["point_table", "move_files", "touch"])
def test_an_interrupted_change_takes_effect_once_and_in_all_tables(spark, db, tmp_path, monkeypatch, step):
    replaced, added, journal = f"{db}.a", f"{db}.b", str(tmp_path / "journal")
    for table in (replaced, added):
        TB.replace_logs(narrow(spark, outage_rows()), table)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match=step):
        _failing(m, C, step)
        C.change_tables(spark, journal, {replaced: spark.table(replaced).limit(7)}, {added: spark.table(added).limit(5)})
    for _ in range(2):
        C.finish_changes(spark, journal)
        assert (spark.table(replaced).count(), spark.table(added).count()) == (7, 66)


def test_a_failure_before_a_change_is_written_down_leaves_all_tables(spark, db, tmp_path, monkeypatch):
    table, journal = f"{db}.logs", str(tmp_path / "journal")
    TB.replace_logs(wide(spark, _requests(1)), table)
    before = _rows(spark.table(table))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        _failing(m, C, "fs_path")
        U.change_tables(spark, journal, {table: spark.table(table).distinct()}, {})
    C.finish_changes(spark, journal)
    assert _rows(spark.table(table)) == before


def test_repeats_are_removed_once_and_reported(spark, db, tmp_path):
    table, removed, journal, rows = f"{db}.logs", f"{db}.removed", str(tmp_path / "journal"), _requests(2)
    TB.replace_logs(wide(spark, rows), table)
    extra = Counter(rows)
    extra.subtract(set(rows))
    expected = {}
    for row, copies in extra.items():
        if copies:
            requests, cost = expected.get(row[1], (0, None))
            expected[row[1]] = requests + copies, cost if row[7] is None else (cost or 0) + copies * row[7]
    report = U.remove_repeated_writes(spark, table, removed, journal)
    assert {r["service_name"]: tuple(r)[1:] for r in report.collect()} == expected
    assert _rows(spark.table(table)) == Counter(set(rows))
    assert {tuple(r)[:8]: r["copies"] for r in spark.table(removed).collect()} == {r: n for r, n in extra.items() if n}
    assert U.remove_repeated_writes(spark, table, removed, journal).count() == 0 and spark.table(removed).count() == len([n for n in extra.values() if n])


def _message(at, status="200"):
    return f'{{"timestamp": {at}, "service_name": "api", "log_level": "INFO", "http_status": {status}, "response_ms": 1, "cpu_utilization": 1, "memory_utilization": 2, "estimated_cost_usd": 0.5}}'


@pytest.mark.parametrize("step", [None, "point_table", "move_files", "touch"])
def test_deliveries_with_a_bad_timestamp_are_recovered_exactly_once(spark, db, tmp_path, monkeypatch, step):
    values = [_message('"2026-09-14T00:00:00Z"'), _message('"2026-02-31T00:00:00Z"'), _message("null"), _message("12"), _message("null", '"x"'), "[]", _message("null")]
    wire = spark.createDataFrame([(n, None if n == 6 else T0 + timedelta(seconds=n), v) for n, v in enumerate(values)], "delivery_id long, arrived_at timestamp_ntz, value string")
    table, quarantine, journal = f"{db}.logs", f"{db}.rejected", str(tmp_path / "journal")
    TB.ensure_log_table(spark, table)
    C.ensure_table(spark, quarantine, spark.createDataFrame([], REJECTED_SCHEMA))
    ingest_batch(wire, 0, table, str(tmp_path / "checkpoint"), rejected_table=quarantine)
    assert spark.table(quarantine).count() == 6
    if step:
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            _failing(m, C, step)
            U.recover_rejected_events(spark, quarantine, table, journal)
    else:
        recovered = U.recover_rejected_events(spark, quarantine, table, journal).orderBy("delivery_id").collect()
        assert [tuple(r)[:3] for r in recovered] == [(n, T0 + timedelta(seconds=n), "api") for n in (1, 2, 3)]
    assert U.recover_rejected_events(spark, quarantine, table, journal).count() == 0
    assert sorted(r["timestamp"] for r in spark.table(table).collect()) == [T0 + timedelta(seconds=n) for n in range(4)]
    left = spark.table(quarantine).orderBy("delivery_id").collect()
    assert [(r["delivery_id"], r["value"]) for r in left] == [(n, values[n]) for n in (4, 5, 6)] and all(r["reason"] for r in left)


def test_expired_days_add_up_over_any_runs(spark, db, tmp_path):
    rows = _requests(3)
    cuts = [T0 + timedelta(hours=h) for h in (20, 45)]
    results = []
    for name, runs in (("once", cuts[1:]), ("twice", cuts)):
        table, archive, journal = f"{db}.{name}", f"{db}.{name}_archive", str(tmp_path / name)
        TB.replace_logs(wide(spark, rows[:200] if name == "twice" else rows), table)
        for at, keep_from in enumerate(runs):
            if name == "twice" and at:  # some of these are late
                TB.append_logs(wide(spark, rows[200:]), table)
            rollup = U.expire_old_logs(spark, table, archive, f"{db}.{name}_days", keep_from, journal)
        again = U.expire_old_logs(spark, table, archive, f"{db}.{name}_days", cuts[1], journal)
        results.append(_rows(rollup))
        assert _rows(again) == results[-1]
        assert _rows(spark.table(archive)) == Counter(r for r in rows if r[0] and r[0] < cuts[1])
        assert _rows(spark.table(table)) == Counter(r for r in rows if not r[0] or r[0] >= cuts[1])
    assert results[0] == results[1]
    day = [r for r in rows if r[1] == "api" and r[0] and r[0].date() == T0.date()]
    [found] = [r for r in results[0] if r[0] == "api" and r[1] == T0.date()]
    assert found[2:4] == (len(day), sum(r[3] >= 500 for r in day)) and found[6] == sum(r[7] or 0 for r in day)


def test_a_period_gets_its_final_records(spark, db, tmp_path):
    old, new, (start, end) = _requests(4), _requests(5), [T0 + timedelta(hours=h) for h in (10, 40)]
    table, aside, journal = f"{db}.logs", f"{db}.aside", str(tmp_path / "journal")
    within = lambda r: r[0] is not None and start <= r[0] < end
    TB.replace_logs(wide(spark, old), table)
    for run in range(2):
        report = {r["service_name"]: tuple(r)[1:] for r in U.replace_log_period(wide(spark, new), table, aside, start, end, journal).collect()}
        before = new if run else old
        assert {s: r[:2] for s, r in report.items()} == {s: tuple(sum(within(r) and r[1] == s for r in rows) for rows in (before, new)) for s in ("api", "mail", None)}
        assert _rows(spark.table(table)) == Counter([r for r in old if not within(r)] + [r for r in new if within(r)])
        assert _rows(spark.table(aside)) == Counter(r for r in new if not within(r))


def test_stored_views_follow_the_table_in_other_sessions(spark, db, odd_dir):
    table = f"{db}.logs"
    TB.replace_logs(read_log_table(spark, f"{odd_dir}/raw_logs.parquet"), table)
    for _ in range(2):
        _, enriched = store_log_views(spark, table, db)
    other = spark.newSession()
    assert other.table(enriched).columns == ENRICHED_COLUMNS
    for batch in (None, read_log_table(spark, f"{odd_dir}/narrow_logs.parquet")):
        if batch is not None:
            TB.append_logs(batch, table)
        expected = enrich_logs(spark.table(table).select(LOG_COLUMNS))
        assert expected.count() == other.table(enriched).count()
        assert diff_tables(spark.table(enriched), expected, ENRICHED_COLUMNS).count() == 0
        TB.replace_logs(other.table(table), table)
    assert datetime(2026, 10, 2) > min(r[0] for r in other.table(enriched).select("timestamp").where("timestamp is not null").collect())
