"""Streams equal their batch counterparts and survive stop and restart."""

from __future__ import annotations

import os
import time
import uuid
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators import reports as R
from spendscope.operators.quality import diff_tables
from spendscope.schema import LOG_COLUMNS
from spendscope.sources import wire as W
from spendscope.streaming.anomalies import frame_statistics, stream_cost_anomalies
from spendscope.streaming.ingest import ingest_log_stream
from spendscope.streaming.metrics import (
    read_error_triage,
    read_ingest_metrics,
    read_service_metrics,
    stream_error_triage,
    stream_service_metrics,
)
from spendscope.streaming.snapshots import SnapshotWriter, read_snapshot
from spendscope.streaming.source import read_log_stream, valid_stream_events


def _land(spark, wire, folder, files, start=0):
    """Write ``wire`` as Parquet files in delivery order with increasing modification times."""
    staging = f"{folder}-staging-{uuid.uuid4().hex[:6]}"
    wire.repartitionByRange(files, "delivery_id").sortWithinPartitions("delivery_id").write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    base = time.time() - 3600
    for i, p in enumerate(parts):
        target = os.path.join(folder, f"wire-{start + i:04d}.parquet")
        os.rename(os.path.join(staging, p), target)
        os.utime(target, (base + start + i, base + start + i))
    return start + len(parts)


@pytest.fixture(scope="module")
def wire(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "log_wire.parquet")).persist()


def test_ingest_equals_batch_and_resumes(spark, wire, tmp_path):
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    table, landing, cp = f"{db}.logs", str(tmp_path / "landing"), str(tmp_path / "cp")
    cut = F.col("delivery_id") < F.lit(wire.approxQuantile("delivery_id", [0.5], 0.0)[0])
    n = _land(spark, wire.where(cut), landing, 3)
    ingest_log_stream(read_log_stream(spark, landing, 2), table, cp, rejected_path=str(tmp_path / "rej"), metrics_path=str(tmp_path / "live")).awaitTermination()
    spark.catalog.refreshTable(table)
    first = spark.table(table).count()
    assert first == W.decode_log_events(wire.where(cut)).where("is_valid").count()
    _land(spark, wire.where(~cut), landing, 3, start=n)
    ingest_log_stream(read_log_stream(spark, landing, 2), table, cp, rejected_path=str(tmp_path / "rej"), metrics_path=str(tmp_path / "live")).awaitTermination()
    # A third start finds nothing new and must not repeat anything.
    ingest_log_stream(read_log_stream(spark, landing, 2), table, cp, rejected_path=str(tmp_path / "rej"), metrics_path=str(tmp_path / "live")).awaitTermination()
    spark.catalog.refreshTable(table)
    got = spark.table(table)
    want = W.valid_log_events(W.decode_log_events(wire))
    # Deliveries without a timestamp took the processing time; compare the others.
    fixed = "timestamp < TIMESTAMP_NTZ'2026-12-31 00:00:00'"
    assert got.count() == want.count()
    assert diff_tables(got.where(fixed), want.where(fixed), LOG_COLUMNS).count() == 0
    rejected = spark.read.parquet(str(tmp_path / "rej"))
    assert rejected.count() + got.count() == wire.count()
    live = R.live_service_metrics(want)
    assert diff_tables(read_ingest_metrics(spark, str(tmp_path / "live")), live, live.columns).count() == 0


def test_stream_metrics_equal_batch(spark, wire, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, wire, landing, 4)
    events = valid_stream_events(read_log_stream(spark, landing, 1))
    stream_service_metrics(events, str(tmp_path / "snap"), str(tmp_path / "cp")).awaitTermination()
    got = read_service_metrics(spark, str(tmp_path / "snap"))
    want = R.live_service_metrics(W.valid_log_events(W.decode_log_events(wire)))
    assert diff_tables(got, want, want.columns).count() == 0


def test_readers_always_find_the_newest_complete_snapshot(spark, tmp_path):
    path = str(tmp_path / "live")
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        read_snapshot(spark, path)
    writer = SnapshotWriter(path)
    writer.publish(spark.range(1))
    opened = read_snapshot(spark, path)
    # A write that failed before its end is newer, but doesn't count.
    spark.range(99).write.parquet(f"{path}/{time.time_ns():020d}-unfinished")
    assert read_snapshot(spark, path).count() == 1
    writer.publish(spark.range(2))
    assert (opened.count(), read_snapshot(spark, path).count()) == (1, 2)
    SnapshotWriter(path).publish(spark.range(3))
    for n in range(4, 9):
        writer.publish(spark.range(n))
    assert read_snapshot(spark, path).count() == 8
    # Of its own snapshots the writer keeps five; it leaves the others alone.
    assert len(list((tmp_path / "live").iterdir())) == 5 + 2


def _brute_force_scores(pdf, n=50):
    out = []
    for _, g in pdf.sort_values("delivery_id").groupby("service_name", sort=False):
        costs = g.estimated_cost_usd.to_numpy()
        for i in range(len(costs)):
            frame = costs[max(0, i - n + 1): i + 1]
            m = float(np.mean(frame))
            s = float(np.std(frame, ddof=1)) if len(frame) > 1 else float("nan")
            if len(frame) > 1 and frame.max() == frame.min():
                s = 0.0
            z = (costs[i] - m) / s if s > 0 else None
            out.append((int(g.delivery_id.iloc[i]), None if z is None else round(z, 6), bool(s > 0 and costs[i] > m + 3 * s)))
    return out


def test_stream_scores_equal_brute_force(spark, wire, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, wire, landing, 5)
    events = valid_stream_events(read_log_stream(spark, landing, 2))
    stream_cost_anomalies(events, str(tmp_path / "scores"), str(tmp_path / "cp")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    valid = W.decode_log_events(wire).where("is_valid").select("delivery_id", "service_name", "estimated_cost_usd").toPandas()
    assert len(got) == len(valid)
    want = {d: (z, f) for d, z, f in _brute_force_scores(valid)}
    for r in got.itertuples():
        z, flag = want[r.delivery_id]
        assert bool(r.is_cost_anomaly) == flag
        if z is None:
            assert r.cost_z_score != r.cost_z_score or r.cost_z_score is None
        else:
            assert abs(r.cost_z_score - z) <= 0.005 + 1e-9


def test_frame_statistics_exact_zero():
    mean, std = frame_statistics(np.array([0.0004] * 49), np.array([0.0004, 0.0005]), 50)
    assert std[0] == 0.0 and std[1] > 0
    mean, std = frame_statistics(np.array([]), np.array([1.0]), 50)
    assert np.isnan(std[0]) and mean[0] == 1.0


def test_batch_repeated_after_a_crash_is_published_once(spark, wire, tmp_path, monkeypatch):
    from spendscope.streaming import ingest as I

    db = f"c_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    table, cp = f"{db}.logs", str(tmp_path / "cp")
    I.ensure_log_table(spark, table)
    batch = wire.limit(500)
    expected = W.decode_log_events(batch).where("is_valid").count()

    real_touch = I.touch

    def crash(*args):
        raise RuntimeError("simulated driver failure before the batch marker")

    monkeypatch.setattr(I, "touch", crash)
    with pytest.raises(RuntimeError):
        I.ingest_batch(batch, 7, table, cp, str(tmp_path / "rej"))
    monkeypatch.setattr(I, "touch", real_touch)
    I.ingest_batch(batch, 7, table, cp, str(tmp_path / "rej"))
    I.ingest_batch(batch, 7, table, cp, str(tmp_path / "rej"))
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == expected
    assert spark.read.parquet(str(tmp_path / "rej")).count() == 500 - expected


def test_drain_commits_what_is_available(spark, wire, tmp_path):
    from spendscope.streaming.ingest import drain

    db = f"d_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / db}'")
    table, landing = f"{db}.logs", str(tmp_path / "landing")
    part = wire.limit(800)
    _land(spark, part, landing, 2)
    q = ingest_log_stream(
        read_log_stream(spark, landing, 1), table, str(tmp_path / "cp"), available_now=False, processing_time="1 second"
    )
    drain(q)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == W.decode_log_events(part).where("is_valid").count()


def test_stream_error_triage_equals_batch(spark, wire, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, wire, landing, 3)
    events = valid_stream_events(read_log_stream(spark, landing, 1))
    stream_error_triage(events, str(tmp_path / "snap"), str(tmp_path / "cp")).awaitTermination()
    got = read_error_triage(spark, str(tmp_path / "snap"))
    want = R.error_triage(W.valid_log_events(W.decode_log_events(wire)))
    assert diff_tables(got, want, want.columns).count() == 0


def test_scores_survive_a_restart_and_any_timestamp(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / d) for d in ("in", "out", "checkpoint"))
    # Made-up messages, one of them dated far in the future.
    events = [(n, datetime(9999, 12, 31) if n == 7 else datetime(2026, 9, 14, 0, n), "a", 0.0001 * (n % 5)) for n in range(40)]
    schema = "delivery_id long, timestamp timestamp_ntz, service_name string, estimated_cost_usd double"
    for part in (events[:25], events[25:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        stream_cost_anomalies(spark.readStream.schema(schema).parquet(source), out, checkpoint).awaitTermination()
    found = {r.delivery_id: r for r in spark.read.parquet(out).collect()}
    assert {n: r.timestamp for n, r in found.items()} == {e[0]: e[1] for e in events}
    costs = np.array([e[3] for e in events])
    means, deviations = frame_statistics(np.array([]), costs, 50)
    for n in range(1, 40):
        assert abs(found[n].cost_z_score - (costs[n] - means[n]) / deviations[n]) <= 0.00501
