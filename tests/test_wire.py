"""Decoding, validation and encoding of wire messages."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendscope.sources import wire as W
from spendscope.sources.logs import read_log_table

# Wire messages below, valid and corrupted alike, are made up for the tests.
FIELDS = '"service_name": "api", "log_level": "INFO", "http_status": 200, "response_ms": 12.0, "cpu_utilization": 20.0, "memory_utilization": 40.0, "estimated_cost_usd": 0.0002'


def _msgs(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "delivery_id long, value string")


def test_timestamps(spark):
    values = [
        '{"timestamp": "2026-09-14T00:00:00+00:00", ' + FIELDS + "}",
        '{"timestamp": "2026-09-14T02:00:00.5+02:00", ' + FIELDS + "}",
        '{"timestamp": "2026-09-13T19:00:00.123456-05:00", ' + FIELDS + "}",
        '{"timestamp": "2026-09-14T00:00:00.250Z", ' + FIELDS + "}",
        '{"timestamp": "2026-09-14T00:00:00", ' + FIELDS + "}",
        '{"timestamp": "2026-02-30T00:00:00", ' + FIELDS + "}",
        '{"timestamp": "1764000000", ' + FIELDS + "}",
        '{"timestamp": 1764000000, ' + FIELDS + "}",
        '{"timestamp": "", ' + FIELDS + "}",
        '{"timestamp": null, ' + FIELDS + "}",
        "{" + FIELDS + "}",
    ]
    out = W.parse_log_events(_msgs(spark, values)).orderBy("delivery_id").collect()
    ts = [r.timestamp for r in out]
    assert ts[:5] == [
        datetime(2026, 9, 14, 0, 0),
        datetime(2026, 9, 14, 0, 0, 0, 500000),
        datetime(2026, 9, 14, 0, 0, 0, 123456),
        datetime(2026, 9, 14, 0, 0, 0, 250000),
        datetime(2026, 9, 14, 0, 0),
    ]
    assert ts[5:] == [None] * 6
    assert [r.timestamp_absent for r in out] == [False] * 10 + [True]


def test_field_acceptance(spark):
    base = '{"timestamp": "2026-09-14T00:00:00Z", "service_name": %s, "log_level": "INFO", "http_status": %s, "response_ms": %s, "cpu_utilization": 1, "memory_utilization": 2, "estimated_cost_usd": 0.1}'
    cases = [
        ('"api"', "503", "12.5", ("api", 503, 12.5)),
        ('"api"', "503.0", '"12.50"', ("api", 503, 12.5)),
        ('"api"', '"503"', "1e2", ("api", 503, 100.0)),
        ('"api"', '"503.0"', "1", ("api", 503, 1.0)),
        ('"api"', '"+503."', "1", ("api", 503, 1.0)),
        ('"api"', "503.5", '"slow"', ("api", None, None)),
        ('"api"', '"503.5"', "1", ("api", None, 1.0)),
        ('"api"', '"99999999999.0"', "1", ("api", None, 1.0)),
        ("7", '"n/a"', "null", (None, None, None)),
        ('" Api "', "true", '"-1.0"', (" Api ", None, -1.0)),
    ]
    values = [base % (s, h, m) for s, h, m, _ in cases]
    out = W.parse_log_events(_msgs(spark, values)).orderBy("delivery_id").collect()
    assert [(r.service_name, r.http_status, r.response_ms) for r in out] == [c[3] for c in cases]


def test_rejections(spark):
    values = [
        '{"timestamp": "2026-09-14T00:00:00Z", ' + FIELDS + ', "trace_id": "t"}',
        "{" + FIELDS + "}",
        '{"timestamp": "yesterday", ' + FIELDS + "}",
        '{"timestamp": null, ' + FIELDS + "}",
        FIELDS,
        "",
        "null",
        "[]",
        '{"timestamp": "2026-09-14T00:00:00Z", "service_name": "api"}',
        '{"timestamp": "2026-09-14T00:00:00Z", ' + FIELDS.replace('"http_status": 200', '"http_status": "x"') + "}",
    ]
    rejected = {r.delivery_id: r for r in W.rejected_log_events(_msgs(spark, values)).collect()}
    assert sorted(rejected) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert all(r.reason for r in rejected.values())
    assert rejected[5].value == ""
    decoded = W.decode_log_events(_msgs(spark, values))
    valid = W.valid_log_events(decoded, now=F.lit(datetime(2027, 1, 1)).cast("timestamp_ntz")).collect()
    assert len(valid) == 2
    assert datetime(2027, 1, 1) in [r.timestamp for r in valid]


def test_negative_and_huge_values_are_valid(spark):
    msg = '{"timestamp": "2026-09-14T00:00:00Z", "service_name": "a", "log_level": "x", "http_status": 0, "response_ms": -1.0, "cpu_utilization": 250.5, "memory_utilization": 1e6, "estimated_cost_usd": -0.5}'
    assert W.rejected_log_events(_msgs(spark, [msg])).count() == 0


def test_encode_round_trip(spark, odd_dir):
    raw = read_log_table(spark, os.path.join(odd_dir, "raw_logs.parquet"))
    encoded = W.encode_log_events(raw)
    sample = encoded.first().value
    assert '"timestamp":"' in sample and sample.count('"') >= 16
    back = W.parse_log_events(encoded.withColumn("delivery_id", F.lit(0).cast("bigint"))).drop("delivery_id", "timestamp_absent")
    from spendscope.operators.quality import diff_tables

    assert diff_tables(raw, back, raw.columns).count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_every_delivery_is_ingested_or_rejected(spark, odd_dir, folder):
    wire = spark.read.parquet(os.path.join(odd_dir, "log_wire.parquet"))
    decoded = W.decode_log_events(wire)
    total = wire.count()
    valid = decoded.where("is_valid").count()
    rejected = W.rejected_log_events(wire).count()
    assert valid + rejected == total
    assert rejected > 0


def test_validate_splits_valid_and_rejected(spark):
    values = ['{"timestamp": "2026-09-14T00:00:00Z", ' + FIELDS + "}", "not json", "{" + FIELDS + "}"]
    valid, rejected = W.validate_log_events(_msgs(spark, values))
    assert valid.count() == 2
    assert [r.delivery_id for r in rejected.collect()] == [1]


def test_absent_timestamp_takes_utc_now(spark):
    from datetime import timezone

    now = datetime.now(timezone.utc).replace(tzinfo=None)
    decoded = W.decode_log_events(_msgs(spark, ["{" + FIELDS + "}"]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = W.valid_log_events(decoded).collect()[0].timestamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert abs((got - now).total_seconds()) < 120
