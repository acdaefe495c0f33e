"""UTC wall-clock times, read and computed alike in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_now(spark: SparkSession) -> Column:
    """Current time as a ``timestamp_ntz`` holding UTC wall-clock time.

    ``localtimestamp`` is the wall clock of the session time zone; converting it
    from that zone to UTC gives the same value on every session.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.localtimestamp())


def wall_microseconds(timestamp: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, by its own fields.

    Differences of these never depend on the session time zone, also where that zone skips or
    repeats an hour.
    """
    at = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    since = at - F.lit("1970-01-01").cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), since)
    seconds = part("DAY").cast("bigint") * 86400 + part("HOUR").cast("bigint") * 3600 + part("MINUTE").cast("bigint") * 60
    return seconds * 1_000_000 + F.rint(part("SECOND").cast("double") * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column | str, bucket: str) -> Column:
    """Start of the ``day``, ``hour`` or ``minute`` that a ``timestamp_ntz`` lies in, by its own fields."""
    at = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    parts = {"day": [], "hour": [F.hour(at)], "minute": [F.hour(at), F.minute(at)]}
    if bucket not in parts:
        raise ValueError(f"bucket must be one of {', '.join(parts)}")
    return F.to_date(at).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), *parts[bucket])
