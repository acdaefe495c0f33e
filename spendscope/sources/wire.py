"""The wire format: one JSON object per log event, decoded leniently and validated.

Messages are parsed once into Spark's VARIANT type, which keeps each field's JSON
type, so a service name sent as a number or a status sent as ``503.5`` can be told
apart from an acceptable value.  Nothing leaves the JVM: parsing, typing and
validation are built-in expressions inside generated code.

Acceptance rules per field:

* ``service_name``, ``log_level``: JSON strings only, kept unchanged.
* ``http_status``: a whole number within the int range, as a JSON number or a string
  (``503``, ``503.0``, ``"503"``, ``"503.0"``).
* the four measures: a JSON number, or a string spelling a decimal number.
* ``timestamp``: ISO-8601 date-time text (``T`` or a space between date and time),
  optional fraction, and an offset ``Z``, ``+hh:mm`` or ``-hh:mm``, or none,
  meaning UTC.  The result is the UTC wall-clock time; impossible dates give NULL.

Keys match exactly, extra keys are ignored, and a field that is absent, JSON null
or unacceptable is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.clock import utc_now
from spendscope.operators.sizing import spread
from spendscope.schema import LOG_COLUMNS

_WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Reason of a delivery whose timestamp is its only fault: it is looked at last.
INVALID_TIMESTAMP = "invalid timestamp"

REQUIRED_FIELDS = [
    "service_name",
    "log_level",
    "http_status",
    "response_ms",
    "cpu_utilization",
    "memory_utilization",
    "estimated_cost_usd",
]


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")


def _decode_steps(df: DataFrame, value_col: str, keep: tuple[str, ...]) -> DataFrame:
    """Decode in stages; each stage references the previous one's columns.

    Every expensive expression (the JSON parse, a field lookup, a regular
    expression) is computed once per row in its own projection, and later stages
    only refer to its result, so no expression tree is copied into the branches
    of the rules that follow.
    """
    passthrough = [*keep, value_col]
    v = spread(df).select(*passthrough, F.try_parse_json(F.col(value_col)).alias("_v"))
    obj = v.select(
        *passthrough,
        "_v",
        F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False)).alias("_is_object"),
    )
    fields = obj.select(
        *passthrough,
        "_is_object",
        *[F.when(F.col("_is_object"), F.try_variant_get(F.col("_v"), f'$["{k}"]', "variant")).alias(f"_f_{k}") for k in LOG_COLUMNS],
    )
    kinds = fields.select(
        *passthrough,
        "_is_object",
        *[F.col(f"_f_{k}") for k in LOG_COLUMNS],
        *[F.schema_of_variant(F.col(f"_f_{k}")).alias(f"_k_{k}") for k in LOG_COLUMNS],
    )
    scalars = kinds.select(
        *passthrough,
        "_is_object",
        F.col("_f_timestamp").isNull().alias("_ts_missing"),
        *[
            F.when(F.col(f"_k_{k}") == F.lit("STRING"), F.try_variant_get(F.col(f"_f_{k}"), "$", "string")).alias(f"_s_{k}")
            for k in LOG_COLUMNS
        ],
        *[
            F.when(_is_number(F.col(f"_k_{k}")), F.try_variant_get(F.col(f"_f_{k}"), "$", "double")).alias(f"_d_{k}")
            for k in LOG_COLUMNS[3:]
        ],
    )

    def status(k: str) -> Column:
        d, t = F.col(f"_d_{k}"), F.col(f"_s_{k}")
        from_number = F.when((d == F.floor(d)) & (F.abs(d) <= F.lit(2147483647.0)), d.cast("int"))
        return F.coalesce(from_number, F.when(t.rlike(_WHOLE_TEXT), F.substring_index(t, ".", 1).try_cast("int")))

    def measure(k: str) -> Column:
        t = F.col(f"_s_{k}")
        return F.coalesce(F.col(f"_d_{k}"), F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double")))

    ts_text = F.col("_s_timestamp")
    typed = scalars.select(
        *passthrough,
        "_is_object",
        "_ts_missing",
        F.when(ts_text.rlike(_TIMESTAMP_TEXT), F.regexp_replace(ts_text, _TIMESTAMP_TEXT, "$1 $2|$5")).alias("_ts_parts"),
        F.col("_s_service_name").alias("service_name"),
        F.col("_s_log_level").alias("log_level"),
        status("http_status").alias("http_status"),
        *[measure(k).alias(k) for k in LOG_COLUMNS[4:]],
    )
    parts = typed.select(
        "*",
        F.split(F.col("_ts_parts"), r"\|").getItem(0).try_cast("timestamp_ntz").alias("_ts_local"),
        F.split(F.col("_ts_parts"), r"\|").getItem(1).alias("_ts_offset"),
    )
    off = F.col("_ts_offset")
    hours = F.substring(off, 2, 2).try_cast("int")
    minutes = F.substring(off, 5, 2).try_cast("int")
    sign = F.when(F.substring(off, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = (
        F.when(off.isin("", "Z"), F.lit(0))
        .when((hours <= 23) & (minutes <= 59), sign * (hours * 60 + minutes))
    )
    return parts.select(
        *passthrough,
        "_is_object",
        "_ts_missing",
        F.timestamp_add("MINUTE", -offset_minutes, F.col("_ts_local")).alias("timestamp"),
        *LOG_COLUMNS[1:],
    )


def decode_log_events(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("delivery_id",)) -> DataFrame:
    """Decode every message into the eight typed fields plus validation columns.

    Adds ``timestamp_absent`` (an object without a timestamp key), ``is_valid``
    and ``reason`` (NULL for a valid event, else the first failed rule).
    """
    typed = _decode_steps(df, value_col, keep)
    is_object = F.col("_is_object")
    absent = is_object & F.col("_ts_missing")
    reason = F.when(~is_object, F.lit("not a JSON object"))
    for key in REQUIRED_FIELDS:
        reason = reason.when(F.col(key).isNull(), F.lit(f"missing or invalid {key}"))
    reason = reason.when(~absent & F.col("timestamp").isNull(), F.lit(INVALID_TIMESTAMP))
    decoded = typed.select(
        *keep,
        value_col,
        *LOG_COLUMNS,
        absent.alias("timestamp_absent"),
        reason.alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())
    return _after_decoding(decoded)


def _after_decoding(df: DataFrame) -> DataFrame:
    """Keep later filters above the decoding.

    The optimizer pushes a filter below projections by substituting their
    expressions into the condition, which would re-run the whole decoding inside
    the filter.  Rows that come out of a one-element generator are not substituted,
    so a filter on them is evaluated on the decoded columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_log_events(df: DataFrame, value_col: str = "value", id_col: str = "delivery_id") -> DataFrame:
    """One row per message: its id, the eight typed fields and ``timestamp_absent``."""
    return decode_log_events(df, value_col, (id_col,)).select(id_col, *LOG_COLUMNS, "timestamp_absent")


def rejected_log_events(df: DataFrame, value_col: str = "value", id_col: str = "delivery_id") -> DataFrame:
    """The messages that are not valid events, with their original text and a reason."""
    return (
        decode_log_events(df, value_col, (id_col,))
        .where(~F.col("is_valid"))
        .select(id_col, F.col(value_col).alias("value"), "reason")
    )


def validate_log_events(df: DataFrame, value_col: str = "value", id_col: str = "delivery_id") -> tuple[DataFrame, DataFrame]:
    """Split messages into (valid log rows, rejected deliveries with a reason).

    Both come from one decoding; an absent timestamp takes the current time.
    """
    decoded = decode_log_events(df, value_col, (id_col,))
    rejected = decoded.where(~F.col("is_valid")).select(id_col, F.col(value_col).alias("value"), "reason")
    return valid_log_events(decoded), rejected


def valid_log_events(decoded: DataFrame, now: Column | None = None) -> DataFrame:
    """Valid events of a decoded frame as log rows; an absent timestamp takes ``now`` (UTC wall clock)."""
    if now is None:
        now = utc_now(decoded.sparkSession)
    ts = F.when(F.col("timestamp_absent"), now).otherwise(F.col("timestamp"))
    return decoded.where(F.col("is_valid")).select(ts.alias("timestamp"), *LOG_COLUMNS[1:])


# Fixed pattern for timestamps on the wire: six fractional digits, UTC.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def encode_log_events(logs: DataFrame) -> DataFrame:
    """One JSON message per log row in ``value``; NULL columns are written as JSON null."""
    payload = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    return logs.select(
        F.to_json(
            payload,
            {
                "timestampNTZFormat": WIRE_TIMESTAMP_FORMAT,
                "ignoreNullFields": "false",
            },
        ).alias("value")
    )
