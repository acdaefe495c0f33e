"""Rolling per-service cost statistics over the last ``n`` requests, without hot tasks.

The frame of a request is itself and the ``n - 1`` requests of the same service just
before it, in the service order: timestamp, then cost, latency, status and level,
all ascending with NULLs last.  Rows equal in all of these are interchangeable.

A window partitioned by service alone gives each service to one task.  That is
the plan used while the largest service fits in one block (``block_rows``); but a
single service can carry a large share of all requests, and then the frame is
computed in steps whose tasks are bounded by a row target, not by the size of a
service:

1. **Spans.**  The service profile (:mod:`spendscope.operators.profile`) gives each
   service its row count and time span (one row per service).
2. **Slices.**  Each service's span is cut into time slices of about
   ``chunk_rows / SLICES`` rows.  A slice that holds more than a chunk (a burst) is cut
   again.  The slice is a pure function of the row's values, so every pass over the
   input agrees on it.  One small aggregate counts the rows of each slice.
3. **Chunks.**  Consecutive slices form chunks of about ``chunk_rows`` rows.  The slices
   that hold the ``n - 1`` rows before a chunk are copied into it, so that every row of
   the chunk finds its whole frame there.
4. **Frames.**  One shuffle by (service, chunk) and one window give all frames; the
   copies are dropped.

Spark's sliding row frame re-aggregates the frame for every row, so the sample
deviation of equal costs is exactly 0.0 rather than a rounding residue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.clock import wall_microseconds
from spendscope.operators.profile import ServiceProfile
from spendscope.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, join_small, materialize

# Order of rows within a service.
ORDER_COLUMNS = ["timestamp", "estimated_cost_usd", "response_ms", "http_status", "log_level"]

DEFAULT_FRAME = 50
DEFAULT_CHUNK_ROWS = 1_000_000
DEFAULT_BLOCK_ROWS = 1_000_000
# Time slices in a chunk, about: what is copied from one chunk to the next is a slice or two.
SLICES = 32


def service_order() -> list:
    """Sort expressions of the service order (NULLs last)."""
    return [F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]


def _with_chunk(df: DataFrame, profile: ServiceProfile, chunk_rows: int, max_broadcast_rows: int) -> DataFrame:
    """Add ``_chunk``: ordered ranges of the service order holding about ``chunk_rows`` rows.

    Timed rows are cut by time; rows without a timestamp come after them in the
    service order, sorted by cost, so they are cut by cost into chunks numbered
    after the last time chunk.  Rows with neither share the last (NULL) chunk.
    """
    timed_rows = F.col("_rows") - F.col("_untimed_rows")
    start_us = wall_microseconds("_start")
    span_us = wall_microseconds("_end") - start_us + F.lit(1)
    width = F.greatest(F.lit(1), F.ceil(span_us * F.lit(float(chunk_rows)) / F.greatest(timed_rows, F.lit(1))).cast("long"))
    last_time_chunk = F.coalesce(F.floor((span_us - F.lit(1)) / width), F.lit(-1))
    cost_span = F.col("_untimed_cost_max") - F.col("_untimed_cost_min")
    cost_chunks = F.greatest(F.lit(1), F.ceil(F.col("_untimed_rows") / F.lit(float(chunk_rows))))
    # All that depends on the service alone is computed once for each service, not for each row.
    spans = profile.table.select(
        "_svc",
        "_rows",
        start_us.alias("_start_us"),
        width.alias("_width"),
        last_time_chunk.alias("_last_time_chunk"),
        "_untimed_cost_min",
        cost_chunks.alias("_cost_chunks"),
        F.when(cost_span > 0, cost_span / cost_chunks).alias("_cost_width"),
    )
    # A left join keeps rows of a service the profile has not seen (a table that
    # grew after profiling): they share one chunk and are still ordered correctly.
    joined = join_small(
        df,
        spans,
        df["service_name"].eqNullSafe(spans["_svc"]),
        "left",
        profile.services,
        max_broadcast_rows,
    )
    cost_chunk = F.coalesce(
        F.least(F.floor((F.col("estimated_cost_usd") - F.col("_untimed_cost_min")) / F.col("_cost_width")), F.col("_cost_chunks") - 1),
        F.lit(0),
    )
    chunk = (
        F.when(F.col("_svc").isNull() & F.col("_rows").isNull(), F.lit(0))
        .when(F.col("timestamp").isNotNull(), F.floor((wall_microseconds("timestamp") - F.col("_start_us")) / F.col("_width")))
        .when(F.col("estimated_cost_usd").isNotNull(), F.col("_last_time_chunk") + F.lit(1) + cost_chunk)
    )
    return joined.select(*df.columns, chunk.cast("long").alias("_chunk"))


# Sub-chunks per chunk are numbered below this bound, so (chunk, sub-chunk) packs into one long.
_SUB_CHUNKS = 1 << 20


def _refine_chunks(chunked: DataFrame, profile: ServiceProfile, chunk_rows: int, max_broadcast_rows: int) -> DataFrame:
    """Cut time chunks holding more than ``chunk_rows`` rows (a burst) into time sub-chunks.

    A small aggregate counts rows and the time range per chunk; a chunk with r rows
    is cut into ceil(r / chunk_rows) equal time slices.  The result is again a pure
    function of the row's values, and it keeps the service order: chunk, then
    sub-chunk, both ascending in time.
    """
    sizes = chunked.groupBy(F.col("service_name").alias("_r_service"), F.col("_chunk").alias("_r_chunk")).agg(
        F.count(F.lit(1)).alias("_r_rows"),
        F.min("timestamp").alias("_r_t0"),
        F.max("timestamp").alias("_r_t1"),
    )
    bound = profile.total_rows // chunk_rows + 2 * profile.services + 1
    joined = join_small(
        chunked,
        sizes,
        chunked["service_name"].eqNullSafe(sizes["_r_service"]) & chunked["_chunk"].eqNullSafe(sizes["_r_chunk"]),
        "left",
        bound,
        max_broadcast_rows,
    )
    slices = F.least(F.greatest(F.ceil(F.col("_r_rows") / F.lit(float(chunk_rows))), F.lit(1)), F.lit(_SUB_CHUNKS))
    span_us = (wall_microseconds(F.col("_r_t1")) - wall_microseconds(F.col("_r_t0"))) + F.lit(1)
    offset_us = (wall_microseconds(F.col("timestamp")) - wall_microseconds(F.col("_r_t0")))
    sub = F.least(F.floor(offset_us * slices / span_us), slices - F.lit(1))
    sub = F.when(F.col("timestamp").isNotNull() & (slices > 1), sub).otherwise(F.lit(0))
    refined = F.col("_chunk") * F.lit(_SUB_CHUNKS) + sub
    return joined.select(*chunked.columns[:-1], refined.cast("long").alias("_chunk"))


def in_chunks(
    df: DataFrame,
    profile: ServiceProfile,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``_chunk``, which numbers consecutive parts of the service order with about ``chunk_rows`` rows each."""
    return _refine_chunks(_with_chunk(df, profile, chunk_rows, max_broadcast_rows), profile, chunk_rows, max_broadcast_rows)


def _slices(df: DataFrame, profile: ServiceProfile, chunk_rows: int, max_broadcast_rows: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with its time slice as ``_chunk``, and the number of rows in each slice."""

    def counted(sliced: DataFrame) -> DataFrame:
        return materialize(sliced.groupBy(F.col("service_name").alias("_service"), F.col("_chunk").alias("_slice")).agg(F.count(F.lit(1)).alias("_count")))

    slice_rows = max(1, chunk_rows // SLICES)
    sliced = _with_chunk(df, profile, slice_rows, max_broadcast_rows)
    counts = counted(sliced)
    if counts.where(F.col("_count") > chunk_rows).isEmpty():
        return sliced, counts
    sliced = _refine_chunks(sliced, profile, slice_rows, max_broadcast_rows)
    return sliced, counted(sliced)


def _chunk_members(counts: DataFrame, n: int, chunk_rows: int) -> tuple[DataFrame, DataFrame]:
    """The chunk ``_home`` of every slice, and the later chunks whose first rows have frames that reach into it."""
    so_far = Window.partitionBy("_service").orderBy(F.col("_slice").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ends = counts.select("*", F.sum("_count").over(so_far).alias("_end"))
    start = F.col("_end") - F.col("_count")
    own = materialize(ends.select("_service", "_slice", "_end", start.alias("_start"), F.floor(start / F.lit(chunk_rows)).alias("_home")))
    first = own.groupBy(F.col("_service").alias("_f_service"), F.col("_home").alias("_f_home")).agg(F.min("_start").alias("_first"))
    # A chunk is numbered by its first position, so only these can begin within a frame's reach of the slice's end.
    last = F.floor((F.col("_end") + F.lit(max(n - 2, 0))) / F.lit(chunk_rows))
    near = own.select("_service", "_slice", "_end", F.explode(F.sequence(F.floor(F.col("_end") / F.lit(chunk_rows)), last)).alias("_next"))
    reached = (F.col("_first") >= F.col("_end")) & (F.col("_first") < F.col("_end") + F.lit(n - 1))
    same = F.col("_service").eqNullSafe(F.col("_f_service")) & (F.col("_next") == F.col("_f_home")) & reached
    copied = near.join(first, same).select("_service", "_slice", F.col("_next").alias("_home"))
    return own.select("_service", "_slice", "_home"), materialize(copied)


def _frame_stats(frame) -> list:
    """Frame sum, count and sample deviation of the cost, computed in one window pass."""
    cost = F.col("estimated_cost_usd")
    return [
        F.stddev_samp(cost).over(frame).alias("_roll_std"),
        F.sum(cost).over(frame).alias("_roll_sum"),
        F.count(cost).over(frame).alias("_roll_count"),
    ]


def _with_mean(df: DataFrame) -> DataFrame:
    """Add the frame mean; Spark's average of doubles is exactly the sum over the count."""
    mean = F.try_divide(F.col("_roll_sum"), F.col("_roll_count").cast("double"))
    return df.withColumn("_roll_mean", mean)


def split_rolling_cost_frame(
    df: DataFrame,
    n: int = DEFAULT_FRAME,
    profile: ServiceProfile | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The rolling frame with every task bounded by about ``chunk_rows`` rows, or ``block_rows`` if that is less.

    Rows are shuffled once, by service and chunk, together with copies of the few that
    the first frames of a chunk reach back to.
    """
    if profile is None:
        profile = ServiceProfile(df)
    chunk_rows = max(1, min(int(chunk_rows), int(block_rows)))
    sliced, counts = _slices(df, profile, chunk_rows, max_broadcast_rows)
    own, copied = _chunk_members(counts, n, chunk_rows)

    def placed(members: DataFrame, is_copy: bool) -> DataFrame:
        same = sliced["service_name"].eqNullSafe(members["_service"]) & sliced["_chunk"].eqNullSafe(members["_slice"])
        joined = join_small(sliced, members, same, "inner", members.count(), max_broadcast_rows)
        return joined.select(*df.columns, "_home", F.lit(is_copy).alias("_copy"))

    rows = placed(own, False).unionByName(placed(copied, True))
    frame = Window.partitionBy("service_name", "_home").orderBy(*service_order()).rowsBetween(-(n - 1), 0)
    framed = rows.select(*df.columns, "_copy", *_frame_stats(frame)).where(~F.col("_copy"))
    return _with_mean(framed.drop("_copy"))


def rolling_cost_frame(
    df: DataFrame,
    n: int = DEFAULT_FRAME,
    profile: ServiceProfile | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    split: bool | None = None,
) -> DataFrame:
    """Add the frame statistics of ``estimated_cost_usd`` to every row.

    Columns added: ``_roll_mean`` (mean of the frame's non-null costs), ``_roll_std``
    (sample standard deviation, NULL below two values), ``_roll_sum`` (sum, NULL when
    no value) and ``_roll_count`` (number of non-null costs).  NULL-cost rows take a
    place in the frame but add no value.

    When the largest service fits in one block (at most ``block_rows`` rows) one
    window per service is already bounded and needs a single shuffle; larger
    services are split into chunks (:func:`split_rolling_cost_frame`).  ``split``
    forces either plan.
    """
    if n < 1:
        raise ValueError("frame size must be at least 1")
    if profile is None:
        profile = ServiceProfile(df)
    if split is None:
        split = profile.max_rows > max(int(block_rows), n - 1, 1)
    if not split:
        return plain_rolling_cost_frame(df, n)
    return split_rolling_cost_frame(df, n, profile, chunk_rows, block_rows, max_broadcast_rows)


def plain_rolling_cost_frame(df: DataFrame, n: int = DEFAULT_FRAME) -> DataFrame:
    """The same statistics with one window per service: one shuffle, one task per service.

    Used while every service fits in one block, and the textbook formulation the
    split plan is tested against.
    """
    frame = Window.partitionBy("service_name").orderBy(*service_order()).rowsBetween(-(n - 1), 0)
    return _with_mean(df.select(*df.columns, *_frame_stats(frame)))
