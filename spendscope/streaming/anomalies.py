"""Rolling cost z-scores scored as events arrive.

Row frames are not allowed on streams, so the frame is kept as per-service state
by ``applyInPandasWithState``: the last ``n - 1`` costs of each service, in arrival
(``delivery_id``) order.  Each micro-batch brings a bounded number of rows per
service; they are sorted by arrival, scored against the carried costs with
vectorised numpy, and the tail of the frame becomes the new state.  The state
lives in the checkpoint, so the scores do not depend on how the stream is cut
into batches, nor on stops and restarts.

Timestamps pass through Python as text, since pandas cannot hold every valid one.
The z-score leaves the Python worker unrounded and is rounded by the same JVM
expression as the batch reports.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendscope.functions.numeric import half_away

SCORED_SCHEMA = (
    "delivery_id long, timestamp string, service_name string, estimated_cost_usd double, "
    "_z double, is_cost_anomaly boolean"
)
STATE_SCHEMA = "costs array<double>"

# The scoring function runs in Python workers; shipping this module's functions by
# value means executors need numpy and pandas, but not this package, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def frame_statistics(history: np.ndarray, costs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of each new cost's frame: itself and up to ``n - 1`` earlier costs.

    ``history`` holds the earlier costs in arrival order.  A frame of equal costs
    has deviation exactly 0.0; a frame of one cost has NaN.
    """
    values = np.concatenate([history, costs]).astype("float64")
    k = len(history)
    pad = n - 1
    padded = np.concatenate([np.full(pad, np.nan), values])
    frames = np.lib.stride_tricks.sliding_window_view(padded, n)[k:]
    counts = np.sum(~np.isnan(frames), axis=1)
    means = np.nanmean(frames, axis=1)
    dev = frames - means[:, None]
    with np.errstate(invalid="ignore", divide="ignore"):
        var = np.nansum(dev * dev, axis=1) / (counts - 1)
    std = np.sqrt(var)
    std[counts < 2] = np.nan
    flat = np.nanmax(frames, axis=1) == np.nanmin(frames, axis=1)
    std[flat & (counts >= 2)] = 0.0
    return means, std


def _scorer(n: int, sigma: float):
    def score(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        history = np.asarray(state.get[0] if state.exists else [], dtype="float64")
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("delivery_id", kind="stable")
        costs = pdf["estimated_cost_usd"].to_numpy(dtype="float64")
        means, std = frame_statistics(history, costs, n)
        with np.errstate(invalid="ignore", divide="ignore"):
            z = np.where(std > 0, (costs - means) / std, np.nan)
        flagged = np.where(std > 0, costs > means + sigma * std, False)
        tail = np.concatenate([history, costs])[-(n - 1):] if n > 1 else np.array([])
        state.update((tail.tolist(),))
        yield pd.DataFrame(
            {
                "delivery_id": pdf["delivery_id"].to_numpy(),
                "timestamp": pdf["timestamp"].to_numpy(),
                "service_name": pdf["service_name"].to_numpy(),
                "estimated_cost_usd": costs,
                "_z": z,
                "is_cost_anomaly": flagged.astype(bool),
            }
        )

    return score


def score_cost_stream(events: DataFrame, n: int = 50, sigma: float = 3.0) -> DataFrame:
    """Streaming frame of scored events: ``delivery_id, timestamp, service_name,
    estimated_cost_usd, cost_z_score, is_cost_anomaly``."""
    scored = events.select("delivery_id", F.col("timestamp").cast("string"), "service_name", "estimated_cost_usd").groupBy(
        "service_name"
    ).applyInPandasWithState(_scorer(n, sigma), SCORED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return scored.select(
        "delivery_id",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "service_name",
        "estimated_cost_usd",
        half_away(F.when(~F.isnan("_z"), F.col("_z")), 2).alias("cost_z_score"),
        "is_cost_anomaly",
    )


def stream_cost_anomalies(events: DataFrame, output_path: str, checkpoint: str, n: int = 50, sigma: float = 3.0, available_now: bool = True) -> StreamingQuery:
    """Start scoring; results go to a Parquet folder through the exactly-once file sink."""
    writer = (
        score_cost_stream(events, n, sigma)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
