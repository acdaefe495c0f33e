"""What added rows change in the cost anomaly feed, without scoring the whole table again.

An added row takes a place in its service's order, so it changes the rolling frame of the requests
that come up to 49 places after it, and of no others.  The service order is cut into chunks, whose
rows are only counted.  Chunks that hold added rows, those that the changed frames reach into and
those that the old frames reach back to are scored twice, with and without the added rows; the
rest of the table is neither sorted nor scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.enrich import DEFAULTS, EnrichOptions, cost_z_score
from spendscope.operators.profile import ServiceProfile
from spendscope.operators.quality import diff_tables
from spendscope.operators.reports import cost_anomalies
from spendscope.operators.rolling import in_chunks
from spendscope.operators.sizing import join_small, materialize
from spendscope.operators.staging import stage_logs

CHUNK_ROWS = 100_000
FEED_COLUMNS = ["timestamp", "service_name", "http_status", "estimated_cost_usd", "cost_z_score", "severity"]


def rows_to_score(logs: DataFrame, added: DataFrame, frame: int, chunk_rows: int, max_broadcast_rows: int) -> DataFrame:
    """The staged rows of both tables whose frames can differ, with those that their frames hold; ``_added`` tells them apart."""
    both = stage_logs(logs).withColumn("_added", F.lit(False)).unionByName(stage_logs(added).withColumn("_added", F.lit(True)))
    profile = ServiceProfile(both)
    chunked = in_chunks(both, profile, chunk_rows, max_broadcast_rows)
    sizes = chunked.groupBy(F.col("service_name").alias("_service"), F.col("_chunk").alias("_at")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("_added").alias("new"))
    order = Window.partitionBy("_service").orderBy(F.col("_at").asc_nulls_last())
    until_here, from_here = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    placed = sizes.select("*", F.sum("rows").over(until_here).alias("end"), F.sum(F.col("rows") - F.col("new")).over(until_here).alias("old_end"))
    has_new, old_start = F.col("new") > 0, F.col("old_end") - F.col("rows") + F.col("new")
    after_new = F.col("end") - F.col("rows") < F.max(F.when(has_new, F.col("end"))).over(until_here) + (frame - 1)
    before_new = F.col("old_end") > F.min(F.when(has_new, old_start)).over(from_here) - (frame - 1)
    reached = placed.select("_service", "_at", (has_new | after_new | before_new).alias("reached")).where("reached")
    bound = profile.total_rows // chunk_rows * 2 + 4 * profile.services + 2
    same = chunked["service_name"].eqNullSafe(reached["_service"]) & chunked["_chunk"].eqNullSafe(reached["_at"])
    return join_small(chunked, reached, same, "left_semi", bound, max_broadcast_rows).drop("_chunk")


def anomaly_feed_changes(logs: DataFrame, added: DataFrame, opts: EnrichOptions = DEFAULTS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows that leave and join the cost anomaly feed of ``logs`` when ``added`` is appended to it.

    ``change`` is ``withdrawn`` for a published row that no longer holds and ``raised`` for a new one,
    each as often as it occurs; an anomaly with another score is both.
    """
    rows = materialize(rows_to_score(logs, added, opts.frame, chunk_rows, opts.max_broadcast_rows))
    feed = lambda df: cost_anomalies(cost_z_score(df.drop("_added"), opts))
    return diff_tables(feed(rows.where(~F.col("_added"))), feed(rows), FEED_COLUMNS, "withdrawn", "raised").withColumnRenamed("side", "change")
