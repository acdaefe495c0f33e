"""Property tests: the split rolling frame equals the plain window on random inputs."""

from __future__ import annotations

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendscope.operators import enrich as E
from spendscope.operators import rolling as RL
from spendscope.operators.quality import diff_tables
from tests.logs import T0, narrow, series

# Random rows with few distinct values so that ties, NULLs and repeats are common;
# they are made up for the test.
_row = st.tuples(
    st.one_of(st.none(), st.integers(0, 40)),
    st.sampled_from(["a", "b", "B", " a", None]),
    st.sampled_from(["INFO", "ERROR", None]),
    st.sampled_from([200, 404, 500, 503, None]),
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, 10.0, -1.0])),
    st.one_of(st.none(), st.sampled_from([0.0001, 0.0004, 0.0004, 0.009, -0.0002])),
)


def _stats(df):
    keep = [c for c in df.columns if not c.startswith("_roll")]
    return df.select(*keep, F.round("_roll_mean", 12).alias("m"), F.round("_roll_std", 12).alias("s"), F.round("_roll_sum", 12).alias("t"), "_roll_count")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=120), chunk=st.integers(1, 30), block=st.integers(1, 70), parts=st.integers(1, 5))
def test_split_frame_equals_plain(spark, rows, chunk, block, parts):
    data = [(None if m is None else T0 + timedelta(seconds=m), s, lv, st_, ms, c) for m, s, lv, st_, ms, c in rows]
    logs = narrow(spark, data).repartition(parts)
    plain = _stats(RL.plain_rolling_cost_frame(logs, 5))
    split = _stats(RL.rolling_cost_frame(logs, 5, chunk_rows=chunk, block_rows=block, split=True))
    assert diff_tables(split, plain, split.columns).count() == 0


def test_flat_run_after_varying_costs_has_zero_deviation(spark):
    costs = [0.0001 * (i % 7) for i in range(80)] + [0.0004] * 60
    out = E.rolling_cost_std(narrow(spark, series("svc", costs))).toPandas().sort_values("timestamp")
    assert (out.rolling_cost_std.iloc[-10:] == 0.0).all()
