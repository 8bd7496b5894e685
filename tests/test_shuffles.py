"""Order-dependent helpers shuffle the event rows once, and match null keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators.arrival import next_row_where, previous_row, running_sum

HELPERS = {
    "running_sum": lambda df: running_sum(df, ["k"], "b", ["seq"], F.lit(1), "out"),
    "previous_row": lambda df: previous_row(df, ["k"], "b", ["seq"], ["seq"], "out"),
    "next_row_where": lambda df: next_row_where(df, ["k"], "b", ["seq"], F.col("seq") % 2 == 0, ["seq"], "out"),
}
ROWS = [(k, seq // 4, seq) for seq in range(12) for k in (None, 1)]
EXPECTED = {
    "running_sum": [seq + 1 for seq in range(12)],
    "previous_row": [None, *range(11)],
    "next_row_where": [seq + 2 - seq % 2 if seq < 10 else None for seq in range(12)],
}


@pytest.fixture
def no_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("name", HELPERS)
def test_event_rows_are_shuffled_once(no_broadcast, name):
    events = no_broadcast.createDataFrame(ROWS, "k int, b int, seq int")
    found = HELPERS[name](events)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Partial aggregates by (key, bucket), their window by key, and both sides of the join.
    assert plan.count("Exchange hashpartitioning") == 4
    assert found.columns == ["k", "b", "seq", "out"]
    for key in (None, 1):
        rows = found.where(F.col("k").eqNullSafe(F.lit(key))).orderBy("seq").collect()
        assert [r["out"]["seq"] if isinstance(r["out"], tuple) else r["out"] for r in rows] == EXPECTED[name]
