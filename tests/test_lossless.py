"""Input that must be rejected or kept, output that must be complete, and runs
that must not replace each other.  The lines are deliberately broken ones,
made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.numbers import strict_integer
from tidemark.operators.marketing import counted_market_events
from tidemark.plans.common import publish
from tidemark.session import newest_output
from tidemark.sources.landing import LAYOUTS, field_value
from tidemark.sources.sinks import show


@pytest.mark.parametrize("text, value", [
    ("2\r", None), ("2\n", None), (" 2", None), ("+2", None), ("", None), ("-2", -2),
    ("-9223372036854775808", -(2 ** 63)), ("9223372036854775808", None)])
def test_only_plain_digits_in_range_are_numbers(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(strict_integer(F.col("t")).alias("n")).first()
    assert row["n"] == value


def test_a_null_behavior_is_counted(spark):
    events = spark.sql("select timestamp'2024-03-04' ts, b behavior from values (null), ('view'), ('uninstall') t(b)")
    assert counted_market_events(events).count() == 2


def test_every_row_is_printed(spark, capsys):
    show(spark.range(100), "numbers")
    assert len(capsys.readouterr().out.splitlines()) == 102
    show(spark.range(100), n=3)
    assert len(capsys.readouterr().out.splitlines()) == 4


def test_a_second_run_leaves_the_first_readable(spark):
    first = publish(spark, spark.range(3), "two_runs", "numbers")
    second = publish(spark, spark.range(5), "two_runs", "numbers")
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(newest_output(spark, "two_runs", "numbers")).count() == 5
    assert newest_output(spark, "two_runs", "nothing") is None


def test_the_least_epoch_is_read_without_a_time(spark):
    parts = F.split(F.lit("1,2,3,pv,-9223372036854775808"), ",")
    ts = next(f for f in LAYOUTS["behavior"].fields if f.kind == "epoch_s")
    assert spark.range(1).select(field_value(parts, ts).alias("ts")).first()["ts"] is None
