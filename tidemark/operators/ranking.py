"""Top-N per group, leaderboard texts and ranking changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_text


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank) <= n))


def leaderboard_report(ranked: DataFrame, key: str, key_label: str | None = None,
                       window_col: str = "window_end", rank: str = "rank", cnt: str = "cnt",
                       count_label: str = "views") -> DataFrame:
    """One text per window: a 'window_end: <UTC time>' line, then one
    'NO.<rank> <key>=<value> <count_label>=<cnt>' line per rank, ascending.

    The per-window list holds at most the ranking's ``n`` rows.
    """
    label = key_label or key
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(key).alias("k"),
                                                   F.col(cnt).alias("c"))))
    lines = F.transform(entries, lambda e: F.format_string(f"NO.%d {label}=%s {count_label}=%d",
                                                           e["r"], e["k"].cast("string"), e["c"]))
    return (ranked.groupBy(window_col)
            .agg(lines.alias("__lines"))
            .select(window_col, F.array_join(F.concat(
                F.array(F.concat(F.lit(f"{window_col}: "), utc_text(F.col(window_col)))),
                F.col("__lines")), "\n").alias("report")))


def changelog(before: DataFrame, after: DataFrame, flag: str = "is_add") -> DataFrame:
    """Retractions (rows of ``before`` not in ``after``) and additions (the
    reverse) as multisets; applying them to ``before`` gives ``after``."""
    # One pass over both: two set differences would compute each table twice.
    both = before.withColumn("__n", F.lit(-1)).union(after.withColumn("__n", F.lit(1)))
    net = both.groupBy(*before.columns).agg(F.sum("__n").cast("int").alias("__n")).where("__n <> 0")
    return net.select(*before.columns, F.explode(F.array_repeat(F.col("__n") > 0, F.abs("__n"))).alias(flag))
