"""Parsing of landed comma-separated feeds into typed tables.

Landed files arrive as rows ``file_path, line_no, value``, with paths
``landing/<feed>/dt=<yyyy-MM-dd>/part-....csv``.  Each feed has a fixed
field layout with no header and no quoting.  A line loses one leading
byte-order mark and one trailing carriage return, is split on ',', and is
rejected when it has too few fields or a numeric field that is not an
optional '-' followed by ASCII digits within the type's range.  Extra fields
are ignored.  Rejected lines keep their position and the first reason:
``blank``, ``too_few_fields`` or ``bad_number``.

Every check is a column expression, so parsing is a projection inside the
scan's code-generated stage, and the path prefix filter reaches Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import strict_integer

BOM = "\ufeff"  # byte-order mark
# Largest |epoch seconds| that still converts to a timestamp without overflow.
MAX_EPOCH_SECONDS = 9_223_372_036_854


@dataclass(frozen=True)
class Field:
    name: str
    position: int          # 1-based field number in the line
    kind: str              # 'bigint', 'int', 'text', 'text_or_null', 'epoch_s'


@dataclass(frozen=True)
class Layout:
    feed: str
    min_fields: int
    fields: tuple[Field, ...]

    @property
    def numeric(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.kind in ("bigint", "int", "epoch_s"))


# Field layouts of the landed feeds, in line order.
LAYOUTS = {
    "behavior": Layout("behavior", 5, (
        Field("user_id", 1, "bigint"), Field("item_id", 2, "bigint"), Field("category_id", 3, "int"),
        Field("behavior", 4, "text"), Field("ts", 5, "epoch_s"))),
    "ad_clicks": Layout("ad_clicks", 5, (
        Field("user_id", 1, "bigint"), Field("ad_id", 2, "bigint"), Field("province", 3, "text"),
        Field("city", 4, "text"), Field("ts", 5, "epoch_s"))),
    "logins": Layout("logins", 4, (
        Field("user_id", 1, "bigint"), Field("ip", 2, "text"), Field("event_type", 3, "text"),
        Field("ts", 4, "epoch_s"))),
    "orders": Layout("orders", 4, (
        Field("order_id", 1, "bigint"), Field("event_type", 2, "text"),
        Field("tx_id", 3, "text_or_null"), Field("ts", 4, "epoch_s"))),
    "receipts": Layout("receipts", 3, (
        Field("tx_id", 1, "text"), Field("pay_channel", 2, "text"), Field("ts", 3, "epoch_s"))),
}


def clean_line(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(value.startswith(BOM), F.substring(value, 2, 1 << 30)).otherwise(value)
    return F.regexp_replace(no_bom, "\r\\z", "")


def field_value(parts: Column, f: Field) -> Column:
    raw = F.get(parts, f.position - 1)
    if f.kind == "bigint":
        return strict_integer(raw, "bigint")
    if f.kind == "int":
        return strict_integer(raw, "int")
    if f.kind == "epoch_s":
        secs = strict_integer(raw, "bigint")
        return F.when(secs.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(secs))
    if f.kind == "text_or_null":
        return F.nullif(raw, F.lit(""))
    return raw


def rejection_reason(line: Column, parts: Column, layout: Layout) -> Column:
    bad_number = None
    for f in layout.numeric:
        raw = F.get(parts, f.position - 1)
        type_name = "int" if f.kind == "int" else "bigint"
        failed = strict_integer(raw, type_name).isNull()
        bad_number = failed if bad_number is None else (bad_number | failed)
    return (F.when(line == "", F.lit("blank"))
            .when(F.size(parts) < layout.min_fields, F.lit("too_few_fields"))
            .when(bad_number, F.lit("bad_number")))


def feed_of(path: Column) -> Column:
    """Feed name: the path segment after 'landing/'."""
    return F.regexp_extract(path, r"^landing/([^/]+)/", 1)


def checked_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed with their typed fields and a rejection ``reason`` (null when parsed)."""
    layout = LAYOUTS[feed]
    rows = lines.where(F.col("file_path").startswith(f"landing/{feed}/"))
    line = clean_line(F.col("value"))
    parts = F.split(line, ",", -1)
    typed = [field_value(parts, f).alias(f.name) for f in layout.fields]
    return rows.select("file_path", "line_no", "value", *typed,
                       rejection_reason(line, parts, layout).alias("reason"))


def parse_feed(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split one landed feed into (parsed rows, rejected lines).

    Parsed rows: ``file_path, line_no`` and the feed's typed fields.
    Rejected lines: ``file_path, line_no, feed, reason, value``.
    """
    checked = checked_lines(lines, feed)
    names = [f.name for f in LAYOUTS[feed].fields]
    parsed = checked.where(F.col("reason").isNull()).select("file_path", "line_no", *names)
    rejects = (checked.where(F.col("reason").isNotNull())
               .select("file_path", "line_no", F.lit(feed).alias("feed"), "reason", "value"))
    return parsed, rejects


def landing_rejects(lines: DataFrame, feeds=tuple(LAYOUTS)) -> DataFrame:
    """Every rejected line of the known feeds, with the first reason, in one scan."""
    line = clean_line(F.col("value"))
    parts = F.split(line, ",", -1)
    feed = feed_of(F.col("file_path"))
    reason = None
    for name in feeds:
        branch = rejection_reason(line, parts, LAYOUTS[name])
        reason = (F.when(feed == name, branch) if reason is None
                  else reason.when(feed == name, branch))
    return (lines.where(F.col("file_path").startswith("landing/"))
            .select("file_path", "line_no", feed.alias("feed"), reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def fail_on_reject(rejects: DataFrame) -> None:
    """Raise if any line was rejected (fail-fast ingestion)."""
    first = rejects.limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(f"rejected line {row['file_path']}:{row['line_no']} ({row['reason']})")
