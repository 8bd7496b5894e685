"""Web server access-log lines into typed requests.

A line is ``ip - user dd/MM/yyyy:HH:mm:ss +0000 METHOD url`` with single
spaces and no quoting (not Common Log Format: numeric month, no brackets).
Tokens are counted from 1 and an empty token counts.  Token 4 must be a
real calendar date-time with two-digit fields; it is read as UTC.  Tokens 2,
5 and those after 7 are ignored, the ip is not validated, and method and URL
are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss Z"


def checked_access_lines(lines: DataFrame) -> DataFrame:
    """``seq, value``, the typed request fields and a rejection ``reason``."""
    tokens = F.split(F.col("value"), " ", -1)
    stamp = F.get(tokens, 3)
    ts = F.when(stamp.rlike(TIME_SHAPE),
                F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit(TIME_PATTERN)))
    reason = (F.when(F.col("value") == "", F.lit("blank"))
              .when(F.size(tokens) < 7, F.lit("too_few_fields"))
              .when(ts.isNull(), F.lit("bad_time")))
    return lines.select(
        "seq", "value",
        F.get(tokens, 0).alias("ip"), F.get(tokens, 2).alias("user_id"), ts.alias("ts"),
        F.get(tokens, 5).alias("method"), F.get(tokens, 6).alias("url"),
        reason.alias("reason"))


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests ``seq, ip, user_id, ts, method, url``, rejects ``seq, reason, value``)."""
    checked = checked_access_lines(lines)
    parsed = checked.where(F.col("reason").isNull()).select("seq", "ip", "user_id", "ts", "method", "url")
    rejects = checked.where(F.col("reason").isNotNull()).select("seq", "reason", "value")
    return parsed, rejects
