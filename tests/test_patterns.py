"""Two-event patterns against a brute-force scan of each key's sorted rows.

One key holds most rows and spans many hours, so the per-hour carry of the
pattern operators is exercised; rows without a time, rows without an
arrival number, exact copies and unknown event types are mixed in.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.patterns import match_followed_by, match_next

SCHEMA = "user_id bigint, seq bigint, event_type string, ts_us bigint"
HOUR = 3_600_000_000


def _events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows, seq = [], 0
    for user, count, span in [(1, 400, 7 * HOUR), (2, 30, HOUR // 2), (3, 5, 3 * HOUR)]:
        t = 1_700_000_000_000_000
        for _ in range(count):
            t += rng.choice([0, 200_000, 900_000, 1_500_000, 2_500_000, span // count])
            if rng.random() < 0.02:
                t += HOUR                                       # a quiet hour between bursts
            kind = rng.choice(["fail", "fail", "success", "FAIL", None])
            seq += 1
            rows.append((user, seq, kind, t))
            if rng.random() < 0.05:
                rows.append((user, seq, kind, t))           # exact copy
    rows.append((1, None, "fail", rows[5][3]))                 # no arrival number
    rows.append((1, 10_000, "fail", None))                     # no time
    rows.append((2, 10_001, None, None))
    return rows


def _sorted_by_key(rows):
    by_key: dict[int, list] = {}
    for r in rows:
        if r[3] is not None:
            by_key.setdefault(r[0], []).append(r)
    for key in by_key:
        by_key[key].sort(key=lambda r: (r[3], r[1] is not None, r[1] or 0))
    return by_key


def _frame(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("ts", F.timestamp_micros("ts_us"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_match_next_equals_brute_force(spark, seed):
    rows = _events(seed)
    within = 2_000_000
    expected = []
    for key, seq in _sorted_by_key(rows).items():
        for prev, cur in zip(seq, seq[1:]):
            if prev[2] == "fail" and cur[2] == "fail" and cur[3] - prev[3] < within:
                expected.append((key, prev[3], cur[3]))
    fail = F.col("event_type") == "fail"
    got = (match_next(_frame(spark, rows), ["user_id"], fail, fail, "2 seconds", out="p")
           .select("user_id", F.unix_micros("p.ts"), F.unix_micros("ts")).collect())
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert expected, "the input should hold some pairs"


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_match_followed_by_equals_brute_force(spark, seed):
    rows = _events(seed)
    within = 3_000_000
    expected = []
    for key, seq in _sorted_by_key(rows).items():
        for i, row in enumerate(seq):
            if row[2] != "fail":
                continue
            nxt = next((r for r in seq[i + 1:] if r[2] == "success"), None)
            matched = nxt is not None and nxt[3] - row[3] < within
            expected.append((key, row[3], nxt[3] if nxt else None, nxt[1] if nxt else None, matched))
    got = (match_followed_by(_frame(spark, rows), ["user_id"], F.col("event_type") == "fail",
                             F.col("event_type") == "success", "3 seconds", carry=["ts", "seq"], out="n")
           .select("user_id", F.unix_micros("ts"), F.unix_micros("n.ts"), "n.seq", "matched").collect())
    assert sorted((tuple(r) for r in got), key=repr) == sorted(expected, key=repr)
    assert any(r[4] for r in expected) and not all(r[4] for r in expected)


def test_hot_key_spans_many_buckets(spark):
    rows = _events(7)
    hours = {r[3] // HOUR for r in rows if r[0] == 1 and r[3] is not None}
    assert len(hours) >= 5
