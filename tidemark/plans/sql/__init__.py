"""DuckDB SQL stating the expected result of jobs, one ``<job>.sql`` file
each, over the input tables registered as views under their own names.

Whole jobs over landed files are stated by composition: the batch statement
of the same computation runs over a common table expression that takes the
batch table's name and holds the parsed landed lines, numbered in arrival
order (file, then line) as their ``seq``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


# Streaming jobs that process every row however late: their final result is
# exactly that of the batch job named on the right.
SAME_RESULT_AS = {
    "hot_pages_job": "hot_pages",
}

# Whole jobs over landed files: job -> (batch statement or union of tagged
# batch statements, {batch table: parsing statement over landing_lines}).
OVER_LANDED = {
    "page_view_job": ("page_views", {"user_behavior": "ingest_behavior"}),
    "unique_visitor_job": ("unique_visitors", {"user_behavior": "ingest_behavior"}),
    "hot_items_sql_job": ("hot_items_sql", {"user_behavior": "ingest_behavior"}),
    "ad_click_job": ("ad_clicks_by_province", {"ad_clicks": "ingest_ad_clicks"}),
    "order_status_job": ("order_status", {"order_events": "ingest_orders"}),
    "order_timeout_pattern_job": (
        [("orders_paid", "order_id, 'paid' AS status, create_ts, pay_ts, NULL::TIMESTAMP AS deadline"),
         ("orders_timed_out", "order_id, 'timeout' AS status, create_ts, NULL::TIMESTAMP AS pay_ts, deadline")],
        {"order_events": "ingest_orders"}),
    "tx_match_job": (
        [("tx_matched", "tx_id, order_id, pay_ts, pay_channel, receipt_ts, 'matched' AS status"),
         ("tx_unmatched_pays", "tx_id, order_id, pay_ts, NULL AS pay_channel, "
                               "NULL::TIMESTAMP AS receipt_ts, 'pay_only' AS status"),
         ("tx_unmatched_receipts", "tx_id, NULL::BIGINT AS order_id, NULL::TIMESTAMP AS pay_ts, "
                                   "pay_channel, receipt_ts, 'receipt_only' AS status")],
        {"order_events": "ingest_orders", "receipt_events": "ingest_receipts"}),
}


def _body(sql: str) -> str:
    """The statement without its leading comment lines and trailing semicolon."""
    lines = [ln for ln in sql.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _over(tables: dict[str, str], statement: str) -> str:
    """``statement`` with each named table replaced by a numbered parsing statement."""
    ctes = ",\n".join(f"{name} AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS seq "
                      f"FROM ({parse}))" for name, parse in tables.items())
    head = statement.lstrip()
    upper = head.upper()
    if upper.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{head[len('WITH RECURSIVE'):].lstrip()}"
    if upper.startswith("WITH"):
        return f"WITH {ctes},\n{head[len('WITH'):].lstrip()}"
    return f"WITH {ctes}\n{head}"


def _landed(texts: dict[str, str], batch, parsers: dict[str, str]) -> str:
    """``batch`` (a statement name, or a union of (name, columns)) over parsed lines."""
    tables = {name: _body(texts[parser]) for name, parser in parsers.items()}
    if isinstance(batch, str):
        return _over(tables, _body(texts[batch]))
    union = "\nUNION ALL\n".join(f"SELECT {cols} FROM ({_body(texts[name])})" for name, cols in batch)
    return _over(tables, union)


def over_landed(batch, parsers: dict[str, str]) -> str:
    """The SQL of ``batch`` run over the named tables parsed from
    ``landing_lines`` by the named parsing statements, e.g.
    ``over_landed("hot_items", {"user_behavior": "ingest_behavior"})``."""
    texts = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    return _landed(texts, batch, parsers)


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder, for the
    jobs whose result equals a batch job's, and for the whole jobs over
    landed files."""
    texts = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
    # A name in braces stands for that job's statement.
    texts = {job: re.sub(r"\{([a-z_]+)\}", lambda m: f"({_body(texts[m[1]])})", sql) for job, sql in texts.items()}
    for stream, batch in SAME_RESULT_AS.items():
        texts[stream] = texts[batch]
    for job, (batch, parsers) in OVER_LANDED.items():
        texts[job] = _landed(texts, batch, parsers)
    return dict(sorted(texts.items()))
