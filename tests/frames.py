"""Comparing a Spark result with the rows DuckDB returns for the same SQL."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["user_behavior", "behavior_feed", "access_lines", "landing_lines", "ad_clicks",
          "market_events", "login_events", "order_events", "receipt_events"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalise(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Same column order, UTC-naive times, rounded floats, None for every null,
    rows in a fixed order."""
    out = frame[columns].copy()
    for c in columns:
        s = out[c]
        if s.map(lambda v: type(v).__name__ == "date").any():
            s = s.map(lambda v: None if v is None or v != v else v.isoformat())
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(object).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(object)
        elif pd.api.types.is_float_dtype(s):
            s = s.round(6).astype(object).where(s.notna(), None)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith(("Int", "UInt")):
            s = s.astype("Int64").astype(object).where(s.notna(), None)
        else:
            s = s.astype(object).where(s.notna(), None)
        out[c] = s
    key = out.astype(str)
    order = key.sort_values(columns).index
    return out.loc[order].reset_index(drop=True)


def differences(actual, expected, limit: int = 5) -> str:
    """Empty when both Arrow tables hold the same rows (as multisets);
    otherwise a short report.  Columns of ``actual`` are cast to the types of
    ``expected``; floating-point values are compared after rounding."""
    cols = expected.column_names
    if sorted(actual.column_names) != sorted(cols):
        return f"columns differ: {actual.column_names} vs {cols}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("expected_rows", expected)
    con.register("actual_rows", actual)
    types = dict(con.execute("SELECT column_name, data_type FROM information_schema.columns "
                             "WHERE table_name = 'expected_rows'").fetchall())

    def project(table: str) -> str:
        parts = []
        for c in cols:
            t = types[c]
            expr = f'CAST("{c}" AS {t})'
            if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
                expr = f'round(CAST("{c}" AS DOUBLE), 6)'
            parts.append(f'{expr} AS "{c}"')
        return f"SELECT {', '.join(parts)} FROM {table}"

    only_a = con.execute(f"{project('actual_rows')} EXCEPT ALL {project('expected_rows')} LIMIT {limit}").fetchall()
    only_e = con.execute(f"{project('expected_rows')} EXCEPT ALL {project('actual_rows')} LIMIT {limit}").fetchall()
    if not only_a and not only_e and actual.num_rows == expected.num_rows:
        return ""
    return (f"rows {actual.num_rows} vs expected {expected.num_rows}; "
            f"only in result: {only_a}; only expected: {only_e}")
