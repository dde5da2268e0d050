"""Helpers shared by the tests: data location, DuckDB views, result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

RAW_TABLES = ["feed_matches", "match_events", "csv_results", "api_fixtures",
              "raw_payloads", "name_aliases", "team_regions", "feed_manifest"]


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "",
                  (round(x, 6) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _json_columns(cols, rows, json_cols):
    idx = [cols.index(c) for c in json_cols if c in cols]
    if not idx:
        return rows
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


def compare(df, con, sql: str, tol: float = 1e-6, json_cols=()) -> list[str]:
    """Differences between a DataFrame and reference SQL, as messages (empty = same)."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    s_rows = _json_columns(s_cols, s_rows, json_cols)
    d_rows = _json_columns(d_cols, d_rows, json_cols)
    decimals = [c for c, t in zip(d_cols, con.execute(sql).description) if "DECIMAL" in str(t[1])]
    if decimals:
        return [f"reference SQL returns DECIMAL columns {decimals}"]
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        for col, x, y in zip(s_cols, a, b):
            same = x == y
            if not same and isinstance(x, float) and isinstance(y, float):
                same = abs(x - y) <= tol * max(1.0, abs(x), abs(y))
            if not same:
                problems.append(f"{col}: spark {x!r} vs sql {y!r}\n  spark row {a}\n  sql row   {b}")
                break
        if len(problems) > 5:
            break
    return problems
