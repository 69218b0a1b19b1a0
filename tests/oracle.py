"""Compare a Spark result with DuckDB reference SQL over the same parquet tables.

Rows are matched as multisets.  Exact values (ids, dates, texts, counts)
must be equal; doubles may differ in the last bits, since the engines add
in different orders.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb

TABLES = ["train_users", "train_usage", "test_users", "test_usage"]
REL_TOL = 1e-9


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _split(v, floats):
    """Exact part of a value; floats are appended to ``floats`` in order."""
    if isinstance(v, float):
        floats.append(v)
        return "<f>"
    if isinstance(v, dict):
        return tuple((k, _split(v[k], floats)) for k in sorted(v))
    if isinstance(v, (list, tuple)):
        return tuple(_split(x, floats) for x in v)
    return v


def _group(rows):
    out = defaultdict(list)
    for r in rows:
        floats: list[float] = []
        key = _split(tuple(r), floats)
        out[key].append(tuple(floats))
    return out


def _close(a, b):
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=REL_TOL, abs_tol=1e-12):
            return False
    return True


def compare(got_rows, want_rows):
    got, want = _group(got_rows), _group(want_rows)
    problems = []
    for key in set(got) | set(want):
        g, w = sorted(got.get(key, [])), sorted(want.get(key, []))
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append((key, g[:2], w[:2]))
    return problems


def assert_same(df, con, sql: str):
    problems = compare(df.collect(), con.execute(sql).fetchall())
    assert not problems, f"{len(problems)} differing keys, e.g. {problems[:3]}"
