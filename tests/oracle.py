"""Compare a Spark query with SQL that states its result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import importlib
import math
import os
import pkgutil

import duckdb

import wattframe.plans

PLANS_DIR = os.path.dirname(wattframe.plans.__file__)


def sql_files() -> dict[str, str]:
    return {os.path.basename(p)[:-4]: p for p in sorted(glob.glob(os.path.join(PLANS_DIR, "*.sql")))}


def plan_function(name: str):
    for mod in pkgutil.iter_modules(wattframe.plans.__path__):
        m = importlib.import_module(f"wattframe.plans.{mod.name}")
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def run_duckdb(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        t = os.path.basename(p)[:-8]
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if _is_num(a) and _is_num(b):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row, float_cols):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if i in float_cols and _is_num(v) else repr(v))
                 for i, v in enumerate(row))


def compare(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-9, abs_=1e-6):
    """Multiset comparison with float tolerance; returns a list of problems."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return [f"columns differ: {spark_cols} vs {duck_cols}"]
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs duckdb {len(b)}"]
    float_cols = {i for i in range(len(spark_cols))
                  if any(isinstance(r[i], float) for r in a[:50] + b[:50])}
    a.sort(key=lambda r: _sort_key(r, float_cols))
    b.sort(key=lambda r: _sort_key(r, float_cols))
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_):
            problems.append(f"spark {x} != duckdb {y}")
            if len(problems) > 5:
                break
    return problems
