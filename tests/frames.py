"""Helpers to read the test tables and compare Spark results with DuckDB."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


TABLES = ["telemetry_readings", "race_results", "lap_sections", "lap_marks", "policy_log",
          "live_feed", "analysis_requests"]


def duckdb_frame(sql: str, source: str):
    """Run ``sql`` in DuckDB with each source table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    try:
        import numpy as np
        import pandas as pd
        if v is pd.NaT or v is pd.NA:
            return None
        if isinstance(v, (np.floating,)):
            return None if np.isnan(v) else float(v)
        if isinstance(v, (np.integer,)):
            return int(v)
        if isinstance(v, np.bool_):
            return bool(v)
        if isinstance(v, pd.Timestamp):
            return v.tz_localize(None) if v.tzinfo else v
        if isinstance(v, np.ndarray):
            return [_norm(x) for x in v.tolist()]
    except ImportError:
        pass
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-7):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "asDict"):
        a = a.asDict(recursive=True)
    if hasattr(b, "asDict"):
        b = b.asDict(recursive=True)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def assert_same_rows(spark_df, expected_pdf, keys, columns=None):
    """Spark result equals the DuckDB result row for row (floats within tolerance)."""
    import pandas as pd

    columns = columns or list(spark_df.columns)
    got = spark_df.select(*columns).toPandas()
    exp = expected_pdf[columns].copy()
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for frame in (got, exp):
        for k in columns:
            if pd.api.types.is_datetime64_any_dtype(frame[k]) and frame[k].dt.tz is not None:
                frame[k] = frame[k].dt.tz_convert("UTC").dt.tz_localize(None)
    got = got.sort_values(keys, na_position="last").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="last").reset_index(drop=True)
    for col in columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), exp[col].tolist())):
            assert _close(a, b), f"column {col} row {i}: {a!r} != {b!r}"
