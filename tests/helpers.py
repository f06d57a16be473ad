"""Shared test helpers: DuckDB views over the same tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "cycles",
    "recoveries",
    "sleeps",
    "workouts",
    "profiles",
    "body_measurements",
    "api_pages",
)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(_norm(x), _norm(y), rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def spark_rows(spark_df) -> list[tuple]:
    """Rows of a Spark result with instants as naive UTC, whatever the session zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    stamps = [f.name for f in spark_df.schema.fields if isinstance(f.dataType, TimestampType)]
    frame = spark_df.select(
        *[F.unix_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in spark_df.columns]
    ).toPandas()
    epoch = dt.datetime(1970, 1, 1)
    for c in stamps:
        frame[c] = [None if pd.isna(v) else epoch + dt.timedelta(microseconds=int(v)) for v in frame[c]]
    return rows_of(frame, spark_df.columns)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of a Spark result and a pandas frame over the Spark columns."""
    columns = spark_df.columns
    got = spark_rows(spark_df)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got.sort(key=lambda r: _key(_rounded(r)))
    want.sort(key=lambda r: _key(_rounded(r)))
    for g, w in zip(got, want):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            diffs = [(c, a, b) for c, a, b in zip(columns, g, w) if not _close(a, b, rel)]
            raise AssertionError(f"rows differ in {diffs[:5]}\n got {g}\nwant {w}")
