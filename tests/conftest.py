"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

Test data lives under the folder named by the TEST_DATA_DIR environment
variable, which holds sf0.001, sf0.01 and sf0.1 (and a small ``odd`` copy with
nulls, repeated rows and repeated keys beside it).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from marketstar.session import build_session
from marketstar.sources.tables import RAW_TABLE_NAMES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    """A test-data folder by name: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    root = data_root()
    path = root / name
    if not path.exists():
        path = root.parent / name
    return str(path)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="marketstar-test-checkpoints-")
    session = build_session("marketstar-tests", master="local[*]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLE_NAMES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records),
                  key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, duck_rel_or_rows, columns: list[str] | None = None):
    """Multiset equality of a Spark result and DuckDB rows (floats to 9 digits)."""
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if isinstance(duck_rel_or_rows, duckdb.DuckDBPyRelation):
        duck_rows = duck_rel_or_rows.fetchall()
    else:
        duck_rows = list(duck_rel_or_rows)
    left, right = rows_of(spark_rows), rows_of(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first differing row:\nspark {a}\nsql   {b}"
