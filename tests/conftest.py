"""Shared fixtures: one local Spark session and the test-table folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tallyframe-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copies of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck(tables_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    """Order-insensitive comparison with a relative tolerance on floats."""
    a = sorted((tuple(r) for r in spark_rows), key=lambda t: tuple(str(x) for x in t))
    b = sorted((tuple(r) for r in duck_rows), key=lambda t: tuple(str(x) for x in t))
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert _norm(x) == _norm(y), (ra, rb)
