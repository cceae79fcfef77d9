"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from starloom.plans.star import build_star
from starloom.sources.extract import read_order_extract

TABLES = ["order_extract", "extract_delta", "extract_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def star_folder(spark, sf001, tmp_path_factory) -> str:
    """The star's tables as Parquet; hand-made rows test them in test_star.py."""
    folder = str(tmp_path_factory.mktemp("star"))
    for name, table in build_star(read_order_extract(spark, sf001)).tables():
        table.write.parquet(f"{folder}/{name}")
    return folder


def duck(folder: str, star: str | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables, and the star's, registered as views."""
    con = duckdb.connect()
    for name in os.listdir(star) if star else []:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{star}/{name}/*.parquet'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict, str, bytes)) and pd.isna(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(
        (tuple(_norm(x) for x in r) for r in pdf.astype(object).itertuples(index=False, name=None)),
        key=repr,
    )


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result equals the DuckDB result as a bag of rows, same columns."""
    expected = con.sql(sql)
    assert df.columns == list(expected.columns)
    got, exp = rows(df.toPandas()), rows(expected.df())
    assert len(got) == len(exp)
    assert got == exp
