"""Readers for extract tables stored as Parquet in one folder.

A source folder holds ``order_extract.parquet`` (the raw extract),
``extract_delta.parquet`` (a later correction batch with the same columns)
and ``extract_lines.parquet`` (landed text, one row per physical line).  The
readers select the declared columns by name, so the rest of the engine sees
the fixed raw schema whatever else the files carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import LINES_SCHEMA, RAW_COLUMNS
from starloom.session import join_path


def _read_typed(spark: SparkSession, path: str, columns) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def read_order_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract, 23 columns in schema order."""
    return _read_typed(spark, join_path(folder, "order_extract.parquet"), RAW_COLUMNS)


def read_extract_delta(spark: SparkSession, folder: str) -> DataFrame:
    """The correction batch, 23 columns in schema order."""
    return _read_typed(spark, join_path(folder, "extract_delta.parquet"), RAW_COLUMNS)


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text lines: file_name, landed_at, line_no, line."""
    return _read_typed(
        spark,
        join_path(folder, "extract_lines.parquet"),
        [(f.name, f.dataType) for f in LINES_SCHEMA.fields],
    )


def read_extract_with_delta(spark: SparkSession, folder: str) -> DataFrame:
    """The extract plus the correction batch, repeats kept."""
    return read_order_extract(spark, folder).unionByName(read_extract_delta(spark, folder))
