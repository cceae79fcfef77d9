"""Landed comma-separated text: writing the landing folder and parsing it.

Format (positional, no quoting): one header line per file, then one line per
row with 23 comma-separated fields.  ``\\N`` is NULL and an empty field is
''.  Quotes, spaces and carriage returns are ordinary characters; a quoted
comma still splits.  Missing fields are NULL, fields past the 23rd are
ignored, and a number field that is not a plain decimal is NULL.

Parsing stays in the JVM except for one step: the first line of every file
is dropped by position.  Spark's text source does not expose line positions,
so a per-partition pass over Arrow batches drops the first row of each split
that starts at byte 0 of its file (rows of a split arrive contiguously and in
order).  Splitting, NULL markers and number parsing are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import (
    NULL_MARKER,
    PLAIN_DECIMAL,
    double_field,
    strip_edges,
    text_field,
)
from starloom.schemas import RAW_COLUMNS, RAW_DOUBLE_COLUMNS, RAW_NAMES, RAW_TEXT_COLUMNS
from starloom.session import ship_by_value

ship_by_value(__name__)

# The header line written at the start of every landed file.
HEADER = ",".join(RAW_NAMES)


def _unlandable(df: DataFrame) -> Column:
    """True for rows the text format cannot carry exactly."""
    bad_text = [
        F.col(c).rlike("[,\r\n]") | (F.col(c) == NULL_MARKER) for c in RAW_TEXT_COLUMNS
    ]
    bad_number = [F.isnan(c) | (F.abs(F.col(c)) == float("inf")) for c in RAW_DOUBLE_COLUMNS]
    out = F.lit(False)
    for cond in bad_text + bad_number:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def land_raw(df: DataFrame, path: str) -> DataFrame:
    """Write the raw rows to ``path`` as landed text, replacing its content.

    Every written file starts with the header line.  Rows whose text holds a
    comma, carriage return or line feed, or equals the NULL marker, and
    rows with a NaN or infinite number cannot be read back unchanged: they
    are not written and are returned (lazily) as the rejected side output.
    """
    rows = df.select(*RAW_NAMES)
    flag = _unlandable(rows)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARKER)) for c in RAW_NAMES]
    line = F.concat_ws(",", *fields)
    # Each task writes one file, so its first row brings the header along.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = rows.where(~flag).select(F.when(first, F.concat(F.lit(HEADER + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)
    return rows.where(flag)


def _drop_file_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path, block = batch.column("file_path"), batch.column("block_start")
        moved = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1]))
        first = (path[0].as_py(), block[0].as_py()) != previous
        starts = np.append(first, moved.to_numpy(zero_copy_only=False))
        previous = (path[-1].as_py(), block[-1].as_py())
        yield batch.filter(pa.array(~(starts & (block.to_numpy() == 0)))).select(["value", "file_path"])


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every file under ``path``: ``value`` and ``source_file``.

    Lines are split on line feeds only, so a carriage return stays part of
    the line.  ``source_file`` is the file's path relative to ``path``.
    """
    text = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
    )
    data = text.mapInArrow(_drop_file_first_lines, "value string, file_path string")
    return data.select("value", relative_source("file_path", path).alias("source_file"))


def relative_source(file_path: str, root: str) -> Column:
    """A file's path relative to the landing folder ``root``."""
    prefix = urlparse(root).path.rstrip("/") + "/"
    at = F.instr(F.col(file_path), prefix)
    rel = F.substring(F.col(file_path), at + len(prefix), 1 << 30)
    return F.when(at > 0, rel).otherwise(F.col(file_path))


def parse_fields(line: Column | str) -> list[Column]:
    """The 23 raw columns of one landed line, by position."""
    line = F.col(line) if isinstance(line, str) else line
    fields = F.split(line, ",", -1)
    out = []
    for i, (name, dtype) in enumerate(RAW_COLUMNS):
        f = F.get(fields, i)
        out.append((double_field(f) if isinstance(dtype, T.DoubleType) else text_field(f)).alias(name))
    return out


def read_delimited(spark: SparkSession, path: str, keep_source: bool = False) -> DataFrame:
    """Parse every landed file under ``path`` into the 23-column raw table."""
    lines = read_landed_lines(spark, path)
    cols = parse_fields("value")
    if keep_source:
        cols.append(F.col("source_file"))
    return lines.select(*cols)


def register_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Parse the landing folder and (re)define ``name`` as a view over it."""
    raw = read_delimited(spark, path)
    raw.createOrReplaceTempView(name)
    return raw


# Positions (0-based) of the double columns within a landed line.
DOUBLE_POSITIONS = [i for i, (n, _) in enumerate(RAW_COLUMNS) if n in RAW_DOUBLE_COLUMNS]


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose shape or numbers do not fit the raw schema.

    ``lines`` has ``file_name``, ``line_no`` and ``line``; line 1 of each
    file is its header and is skipped.  Reported lines still load by the
    raw rules; this is a side report.
    """
    data = lines.where(F.col("line_no") > 1).withColumn("_f", F.split("line", ",", -1))
    n = F.size("_f")
    bad = F.lit(False)
    for i in DOUBLE_POSITIONS:
        s = strip_edges(F.get(F.col("_f"), i))
        bad = bad | F.coalesce((s != "") & (s != NULL_MARKER) & ~s.rlike(PLAIN_DECIMAL), F.lit(False))
    problem = F.when(n < 23, "too_few_fields").when(n > 23, "too_many_fields").when(bad, "bad_number")
    return data.select("file_name", "line_no", n.cast("int").alias("fields"), problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over the landed lines table.


def _duck_field(i: int) -> str:
    return f"(string_split(line, ','))[{i + 1}]"


def _duck_double(i: int) -> str:
    s = f"regexp_replace({_duck_field(i)}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) END"
    )


def _duck_text(i: int) -> str:
    return f"CASE WHEN {_duck_field(i)} <> '\\N' THEN {_duck_field(i)} END"


PARSE_LANDED_LINES_SQL = "SELECT " + ",\n  ".join(
    f"{_duck_double(i) if n in RAW_DOUBLE_COLUMNS else _duck_text(i)} AS {n}" for i, (n, _) in enumerate(RAW_COLUMNS)
) + "\nFROM extract_lines WHERE line_no > 1"

MALFORMED_LINE_REPORT_SQL = (
    "SELECT file_name, line_no, fields, problem FROM (SELECT file_name, line_no, "
    "CAST(len(string_split(line, ',')) AS INTEGER) AS fields, "
    "CASE WHEN len(string_split(line, ',')) < 23 THEN 'too_few_fields' "
    "WHEN len(string_split(line, ',')) > 23 THEN 'too_many_fields' WHEN "
    + " OR ".join(
        f"coalesce((s{i} <> '' AND s{i} <> '\\N' AND NOT regexp_full_match(s{i}, "
        f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')), false)"
        for i in DOUBLE_POSITIONS
    )
    + " THEN 'bad_number' END AS problem FROM (SELECT *, "
    + ", ".join(
        f"regexp_replace({_duck_field(i)}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s{i}"
        for i in DOUBLE_POSITIONS
    )
    + " FROM extract_lines WHERE line_no > 1)) WHERE problem IS NOT NULL"
)

# Rows of the extract that the landed text carries exactly, as read back.
LAND_EXTRACT_SQL = (
    f"SELECT {', '.join(RAW_NAMES)} FROM order_extract WHERE NOT ("
    + " OR ".join(
        [f"coalesce(regexp_matches({c}, '[,\\r\\n]') OR {c} = '\\N', false)" for c in RAW_TEXT_COLUMNS]
        + [f"coalesce(isnan({c}) OR isinf({c}), false)" for c in RAW_DOUBLE_COLUMNS]
    )
    + ")"
)
