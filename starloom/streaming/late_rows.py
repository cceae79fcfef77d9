"""Late landed rows: purchase days well before days already seen on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import purchase_date
from starloom.operators.scan import max_before
from starloom.sources.landing import parse_fields

# Arrival order of landed lines.
ARRIVAL_ORDER = ["landed_at", "file_name", "line_no"]


def late_row_report(lines: DataFrame, max_days: int = 3) -> DataFrame:
    """Data lines whose purchase day is more than ``max_days`` before the
    greatest purchase day of all lines that arrived earlier.

    ``lines`` has file_name, landed_at, line_no and line (line 1 of each file
    is its header).  Arrival order is landed_at, then file_name, then line_no.
    """
    # Only two of the parsed fields are used; the optimizer prunes the rest.
    data = lines.where(F.col("line_no") > 1).select(*ARRIVAL_ORDER, *parse_fields("line"))
    data = data.select(*ARRIVAL_ORDER, "order_id", purchase_date("order_purchase_timestamp").alias("d"))
    seen = max_before(data, ARRIVAL_ORDER, "d", "max_seen")
    late = seen.where(F.col("d").isNotNull() & (F.datediff("max_seen", "d") > max_days))
    return late.select(
        "file_name",
        "line_no",
        "order_id",
        F.col("d").cast("string").alias("purchase_date"),
        F.col("max_seen").cast("string").alias("max_seen"),
        F.datediff("max_seen", "d").cast("int").alias("days_late"),
    )


# Expected-result SQL (DuckDB) over the landed lines table.
STREAM_LATE_ROW_REPORT_SQL = """
WITH p AS (
  SELECT file_name, landed_at, line_no,
         CASE WHEN (string_split(line, ','))[1] <> '\\N' THEN (string_split(line, ','))[1] END AS order_id,
         CASE WHEN regexp_full_match((string_split(line, ','))[2],
           '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN CAST(try_cast((string_split(line, ','))[2] AS TIMESTAMP) AS DATE) END AS d
  FROM extract_lines WHERE line_no > 1),
s AS (SELECT *, max(d) OVER (ORDER BY landed_at, file_name, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen FROM p)
SELECT file_name, line_no, order_id, CAST(d AS VARCHAR) AS purchase_date, CAST(max_seen AS VARCHAR) AS max_seen,
       CAST(date_diff('day', d, max_seen) AS INTEGER) AS days_late
FROM s WHERE d IS NOT NULL AND date_diff('day', d, max_seen) > 3"""
