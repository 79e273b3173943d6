"""Ingest of re-delivered raw forecast files into the typed forecast table.

The job reads and parses every line once and writes it to a fresh version
folder, parted into stacked forecast rows (``rejected=false``) and quarantined
lines (``rejected=true``).  Each run writes a new version, so an ingest never
overwrites or deletes earlier output; version names sort by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelskill import storage
from panelskill.sources import forecast_files, tables


def ingest_forecast_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every raw forecast file by its own header into one typed table; return the stored rows."""
    target = out_dir or storage.new_run_dir(spark, "ingest")
    lines = tables.read_table(spark, data_dir, tables.FORECAST_LINES)
    return forecast_files.accepted_rows(forecast_files.store_classified(lines, target).where("NOT rejected"))


def forecast_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw forecast lines the ingest rejects, with the reason."""
    lines = tables.read_table(spark, data_dir, tables.FORECAST_LINES)
    return forecast_files.rejected_lines(forecast_files.classify_lines(lines))


_LINES = """
WITH h AS (SELECT file_path, string_split(line, ',') AS hdr FROM forecast_lines WHERE line_no = 1),
b AS (
  SELECT l.file_path, l.line_no, l.line, h.hdr, string_split(l.line, ',') AS f
  FROM forecast_lines l LEFT JOIN h ON l.file_path = h.file_path
  WHERE l.line_no > 1 AND l.line <> ''
),
c AS (
  SELECT *,
    CASE WHEN list_position(hdr, 'fcode') > 0 THEN f[list_position(hdr, 'fcode')] END AS c_fcode,
    CASE WHEN list_position(hdr, 'Forecast_horizon') > 0 THEN f[list_position(hdr, 'Forecast_horizon')] END AS c_h,
    CASE WHEN list_position(hdr, 'pred_date') > 0 THEN f[list_position(hdr, 'pred_date')] END AS c_d,
    CASE WHEN list_position(hdr, 'pred_cases') > 0 THEN f[list_position(hdr, 'pred_cases')] END AS c_p,
    CASE WHEN list_position(hdr, 'obs_dengue_cases') > 0 THEN f[list_position(hdr, 'obs_dengue_cases')] END AS c_o
  FROM b
),
n AS (
  SELECT file_path, line_no, line, hdr, f,
    CASE WHEN c_fcode IN ('', 'NA') THEN NULL ELSE c_fcode END AS c_fcode,
    CASE WHEN c_h IN ('', 'NA') THEN NULL ELSE c_h END AS c_h,
    CASE WHEN c_d IN ('', 'NA') THEN NULL ELSE c_d END AS c_d,
    CASE WHEN c_p IN ('', 'NA') THEN NULL ELSE c_p END AS c_p,
    CASE WHEN c_o IN ('', 'NA') THEN NULL ELSE c_o END AS c_o
  FROM c
),
r AS (
  SELECT *,
    CASE WHEN hdr IS NULL OR len(f) <> len(hdr) THEN 'field_count'
         WHEN (c_d IS NOT NULL AND (NOT regexp_matches(c_d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                    OR try_strptime(c_d, '%Y-%m-%d') IS NULL))
           OR (c_p IS NOT NULL AND NOT regexp_matches(c_p, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
           OR (c_o IS NOT NULL AND NOT regexp_matches(c_o, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
         THEN 'bad_value' END AS reason
  FROM n
)
"""

FORECAST_LINE_REJECTS_SQL = _LINES + "SELECT file_path, line_no, line, reason FROM r WHERE reason IS NOT NULL"

INGEST_FORECAST_ARCHIVE_SQL = _LINES + """
SELECT file_path AS source_file, replace(c_fcode, 'ED_', '') AS fcode, c_h AS Forecast_horizon,
       CAST(c_d AS DATE) AS pred_date, CAST(c_p AS DOUBLE) AS pred_cases, CAST(c_o AS DOUBLE) AS obs_dengue_cases
FROM r WHERE reason IS NULL
"""
