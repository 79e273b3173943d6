"""Export of the incidence matrix: one row per date, one column per district, as CSV.

The matrix is built as text lines by Spark: each date's line is assembled
from that date's cells, sorted by district position, in parallel; missing
cells are written as ``NA`` (a gap between two positions is that many NA); the
header lists the districts in ascending order.  The lines are then written
as one CSV file (the file format asks for a single file, so only that final
write is one task).  Exporting to a folder again replaces what the session has
exported there; files of other origin in that folder are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill import storage
from panelskill.operators.sequence import global_row_number
from panelskill.sources import tables

DATE_LINE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2},"


def incidence_lines(history: DataFrame) -> DataFrame:
    """(order key, line) rows of the CSV: the header first, then one line per date."""
    cells = history.groupBy("date", "fcode0").agg(F.max("inc").alias("inc"))
    keys = global_row_number(
        history.select("fcode0").distinct(), [F.col("fcode0").asc()], "pos"
    )
    n_keys = keys.select(F.count(F.lit(1))).scalar()
    placed = cells.join(keys, "fcode0").select(
        "date", "pos", F.coalesce(F.col("inc").cast("string"), F.lit("NA")).alias("cell")
    )
    # A date's line lists its cells in position order; a run of missing
    # positions before a cell (or after the last) is written as that many NA.
    per_date = placed.groupBy("date").agg(F.array_sort(F.collect_list(F.struct("pos", "cell"))).alias("c"))
    c = F.col("c")

    def cell_text(x: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(0)).otherwise(c[i - 1]["pos"])
        return F.concat(F.repeat(F.lit("NA,"), (x["pos"] - before - 1).cast("int")), x["cell"])

    tail = F.repeat(F.lit(",NA"), (F.lit(n_keys) - F.element_at(c, -1)["pos"]).cast("int"))
    body = per_date.select(
        F.col("date").cast("string").alias("k"),
        F.concat(F.col("date").cast("string"), F.lit(","), F.concat_ws(",", F.transform(c, cell_text)), tail)
        .alias("line"),
    )
    header = keys.agg(
        F.concat_ws(",", F.lit("date"), F.concat_ws(",", F.transform(
            F.sort_array(F.collect_list(F.struct("pos", "fcode0"))), lambda s: s["fcode0"]
        ))).alias("line")
    ).select(F.lit("").alias("k"), "line")
    return header.unionByName(body)


_WRITTEN: dict[tuple[str, str], str] = {}


def write_incidence_matrix(history: DataFrame, out_dir: str) -> str:
    """Write the matrix CSV (header, dates ascending) below ``out_dir``; return its folder.

    The session keeps one folder of its own there, so only its own earlier
    export is overwritten.  Folder names sort by time: the last is the latest.
    """
    key = (history.sparkSession.sparkContext.applicationId, out_dir)
    target = _WRITTEN.setdefault(key, f"{out_dir.rstrip('/')}/{storage.run_folder_name()}")
    lines = incidence_lines(history)
    lines.repartition(1).sortWithinPartitions("k").select("line").write.mode("overwrite").text(target)
    return target


def read_incidence_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a written matrix back in long form: (date, fcode0, inc), NA read as NULL."""
    text = spark.read.text(path)
    header = text.where(F.col("value").startswith("date,")).select(
        F.posexplode(F.split("value", ",", -1)).alias("pos", "fcode0")
    ).where(F.col("pos") > 0)
    body = text.where(F.col("value").rlike(DATE_LINE)).select(F.split("value", ",", -1).alias("f"))
    cells = body.select(
        F.to_date(F.col("f")[0]).alias("date"),
        F.posexplode(F.col("f")).alias("pos", "cell"),
    ).where(F.col("pos") > 0)
    joined = cells.join(header, "pos")
    return joined.select(
        "date", "fcode0", F.when(F.col("cell") != "NA", F.col("cell").cast("double")).alias("inc")
    )


def export_incidence_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the incidence matrix as one CSV and return the written file read back in long form."""
    folder = out_dir or storage.job_dir(spark, "exports", "incidence_matrix")
    target = write_incidence_matrix(tables.load_district_history(spark, data_dir), folder)
    return read_incidence_matrix(spark, target)


EXPORT_INCIDENCE_MATRIX_SQL = """
WITH h AS (
  SELECT replace(province || ' ' || district, ' ', '_') AS fcode0, date,
         CASE WHEN pop <> 0 THEN m_DHF_cases / pop * 100000 END AS inc
  FROM district_history
),
d AS (SELECT DISTINCT date FROM h), k AS (SELECT DISTINCT fcode0 FROM h),
c AS (SELECT date, fcode0, max(inc) AS inc FROM h GROUP BY date, fcode0)
SELECT d.date, k.fcode0, c.inc FROM d CROSS JOIN k LEFT JOIN c ON c.date = d.date AND c.fcode0 = k.fcode0
"""
