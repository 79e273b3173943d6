"""Whether re-delivered forecast files are better than the archive they repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.functions import pearson
from panelskill.operators.skill import OBS, PRED
from panelskill.plans.ingest import INGEST_FORECAST_ARCHIVE_SQL, ingest_forecast_archive
from panelskill.sources import tables

SIDES = ("archive", "release")


def compare_releases(archive: DataFrame, release: DataFrame, panel: DataFrame) -> DataFrame:
    """Errors and correlations of both sides per district and horizon, over the months that both forecast.

    Only target months of the release count.  A side's forecast of a month is
    the mean of its rows, and so is the truth taken from the panel.
    """
    usable = "fcode is not null and pred_cases is not null and pred_date is not null"
    columns = ["fcode", "Forecast_horizon", "pred_date", PRED]
    release = release.where(usable).select(*columns)
    archive = archive.where(usable).select(*columns).join(release.select("pred_date").distinct(), "pred_date", "left_semi")
    # Both sides in one grouping, so that neither has to be joined to the other.
    both = archive.withColumn("side", F.lit("archive")).unionByName(release.withColumn("side", F.lit("release")))
    months = both.groupBy("fcode", "Forecast_horizon", "pred_date").agg(
        *[F.avg(F.when(F.col("side") == side, F.col(PRED))).alias(side) for side in SIDES])
    truth = panel.groupBy("fcode", F.col("date").alias("pred_date")).agg(F.avg(OBS).alias("truth"))
    months = months.join(truth, ["fcode", "pred_date"], "left")
    compared = F.col("archive").isNotNull() & F.col("release").isNotNull() & F.col("truth").isNotNull()
    months = months.withColumns({"compared": compared, "known": F.when(compared, F.col("truth"))})
    return months.groupBy("fcode", "Forecast_horizon").agg(
        F.count_if(F.col("release").isNull()).alias("n_archive_only"), F.count_if(F.col("archive").isNull()).alias("n_release_only"),
        F.count_if("compared").alias("n_compared"),
        *[F.avg(F.abs(F.col(side) - F.col("known"))).alias(f"mae_{side}") for side in SIDES],
        *[pearson(side, "known").alias(f"cor_{side}") for side in SIDES])


def compare_forecast_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw forecast files, read anew with bad lines set aside, beside the stored archive."""
    return compare_releases(
        tables.load_forecasts(spark, data_dir), ingest_forecast_archive(spark, data_dir), tables.load_climate_panel(spark, data_dir))


COMPARE_FORECAST_RELEASES_SQL = f"""
WITH release AS ({INGEST_FORECAST_ARCHIVE_SQL}),
r AS (
  SELECT fcode, Forecast_horizon, pred_date, avg(pred_cases) AS p FROM release
  WHERE fcode IS NOT NULL AND pred_cases IS NOT NULL AND pred_date IS NOT NULL GROUP BY ALL
),
a AS (
  SELECT replace(fcode, 'ED_', '') AS fcode, Forecast_horizon, pred_date, avg(pred_cases) AS p FROM forecasts
  WHERE fcode IS NOT NULL AND pred_cases IS NOT NULL AND pred_date IN (SELECT pred_date FROM r) GROUP BY ALL
),
t AS (
  SELECT replace(fcode, 'ED_', '') AS fcode, make_date(year, month, 1) AS pred_date, avg(obs_dengue_cases) AS y
  FROM climate_panel GROUP BY ALL
),
m AS (
  SELECT coalesce(a.fcode, r.fcode) AS fcode, coalesce(a.Forecast_horizon, r.Forecast_horizon) AS h,
         coalesce(a.pred_date, r.pred_date) AS pred_date, a.p AS pa, r.p AS pr
  FROM a FULL JOIN r ON a.fcode = r.fcode AND a.Forecast_horizon IS NOT DISTINCT FROM r.Forecast_horizon AND a.pred_date = r.pred_date
),
c AS (
  SELECT m.*, CASE WHEN pa IS NOT NULL AND pr IS NOT NULL THEN y END AS y FROM m LEFT JOIN t ON t.fcode = m.fcode AND t.pred_date = m.pred_date
)
SELECT fcode, h AS Forecast_horizon, count(*) FILTER (pr IS NULL) AS n_archive_only, count(*) FILTER (pa IS NULL) AS n_release_only,
       count(y) AS n_compared, avg(abs(pa - y)) AS mae_archive, avg(abs(pr - y)) AS mae_release,
       CASE WHEN min(y) < max(y) AND min(pa) FILTER (y IS NOT NULL) < max(pa) FILTER (y IS NOT NULL) THEN corr(pa, y) END AS cor_archive,
       CASE WHEN min(y) < max(y) AND min(pr) FILTER (y IS NOT NULL) < max(pr) FILTER (y IS NOT NULL) THEN corr(pr, y) END AS cor_release
FROM c GROUP BY fcode, h
"""
