"""What forecasts are worth: outbreak warnings and a comparison with a plain seasonal model.

Both jobs compare a forecast only with what the panel held before it was
issued.  Such knowledge is a sum over earlier years of the same calendar
month, so each question is put among the panel's rows, in a window that holds
one district or one calendar month of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelskill.functions import pearson
from panelskill.operators.seasonal import fit_phases
from panelskill.operators.series import DEFAULT_START, PERIOD
from panelskill.operators.skill import HORIZON_3M, OBS, PRED, horizon_rows
from panelskill.sources import tables
from panelskill.storage import stored_result

ISSUED_MONTHS_BEFORE = 3
ROUNDING = 1e-9


def scored_forecasts(forecasts: DataFrame, horizon: str = HORIZON_3M) -> DataFrame:
    """Forecast rows with both a prediction and an observation."""
    return horizon_rows(forecasts, horizon).where(F.col(PRED).isNotNull() & F.col(OBS).isNotNull()).select("fcode", "pred_date", PRED, OBS)


def _known_cases(panel: DataFrame) -> DataFrame:
    """Calendar month, year and cases of the panel rows that have all three."""
    known = panel.where(F.col("date").isNotNull() & F.col(OBS).isNotNull())
    return known.select("fcode", F.month("date").alias("month"), F.year("date").alias("year"), F.col(OBS).alias("cases"), "date")


def outbreak_thresholds(panel: DataFrame, targets: DataFrame) -> DataFrame:
    """``threshold`` for every (fcode, pred_date): mean plus two deviations of the month in earlier years."""
    asked = targets.select("fcode", F.month("pred_date").alias("month"), F.year("pred_date").alias("year"),
                           F.lit(None).cast("double").alias("cases"), "pred_date")
    rows = _known_cases(panel).select("fcode", "month", "year", "cases", F.lit(None).cast("date").alias("pred_date")).unionByName(asked)
    earlier = Window.partitionBy("fcode", "month").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    threshold = F.when(F.count("cases").over(earlier) >= 2, F.avg("cases").over(earlier) + 2 * F.stddev_samp("cases").over(earlier))
    return rows.withColumn("threshold", threshold).where("pred_date IS NOT NULL").select("fcode", "pred_date", "threshold")


def warning_scores(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Per district, how often forecasts and observations passed the outbreak threshold."""
    rows = scored_forecasts(forecasts)
    scored = rows.join(outbreak_thresholds(panel, rows.select("fcode", "pred_date").distinct()), ["fcode", "pred_date"])
    outbreak, alarm = (F.col(c) - F.col("threshold") > ROUNDING * F.col("threshold") for c in (OBS, PRED))
    counts = scored.groupBy("fcode").agg(
        F.count_if(outbreak & alarm).alias("hits"), F.count_if(outbreak & ~alarm).alias("misses"),
        F.count_if(~outbreak & alarm).alias("false_alarms"), F.count_if(~outbreak & ~alarm).alias("quiet"),
        F.count_if(F.col("threshold").isNull()).alias("n_unscored"))
    return counts.withColumns({
        "sensitivity": F.try_divide("hits", F.col("hits") + F.col("misses")),
        "precision": F.try_divide("hits", F.col("hits") + F.col("false_alarms")),
    })


def outbreak_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the 3-month forecasts have warned of outbreaks?"""
    return warning_scores(tables.load_forecasts(spark, data_dir), tables.load_climate_panel(spark, data_dir))


def seasonal_baselines(panel: DataFrame, targets: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """``baseline`` for every (fcode, pred_date): a seasonal Poisson fit to the months before the issue month.

    All it needs is the rows and cases of each calendar month up to then: running
    sums over the months of a district, which are as many as the calendar has.
    """
    known = _known_cases(panel).where(F.col("date") >= F.lit(start).cast("date"))
    at = (F.col("year") * PERIOD + F.col("month")).alias("at")
    months = known.groupBy("fcode", at).agg(F.count("cases").cast("double").alias("n"), F.sum("cases").alias("s"))
    issued = F.add_months("pred_date", -ISSUED_MONTHS_BEFORE)
    asked = targets.select("fcode", (F.year(issued) * PERIOD + F.month(issued)).alias("at"), "pred_date")
    before = Window.partitionBy("fcode").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def by_phase(name: str) -> Column:
        of_phase = (F.when(F.col("at") % PERIOD == phase, F.col(name)) for phase in range(PERIOD))
        return F.array(*[F.coalesce(F.sum(value).over(before), F.lit(0.0)) for value in of_phase])

    sums = months.unionByName(asked, allowMissingColumns=True).select("fcode", "pred_date", by_phase("n").alias("n"), by_phase("s").alias("s"))
    fits = fit_phases(sums.where("pred_date IS NOT NULL"), "n", "s").where("status = 'ok'")
    turn = F.lit(2 * math.pi / PERIOD) * F.month("pred_date")
    log_mean = F.col("intercept") + F.col("b_sin") * F.sin(turn) + F.col("b_cos") * F.cos(turn)
    return fits.select("fcode", "pred_date", F.exp(log_mean).alias("baseline"))


def backtest(rows: DataFrame, baselines: DataFrame) -> DataFrame:
    """Errors and correlations of forecast and baseline over the rows that have both."""
    both = rows.join(baselines, ["fcode", "pred_date"], "left")
    compared = F.col("baseline").isNotNull()
    forecast, observed = F.when(compared, F.col(PRED)), F.when(compared, F.col(OBS))
    both = both.withColumns({"forecast": forecast, "observed": observed})
    return both.groupBy("fcode").agg(
        F.count("baseline").alias("n_rows"),
        F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("baseline") - F.col("observed"))).alias("mae_baseline"),
        pearson("forecast", "observed").alias("cor_forecast"),
        pearson("baseline", "observed").alias("cor_baseline"))


def forecast_vs_seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the archive beat a seasonal model that knew only what was known when each forecast was issued?"""
    rows = scored_forecasts(tables.load_forecasts(spark, data_dir))

    def build() -> DataFrame:
        return seasonal_baselines(tables.load_climate_panel(spark, data_dir), rows.select("fcode", "pred_date").distinct())

    inputs = [tables.table_path(data_dir, name) for name in (tables.FORECASTS, tables.CLIMATE_PANEL)]
    return backtest(rows, stored_result(spark, "seasonal_baselines", inputs, build))


OUTBREAK_WARNING_SCORES_SQL = """
WITH p AS (
  SELECT replace(fcode, 'ED_', '') AS fcode, year, month, obs_dengue_cases AS y FROM climate_panel
  WHERE obs_dengue_cases IS NOT NULL AND NOT isnan(obs_dengue_cases)
),
f AS (
  SELECT replace(fcode, 'ED_', '') AS fcode, pred_date, pred_cases, obs_dengue_cases AS obs FROM forecasts
  WHERE Forecast_horizon = '3 months' AND fcode IS NOT NULL AND pred_cases IS NOT NULL AND obs_dengue_cases IS NOT NULL
),
t AS (
  SELECT d.fcode, d.pred_date, CASE WHEN count(y) >= 2 THEN avg(y) + 2 * stddev_samp(y) END AS threshold
  FROM (SELECT DISTINCT fcode, pred_date FROM f) d
  LEFT JOIN p ON p.fcode = d.fcode AND p.month = month(d.pred_date) AND p.year < year(d.pred_date)
  GROUP BY ALL
),
s AS (
  SELECT f.fcode, threshold, obs - threshold > 1e-9 * threshold AS o, pred_cases - threshold > 1e-9 * threshold AS a
  FROM f JOIN t ON f.fcode = t.fcode AND f.pred_date = t.pred_date
),
c AS (
  SELECT fcode, count(*) FILTER (o AND a) AS hits, count(*) FILTER (o AND NOT a) AS misses,
         count(*) FILTER (NOT o AND a) AS false_alarms, count(*) FILTER (NOT o AND NOT a) AS quiet,
         count(*) FILTER (threshold IS NULL) AS n_unscored
  FROM s GROUP BY fcode
)
SELECT *, CASE WHEN hits + misses > 0 THEN hits / (hits + misses) END AS sensitivity,
       CASE WHEN hits + false_alarms > 0 THEN hits / (hits + false_alarms) END AS precision
FROM c
"""
