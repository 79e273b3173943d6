"""Forecast-skill jobs: scores, rankings and the forecast rows behind each chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelskill.functions import strict_sum
from panelskill.operators.skill import (
    HORIZON_3M,
    OBS,
    PRED,
    district_skill_table,
    horizon_rows,
    skill_by_horizon_table,
)
from panelskill.operators.sequence import running_totals
from panelskill.sources.tables import FORECASTS, load_forecasts, table_path
from panelskill.storage import stored_result

SERIES_COLUMNS = ("fcode", "pred_date", OBS, PRED)


def district_skill(spark: SparkSession, data_dir: str, horizon: str = HORIZON_3M) -> DataFrame:
    """Per district: correlation of forecasts with observations at lags 0-2 and the lag test."""
    return district_skill_table(load_forecasts(spark, data_dir), horizon)


def stored_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`district_skill`, stored once for the scorecard, the ranking and the jobs built on them."""
    return stored_result(spark, "district_skill", [table_path(data_dir, FORECASTS)], lambda: district_skill(spark, data_dir))


def skill_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """District skill and lag test for every horizon label, each scored on its own."""
    return skill_by_horizon_table(load_forecasts(spark, data_dir))


def forecast_totals_table(forecasts: DataFrame, horizon: str = HORIZON_3M) -> DataFrame:
    """Strict per-month sums of predicted and observed cases over all rows of a horizon."""
    rows = forecasts.where(F.col("Forecast_horizon") == F.lit(horizon))
    return rows.groupBy("Forecast_horizon", "pred_date").agg(
        strict_sum(PRED).alias(PRED), strict_sum(OBS).alias(OBS)
    )


def forecast_totals(spark: SparkSession, data_dir: str, horizon: str = HORIZON_3M) -> DataFrame:
    """Total predicted and observed cases per target month (NULL if any value is missing)."""
    return forecast_totals_table(load_forecasts(spark, data_dir), horizon)


def forecast_district_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned district keys of the whole forecast archive."""
    return load_forecasts(spark, data_dir).select("fcode").distinct()


def forecast_rows_with_skill_table(forecasts: DataFrame, skill: DataFrame) -> DataFrame:
    """Every forecast row with its district's skill and lag flag.

    A plain left join on the district: the skill table has one row per
    district, and adaptive execution splits the hot district's rows across
    tasks (skew join) or broadcasts the skill table when it is small.  It can
    only split them if ``skill`` is a stored table: scores computed in the same
    plan are summed up in the join's own tasks, which need whole districts.
    """
    scores = skill.select("fcode", "cor_obs_pred", "unlagged_better")
    return forecasts.join(scores, "fcode", "left").select(
        "source_file", "fcode", "Forecast_horizon", "pred_date", PRED, OBS, "cor_obs_pred", "unlagged_better"
    )


def forecast_rows_with_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast row, any horizon, with its district's 3-month skill and lag flag."""
    return forecast_rows_with_skill_table(load_forecasts(spark, data_dir), stored_skill(spark, data_dir))


def rank_skill(skill: DataFrame) -> DataFrame:
    """Positions by skill, best first, NULL last, ties by key; never shared.

    Both rankings are running counts over one range-partitioned sort (all
    districts, and those passing the lag test), so no single task holds every
    district and the skill table is read once.
    """
    order = [F.col("cor_obs_pred").desc_nulls_last(), F.col("fcode").asc()]
    flagged = F.coalesce(F.col("unlagged_better") == 1, F.lit(False))
    counted = running_totals(
        skill.select("fcode", "cor_obs_pred", "unlagged_better"), [], order,
        {"rank_all": F.lit(1), "rank_unlagged": F.when(flagged, 1).otherwise(0)},
    )
    return counted.select(
        "fcode", "cor_obs_pred", "unlagged_better", F.col("rank_all").cast("long").alias("rank_all"),
        F.when(flagged, F.col("rank_unlagged").cast("long")).alias("rank_unlagged"),
    )


def skill_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all districts by 3-month skill, overall and among those passing the lag test."""
    return rank_skill(stored_skill(spark, data_dir))


def top_k_rows(forecasts: DataFrame, skill: DataFrame, k: int, unlagged_only: bool) -> DataFrame:
    """3-month rows of the k best districts (optionally only those passing the lag test)."""
    order = [F.col("cor_obs_pred").desc_nulls_last(), F.col("fcode").asc()]
    pool = skill.where(F.col("unlagged_better") == 1) if unlagged_only else skill
    # orderBy + limit is a top-k (TakeOrderedAndProject): each task keeps k rows.
    chosen = pool.orderBy(*order).limit(k).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    rows = horizon_rows(forecasts, HORIZON_3M)
    return rows.join(F.broadcast(chosen.select("fcode", "rank")), "fcode").select(
        "fcode", "rank", "pred_date", OBS, PRED
    )


def top_k_unlagged(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """3-month forecast rows of the k best districts among those passing the lag test."""
    forecasts = load_forecasts(spark, data_dir)
    return top_k_rows(forecasts, district_skill_table(forecasts), k, unlagged_only=True)


def top_k_overall(spark: SparkSession, data_dir: str, k: int = 9) -> DataFrame:
    """3-month forecast rows of the k best districts, whatever their lag test."""
    forecasts = load_forecasts(spark, data_dir)
    return top_k_rows(forecasts, district_skill_table(forecasts), k, unlagged_only=False)


def poor_districts(skill: DataFrame, below: float = 0.06) -> DataFrame:
    return skill.where(F.col("cor_obs_pred") < F.lit(below)).select("fcode")


def poor_skill_districts(spark: SparkSession, data_dir: str, below: float = 0.06) -> DataFrame:
    """Districts whose 3-month correlation is below ``below`` (NULL is not poor)."""
    return poor_districts(district_skill(spark, data_dir), below)


def poor_skill_series(spark: SparkSession, data_dir: str, below: float = 0.06) -> DataFrame:
    """Every 3-month forecast row of every poorly tracking district, with no cap."""
    forecasts = load_forecasts(spark, data_dir)
    poor = poor_districts(district_skill_table(forecasts), below)
    rows = horizon_rows(forecasts, HORIZON_3M)
    # Semi join: the poor-district list only selects rows, never repeats them.
    return rows.join(poor, "fcode", "left_semi").select(*SERIES_COLUMNS)


def province_series(
    spark: SparkSession, data_dir: str, pattern: str = "VINH_LONG", start: str = "2023-01-01"
) -> DataFrame:
    """Recent 3-month rows of every district whose key contains ``pattern``."""
    rows = horizon_rows(load_forecasts(spark, data_dir), HORIZON_3M)
    keep = F.col("fcode").contains(F.lit(pattern)) & (F.col("pred_date") >= F.lit(start).cast("date"))
    return rows.where(keep).select(*SERIES_COLUMNS)


def forecast_district_counts_approx(
    spark: SparkSession, data_dir: str, horizon: str = HORIZON_3M, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct districts per target month (HyperLogLog++, ~1% error)."""
    rows = horizon_rows(load_forecasts(spark, data_dir), horizon)
    return rows.groupBy("pred_date").agg(F.approx_count_distinct("fcode", rsd).cast("long").alias("n_districts"))


SUMMARY_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def skill_quantiles_table(skill: DataFrame, probs: tuple[float, ...] = SUMMARY_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the scores of each horizon label (rank error <= 1/accuracy)."""
    q = skill.where(F.col("cor_obs_pred").isNotNull()).groupBy("Forecast_horizon").agg(
        F.percentile_approx("cor_obs_pred", list(probs), accuracy).alias("_values")
    )
    return q.select(
        "Forecast_horizon",
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_values").alias("value"))),
    )


def skill_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of district skill per horizon label, for summaries over very many districts."""
    return skill_quantiles_table(skill_by_horizon(spark, data_dir))
