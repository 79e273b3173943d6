"""Forecast skill per district: same-row and lagged correlations, lag test.

A forecast that merely echoes recent observations correlates with the
observations of one or two rows earlier about as well as with the same row.
``unlagged_better`` is 1 only when the same-row correlation strictly beats
both lagged ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelskill.functions import truth_flag
from panelskill.operators.sequence import lagged_correlations, merged_correlations

HORIZON_3M = "3 months"
OBS = "obs_dengue_cases"
PRED = "pred_cases"
# Row order of a district's forecasts for the lags: target month, then file,
# then values, so the result does not depend on how files were stacked.
SKILL_ORDER = ("pred_date", "source_file", PRED, OBS)
SKILL_LAGS = (1, 2)
SKILL_COLUMNS = ("cor_obs_pred", "cor_obs_pred_lag1", "cor_obs_pred_lag2", "unlagged_better")


def horizon_rows(forecasts: DataFrame, horizon: str = HORIZON_3M) -> DataFrame:
    """Rows of one horizon label (exact text) with a known district."""
    return forecasts.where((F.col("Forecast_horizon") == F.lit(horizon)) & F.col("fcode").isNotNull())


def score_series(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Correlations of observed with predicted, at lags 0, 1 and 2, per ``keys`` group."""
    return _lag_test(lagged_correlations(rows, keys=keys, order=SKILL_ORDER, value=OBS, carry=PRED, lags=SKILL_LAGS), keys)


def score_segments(summaries: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The same scores, from stored summaries of each group's stretches in ``order``."""
    return _lag_test(merged_correlations(summaries, keys, order, SKILL_LAGS), keys)


def _lag_test(corr: DataFrame, keys: Sequence[str]) -> DataFrame:
    scored = corr.select(
        *keys,
        F.col("r0").alias("cor_obs_pred"),
        F.col("r1").alias("cor_obs_pred_lag1"),
        F.col("r2").alias("cor_obs_pred_lag2"),
    )
    c = F.col("cor_obs_pred")
    return scored.withColumn(
        "unlagged_better",
        truth_flag((c > F.col("cor_obs_pred_lag1")) & (c > F.col("cor_obs_pred_lag2"))),
    )


def district_skill_table(forecasts: DataFrame, horizon: str = HORIZON_3M) -> DataFrame:
    """One row per district: fcode and the four skill columns, for one horizon."""
    return score_series(horizon_rows(forecasts, horizon), ["fcode"]).select("fcode", *SKILL_COLUMNS)


def skill_by_horizon_table(forecasts: DataFrame) -> DataFrame:
    """One row per district and horizon label, every label scored on its own."""
    rows = forecasts.where(F.col("fcode").isNotNull())
    return score_series(rows, ["fcode", "Forecast_horizon"]).select("fcode", "Forecast_horizon", *SKILL_COLUMNS)
