"""The skill jobs restated as plain SQL over the input tables (DuckDB dialect).

They serve as an independent statement of what each job returns: the tests run
them on small tables and compare the results with the Spark jobs.
"""

from __future__ import annotations


def sql_pearson(x: str, y: str) -> str:
    """Pearson correlation over complete pairs; NULL for < 2 pairs or a constant side."""
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )


CLEAN_FORECASTS_SQL = """
SELECT source_file, loaded_at, replace(fcode, 'ED_', '') AS fcode, Forecast_horizon, pred_date,
       pred_cases, obs_dengue_cases
FROM forecasts
"""

_SCORES = f"""
WITH f AS ({CLEAN_FORECASTS_SQL}),
l AS (
  SELECT fcode, {{keys_extra}} pred_cases, obs_dengue_cases,
         lag(obs_dengue_cases, 1) OVER w AS lag1, lag(obs_dengue_cases, 2) OVER w AS lag2
  FROM f WHERE fcode IS NOT NULL {{where}}
  WINDOW w AS (PARTITION BY fcode {{keys_part}} ORDER BY pred_date NULLS LAST, source_file NULLS LAST,
               pred_cases NULLS LAST, obs_dengue_cases NULLS LAST)
),
s AS (
  SELECT fcode, {{keys_extra}}
         {sql_pearson('obs_dengue_cases', 'pred_cases')} AS cor_obs_pred,
         {sql_pearson('lag1', 'pred_cases')} AS cor_obs_pred_lag1,
         {sql_pearson('lag2', 'pred_cases')} AS cor_obs_pred_lag2
  FROM l GROUP BY ALL
)
SELECT fcode, {{keys_extra}} cor_obs_pred, cor_obs_pred_lag1, cor_obs_pred_lag2,
       CAST(cor_obs_pred > cor_obs_pred_lag1 AND cor_obs_pred > cor_obs_pred_lag2 AS INTEGER) AS unlagged_better
FROM s
"""

DISTRICT_SKILL_SQL = _SCORES.format(keys_extra="", keys_part="", where="AND Forecast_horizon = '3 months'")

SKILL_BY_HORIZON_SQL = _SCORES.format(
    keys_extra="Forecast_horizon,", keys_part=", Forecast_horizon", where=""
)

FORECAST_TOTALS_SQL = """
SELECT Forecast_horizon, pred_date,
       CASE WHEN count(pred_cases) = count(*) THEN sum(pred_cases) END AS pred_cases,
       CASE WHEN count(obs_dengue_cases) = count(*) THEN sum(obs_dengue_cases) END AS obs_dengue_cases
FROM forecasts WHERE Forecast_horizon = '3 months'
GROUP BY Forecast_horizon, pred_date
"""

FORECAST_DISTRICT_LIST_SQL = "SELECT DISTINCT replace(fcode, 'ED_', '') AS fcode FROM forecasts"

FORECAST_ROWS_WITH_SKILL_SQL = f"""
WITH f AS ({CLEAN_FORECASTS_SQL}), k AS ({DISTRICT_SKILL_SQL})
SELECT f.source_file, f.fcode, f.Forecast_horizon, f.pred_date, f.pred_cases, f.obs_dengue_cases,
       k.cor_obs_pred, k.unlagged_better
FROM f LEFT JOIN k ON f.fcode = k.fcode
"""

SKILL_RANKING_SQL = f"""
WITH k AS ({DISTRICT_SKILL_SQL}),
a AS (SELECT *, row_number() OVER (ORDER BY cor_obs_pred DESC NULLS LAST, fcode) AS rank_all FROM k),
u AS (SELECT fcode, row_number() OVER (ORDER BY cor_obs_pred DESC NULLS LAST, fcode) AS rank_unlagged
      FROM k WHERE unlagged_better = 1)
SELECT a.fcode, a.cor_obs_pred, a.unlagged_better, a.rank_all, u.rank_unlagged
FROM a LEFT JOIN u USING (fcode)
"""

_TOP_K = f"""
WITH f AS ({CLEAN_FORECASTS_SQL}), k AS ({DISTRICT_SKILL_SQL}),
r AS (SELECT fcode, row_number() OVER (ORDER BY cor_obs_pred DESC NULLS LAST, fcode) AS rank
      FROM k {{where}})
SELECT f.fcode, r.rank, f.pred_date, f.obs_dengue_cases, f.pred_cases
FROM f JOIN r ON f.fcode = r.fcode
WHERE r.rank <= 9 AND f.Forecast_horizon = '3 months'
"""

TOP_K_OVERALL_SQL = _TOP_K.format(where="")
TOP_K_UNLAGGED_SQL = _TOP_K.format(where="WHERE unlagged_better = 1")

POOR_SKILL_DISTRICTS_SQL = f"WITH k AS ({DISTRICT_SKILL_SQL}) SELECT fcode FROM k WHERE cor_obs_pred < 0.06"

POOR_SKILL_SERIES_SQL = f"""
WITH f AS ({CLEAN_FORECASTS_SQL}), k AS ({DISTRICT_SKILL_SQL})
SELECT f.fcode, f.pred_date, f.obs_dengue_cases, f.pred_cases
FROM f WHERE f.Forecast_horizon = '3 months' AND f.fcode IN (SELECT fcode FROM k WHERE cor_obs_pred < 0.06)
"""

PROVINCE_SERIES_SQL = f"""
WITH f AS ({CLEAN_FORECASTS_SQL})
SELECT fcode, pred_date, obs_dengue_cases, pred_cases FROM f
WHERE Forecast_horizon = '3 months' AND fcode IS NOT NULL AND contains(fcode, 'VINH_LONG')
  AND pred_date >= DATE '2023-01-01'
"""
