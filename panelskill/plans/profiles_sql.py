"""Profile and scorecard jobs restated as plain SQL (DuckDB dialect), used as test oracles."""

from __future__ import annotations

from panelskill.plans.loaders import LOAD_CLIMATE_PANEL_SQL, LOAD_CLUSTER_ASSIGNMENTS_SQL, LOAD_DISTRICT_HISTORY_SQL
from panelskill.plans.skill_sql import DISTRICT_SKILL_SQL, sql_pearson

DISTRICT_PROFILE_SQL = f"""
WITH h AS ({LOAD_DISTRICT_HISTORY_SQL})
SELECT fcode0,
       CASE WHEN count(inc) = count(*) THEN avg(inc) END AS inc,
       CASE WHEN count(m_DHF_cases) = count(*) THEN avg(m_DHF_cases) END AS m_DHF_cases,
       avg(Population_density) AS Population_density,
       avg(NetImmigration_Rate) AS NetImmigration_Rate,
       avg(Hygienic_Water_Access) AS Hygienic_Water_Access,
       avg(Monthly_Average_Income_Percapita) AS Monthly_Average_Income_Percapita
FROM h GROUP BY fcode0
"""

THERMAL_ROWS_SQL = f"""
WITH p AS ({LOAD_CLIMATE_PANEL_SQL}),
c AS (SELECT *, t2m_min - 273.15 AS min_c, t2m_max - 273.15 AS max_c FROM p),
a AS (SELECT *, CASE WHEN 26.0 - min_c < 0 THEN 0.0 ELSE 26.0 - min_c END AS a_min,
                CASE WHEN max_c - 30.0 < 0 THEN 0.0 ELSE max_c - 30.0 END AS a_max FROM c)
SELECT *, CAST(max_c <= 32.0 AND min_c >= 24.0 AS INTEGER) AS optimal_temp,
       exp(-(a_min * a_min) / 8.0) AS f_min, exp(-(a_max * a_max) / 8.0) AS f_max,
       exp(-(a_min * a_min) / 8.0) * exp(-(a_max * a_max) / 8.0) AS thermal_suitability
FROM a
"""

THERMAL_SUITABILITY_MONTHLY_SQL = f"""
WITH t AS ({THERMAL_ROWS_SQL})
SELECT fcode, date, min_c, max_c, optimal_temp, f_min, f_max, thermal_suitability FROM t
"""

CLIMATE_PROFILE_SQL = f"""
WITH t AS ({THERMAL_ROWS_SQL})
SELECT fcode,
       CASE WHEN count(pop_density) = count(*) THEN avg(pop_density) END AS pop_density,
       CASE WHEN count(t2m_min) = count(*) THEN avg(t2m_min) END AS min_temp,
       CASE WHEN count(t2m_max) = count(*) THEN avg(t2m_max) END AS max_temp,
       CASE WHEN count(thermal_suitability) = count(*) THEN avg(thermal_suitability) END AS thermal_suitability
FROM t GROUP BY fcode
"""

SKILL_SCORECARD_SQL = f"""
WITH k AS ({DISTRICT_SKILL_SQL}),
m AS (SELECT *, replace(fcode, 'CA_MAU', 'CAM_MAU') AS fcode_map FROM k),
z AS (SELECT *, replace(replace(replace(replace(fcode_map, '_DISTRICT', ''), '_CITY', ''), '_URBAN', ''), '_TOWN', '')
                AS fcode0 FROM m),
p AS ({DISTRICT_PROFILE_SQL}),
c AS ({LOAD_CLUSTER_ASSIGNMENTS_SQL})
SELECT z.fcode, z.fcode_map, z.fcode0, z.cor_obs_pred, z.cor_obs_pred_lag1, z.cor_obs_pred_lag2, z.unlagged_better,
       p.inc, p.m_DHF_cases, p.Population_density, p.NetImmigration_Rate, p.Hygienic_Water_Access,
       p.Monthly_Average_Income_Percapita, c.Cluster
FROM z LEFT JOIN p ON z.fcode0 = p.fcode0 LEFT JOIN c ON z.fcode0 = c.fcode0
"""

_VARS = ["cor_obs_pred", "cor_obs_pred_lag2", "inc", "m_DHF_cases", "Population_density",
         "NetImmigration_Rate", "Hygienic_Water_Access", "Monthly_Average_Income_Percapita"]


def _matrix_cell(x: str, y: str) -> str:
    if x == y:
        r = f"CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 THEN 1.0 END"
    else:
        r = sql_pearson(x, y)
    return f"SELECT '{x}' AS var_x, '{y}' AS var_y, {r} AS r, regr_count({y}, {x}) AS n_pairs FROM s"


SKILL_CORR_MATRIX_SQL = f"WITH s AS ({SKILL_SCORECARD_SQL})\n" + "\nUNION ALL\n".join(
    _matrix_cell(x, y) for x in _VARS for y in _VARS
)

CLUSTER_SKILL_SUMMARY_SQL = f"""
WITH s AS ({SKILL_SCORECARD_SQL})
SELECT Cluster, count(DISTINCT fcode) AS n_districts, count(cor_obs_pred) AS n_scored,
       avg(cor_obs_pred) AS mean_cor, avg(unlagged_better) AS share_unlagged
FROM s GROUP BY Cluster
"""

SKILL_VS_CLIMATE_CORR_SQL = f"""
WITH k AS ({DISTRICT_SKILL_SQL}), c AS ({CLIMATE_PROFILE_SQL}),
j AS (SELECT k.cor_obs_pred, c.* FROM k JOIN c ON k.fcode = c.fcode)
""" + "\nUNION ALL\n".join(
    f"SELECT '{v}' AS variable, {sql_pearson('cor_obs_pred', v)} AS r, regr_count({v}, cor_obs_pred) AS n_pairs FROM j"
    for v in ["pop_density", "min_temp", "max_temp", "thermal_suitability"]
)

SKILL_DENSITY_BY_CLUSTER_SQL = f"""
WITH s AS (SELECT Cluster, cor_obs_pred AS v FROM ({SKILL_SCORECARD_SQL}) WHERE cor_obs_pred IS NOT NULL),
g AS (
  SELECT Cluster, count(v) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
         quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM s GROUP BY Cluster
),
b AS (
  SELECT *, 0.9 * (CASE WHEN iqr > 0 THEN least(sd, iqr / 1.34) ELSE sd END) * pow(CAST(n AS DOUBLE), -0.2) AS bw
  FROM g WHERE n >= 2 AND sd > 0
),
x AS (SELECT b.*, k.range AS k, lo + k.range * (hi - lo) / 511.0 AS x FROM b CROSS JOIN range(0, 512) AS k)
SELECT x.Cluster, CAST(x.k + 1 AS INTEGER) AS i, x.x,
       sum(exp(-pow((x.x - s.v) / x.bw, 2) / 2.0)) / (x.n * x.bw * sqrt(2 * pi())) AS density,
       x.n AS n
FROM x JOIN s ON x.Cluster IS NOT DISTINCT FROM s.Cluster
GROUP BY x.Cluster, x.k, x.x, x.n, x.bw
"""

SKILL_MAP_SQL = f"""
WITH s AS ({SKILL_SCORECARD_SQL}),
b AS (SELECT replace(replace(upper(coalesce(NAME_En, 'NA') || '_' || coalesce(VARNAME, 'NA') || '_' ||
                               coalesce(ENGTYPE, 'NA')), ' ', '_'), 'CITY_CITY', 'CITY') AS fcode_map, geometry
      FROM district_boundaries),
j AS (SELECT coalesce(b.fcode_map, s.fcode_map) AS fcode_map, b.geometry, s.cor_obs_pred
      FROM b FULL JOIN s ON b.fcode_map = s.fcode_map),
m AS (SELECT min(cor_obs_pred) AS lo, max(cor_obs_pred) AS hi FROM j)
SELECT fcode_map, geometry, cor_obs_pred,
       CASE WHEN hi <> lo THEN (cor_obs_pred - lo) / (hi - lo) END AS fill
FROM j, m
"""
