"""Data-quality and key-reconciliation reports across the five sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.functions import scorecard_keys, typeless_key
from panelskill.sources import tables

SOURCES = ("forecasts", "panel", "history", "clusters", "boundaries")


def _fcode0_of_clean(fcode: str = "fcode"):
    return scorecard_keys(fcode)[1]


def district_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared key fcode0: which sources carry it, and how many source keys map to it.

    Each source is reduced to its distinct keys first, so the union that is
    grouped holds one row per key and source, not one per fact row.
    """
    keyed = [
        tables.load_forecasts(spark, data_dir).select(_fcode0_of_clean().alias("fcode0"), "fcode")
        .distinct().withColumn("src", F.lit("forecasts")),
        tables.load_climate_panel(spark, data_dir).select(_fcode0_of_clean().alias("fcode0"), "fcode")
        .distinct().withColumn("src", F.lit("panel")),
        tables.load_district_history(spark, data_dir).select("fcode0", F.lit(None).cast("string").alias("fcode"))
        .distinct().withColumn("src", F.lit("history")),
        tables.load_cluster_assignments(spark, data_dir).select("fcode0", F.lit(None).cast("string").alias("fcode"))
        .distinct().withColumn("src", F.lit("clusters")),
        tables.load_boundaries(spark, data_dir).select(typeless_key("fcode_map").alias("fcode0"),
                                                       F.lit(None).cast("string").alias("fcode"))
        .distinct().withColumn("src", F.lit("boundaries")),
    ]
    union = keyed[0]
    for part in keyed[1:]:
        union = union.unionByName(part)
    union = union.where(F.col("fcode0").isNotNull())
    return union.groupBy("fcode0").agg(
        *[F.max(F.col("src") == F.lit(s)).alias(f"in_{s}") for s in SOURCES],
        F.count_distinct("fcode").alias("n_fcodes"),
    )


def fcode0_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-less keys reached from two or more forecast district keys."""
    pairs = (
        tables.load_forecasts(spark, data_dir).where(F.col("fcode").isNotNull())
        .select(_fcode0_of_clean().alias("fcode0"), "fcode").distinct()
    )
    grouped = pairs.groupBy("fcode0").agg(
        F.count(F.lit(1)).alias("n_fcodes"), F.sort_array(F.collect_list("fcode")).alias("fcodes")
    )
    return grouped.where(F.col("n_fcodes") >= 2)


def observed_cases_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast district: rows, rows with no panel month, rows whose observation disagrees.

    Both sides are reduced before the join: forecast rows to counts per
    (district, month, observation) and the panel to one summary row per
    (district, month), so repeated panel months never multiply forecast rows.
    """
    f = (
        tables.load_forecasts(spark, data_dir).where(F.col("fcode").isNotNull())
        .groupBy("fcode", "pred_date", "obs_dengue_cases").agg(F.count(F.lit(1)).alias("cnt"))
    )
    p = (
        tables.load_climate_panel(spark, data_dir)
        .groupBy("fcode", F.col("date").alias("pred_date"))
        .agg(F.min("obs_dengue_cases").alias("p_lo"), F.max("obs_dengue_cases").alias("p_hi"),
             F.lit(True).alias("p_any"))
    )
    j = f.join(p, ["fcode", "pred_date"], "left")
    obs = F.col("obs_dengue_cases")
    differs = obs.isNotNull() & F.col("p_lo").isNotNull() & ((F.col("p_lo") != obs) | (F.col("p_hi") != obs))
    return j.groupBy("fcode").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("p_any").isNull(), F.col("cnt")).otherwise(0)).cast("long").alias("n_unmatched"),
        F.sum(F.when(differs, F.col("cnt")).otherwise(0)).cast("long").alias("n_mismatch"),
    )


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel district: gaps, repeated months and missing values that shift row-based lags."""
    panel = tables.load_climate_panel(spark, data_dir)
    per_month = panel.groupBy("fcode", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("obs_dengue_cases").isNull()).alias("n_null_cases"),
        F.count_if(F.col("t2m_min").isNull() | F.col("t2m_max").isNull()).alias("n_null_temps"),
    )
    per = per_month.groupBy("fcode").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("n_dates"),
        F.sum("n_null_cases").cast("long").alias("n_null_cases"),
        F.sum("n_null_temps").cast("long").alias("n_null_temps"),
    )
    span = (
        (F.year("last_date") * 12 + F.month("last_date")) - (F.year("first_date") * 12 + F.month("first_date")) + 1
    )
    return per.select(
        "fcode", "n_rows", "first_date", "last_date",
        (span - F.col("n_dates")).cast("long").alias("n_missing_months"),
        (F.col("n_rows") - F.col("n_dates")).cast("long").alias("n_repeated"),
        "n_null_cases", "n_null_temps",
    )


_TYPELESS = "replace(replace(replace(replace({c}, '_DISTRICT', ''), '_CITY', ''), '_URBAN', ''), '_TOWN', '')"


class _Fcode0:
    @staticmethod
    def format(c: str) -> str:
        return _TYPELESS.format(c=f"replace({c}, 'CA_MAU', 'CAM_MAU')")


_FCODE0 = _Fcode0()
_BOUNDARY_MAP = ("replace(replace(upper(coalesce(NAME_En, 'NA') || '_' || coalesce(VARNAME, 'NA') || '_' || "
                 "coalesce(ENGTYPE, 'NA')), ' ', '_'), 'CITY_CITY', 'CITY')")

FCODE0_COLLISIONS_SQL = f"""
WITH f AS (SELECT DISTINCT replace(fcode, 'ED_', '') AS fcode FROM forecasts WHERE fcode IS NOT NULL),
z AS (SELECT {_FCODE0.format(c='fcode')} AS fcode0, fcode FROM f)
SELECT fcode0, count(*) AS n_fcodes, list_sort(list(fcode)) AS fcodes FROM z GROUP BY fcode0 HAVING count(*) >= 2
"""

OBSERVED_CASES_CONSISTENCY_SQL = """
WITH f AS (SELECT replace(fcode, 'ED_', '') AS fcode, pred_date, obs_dengue_cases FROM forecasts WHERE fcode IS NOT NULL),
p AS (SELECT replace(fcode, 'ED_', '') AS fcode,
             CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS date,
             CASE WHEN isnan(obs_dengue_cases) THEN NULL ELSE obs_dengue_cases END AS obs FROM climate_panel)
SELECT fcode, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.fcode = f.fcode AND p.date = f.pred_date)) AS n_unmatched,
       count(*) FILTER (WHERE f.obs_dengue_cases IS NOT NULL AND EXISTS (
           SELECT 1 FROM p WHERE p.fcode = f.fcode AND p.date = f.pred_date AND p.obs IS NOT NULL
                            AND p.obs <> f.obs_dengue_cases)) AS n_mismatch
FROM f GROUP BY fcode
"""

PANEL_QUALITY_REPORT_SQL = """
WITH p AS (SELECT replace(fcode, 'ED_', '') AS fcode,
                  CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS date,
                  obs_dengue_cases, t2m_min, t2m_max FROM climate_panel),
g AS (SELECT fcode, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
             count(DISTINCT date) AS n_dates,
             count(*) FILTER (WHERE obs_dengue_cases IS NULL OR isnan(obs_dengue_cases)) AS n_null_cases,
             count(*) FILTER (WHERE t2m_min IS NULL OR t2m_max IS NULL OR isnan(t2m_min) OR isnan(t2m_max)) AS n_null_temps
      FROM p GROUP BY fcode)
SELECT fcode, n_rows, first_date, last_date,
       (year(last_date) * 12 + month(last_date)) - (year(first_date) * 12 + month(first_date)) + 1 - n_dates
         AS n_missing_months,
       n_rows - n_dates AS n_repeated, n_null_cases, n_null_temps
FROM g
"""

DISTRICT_KEY_CROSSWALK_SQL = f"""
WITH f AS (SELECT DISTINCT replace(fcode, 'ED_', '') AS fcode FROM forecasts),
p AS (SELECT DISTINCT replace(fcode, 'ED_', '') AS fcode FROM climate_panel),
u AS (
  SELECT {_FCODE0.format(c='fcode')} AS fcode0, fcode, 'forecasts' AS src FROM f
  UNION ALL SELECT {_FCODE0.format(c='fcode')}, fcode, 'panel' FROM p
  UNION ALL SELECT replace(coalesce(province, 'NA') || ' ' || coalesce(district, 'NA'), ' ', '_'), NULL, 'history'
            FROM district_history
  UNION ALL SELECT fcode0, NULL, 'clusters' FROM (
""" + """
SELECT replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
         District, 'CA_MAU', 'CAM_MAU'), '_DISTRICT', ''), '_CITY', ''), '_URBAN', ''), '_TOWN', ''),
         'THANH_BEN_TRE', 'THANH'),
         'TIEN_GIANG_CHAU_THANH_TIEN_GIANG', 'TIEN_GIANG_CHAU_THANH'),
         'HAU_GIANG_CHAU_THANH_HAU_GIANG', 'HAU_GIANG_CHAU_THANH'),
         'TRA_VINH_CHAU_THANH_TRA_VINH', 'TRA_VINH_CHAU_THANH'),
         'LONG_AN_CHAU_THANH_LONG_AN', 'LONG_AN_CHAU_THANH'),
         'AN_GIANG_CHAU_THANH_AN_GIANG', 'AN_GIANG_CHAU_THANH'),
         'AN_GIANG_PHU_TAN_AN_GIANG', 'AN_GIANG_PHU_TAN'),
         'CAM_MAU_PHU_TAN_CAM_MAU', 'CAM_MAU_PHU_TAN'),
         'DONG_THAP_CHAU_THANH_DONG_THAP', 'DONG_THAP_CHAU_THANH') AS fcode0 FROM district_clusters)
""" + f"""
  UNION ALL SELECT {_TYPELESS.format(c=_BOUNDARY_MAP)}, NULL, 'boundaries'
            FROM district_boundaries
)
SELECT fcode0, bool_or(src = 'forecasts') AS in_forecasts, bool_or(src = 'panel') AS in_panel,
       bool_or(src = 'history') AS in_history, bool_or(src = 'clusters') AS in_clusters,
       bool_or(src = 'boundaries') AS in_boundaries, count(DISTINCT fcode) AS n_fcodes
FROM u WHERE fcode0 IS NOT NULL GROUP BY fcode0
"""
