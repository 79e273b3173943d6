"""Load jobs: each input table read, keyed and typed the way every analysis uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelskill.sources import tables


def load_climate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate panel with a clean district key and the month's date."""
    return tables.load_climate_panel(spark, data_dir)


def load_district_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """District history keyed by fcode0, with incidence per 100,000 people."""
    return tables.load_district_history(spark, data_dir)


def load_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels keyed by fcode0."""
    return tables.load_cluster_assignments(spark, data_dir)


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """District outlines with the scorecard and panel spellings of their key."""
    return tables.load_boundaries(spark, data_dir)


LOAD_CLIMATE_PANEL_SQL = """
SELECT replace(fcode, 'ED_', '') AS fcode,
       CASE WHEN month BETWEEN 1 AND 12 AND year IS NOT NULL THEN make_date(year, month, 1) END AS date,
       year, month,
       CASE WHEN isnan(obs_dengue_cases) THEN NULL ELSE obs_dengue_cases END AS obs_dengue_cases,
       CASE WHEN isnan(t2m_min) THEN NULL ELSE t2m_min END AS t2m_min,
       CASE WHEN isnan(t2m_max) THEN NULL ELSE t2m_max END AS t2m_max,
       CASE WHEN isnan(pop_density) THEN NULL ELSE pop_density END AS pop_density
FROM climate_panel
"""

LOAD_DISTRICT_HISTORY_SQL = """
SELECT replace(coalesce(province, 'NA') || ' ' || coalesce(district, 'NA'), ' ', '_') AS fcode0,
       date, m_DHF_cases, pop,
       CASE WHEN pop <> 0 THEN m_DHF_cases / pop * 100000 END AS inc,
       Population_density, NetImmigration_Rate, Hygienic_Water_Access, Monthly_Average_Income_Percapita
FROM district_history
"""

LOAD_CLUSTER_ASSIGNMENTS_SQL = """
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
         'DONG_THAP_CHAU_THANH_DONG_THAP', 'DONG_THAP_CHAU_THANH') AS fcode0,
       CAST(Cluster AS INTEGER) AS Cluster
FROM district_clusters
"""

LOAD_BOUNDARIES_SQL = """
WITH b AS (
  SELECT replace(replace(upper(coalesce(NAME_En, 'NA') || '_' || coalesce(VARNAME, 'NA') || '_' ||
                               coalesce(ENGTYPE, 'NA')), ' ', '_'), 'CITY_CITY', 'CITY') AS fcode_map,
         NAME_En, VARNAME, ENGTYPE, geometry
  FROM district_boundaries
)
SELECT fcode_map, replace(fcode_map, 'CAM_', 'CA_') AS fcode, NAME_En, VARNAME, ENGTYPE, geometry FROM b
"""
