"""Readers for the stored input tables.

Each ``read_*`` function takes the folder holding the tables and returns the
raw table; each ``load_*`` function also applies the key cleaning and typing
every analysis starts from.  Only the columns a job needs are selected, so the
Parquet scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelskill.functions import (
    boundary_map_key,
    boundary_panel_key,
    cluster_key,
    district_key,
    history_key,
    incidence_rate,
    month_start,
    nan_to_null,
)

FORECASTS = "forecasts"
FORECAST_LINES = "forecast_lines"
CLIMATE_PANEL = "climate_panel"
DISTRICT_HISTORY = "district_history"
DISTRICT_CLUSTERS = "district_clusters"
DISTRICT_BOUNDARIES = "district_boundaries"

HISTORY_COVARIATES = (
    "Population_density",
    "NetImmigration_Rate",
    "Hygienic_Water_Access",
    "Monthly_Average_Income_Percapita",
)


# Stored forecast rows, as they land from the forecast files.
FORECAST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("fcode", T.StringType()),
    T.StructField("Forecast_horizon", T.StringType()),
    T.StructField("pred_date", T.DateType()),
    T.StructField("pred_cases", T.DoubleType()),
    T.StructField("obs_dengue_cases", T.DoubleType()),
])
# Raw lines of forecast CSV files.
FORECAST_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# ---------------------------------------------------------------- forecasts

def clean_forecasts(raw: DataFrame) -> DataFrame:
    """Forecast rows with the district key cleaned of every ``ED_``."""
    return raw.withColumn("fcode", district_key("fcode"))


def load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_forecasts(read_table(spark, data_dir, FORECASTS))


# ---------------------------------------------------------------- climate panel

def clean_climate_panel(raw: DataFrame) -> DataFrame:
    """Panel rows: cleaned key, the month's first day, NaN read as NULL."""
    return raw.select(
        district_key("fcode").alias("fcode"),
        month_start("year", "month").alias("date"),
        F.col("year"),
        F.col("month"),
        *[nan_to_null(c).alias(c) for c in ("obs_dengue_cases", "t2m_min", "t2m_max", "pop_density")],
    )


def load_climate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_climate_panel(read_table(spark, data_dir, CLIMATE_PANEL))


# ---------------------------------------------------------------- history

def clean_district_history(raw: DataFrame) -> DataFrame:
    """History rows keyed by fcode0 with incidence per 100,000 people."""
    return raw.select(
        history_key("province", "district").alias("fcode0"),
        "date",
        "m_DHF_cases",
        "pop",
        incidence_rate("m_DHF_cases", "pop").alias("inc"),
        *HISTORY_COVARIATES,
    )


def load_district_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_district_history(read_table(spark, data_dir, DISTRICT_HISTORY))


# ---------------------------------------------------------------- clusters

def clean_cluster_assignments(raw: DataFrame) -> DataFrame:
    return raw.select(cluster_key("District").alias("fcode0"), F.col("Cluster").cast("int").alias("Cluster"))


def load_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_cluster_assignments(read_table(spark, data_dir, DISTRICT_CLUSTERS))


# ---------------------------------------------------------------- boundaries

def clean_boundaries(raw: DataFrame) -> DataFrame:
    """Outlines with both map keys; names and geometry pass through untouched."""
    fcode_map = boundary_map_key("NAME_En", "VARNAME", "ENGTYPE")
    return raw.select(
        fcode_map.alias("fcode_map"),
        boundary_panel_key(fcode_map).alias("fcode"),
        "NAME_En",
        "VARNAME",
        "ENGTYPE",
        "geometry",
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_boundaries(read_table(spark, data_dir, DISTRICT_BOUNDARIES))
