"""Stored and exported results follow their input, and deliveries count once."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from panelskill.plans import exports, skill
from panelskill.sources import tables
from panelskill.sources.tables import FORECAST_LINE_SCHEMA
from panelskill.streaming import ingest


def _table_folder(source: str, target) -> str:
    for name in (tables.FORECASTS, tables.DISTRICT_HISTORY, tables.DISTRICT_CLUSTERS):
        shutil.copyfile(tables.table_path(source, name), tables.table_path(str(target), name))
    return str(target)


def test_second_export_replaces_the_first(spark, tmp_path):
    for value in (1.0, 2.0):
        history = spark.createDataFrame([("2020-01-01", "A", value)], "date string, fcode0 string, inc double")
        target = exports.write_incidence_matrix(history.withColumn("date", F.to_date("date")), str(tmp_path))
        assert [row["inc"] for row in exports.read_incidence_matrix(spark, target).collect()] == [value]
    assert len(os.listdir(tmp_path)) == 1


def test_a_file_delivered_again_is_stored_once(spark, tmp_path):
    header = "fcode,Forecast_horizon,pred_date,pred_cases,obs_dengue_cases"
    lines = [("a.csv", 1, header), ("a.csv", 2, "P_Q_CITY,3 months,2024-01-01,5,6"), ("a.csv", 3, "P_R_CITY,3 months,2024-01-01,7,NA")]
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for rows in (lines + lines, lines):  # twice in one batch, then again in a later one
        spark.createDataFrame(rows, FORECAST_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        ingest.start_ingest(spark, landing, store).awaitTermination()
        assert sorted(row["fcode"] for row in ingest.read_ingested(spark, store).collect()) == ["P_Q_CITY", "P_R_CITY"]
        assert ingest.read_rejects(spark, store).count() == 0


def test_rows_of_a_large_district_get_their_skill_in_several_tasks(spark, tmp_path):
    rows = spark.range(60000, numPartitions=8).select(
        F.concat(F.lit("f"), F.col("id").cast("string")).alias("source_file"), F.lit("3 months").alias("Forecast_horizon"),
        F.when(F.col("id") % 2 == 0, "LARGE").otherwise(F.concat(F.lit("D"), (F.col("id") % 500).cast("string"))).alias("fcode"),
        F.expr("date'2020-01-01' + cast(id % 900 AS int)").alias("pred_date"),
        F.rand(1).alias("pred_cases"), F.rand(2).alias("obs_dengue_cases"))
    rows.write.parquet(tables.table_path(str(tmp_path), tables.FORECASTS))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        skill.forecast_rows_with_skill(spark, str(tmp_path)).write.parquet(str(tmp_path / "written"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Each task writes a file.
    large = spark.read.parquet(str(tmp_path / "written")).where("fcode = 'LARGE' AND cor_obs_pred IS NOT NULL")
    sizes = [row["count"] for row in large.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 30000 and max(sizes) < 15000
