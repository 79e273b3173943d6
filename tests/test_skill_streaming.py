"""Skill kept current over several runs equals skill scored at once, and a batch leaves other months alone."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from panelskill.operators import skill
from panelskill.sources.tables import FORECAST_SCHEMA, clean_forecasts
from panelskill.streaming import commits
from panelskill.streaming import skill as skill_stream


def invented_forecasts(spark, seed: int):
    """Rows made up for the test: a district with very many, months with one row, gaps, repeats and constant sides."""
    rng = random.Random(seed)
    rows = []
    for key, count in (("HOT", 700), ("ED_A", 60), ("B", 14), ("C", 2), ("D", 1), (None, 5), ("FLAT", 40)):
        for _ in range(count):
            date = None if rng.random() < 0.02 else f"{2020 + rng.randrange(2)}-{rng.randint(1, 12):02d}-01"
            pred, obs = (None if rng.random() < 0.08 else float(rng.randrange(40)) for _ in range(2))
            rows.append((f"f{rng.randrange(20)}", key, rng.choice(["3 months"] * 9 + ["1 month"]), date, pred, 0.1 if key == "FLAT" else obs))
    rows += rows[::9]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "source_file string, fcode string, Forecast_horizon string, d string, pred_cases double, obs_dengue_cases double")
    return table.select(
        "source_file", F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "fcode", "Forecast_horizon", F.to_date("d").alias("pred_date"),
        "pred_cases", "obs_dengue_cases", F.pmod(F.xxhash64("*"), F.lit(4)).alias("wave")).checkpoint()


def scores(df):
    return {row["fcode"]: tuple(row[name] for name in skill.SKILL_COLUMNS) for row in df.collect()}


@pytest.mark.parametrize("seed, merge_after", [(1, 8), (2, 2)])
def test_skill_after_each_run_equals_skill_scored_at_once(spark, tmp_path, monkeypatch, seed, merge_after):
    monkeypatch.setattr(commits, "MERGE_AFTER", merge_after)
    rows = invented_forecasts(spark, seed)
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for wave in range(4):
        rows.where(F.col("wave") == wave).select(*FORECAST_SCHEMA.names).write.mode("append").parquet(landing)
        skill_stream.start_district_skill(spark, landing, store).awaitTermination()
        expected = scores(skill.district_skill_table(clean_forecasts(rows.where(F.col("wave") <= wave))))
        found = scores(skill_stream.read_district_skill(spark, store))
        assert set(found) == set(expected)
        for key, values in expected.items():
            assert found[key] == pytest.approx(values, abs=1e-9), (wave, key)
    assert expected["FLAT"][:3] == (None, None, None)


def test_a_late_row_sums_up_its_own_month_only(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    rows = invented_forecasts(spark, 3).select(*FORECAST_SCHEMA.names)
    late = rows.where("fcode = 'B' and pred_date is not null and Forecast_horizon = '3 months'").limit(1).checkpoint()
    for part in (rows, late):
        part.write.mode("append").parquet(landing)
        skill_stream.start_district_skill(spark, landing, store).awaitTermination()
    folders = sorted(os.listdir(f"{store}/segments/data"))
    last = spark.read.parquet(f"{store}/segments/data/{folders[-1]}").collect()
    assert {(row["fcode"], row["_month"]) for row in last} == {("B", late.first()["pred_date"])}
