"""Approximate summaries against exact brute-force answers on the dirty tables."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from panelskill.plans import skill
from panelskill.streaming import commits, districts


def test_district_counts_within_five_percent(spark, odd):
    got = skill.forecast_district_counts_approx(spark, odd).toPandas().set_index("pred_date")["n_districts"]
    rows = pd.read_parquet(f"{odd}/forecasts.parquet", columns=["fcode", "Forecast_horizon", "pred_date"])
    rows = rows[(rows["Forecast_horizon"] == "3 months") & rows["fcode"].notna()]
    rows["fcode"] = rows["fcode"].str.replace("ED_", "", regex=False)
    exact = rows.groupby("pred_date")["fcode"].nunique()
    assert len(got) == len(exact)
    for date, n in exact.items():
        assert abs(got[date] - n) <= 0.05 * n, (date, got[date], n)


def test_district_counts_after_each_landing(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MERGE_AFTER", 2)
    rows = spark.read.parquet(f"{sf0001}/forecasts.parquet")
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    for wave in ([0, 1], [2, 3], [0]):  # the last one lands rows again
        rows.where(F.pmod(F.xxhash64("source_file"), F.lit(4)).isin(wave)).write.mode("append").parquet(landing)
        districts.start_district_counts(spark, landing, store).awaitTermination()
        landed = spark.read.parquet(landing).where("Forecast_horizon = '3 months'")
        exact = landed.groupBy("pred_date").agg(F.count_distinct(F.replace("fcode", F.lit("ED_"), F.lit(""))).alias("n"))
        expected = {row["pred_date"]: row["n"] for row in exact.collect()}
        found = {row["pred_date"]: row["n_districts"] for row in districts.read_district_counts(spark, store).collect()}
        assert set(found) == set(expected)
        assert all(abs(found[date] - n) <= 0.05 * n for date, n in expected.items())


def test_skill_quantiles_within_rank_tolerance(spark, odd):
    probs = (0.1, 0.25, 0.5, 0.75, 0.9)
    # One stored table for both: scoring twice may merge sums in another order.
    scored = skill.skill_by_horizon(spark, odd).checkpoint()
    got = skill.skill_quantiles_table(scored).toPandas()
    scores = scored.where("cor_obs_pred IS NOT NULL").toPandas()
    assert set(got["Forecast_horizon"]) == set(scores["Forecast_horizon"])
    for label, grp in scores.groupby("Forecast_horizon"):
        ordered = sorted(grp["cor_obs_pred"])
        n = len(ordered)
        for q in probs:
            value = got[(got["Forecast_horizon"] == label) & (got["q"] == q)]["value"].iloc[0]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (label, q, value)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (label, q, ranks, target)
