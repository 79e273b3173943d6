"""Incidence shapes and their clusters, against plain Python and planted groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelskill.plans import clusters


def plain_shapes(folder):
    rows = pd.read_parquet(f"{folder}/district_history.parquet", columns=["province", "district", "date", "m_DHF_cases", "pop"])
    rows["fcode0"] = (rows["province"] + " " + rows["district"]).str.replace(" ", "_")
    rows["date"] = pd.to_datetime(rows["date"])
    rows["inc"] = (rows["m_DHF_cases"] / rows["pop"].where(rows["pop"] != 0)) * 1e5
    rows = rows[(rows["date"] >= "2004-01-01") & (rows["date"] <= "2022-12-31")]
    v = np.log1p(rows.groupby(["fcode0", "date"])["inc"].mean()).unstack()
    spread = v.std(axis=1).where(v.max(axis=1) > v.min(axis=1))
    return v.count(axis=1), v.sub(v.mean(axis=1), axis=0).div(spread, axis=0)[spread.notna()].fillna(0.0)


def test_clusters_of_the_stored_history(spark, odd):
    months, shapes = plain_shapes(odd)
    found = clusters.incidence_clusters(spark, odd).toPandas().set_index("fcode0")
    assert found["n_months"].to_dict() == months.to_dict()
    assert set(found.index[found["cluster"].notna()]) == set(shapes.index)
    labels = found.loc[shapes.index, "cluster"].to_numpy()
    assert set(labels) == set(range(1, 9))
    points = shapes.to_numpy()
    means = np.array([points[labels == label].mean(axis=0) for label in range(1, 9)])
    away = np.linalg.norm(points[:, None] - means[None], axis=2)
    own = away[np.arange(len(points)), labels.astype(int) - 1]
    assert found.loc[shapes.index, "distance"].to_numpy() == pytest.approx(own, abs=1e-7)
    assert (own > away.min(axis=1) + 1e-9).mean() <= 0.01
    # Many plain searches from random starts find no grouping that is much better.
    rng, lowest = np.random.default_rng(0), np.inf
    for _ in range(200):
        centres = points[rng.choice(len(points), 8, replace=False)]
        for _ in range(60):
            nearest = np.linalg.norm(points[:, None] - centres[None], axis=2).argmin(axis=1)
            centres = np.array([points[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(8)])
        lowest = min(lowest, np.square(points - centres[nearest]).sum())
    assert np.square(own).sum() <= 1.05 * lowest


def test_planted_groups_are_found_and_flat_series_have_none(spark):
    months = pd.date_range("2010-01-01", "2014-12-01", freq="MS")
    rows = []
    for group in range(8):
        for member in range(5):
            for at, month in enumerate(months):
                cases = 50.0 + 40 * np.sin(2 * np.pi * (at * (1 + group // 4) / 12 + group % 4 / 4)) + member % 2
                rows.append((f"G{group}_{member}", month.date(), float(cases)))
    rows += [("FLAT", month.date(), 0.1) for month in months] + [("SHORT", months[0].date(), 4.0), ("EMPTY", months[0].date(), None)]
    history = spark.createDataFrame(rows, "fcode0 string, date date, inc double")
    shapes = clusters.incidence_shapes(history)
    assert {r["fcode0"] for r in shapes.where("shape is null").collect()} == {"FLAT", "SHORT", "EMPTY"}
    found = clusters.k_means(shapes.where("shape is not null"), "shape").groupBy("cluster").agg(
        F.collect_set(F.split("fcode0", "_")[0]).alias("groups"), F.count("*").alias("n")).collect()
    assert len(found) == 8 and all(len(row["groups"]) == 1 and row["n"] == 5 for row in found)


def test_eight_different_series_get_a_cluster_each(spark):
    rows = [(f"D{i}_{copy}", f"2010-{m + 1:02d}-01", float((m * (i + 2)) % 7 + (m == i))) for i in range(8) for copy in range(3) for m in range(9)]
    history = spark.createDataFrame(rows, "fcode0 string, date string, inc double").withColumn("date", F.to_date("date"))
    found = clusters.k_means(clusters.incidence_shapes(history), "shape")
    assert found.select("cluster").distinct().count() == 8
    assert found.where("distance > 1e-6").count() == 0


def test_one_pass_moves_the_centres_of_all_starts_and_the_best_start_wins(spark, monkeypatch):
    points = spark.createDataFrame([([x, y], 1.0) for x in (0.0, 1.0) for y in (0.0, 10.0)], "point array<double>, weight double")
    passes, sums_about = [], clusters._sums_about
    monkeypatch.setattr(clusters, "_sums_about", lambda centres: passes.append(len(centres)) or sums_about(centres))
    # The first start stays between the near points of each side, the second splits them the short way, the third never uses one centre.
    starts = np.array([[[0.0, 5.0], [1.0, 5.0]], [[0.4, 1.0], [0.4, 9.0]], [[0.0, 5.0], [99.0, 99.0]]])
    packed = points.mapInPandas(clusters._packed, "points binary, weights binary")
    assert clusters.best_centres(packed, starts).tolist() == [[0.5, 0.0], [0.5, 10.0]]
    assert passes[0] == 3 and len(passes) == 2
