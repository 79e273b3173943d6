"""The seasonal back-test against a plain maximisation for each target month."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from panelskill.plans import forecast_value
from panelskill.sources import tables


def _newton(months, cases):
    """Coefficients that make all three score sums 0; None when they run away."""
    angle = 2 * math.pi * months / 12
    x = np.column_stack([np.ones(len(months)), np.sin(angle), np.cos(angle)])
    b = np.array([math.log(cases.mean()), 0.0, 0.0])
    for _ in range(200):
        mu = np.exp(x @ b)
        step = np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (cases - mu))
        b += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-10:
            return b
    return None


def test_baselines_equal_a_fit_per_target_and_ignore_later_months(spark, sf0001):
    panel = tables.load_climate_panel(spark, sf0001)
    rows = forecast_value.scored_forecasts(tables.load_forecasts(spark, sf0001))
    targets = rows.select("fcode", "pred_date").distinct()
    found = {(r["fcode"], r["pred_date"]): r["baseline"] for r in forecast_value.seasonal_baselines(panel, targets).collect()}
    known = panel.where("obs_dengue_cases IS NOT NULL AND date >= '2004-01-01'").toPandas()
    checked = 0
    for fcode, pred_date in sorted(map(tuple, targets.collect()))[::23]:
        issued = 12 * pred_date.year + pred_date.month - 3
        past = known[(known["fcode"] == fcode) & (12 * known["year"] + known["month"] < issued)]
        cases = past["obs_dengue_cases"].to_numpy(float)
        if (past.loc[cases > 0, "month"].nunique()) < 3:
            continue
        b = _newton(past["month"].to_numpy(float), cases)
        angle = 2 * math.pi * pred_date.month / 12
        want = math.exp(b @ [1, math.sin(angle), math.cos(angle)])
        assert math.isclose(found[fcode, pred_date], want, rel_tol=1e-6), (fcode, pred_date)
        checked += 1
    assert checked > 20


def test_a_target_is_one_row_from_its_months_to_its_fit(spark, monkeypatch):
    months = spark.range(120).selectExpr("'A' AS fcode", "add_months(date'2010-01-01', cast(id AS int)) AS date", "cast(id % 7 AS double) AS obs_dengue_cases")
    targets = months.select("fcode", F.add_months("date", 24).alias("pred_date")).where("pred_date < '2016-01-01'")
    fitted, fit = [], forecast_value.fit_phases
    monkeypatch.setattr(forecast_value, "fit_phases", lambda rows, *columns: fitted.append(rows) or fit(rows, *columns))
    baselines = forecast_value.seasonal_baselines(months.union(months), targets)
    assert baselines.count() == fitted[0].count() == targets.count() == 48
    first = fitted[0].where("pred_date = '2012-01-01'").first()
    # Every month twice, up to September 2011; phase 0 is December.
    assert first["n"] == [2.0] + [4.0] * 9 + [2.0] * 2 and first["s"][0] == 2 * (11 % 7)
