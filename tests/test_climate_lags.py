"""The scan of climate lags: fits against their optimality, planted lags, and series that can't be fitted."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelskill.plans import climate_lags


def deviance(x, y, b):
    mu = np.exp(x @ b)
    return 2 * sum((c * np.log(c / m) if c else 0.0) - c + m for c, m in zip(y, mu))


@pytest.mark.parametrize("seed", range(12))
def test_no_nearby_curve_fits_better(seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(60), rng.normal(size=(60, 3))])
    y = rng.poisson(np.exp(x @ rng.normal(size=4) * (0.5, 1, 2)[seed % 3])).astype(float)
    b, least = climate_lags.poisson_fit(x, y)
    assert least == pytest.approx(deviance(x, y, b))
    np.testing.assert_allclose(x.T @ (y - np.exp(x @ b)), 0, atol=1e-6 * (1 + y.sum()))
    assert all(deviance(x, y, b + rng.normal(size=4) * 1e-3) > least for _ in range(20))


def test_fits_without_one_finite_best_curve_are_refused():
    one, x = np.ones(8), np.arange(8.0)
    cases = np.array([0, 0, 0, 0, 0, 0, 0, 5.0])
    for columns, y in [
        ([one, x], cases),  # steeper is always better
        ([one, x, 2 * x + 1], x),  # many curves fit alike
        ([one, x], np.zeros(8)),
        ([one[:1], x[:1]], cases[:1]),
    ]:
        assert climate_lags.poisson_fit(np.column_stack(columns), y) is None
    middle = np.array([0, 0, 0, 3.0, 0, 0, 0, 0])
    assert climate_lags.poisson_fit(np.column_stack([one, x]), middle) is not None


def test_a_planted_lag_is_found():
    rng = np.random.default_rng(3)
    scale = rng.normal(size=300)
    for planted in (0, 2, 6):
        cases = rng.poisson(np.exp(2 + 0.5 * np.roll(scale, planted))).astype(float)
        cases[17] = np.nan
        angle = 2 * np.pi * np.arange(300) / 12
        rows = pd.DataFrame({"fcode": "a", "t": np.arange(300), "obs_dengue_cases": cases, "climate_scale": scale,
                             "sin12": np.sin(angle), "cos12": np.cos(angle)}).sample(frac=1, random_state=1)
        found = climate_lags._scan(rows)
        assert found["is_best"].tolist() == [lag == planted for lag in range(7)]
        assert found["beta"][planted] == pytest.approx(0.5, abs=0.05)
        assert set(found["n_rows"]) == {293}
        assert (found["deviance"] <= found["deviance_without"] + 1e-6).all()


def test_districts_are_fitted_side_by_side_with_the_results_of_single_ones(monkeypatch):
    rng = np.random.default_rng(5)
    series = []
    for k, months in enumerate((300, 40, 5, 9, 120)):  # the third is too short for any lag, the fourth for a fit
        angle = 2 * np.pi * np.arange(months) / 12
        series.append(pd.DataFrame({"fcode": f"D{k}", "t": np.arange(months), "obs_dengue_cases": rng.poisson(3, months).astype(float),
                                    "climate_scale": rng.normal(size=months), "sin12": np.sin(angle), "cos12": np.cos(angle)}))
    single = pd.concat([climate_lags._scan(rows) for rows in series], ignore_index=True)
    assert single.groupby("fcode")["beta"].count().tolist() == [7, 7, 0, 0, 7]
    fits, calls = climate_lags.poisson_fits, []
    monkeypatch.setattr(climate_lags, "poisson_fits", lambda *args: calls.append(1) or fits(*args))
    together = pd.concat(climate_lags._scan_sorted([pd.concat(series)]), ignore_index=True)
    assert len(calls) == 2
    pd.testing.assert_frame_equal(together, single)
