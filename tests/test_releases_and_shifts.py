"""Re-delivered files beside the archive, against SQL; level shifts against every possible way to cut."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelskill.plans import level_shifts, releases
from tests.oracle import assert_same


def test_releases_match_sql(spark, odd):
    assert_same(releases.compare_forecast_releases(spark, odd), releases.COMPARE_FORECAST_RELEASES_SQL, odd)


def every_way(n, shortest, start=0):
    yield ()
    for cut in range(start + shortest, n - shortest + 1):
        for later in every_way(n, shortest, cut):
            yield (cut, *later)


def plain_best(values, shortest, penalty):
    n, s = len(values), np.var(values, ddof=1)
    ways = {way: sum(np.square(part - part.mean()).sum() + penalty * s * math.log(n) for part in np.split(values, way))
            for way in every_way(n, shortest)}
    least = min(ways.values())
    return min((way for way, total in ways.items() if total <= least * (1 + 1e-9)), key=lambda way: (len(way), way))


@pytest.mark.parametrize("seed", range(25))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.normal(size=4), rng.integers(2, 6, 4)) + rng.normal(size=1) / 3
    if seed % 3:
        values = values + rng.normal(size=len(values)) * 0.2
    penalty = (0.05, 0.3, 3.0)[seed % 3]
    assert level_shifts.best_cuts(values, 2, penalty) == plain_best(values, 2, penalty)


def test_cuts_do_not_depend_on_how_many_ends_are_priced_at_once(monkeypatch):
    values = np.random.default_rng(3).normal(size=200) + np.repeat([0.0, 2.0, 0.5, 3.0], 50)
    cuts = level_shifts.best_cuts(values)
    monkeypatch.setattr(level_shifts, "ENDS", 7)
    assert len(cuts) == 2 and level_shifts.best_cuts(values) == cuts
