"""When a district's cases left their usual seasonal level for good, and by how much."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelskill.plans.climate import seasonal_baseline_rows
from panelskill.storage import ship_package

SHORTEST = 12
PENALTY = 3.0
# Totals this close, relative to their size, count as equal.
EQUAL = 1e-9
# Segments are priced for this many ends at once.
ENDS = 128
SEGMENTS = "fcode string, segment int, first_date date, last_date date, n_values long, level double"


def best_cuts(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> tuple[int, ...]:
    """Where to cut a series into segments of steady level: each cut is the place of a segment's first value.

    Least sum of squared differences from the segments' means, plus for every
    segment ``penalty`` times the series' variance times the log of its length;
    of equal totals the one with fewest segments, then with the earliest cuts.
    """
    n = len(values)
    if n < 2 * shortest or values.min() == values.max():
        return ()
    sums = np.concatenate(([0.0], np.cumsum(values - values.mean())))
    squares = np.concatenate(([0.0], np.cumsum(np.square(values - values.mean()))))
    price = penalty * values.var(ddof=1) * math.log(n)
    # The best total for each number of leading values, and the cuts that give it.
    total, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    total[0] = 0.0
    for first in range(shortest, n + 1, ENDS):
        ends = np.arange(first, min(first + ENDS, n + 1))[:, None]
        starts = np.arange(ends[-1, 0] - shortest + 1)
        # Starts too near an end are left out below.
        within = squares[ends] - squares[starts] - np.square(sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)
        for end, row in zip(range(first, n + 1), within):
            usable = end - shortest + 1
            totals = total[:usable] + row[:usable] + price
            equal = (totals <= totals.min() * (1 + EQUAL)).nonzero()[0].tolist()
            ways = [cuts[start] + ((start,) if start else ()) for start in equal]
            cuts[end] = min(ways, key=lambda way: (len(way), way)) if len(ways) > 1 else ways[0]
            total[end] = totals[equal[ways.index(cuts[end])]]
    return cuts[n]


def _segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("index")
    parts = np.split(np.arange(len(rows)), best_cuts(rows["log_resid"].to_numpy()))
    return pd.DataFrame([
        (rows["fcode"].iloc[0], number, rows["date"].iloc[part[0]], rows["date"].iloc[part[-1]], len(part),
         math.exp(rows["log_resid"].iloc[part].mean()))
        for number, part in enumerate(parts, 1)
    ], columns=["fcode", "segment", "first_date", "last_date", "n_values", "level"])


def level_segments(residuals: DataFrame) -> DataFrame:
    """Segments of every district's log residuals (fcode, index, date, log_resid); ``level`` 2 is twice the usual."""
    ship_package(residuals.sparkSession)
    known = residuals.where("log_resid is not null").select("fcode", "index", "date", "log_resid")
    return known.groupBy("fcode").applyInPandas(_segments, SEGMENTS)


def incidence_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting departures of each district's cases from its seasonal baseline."""
    return level_segments(seasonal_baseline_rows(spark, data_dir))
