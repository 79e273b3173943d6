"""Expression helpers with the missing-value rules the analyses rely on.

* Strict aggregates: a sum or mean over a group is NULL as soon as one value
  of the group is NULL (Spark's built-ins skip NULLs instead).
* Pearson correlation over complete pairs only, NULL (never an error) for
  fewer than two pairs or a constant side.
* Conditions become 1, 0 or NULL with SQL three-valued logic, so
  ``NULL AND FALSE`` is 0 and ``NULL AND TRUE`` is NULL.
* Clamps keep NULL: a missing temperature never scores as ideal.
* Divisions by zero and NaN inputs give NULL rather than Inf or NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def strict_sum(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_mean(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def varies(c: Column | str) -> Column:
    """Whether a group holds two different values; false for an empty one.

    Asks for the extremes, not the variance: merging the partial averages of a
    constant fraction rounds, which leaves a variance slightly above zero.
    """
    c = _col(c)
    return F.coalesce(F.min(c) < F.max(c), F.lit(False))


def correlation_from(sxx: Column, syy: Column, sxy: Column, varied: Column) -> Column:
    """Pearson correlation from sums of squares; NULL unless both sides are ``varied``."""
    r = sxy / F.sqrt(sxx * syy)
    return F.when(varied & (sxx * syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both values are non-NULL.

    Built from the pairwise co-moment aggregates, which merge across partial
    aggregations; NULL for fewer than two pairs or a constant side.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    varied = varies(F.when(both, x)) & varies(F.when(both, y))
    return correlation_from(F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x), varied)


def truth_flag(cond: Column) -> Column:
    """1, 0 or NULL for a condition under three-valued logic."""
    return cond.cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month; NULL (not an error) for a month outside 1..12."""
    year, month = _col(year), _col(month)
    return F.when(month.between(1, 12) & year.isNotNull(), F.make_date(year, month, F.lit(1)))


def incidence_rate(cases: Column | str, pop: Column | str, per: float = 1e5) -> Column:
    """Cases per ``per`` people; NULL when population is 0 or either is NULL."""
    return F.try_divide(_col(cases), _col(pop)) * F.lit(per)


def celsius(kelvin: Column | str) -> Column:
    return _col(kelvin) - F.lit(KELVIN_OFFSET)


def _clamp0(x: Column) -> Column:
    # max(0, x) that keeps NULL.
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def suitability_factor(excess: Column, sigma: float = 2.0) -> Column:
    """exp(-max(0, excess)^2 / (2 sigma^2)): 1 inside the band, Gaussian decay outside."""
    a = _clamp0(excess)
    return F.exp(-(a * a) / F.lit(2.0 * sigma * sigma))


def optimal_temp_flag(min_c: Column | str, max_c: Column | str, low: float = 24.0, high: float = 32.0) -> Column:
    return truth_flag((_col(max_c) <= F.lit(high)) & (_col(min_c) >= F.lit(low)))


def harmonic(index: Column | str, period: int = 12) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*index/period."""
    angle = F.lit(2.0 * math.pi) * _col(index) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def log_residual(obs: Column | str, fitted: Column | str) -> Column:
    """ln((obs + 1) / (fitted + 1)), NULL when either is NULL."""
    return F.ln(F.try_divide(_col(obs) + F.lit(1.0), _col(fitted) + F.lit(1.0)))
