"""panelskill: forecast-skill and climate analytics over panels of district time series.

The package scores forecasts of monthly disease counts against observations,
relates that skill to district traits and climate, fits per-district Poisson
models for every series in one Spark job, and returns tables ready to chart,
map or export.  Everything is expressed as Spark DataFrame work:

* ``functions``  Column -> Column helpers (keys, strict aggregates, temperatures).
* ``sources``    readers for the input tables and the raw forecast CSV lines.
* ``operators``  reusable DataFrame -> DataFrame building blocks
                 (skew-safe ordered lags, correlation, kernel density, models).
* ``plans``      end-to-end jobs, one function per named query, taking
                 ``(spark, data_dir)``.
* ``streaming``  incremental jobs that keep stored results current as
                 forecast files land.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
