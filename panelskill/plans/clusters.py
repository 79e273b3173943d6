"""Clusters of districts whose incidence rises and falls alike."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.functions import varies
from panelskill.sources import tables
from panelskill.storage import checkpointed, ship_package

CLUSTERS = 8
STARTS = 12
PASSES, TOLERANCE = 200, 1e-9
# Packed points are sent to Python on every pass; larger values are slow to allocate.
POINTS_AT_ONCE = 500
FIRST_DATE, LAST_DATE = "2004-01-01", "2022-12-31"


def incidence_shapes(history: DataFrame, first: str = FIRST_DATE, last: str = LAST_DATE) -> DataFrame:
    """Per district: ``n_months`` with a rate, and ``shape``, its standardised log rates over all dates of the table.

    Months without a rate are 0, the district's own mean.  Districts with fewer
    than two rates, or equal ones, have no shape.
    """
    rows = history.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    monthly = rows.groupBy("fcode0", "date").agg(F.log1p(F.avg("inc")).alias("v"))
    of_district = monthly.groupBy("fcode0").agg(
        F.count("v").alias("n_months"), F.avg("v").alias("mean"), F.when(varies("v"), F.stddev_samp("v")).alias("deviation"),
        F.map_from_entries(F.collect_list(F.when(F.col("v").isNotNull(), F.struct("date", "v")))).alias("rates"))
    # One entry per month of the calendar.
    dates = monthly.select(F.array_sort(F.collect_set("date"))).scalar()
    shape = F.transform("dates", lambda date: F.coalesce((F.col("rates")[date] - F.col("mean")) / F.col("deviation"), F.lit(0.0)))
    return of_district.withColumn("dates", dates).select("fcode0", "n_months", F.when(F.col("deviation").isNotNull(), shape).alias("shape"))


def _distance(one: Column, other: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(one, other, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point and start: the nearest of the start's centres, and the squared distance to it."""
    starts, k, size = centres.shape
    away = np.square(centres).sum(axis=2) - 2.0 * (points @ centres.reshape(-1, size).T).reshape(-1, starts, k)
    return away.argmin(axis=2), np.maximum(away.min(axis=2) + np.square(points).sum(axis=1)[:, None], 0.0)


def _packed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Many points as one value, so that each pass hands them to Python as they are."""
    for rows in frames:
        if len(rows):
            points, weights = np.stack(rows["point"].to_numpy()), rows["weight"].to_numpy(dtype=float)
            parts = [slice(at, at + POINTS_AT_ONCE) for at in range(0, len(rows), POINTS_AT_ONCE)]
            yield pd.DataFrame({"points": [points[part].tobytes() for part in parts], "weights": [weights[part].tobytes() for part in parts]})


def _sums_about(centres: np.ndarray) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Makes a task's row of each centre's weighted sum of points and weight, and of each start's squared distances."""
    starts, k, size = centres.shape

    def sums(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_centres, costs = np.zeros((starts * k, size + 1)), np.zeros(starts)
        for rows in frames:
            for packed, packed_weights in zip(rows["points"], rows["weights"]):
                weights = np.frombuffer(packed_weights)
                points = np.frombuffer(packed).reshape(len(weights), size)
                nearest, squared = _nearest(points, centres)
                belongs = np.zeros((len(weights), starts * k))
                belongs[np.arange(len(weights))[:, None], nearest + k * np.arange(starts)] = weights[:, None]
                of_centres[:, :-1] += belongs.T @ points
                of_centres[:, -1] += belongs.sum(axis=0)
                costs += weights @ squared
        yield pd.DataFrame({"of_centres": [of_centres.tobytes()], "costs": [costs.tobytes()]})

    return sums


def best_centres(packed: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The means that the best of several starts ends with; a pass over the points moves the centres of all starts.

    The best start uses the most centres, and of those has the lowest sum of
    squared distances.  ``centres`` has a row of centres for each start.
    """
    found, best = None, None
    for at in range(PASSES):
        parts = packed.mapInPandas(_sums_about(centres), "of_centres binary, costs binary").collect()
        sums = sum(np.frombuffer(part["of_centres"]) for part in parts).reshape(*centres.shape[:2], -1)
        costs, weights = sum(np.frombuffer(part["costs"]) for part in parts), sums[:, :, -1:]
        moved = np.where(weights > 0, sums[:, :, :-1] / np.where(weights > 0, weights, 1.0), centres)
        settled = np.square(moved - centres).sum(axis=2).max(axis=1) <= TOLERANCE ** 2
        for start in np.flatnonzero(settled | (at == PASSES - 1)):
            rank = (-np.count_nonzero(weights[start]), costs[start])
            if found is None or rank < found:
                found, best = rank, moved[start]
        centres = moved[~settled]
        if not len(centres):
            break
    return best


def k_means(points: DataFrame, column: str, k: int = CLUSTERS, starts: int = STARTS) -> DataFrame:
    """``points`` with ``cluster`` (from 1) and ``distance`` to the cluster's mean, for the best of several starts.

    Equal points are one weighted point, so that starts never begin with the
    same one twice.  Starts differ in how they spread their first centres.
    """
    ship_package(points.sparkSession)
    weighted = checkpointed(points.groupBy(column).agg(F.count("*").cast("double").alias("weight")))
    data = weighted.select(array_to_vector(column).alias("features"), "weight").persist()
    first = []
    for start in range(starts):
        # No iterations: only the first centres are asked for.
        spread = KMeans(k=k, seed=start, maxIter=0, weightCol="weight", initMode=("k-means||", "random")[start % 2])
        centres = spread.fit(data).clusterCenters()
        first.append(centres + centres[:1] * (k - len(centres)))
    data.unpersist()
    packed = weighted.select(F.col(column).alias("point"), "weight").mapInPandas(_packed, "points binary, weights binary").persist()
    means = best_centres(packed, np.array(first))
    packed.unpersist()

    @F.pandas_udf("int")
    def cluster_of(shapes: pd.Series) -> pd.Series:
        return pd.Series(_nearest(np.stack(shapes.to_numpy()), means[None])[0][:, 0] + 1 if len(shapes) else [], dtype="int32")

    labelled = checkpointed(weighted.select(column, "weight", cluster_of(column).alias("cluster")))
    cells = labelled.select("cluster", "weight", F.posexplode(column).alias("at", "x"))
    means = cells.groupBy("cluster", "at").agg((F.sum(F.col("x") * F.col("weight")) / F.sum("weight")).alias("x"))
    means = means.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("at", "x")))["x"].alias("mean"))
    placed = labelled.join(means, "cluster").select(column, "cluster", _distance(F.col(column), F.col("mean")).alias("distance"))
    return points.join(placed, column)


def incidence_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    """Every district's cluster by the shape of its incidence series, and its distance from the cluster's mean."""
    shapes = checkpointed(incidence_shapes(tables.load_district_history(spark, data_dir)))
    clustered = k_means(shapes.where("shape is not null").select("fcode0", "shape"), "shape", k)
    return shapes.join(clustered.drop("shape"), "fcode0", "left").select("fcode0", "n_months", "cluster", "distance")
