"""Where on the map forecasts work well or badly: each district's skill beside its neighbours'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.functions import scorecard_keys, varies
from panelskill.operators.sphere import nearest_places, polygon_centroid
from panelskill.plans.skill import stored_skill
from panelskill.sources import tables
from panelskill.storage import checkpointed

NEIGHBOURS = 5


def outline_points(boundaries: DataFrame) -> DataFrame:
    """One point per ``fcode_map``: the mean centroid of its different outlines that have an area."""
    centres = boundaries.select("fcode_map", "geometry").distinct().select("fcode_map", polygon_centroid("geometry").alias("c"))
    return centres.where("c is not null").groupBy("fcode_map").agg(F.avg("c.x").alias("longitude"), F.avg("c.y").alias("latitude"))


def local_association(places: DataFrame, key: str, value: str, k: int = NEIGHBOURS) -> DataFrame:
    """``value`` of every place with the mean of its ``k`` nearest places and its local Moran statistic.

    The statistic is the place's standardised value times the mean of its
    neighbours'; above zero where alike values meet.  Its mean over all places
    is Moran's I of the map.  NULL without neighbours or if all values are equal.
    """
    places = checkpointed(places)
    values = places.select(F.col(key).alias("neighbour"), F.col(value).alias("_near"))
    near = nearest_places(places, key, k).join(values, "neighbour").groupBy(key).agg(F.avg("_near").alias("neighbour_mean"))
    mean, deviation = (places.select(c).scalar() for c in (F.avg(value), F.when(varies(value), F.stddev_pop(value))))
    moran = (F.col(value) - mean) / deviation * ((F.col("neighbour_mean") - mean) / deviation)
    return places.join(near, key, "left").select(key, value, "neighbour_mean", moran.alias("local_moran"))


def skill_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapped district's 3-month skill, that of its nearest neighbours, and how far they agree."""
    scored = stored_skill(spark, data_dir).where("cor_obs_pred is not null")
    scores = scored.groupBy(scorecard_keys("fcode")[0].alias("fcode_map")).agg(F.avg("cor_obs_pred").alias("cor_obs_pred"))
    return local_association(scores.join(outline_points(tables.load_boundaries(spark, data_dir)), "fcode_map"), "fcode_map", "cor_obs_pred")
