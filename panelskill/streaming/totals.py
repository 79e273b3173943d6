"""Per-month forecast totals kept current as forecast files land.

A streaming aggregation keeps, per target month, the sums and counts of both
columns in Spark's state store (inside the checkpoint), so late files still
count and a restart resumes from the stored state.  No watermark is set: a
file landing months late must still change its months' totals, and the state
is one row per target month, bounded by the calendar.  After every
micro-batch the complete totals table is committed to the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelskill.operators.skill import HORIZON_3M, OBS, PRED
from panelskill.sources.tables import FORECAST_SCHEMA
from panelskill.streaming.commits import CommitLog

TOTALS_SCHEMA = T.StructType([
    T.StructField("Forecast_horizon", T.StringType()),
    T.StructField("pred_date", T.DateType()),
    T.StructField(PRED, T.DoubleType()),
    T.StructField(OBS, T.DoubleType()),
])


def _strict(total: str, known: str) -> F.Column:
    return F.when(F.col(known) == F.col("_rows"), F.col(total))


def start_forecast_totals(
    spark: SparkSession, landing_dir: str, store_dir: str, horizon: str = HORIZON_3M,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the totals stream over the forecast files in ``landing_dir``."""
    rows = spark.readStream.schema(FORECAST_SCHEMA).parquet(landing_dir)
    running = (
        rows.where(F.col("Forecast_horizon") == F.lit(horizon))
        .groupBy("Forecast_horizon", "pred_date")
        .agg(
            F.sum(PRED).alias("_pred"), F.count(PRED).alias("_pred_known"),
            F.sum(OBS).alias("_obs"), F.count(OBS).alias("_obs_known"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    log = CommitLog(spark, f"{store_dir}/totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.commit(batch_id, batch.select(
            "Forecast_horizon", "pred_date",
            _strict("_pred", "_pred_known").alias(PRED), _strict("_obs", "_obs_known").alias(OBS),
        ))

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{store_dir}/_checkpoint")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_forecast_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    return CommitLog(spark, f"{store_dir}/totals").read_latest(TOTALS_SCHEMA)
