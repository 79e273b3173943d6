"""How many districts each month has forecasts for, kept current as forecast files land.

A set of districts is kept as a sketch of fixed size, from which its number can
be estimated.  A micro-batch adds one sketch for each target month it touches;
sketches of a month merge into that of all its rows, so no old row is read
again, and rows that land twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelskill.operators.skill import HORIZON_3M, horizon_rows
from panelskill.sources.tables import FORECAST_SCHEMA, clean_forecasts
from panelskill.streaming.commits import CommitLog

# Sketches of 2^14 registers are off by under 1% as a rule.
REGISTERS_LOG2 = 14
SKETCH_SCHEMA = T.StructType([T.StructField("pred_date", T.DateType()), T.StructField("districts", T.BinaryType())])


def start_district_counts(
    spark: SparkSession, landing_dir: str, store_dir: str, horizon: str = HORIZON_3M, available_now: bool = True,
) -> StreamingQuery:
    log = CommitLog(spark, f"{store_dir}/districts")

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = horizon_rows(clean_forecasts(batch), horizon)
        log.commit(batch_id, rows.groupBy("pred_date").agg(F.hll_sketch_agg("fcode", F.lit(REGISTERS_LOG2)).alias("districts")))
        log.merge(SKETCH_SCHEMA, lambda sketches: sketches.groupBy("pred_date").agg(F.hll_union_agg("districts").alias("districts")))

    writer = (
        spark.readStream.schema(FORECAST_SCHEMA).parquet(landing_dir).writeStream
        .option("checkpointLocation", f"{store_dir}/_checkpoint")
        .foreachBatch(add)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_district_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Estimated number of different districts per target month: pred_date, n_districts."""
    sketches = CommitLog(spark, f"{store_dir}/districts").read_all(SKETCH_SCHEMA)
    return sketches.groupBy("pred_date").agg(F.hll_sketch_estimate(F.hll_union_agg("districts")).alias("n_districts"))
