"""One current forecast table from files that are delivered repeatedly, corrected or broken off.

The log of deliveries and the delivered rows land in folders of their own and
are read as one stream, in whatever order they come.  A delivery is complete
once exactly as many rows have arrived as its log entry declares, and the
newest complete delivery of a file is in force.

A micro-batch stores its rows, then what it adds to each delivery: the log
entry and a number of arrived rows.  Such additions can be summed in any order,
so a batch never reads earlier ones, and no delivery has to fit a task.  A
file's rows are replaced by another delivery coming into force; nothing is
rewritten, and a delivery that gets more rows than it declared gives way to the
one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelskill.functions import district_key
from panelskill.streaming.commits import CommitLog

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.IntegerType()),
])
DELIVERED_ROW_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("fcode", T.StringType()),
    T.StructField("Forecast_horizon", T.StringType()),
    T.StructField("pred_date", T.DateType()),
    T.StructField("pred_cases", T.DoubleType()),
    T.StructField("obs_dengue_cases", T.DoubleType()),
])
ADDITION_SCHEMA = T.StructType([*DELIVERY_SCHEMA, T.StructField("n_arrived", T.LongType())])


def _summed(additions: DataFrame) -> DataFrame:
    """One row for each delivery, from what several batches added to it."""
    about = [F.max(name).alias(name) for name in DELIVERY_SCHEMA.names[1:]]
    return additions.groupBy("delivery_id").agg(*about, F.sum("n_arrived").alias("n_arrived"))


def start_deliveries(
    spark: SparkSession, log_dir: str, rows_dir: str, store_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Take in the log entries and rows that landed since the last run."""
    rows_log = CommitLog(spark, f"{store_dir}/rows")
    additions_log = CommitLog(spark, f"{store_dir}/additions")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        # Rows first: a delivery only counts as complete when its rows are stored.
        rows_log.commit(batch_id, batch.where("is_row").select(*DELIVERED_ROW_SCHEMA.names))
        about = [F.max(name).alias(name) for name in DELIVERY_SCHEMA.names[1:]]
        additions_log.commit(batch_id, batch.groupBy("delivery_id").agg(*about, F.count_if("is_row").alias("n_arrived")))
        additions_log.merge(ADDITION_SCHEMA, _summed)

    log = spark.readStream.schema(DELIVERY_SCHEMA).parquet(log_dir).withColumn("is_row", F.lit(False))
    rows = spark.readStream.schema(DELIVERED_ROW_SCHEMA).parquet(rows_dir).withColumn("is_row", F.lit(True))
    writer = (
        log.unionByName(rows, allowMissingColumns=True).writeStream
        .option("checkpointLocation", f"{store_dir}/_checkpoint")
        .foreachBatch(take_in)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_deliveries(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every logged delivery with its declared and arrived rows, and whether it is complete and in force."""
    deliveries = _summed(CommitLog(spark, f"{store_dir}/additions").read_all(ADDITION_SCHEMA)).where("source_file is not null")
    deliveries = deliveries.withColumn("complete", F.col("n_arrived") == F.col("n_rows"))
    newest = deliveries.where("complete").groupBy("source_file").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("newest"))
    newest = newest.select(F.col("newest.delivery_id").alias("delivery_id"), F.lit(True).alias("in_force"))
    return deliveries.join(newest, "delivery_id", "left").withColumn("in_force", F.coalesce("in_force", F.lit(False)))


def read_incomplete_deliveries(spark: SparkSession, store_dir: str) -> DataFrame:
    """Deliveries that broke off or got too many rows, with their declared and arrived rows."""
    return read_deliveries(spark, store_dir).where("not complete").select(*DELIVERY_SCHEMA.names, "n_arrived")


def read_current_forecasts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows of all deliveries in force."""
    rows = CommitLog(spark, f"{store_dir}/rows").read_all(DELIVERED_ROW_SCHEMA)
    in_force = read_deliveries(spark, store_dir).where("in_force").select("delivery_id", "source_file", "delivered_at")
    return rows.join(in_force, "delivery_id").select(
        "delivery_id", "row_no", "source_file", "delivered_at", district_key("fcode").alias("fcode"),
        "Forecast_horizon", "pred_date", "pred_cases", "obs_dengue_cases")


CURRENT_FORECASTS_SQL = """
WITH complete AS (
  SELECT * FROM forecast_deliveries d
  WHERE n_rows = (SELECT count(*) FROM forecast_delivery_rows r WHERE r.delivery_id = d.delivery_id)
),
in_force AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) = 1
)
SELECT delivery_id, row_no, source_file, delivered_at, replace(fcode, 'ED_', '') AS fcode, Forecast_horizon,
       pred_date, pred_cases, obs_dengue_cases
FROM in_force JOIN forecast_delivery_rows USING (delivery_id)
"""
