"""Incremental ingest of raw forecast files as they land, each file added once.

Files land as line tables (one row per line, each file whole in one landing
file).  Every micro-batch classifies its lines exactly as the batch ingest
does, drops files already ingested (a re-delivered file is not added twice),
and commits accepted rows, rejected lines and the list of ingested files, in
that order, each under the batch number.  The stream's checkpoint records
which landing files were read, so a restart resumes with the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelskill.sources import forecast_files
from panelskill.sources.tables import FORECAST_LINE_SCHEMA
from panelskill.streaming.commits import BUCKET, CommitLog, bucket_of, in_buckets_of, ordered_by

ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("fcode", T.StringType()),
    T.StructField("Forecast_horizon", T.StringType()),
    T.StructField("pred_date", T.DateType()),
    T.StructField("pred_cases", T.DoubleType()),
    T.StructField("obs_dengue_cases", T.DoubleType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
FILE_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField(BUCKET, T.IntegerType())])


def start_ingest(spark: SparkSession, landing_dir: str, store_dir: str, available_now: bool = True) -> StreamingQuery:
    rows_log = CommitLog(spark, f"{store_dir}/forecasts")
    rejects_log = CommitLog(spark, f"{store_dir}/rejects")
    files_log = CommitLog(spark, f"{store_dir}/files")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if files_log.committed(batch_id):
            return
        # Of all files ever ingested, only those in the buckets of the batch's own are read.
        done = in_buckets_of(files_log.read_all(FILE_SCHEMA), batch, "file_path")
        # A file delivered again in the same batch brings the same lines again.
        new_lines = batch.join(done, "file_path", "left_anti").dropDuplicates(["file_path", "line_no"]).persist()
        try:
            classified = forecast_files.classify_lines(new_lines)
            rows_log.commit(batch_id, forecast_files.accepted_rows(classified))
            rejects_log.commit(batch_id, forecast_files.rejected_lines(classified))
            files_log.commit(batch_id, new_lines.select("file_path", bucket_of("file_path").alias(BUCKET)).distinct())
            files_log.merge(FILE_SCHEMA, lambda files: ordered_by(files, BUCKET))
        finally:
            new_lines.unpersist()

    writer = (
        spark.readStream.schema(FORECAST_LINE_SCHEMA).parquet(landing_dir).writeStream
        .option("checkpointLocation", f"{store_dir}/_checkpoint")
        .foreachBatch(ingest)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, store_dir: str) -> DataFrame:
    return CommitLog(spark, f"{store_dir}/forecasts").read_all(ROW_SCHEMA)


def read_rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    return CommitLog(spark, f"{store_dir}/rejects").read_all(REJECT_SCHEMA)
