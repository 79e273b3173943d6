"""District skill and the scorecard kept current as forecast files land.

A district's lags follow its forecasts' order (target month, file, values),
not their arrival, so a late file changes the lags of the rows around it.  That
order starts with the target month, so the rows of a district and month are one
segment of it, and a segment can be summed up: the sums behind its correlations
and its first and last rows.  Each micro-batch

1. appends its rows to the stored facts, in files of few target months each,
2. sums up anew just the segments it touches, from the facts of their months,
3. rescores the districts it touches from the summaries of their segments.

Summaries and results are appended too, under the batch's number, and the
newest of each segment or district counts.  Folders of several batches are
merged now and then, which drops the older ones, and a batch reads the buckets
of its own districts only.  Every step is committed under the
batch number, in this order, so a batch replayed after a failure neither
duplicates rows nor loses a district.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelskill.operators.sequence import segment_summaries
from panelskill.operators.skill import HORIZON_3M, OBS, PRED, SKILL_COLUMNS, SKILL_LAGS, SKILL_ORDER, horizon_rows, score_segments
from panelskill.plans.profiles import SCORECARD_COLUMNS, district_profile_table, scorecard_table
from panelskill.sources import tables
from panelskill.streaming.commits import BUCKET, CommitLog, bucket_of, in_buckets_of, ordered_by

MONTH, BATCH = "_month", "_batch"
# Rows without a target month come last in a district's order.
NO_MONTH = "9999-12-01"
FACT_SCHEMA = T.StructType([
    *[f for f in tables.FORECAST_SCHEMA.fields if f.name in ("fcode", *SKILL_ORDER)], T.StructField(MONTH, T.DateType()),
])
SKILL_SCHEMA = T.StructType([
    T.StructField("fcode", T.StringType()),
    *[T.StructField(name, T.IntegerType() if name == "unlagged_better" else T.DoubleType()) for name in SKILL_COLUMNS],
])


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the last batch to touch their key wrote."""
    last = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop("_last")


def _numbered(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField(BATCH, T.LongType()), T.StructField(BUCKET, T.IntegerType())])


def _start(
    spark: SparkSession, landing_dir: str, store_dir: str, table: str, finish: Callable[[DataFrame], DataFrame],
    horizon: str, available_now: bool,
) -> StreamingQuery:
    facts, segments, results = (CommitLog(spark, f"{store_dir}/{name}") for name in ("facts", "segments", table))

    def update(batch: DataFrame, batch_id: int) -> None:
        if results.committed(batch_id):
            return
        numbered = F.lit(batch_id).cast("long").alias(BATCH), bucket_of("fcode").alias(BUCKET)
        month = F.coalesce(F.trunc("pred_date", "month"), F.lit(NO_MONTH).cast("date"))
        rows = horizon_rows(tables.clean_forecasts(batch), horizon).withColumn(MONTH, month).select(*FACT_SCHEMA.names).persist()
        try:
            facts.commit(batch_id, rows.repartitionByRange(MONTH).sortWithinPartitions(MONTH))
            touched = rows.select("fcode", MONTH).distinct()
            # As many as the calendar has; files of other months are skipped by their statistics.
            months = [row[MONTH] for row in touched.select(MONTH).distinct().collect()]
            stored = facts.read_all(FACT_SCHEMA).where(F.col(MONTH).isin(months)).join(touched, ["fcode", MONTH], "left_semi")
            summaries = segment_summaries(stored, ["fcode", MONTH], SKILL_ORDER, OBS, PRED, SKILL_LAGS)
            segments.commit(batch_id, summaries.select("*", *numbered))
            known = in_buckets_of(segments.read_all(_numbered(summaries.schema)), touched, "fcode")
            known = _newest(known, ["fcode", MONTH]).drop(BATCH, BUCKET)
            scores = score_segments(known.join(touched.select("fcode").distinct(), "fcode", "left_semi"), ["fcode"], [MONTH])
            scored = finish(scores)
            results.commit(batch_id, scored.select("*", *numbered))
            facts.merge(FACT_SCHEMA, lambda stored: ordered_by(stored, MONTH))
            segments.merge(_numbered(summaries.schema), lambda stored: ordered_by(_newest(stored, ["fcode", MONTH]), BUCKET))
            results.merge(_numbered(scored.schema), lambda stored: ordered_by(_newest(stored, ["fcode"]), BUCKET))
        finally:
            rows.unpersist()

    writer = (
        spark.readStream.schema(tables.FORECAST_SCHEMA).parquet(landing_dir).writeStream
        .option("checkpointLocation", f"{store_dir}/_checkpoint")
        .foreachBatch(update)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return _newest(CommitLog(spark, folder).read_all(_numbered(schema)), ["fcode"]).drop(BATCH, BUCKET)


def start_district_skill(
    spark: SparkSession, landing_dir: str, store_dir: str, horizon: str = HORIZON_3M, available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored per-district skill table current."""
    return _start(spark, landing_dir, store_dir, "skill", lambda scores: scores, horizon, available_now)


def read_district_skill(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read(spark, f"{store_dir}/skill", SKILL_SCHEMA)


def scorecard_schema() -> T.StructType:
    doubles = {"cor_obs_pred", "cor_obs_pred_lag1", "cor_obs_pred_lag2", "inc", "m_DHF_cases",
               *tables.HISTORY_COVARIATES}
    ints = {"unlagged_better", "Cluster"}
    return T.StructType([
        T.StructField(c, T.DoubleType() if c in doubles else T.IntegerType() if c in ints else T.StringType())
        for c in SCORECARD_COLUMNS
    ])


def start_scorecard_upsert(
    spark: SparkSession, landing_dir: str, store_dir: str, data_dir: str, horizon: str = HORIZON_3M,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a stored scorecard current; history and cluster tables are read from ``data_dir``."""
    profile = district_profile_table(tables.load_district_history(spark, data_dir))
    clusters = tables.load_cluster_assignments(spark, data_dir)
    return _start(spark, landing_dir, store_dir, "scorecard", lambda scores: scorecard_table(scores, profile, clusters),
                  horizon, available_now)


def read_scorecard(spark: SparkSession, store_dir: str) -> DataFrame:
    return _read(spark, f"{store_dir}/scorecard", scorecard_schema())
