"""Small lookup tables delivered as one CSV file with a header (cluster labels).

Types are inferred from the file and ``NA`` cells read as missing.  Schema
inference reads the file once more before the scan, which is why this reader
is meant for lookup tables (one row per district), not for fact data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelskill.sources.tables import clean_cluster_assignments


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV file (or folder of them) with inferred column types; ``NA`` is NULL."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA")


def load_cluster_assignments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cluster labels from a CSV lookup file, keyed and typed like the stored table."""
    return clean_cluster_assignments(read_lookup_csv(spark, path))
