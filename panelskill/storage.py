"""Where jobs keep what they write: stored tables, stream checkpoints, exports.

Jobs write under the shared folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must name storage every executor can reach; the library
only reads it.  When it is unset and Spark runs in local mode (tests, a laptop)
a fresh private folder is created once per session and recorded in the
setting, so later jobs of the same session find it.
"""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared work folder, creating a local one only when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="panelskill-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back (reliable checkpoint).

    Used where one computed table feeds two branches of a plan that must see
    the same rows in the same partitions: recomputing it could place rows
    differently (sampled range bounds, shuffle read order).  The written copy
    also survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`checkpointed` for tables read several times, each time for other columns: stored as Parquet."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared work folder, e.g. ``job_dir(spark, "exports", "inc")``."""
    return "/".join([shared_dir(spark), *parts])


def run_folder_name() -> str:
    """A fresh version name; names sort by creation time (UTC), so the newest sorts last."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run used: each run writes its own version, never over another."""
    return job_dir(spark, *parts, run_folder_name())


def input_version(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """A mark that changes when a file below ``paths`` is added, removed or rewritten.

    Reads the files' names, sizes and times only, from any store Spark reads.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(mark)).first())


_STORED: dict[tuple, str] = {}


def stored_result(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``build`` gives, computed once per session for the current files of ``inputs``.

    Jobs that start from the same costly table share one stored copy, and its
    lineage is cut there.  When an input file changes the table is built anew.
    """
    key = (spark.sparkContext.applicationId, name, tuple(inputs), input_version(spark, inputs))
    if key not in _STORED:
        path = new_run_dir(spark, name)
        build().write.parquet(path)
        _STORED[key] = path
    return spark.read.parquet(_STORED[key])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session, local mode).

    Jobs that run Python per group need the package on every executor.  On a
    cluster it is submitted with ``--py-files``; in local mode (tests, a
    laptop) it is zipped into the session's work folder and added here.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = job_dir(spark, "code", run_folder_name())
    if not is_local_path(target):
        return
    ensure_local_dir(local_path(target))
    archive = os.path.join(local_path(target), "panelskill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
