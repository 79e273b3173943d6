"""A log of many small commits stays whole while its folders are merged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelskill.streaming import commits

SCHEMA = "n long, _bucket int"


def batch(spark, first: int, count: int = 3):
    return spark.range(first, first + count).select(F.col("id").alias("n"), commits.bucket_of("id").alias(commits.BUCKET)).coalesce(1)


def test_merged_folders_hold_every_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MERGE_AFTER", 3)
    log = commits.CommitLog(spark, str(tmp_path))
    for number in range(13):
        assert log.commit(number, batch(spark, 3 * number))
        assert not log.commit(number, batch(spark, 0))  # a replayed batch
        log.merge(SCHEMA, lambda rows: commits.ordered_by(rows, commits.BUCKET))
        assert sorted(row["n"] for row in log.read_all(SCHEMA).collect()) == list(range(3 * number + 3))
    # 13 = 9 + 3 + 1
    assert [(part.first, part.last, part.level) for part in log._parts()[0]] == [(0, 8, 2), (9, 11, 1), (12, 12, 0)]
    assert len(log.superseded()) == len(os.listdir(tmp_path / "data")) - 3
    wanted = spark.createDataFrame([(4,), (30,)], "n long")
    found = {row["n"] for row in commits.in_buckets_of(log.read_all(SCHEMA), wanted, "n").collect()}
    assert {4, 30} <= found and len(found) < 6


def test_a_merge_without_marker_is_ignored(spark, tmp_path, monkeypatch):
    log = commits.CommitLog(spark, str(tmp_path))
    for number in range(2):
        log.commit(number, batch(spark, 3 * number))
    monkeypatch.setattr(commits, "MERGE_AFTER", 2)
    monkeypatch.setattr(log, "_fs", None)  # the store is lost after the merged rows are written
    parts = log._parts
    monkeypatch.setattr(log, "_markers", lambda pattern: sorted(os.path.basename(n) for n in os.listdir(tmp_path / "_commits") if not n.startswith(".")))
    try:
        log.merge(SCHEMA, lambda rows: rows)
    except AttributeError:
        pass
    assert len(os.listdir(tmp_path / "data")) == 3 and len(parts()[0]) == 2
    assert log.read_all(SCHEMA).count() == 6
