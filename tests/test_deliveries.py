"""Deliveries taken in over several runs, in shuffled order, against the rule they follow."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from panelskill.streaming import deliveries
from tests.oracle import duck_rows, normalise


def invented_deliveries(seed: int):
    """A log and rows made up for the test: repeated, corrected, broken-off, oversized and empty deliveries."""
    rng = random.Random(seed)
    log, rows = [], []
    for delivery in range(40):
        declared = rng.choice([0, 1, 3, 5])
        arrived = declared if rng.random() < 0.7 else declared + rng.choice([-1, 1, 2])
        when = datetime.datetime(2024, 1, 1 + rng.randrange(4))
        if rng.random() < 0.95:  # a few deliveries never reach the log
            log.append((delivery, f"file{rng.randrange(9)}.csv", when, declared))
        rows += [(delivery, n + 1, rng.choice(["ED_A_B", "A_B", None]), "3 months", datetime.date(2025, 1, 1), 1.5, None)
                 for n in range(max(arrived, 0))]
    rng.shuffle(log)
    rng.shuffle(rows)
    return log, rows


def rule(log, rows):
    arrived = {}
    for row in rows:
        arrived.setdefault(row[0], []).append(row)
    newest = {}
    for delivery, file, when, declared in log:
        if len(arrived.get(delivery, [])) == declared:
            newest[file] = max(newest.get(file, (when, delivery)), (when, delivery))
    return [(delivery, row[1], file, when, row[2] and row[2].replace("ED_", ""), *row[3:])
            for file, (when, delivery) in newest.items() for row in arrived.get(delivery, [])]


@pytest.mark.parametrize("seed, runs", [(1, 1), (1, 4), (2, 3), (3, 6)])
def test_any_arrival_gives_the_newest_complete_deliveries(spark, tmp_path, seed, runs):
    log, rows = invented_deliveries(seed)
    folders = [str(tmp_path / name) for name in ("log", "rows", "store")]
    for run in range(runs):
        for part, folder, schema in ((log, folders[0], deliveries.DELIVERY_SCHEMA), (rows, folders[1], deliveries.DELIVERED_ROW_SCHEMA)):
            spark.createDataFrame(part[run::runs], schema).coalesce(1).write.mode("append").parquet(folder)
        deliveries.start_deliveries(spark, *folders).awaitTermination()
        so_far = [[row for at in range(run + 1) for row in part[at::runs]] for part in (log, rows)]
        found = [tuple(row) for row in deliveries.read_current_forecasts(spark, folders[2]).collect()]
        assert normalise(found) == normalise(rule(*so_far)), run
    counts = {d: sum(row[0] == d for row in rows) for d, *_ in log}
    incomplete = deliveries.read_incomplete_deliveries(spark, folders[2]).collect()
    assert {(r["delivery_id"], r["n_rows"], r["n_arrived"]) for r in incomplete} == {(d, n, counts[d]) for d, _, _, n in log if counts[d] != n}


def test_stored_deliveries_match_sql(spark, sf0001, tmp_path):
    folders = [os.path.join(sf0001, f"{name}.parquet") for name in ("forecast_deliveries", "forecast_delivery_rows")]
    landed = [str(tmp_path / name) for name in ("log", "rows")]
    for source, target in zip(folders, landed):
        spark.read.parquet(source).write.parquet(target)
    deliveries.start_deliveries(spark, *landed, str(tmp_path / "store")).awaitTermination()
    current = deliveries.read_current_forecasts(spark, str(tmp_path / "store"))
    columns, expected = duck_rows(deliveries.CURRENT_FORECASTS_SQL, sf0001)
    assert current.columns == columns
    assert expected and normalise([tuple(row) for row in current.collect()]) == normalise(expected)
