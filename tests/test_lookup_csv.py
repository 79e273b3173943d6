"""The CSV lookup reader gives the same cluster table as the stored one."""

from __future__ import annotations

import os
import tempfile

from panelskill.sources import tables
from panelskill.sources.lookup_csv import load_cluster_assignments_csv, read_lookup_csv


def test_cluster_csv_round_trip(spark, sf0001):
    raw = tables.read_table(spark, sf0001, tables.DISTRICT_CLUSTERS)
    folder = os.path.join(tempfile.mkdtemp(prefix="lookup-csv-"), "clusters")
    raw.write.csv(folder, header=True, nullValue="NA")
    got = sorted(tuple(r) for r in load_cluster_assignments_csv(spark, folder).collect())
    want = sorted(tuple(r) for r in tables.load_cluster_assignments(spark, sf0001).collect())
    assert got == want


def test_na_cells_are_missing_and_types_inferred(spark):
    folder = tempfile.mkdtemp(prefix="lookup-csv-")
    path = os.path.join(folder, "labels.csv")
    with open(path, "w") as f:
        # Made-up district names for the test.
        f.write("District,Cluster\nAlpha Town,1\nBeta District,NA\nGamma City,3\n")
    df = read_lookup_csv(spark, path)
    assert dict(df.dtypes)["Cluster"] == "int"
    assert sorted(r["Cluster"] for r in df.collect() if r["Cluster"] is not None) == [1, 3]
    assert df.where("Cluster IS NULL").count() == 1
