"""Operators against brute-force versions on small inputs built here, odd rows included."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelskill.functions import pearson
from panelskill.operators.sequence import global_row_number
from panelskill.operators.skill import score_series


def _forecast_rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # One hot district with many rows per month, a few small ones, repeats and NULLs.
    for key, n in (("HOT", 900), ("A", 40), ("B", 3), ("C", 1), ("D", 25)):
        for _ in range(n):
            month = rng.randint(1, 12)
            rows.append((key, f"2020-{month:02d}-01", f"f{rng.randint(0, 30)}",
                         None if rng.random() < 0.05 else float(rng.randint(0, 50)),
                         None if rng.random() < 0.05 else float(rng.randint(0, 50))))
    rows += rows[:50]  # exact repeats
    return rows


def _brute_force_scores(rows):
    df = pd.DataFrame(rows, columns=["fcode", "pred_date", "source_file", "pred_cases", "obs_dengue_cases"])
    out = {}
    for key, g in df.groupby("fcode"):
        g = g.sort_values(["pred_date", "source_file", "pred_cases", "obs_dengue_cases"], na_position="last")
        obs, pred = g["obs_dengue_cases"].to_numpy(float), g["pred_cases"].to_numpy(float)

        def corr(x, y):
            ok = ~np.isnan(x) & ~np.isnan(y)
            x, y = x[ok], y[ok]
            if len(x) < 2 or x.std() == 0 or y.std() == 0:
                return None
            return float(np.corrcoef(x, y)[0, 1])

        def lag(k):
            return np.concatenate([np.full(k, np.nan), obs])[: len(obs)]
        out[key] = (corr(obs, pred), corr(lag(1), pred), corr(lag(2), pred))
    return out


def test_skew_safe_lags_equal_plain_window_lags(spark):
    rows = _forecast_rows(7)
    df = spark.createDataFrame(rows, "fcode string, pred_date string, source_file string, "
                                     "pred_cases double, obs_dengue_cases double").withColumn(
        "pred_date", F.to_date("pred_date"))
    expected = _brute_force_scores(rows)
    brute = pd.DataFrame(rows, columns=["fcode", "pred_date", "source_file", "pred_cases", "obs_dengue_cases"])
    brute = brute.sort_values(["fcode", "pred_date", "source_file", "pred_cases", "obs_dengue_cases"],
                              na_position="last")
    brute_lag1_pairs = int(brute.groupby("fcode")["obs_dengue_cases"].shift(1).notna().sum())
    assert brute_lag1_pairs > 0
    for parts in (1, 3, 17, 64):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            got = {r["fcode"]: (r["cor_obs_pred"], r["cor_obs_pred_lag1"], r["cor_obs_pred_lag2"])
                   for r in score_series(df, ["fcode"]).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert set(got) == set(expected)
        for key, exp in expected.items():
            for g, e in zip(got[key], exp):
                assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-12), (parts, key, g, e)


def test_a_constant_side_has_no_correlation_however_its_rows_are_spread(spark):
    # Fractions without an exact binary form: merged averages of equal values round.
    rows = [(f"S{s}", f"2020-{1 + i % 12:02d}-01", f"f{i}", float((i * 7 + s) % 13), 0.1 * (s + 1)) for s in range(200) for i in range(40)]
    schema = "fcode string, pred_date string, source_file string, pred_cases double, obs_dengue_cases double"
    df = spark.createDataFrame(rows, schema).withColumn("pred_date", F.to_date("pred_date")).repartition(7)
    assert df.groupBy("fcode").agg(pearson("pred_cases", "obs_dengue_cases").alias("r")).where("r IS NOT NULL").count() == 0
    scored = score_series(df, ["fcode"])
    assert scored.count() == 200
    assert scored.where("coalesce(cor_obs_pred, cor_obs_pred_lag1, cor_obs_pred_lag2) IS NOT NULL").count() == 0


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, float((i * 37) % 101)) for i in range(500)], "k long, v double")
    numbered = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "rn", num_partitions=9).toPandas()
    numbered = numbered.sort_values("rn")
    assert numbered["rn"].tolist() == list(range(1, 501))
    expected = sorted(((-v, k) for k, v in zip(numbered["k"], numbered["v"])))
    assert [(-(v), k) for v, k in zip(numbered["v"], numbered["k"])] == [(a, b) for a, b in expected]


def test_incidence_lines_fill_gaps_at_start_middle_and_end(spark):
    from panelskill.plans.exports import incidence_lines

    rows = [
        ("2020-01-01", "A", 1.0), ("2020-01-01", "B", None), ("2020-01-01", "C", 3.0),
        ("2020-02-01", "B", 2.5),                       # A and C missing
        ("2020-03-01", "A", 4.0), ("2020-03-01", "A", 5.0),  # repeated cell: the larger is kept
        ("2020-04-01", "C", 0.0),                       # A and B missing
    ]
    history = spark.createDataFrame(rows, "date string, fcode0 string, inc double").withColumn(
        "date", F.to_date("date")
    )
    lines = [r["line"] for r in incidence_lines(history).orderBy("k").collect()]
    assert lines == [
        "date,A,B,C",
        "2020-01-01,1.0,NA,3.0",
        "2020-02-01,NA,2.5,NA",
        "2020-03-01,5.0,NA,NA",
        "2020-04-01,NA,NA,0.0",
    ]


def test_running_totals_match_brute_force_on_a_hot_key(spark):
    from panelskill.operators.sequence import running_totals

    rng = random.Random(7)
    rows = [("HOT" if i % 3 else rng.choice(["a", "b", None]), rng.randint(0, 40),
             None if rng.random() < 0.1 else float(rng.randint(-5, 5))) for i in range(1500)]
    rows = [(k, o, v, i) for i, (k, o, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, o int, v double, id int")
    got = running_totals(df, ["k"], ["o", "id"], {"n": F.lit(1), "s": F.coalesce("v", F.lit(0.0))},
                         num_partitions=7).toPandas()
    want = pd.DataFrame(rows, columns=["k", "o", "v", "id"])
    want["_k"] = want["k"].fillna("\0")
    want = want.sort_values(["_k", "o", "id"])
    want["n"] = want.groupby("_k").cumcount() + 1
    want["s"] = want["v"].fillna(0.0).groupby(want["_k"]).cumsum()
    merged = got.merge(want[["id", "n", "s"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["n"] == merged["n_want"]).all()
    assert np.allclose(merged["s"], merged["s_want"])


def test_strict_running_sum_on_fresh_and_reused_slices(spark):
    from panelskill.operators.sequence import range_slices, strict_running_sum

    rng = random.Random(11)
    rows = []
    for i in range(1200):
        key = "HOT" if i % 4 else rng.choice(["a", "b"])
        value = None if rng.random() < 0.02 else float(rng.randint(-9, 9))
        rows.append((key, i, value, rng.random() < 0.8))
    df = spark.createDataFrame(rows, "k string, o int, v double, keep boolean")

    want = pd.DataFrame(rows, columns=["k", "o", "v", "keep"]).sort_values(["k", "o"])
    counted = want["v"].where(want["keep"], 0.0)
    bad = (want["keep"] & want["v"].isna()).astype(int)
    want["s"] = counted.fillna(0.0).groupby(want["k"]).cumsum()
    want["bad"] = bad.groupby(want["k"]).cumsum()
    want.loc[want["bad"] > 0, "s"] = np.nan

    fresh = strict_running_sum(df, ["k"], ["o"], "v", "s", where=F.col("keep")).toPandas()
    sliced = range_slices(df, ["k"], ["o"], num_partitions=5).withColumn("v2", F.col("v"))
    reused = strict_running_sum(sliced, ["k"], None, "v2", "s", where=F.col("keep")).toPandas()
    for got in (fresh, reused):
        merged = got.merge(want[["o", "s"]], on="o", suffixes=("", "_want"))
        assert len(merged) == len(rows)
        assert np.allclose(merged["s"], merged["s_want"], equal_nan=True)


def test_range_slices_split_a_hot_key_across_tasks(spark):
    from panelskill.operators.sequence import SLICE, range_slices

    # One key holds 90% of the rows; its slices must spread over most tasks.
    rows = [("HOT" if i % 10 else f"k{i % 7}", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, o int")
    sliced = range_slices(df, ["k"], ["o"], num_partitions=8)
    per_slice = sliced.where(F.col("k") == "HOT").groupBy(SLICE).count().toPandas()
    assert len(per_slice) >= 6
    assert per_slice["count"].max() <= 0.3 * 3600


def test_a_constant_side_gives_no_correlation_however_rows_are_cut(spark):
    def months(key, values):
        return [(key, f"20{10 + k // 12}-{k % 12 + 1:02d}-01", "f", float(value), float(k * k % 17)) for k, value in enumerate(values)]

    rows = months("CONSTANT", [0.1] * 90) + months("FIRST_DIFFERS", [0.7] + [0.1] * 89) + months("TWO_DIFFER", [0.7, 0.3] + [0.1] * 88)
    df = spark.createDataFrame(rows, "fcode string, pred_date string, source_file string, pred_cases double, obs_dengue_cases double")
    for parts in (1, 4, 16):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            got = {r["fcode"]: r for r in score_series(df, ["fcode"]).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert [got["CONSTANT"][c] for c in ("cor_obs_pred", "cor_obs_pred_lag1", "cor_obs_pred_lag2")] == [None] * 3
        assert got["FIRST_DIFFERS"]["cor_obs_pred"] is not None
        assert got["FIRST_DIFFERS"]["cor_obs_pred_lag1"] is None and got["FIRST_DIFFERS"]["unlagged_better"] is None
        assert got["TWO_DIFFER"]["cor_obs_pred_lag1"] is not None and got["TWO_DIFFER"]["cor_obs_pred_lag2"] is None
