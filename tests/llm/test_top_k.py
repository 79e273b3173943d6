import math

import numpy as np
import pytest

from panelskill.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, label int"


def best(rows, queries, k):
    usable = {i: np.floor(1024 * np.array(v, float)).astype(np.int64) for i, v, _ in rows
              if i is not None and v is not None and None not in v and all(map(math.isfinite, v))}
    want = []
    for query in sorted(set(queries) & set(usable)):
        scores = [(-int(usable[query] @ v), i) for i, v in usable.items() if i != query and len(v) == len(usable[query])]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return want


@pytest.mark.parametrize("partitions", [2, 8])
def test_results_equal_brute_force_with_ties_copies_and_odd_vectors(spark, partitions):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6)).astype(np.float32).astype(float)
    rows = [(k, vectors[k].tolist(), 0) for k in range(300)]
    rows += [(1000 - k, vectors[5].tolist(), 0) for k in range(100)]  # copies: ties go to the smaller id
    rows += [(2000, None, 0), (2001, [1.0, None], 0), (2002, [float("nan")] * 6, 0), (2003, [float("inf")] * 6, 0),
             (2004, [0.5, 0.5], 0), (2005, [0.1, -0.5], 0), (None, [0.0] * 6, 0), (2006, [], 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    queries = [0, 5, 7, 950, 2000, 2004]
    found = top_k.top_k(table.where(table.vec_id.isin(queries)), table, 12).orderBy("query_id", "rank")
    assert [tuple(row) for row in found.collect()] == best(rows, queries, 12)


def test_very_large_components_and_empty_tables(spark):
    rows = [(k, [float(10.0**k), 1.0], 0) for k in range(1, 6)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(row) for row in top_k.top_k(table, table, 3).orderBy("query_id", "rank").collect()] == best(rows, range(9), 3)
    huge = spark.createDataFrame([(1, [1e30, 0.0], 0), (2, [1e30, 0.0], 0), (3, [-1e30, 0.0], 0)], SCHEMA)
    found = top_k.top_k(huge.where("vec_id = 1"), huge).orderBy("rank").collect()
    assert [(row["vec_id"], row["score"]) for row in found] == [(2, top_k.LIMIT), (3, -top_k.LIMIT)]
    empty = spark.createDataFrame([], SCHEMA)
    assert top_k.top_k(empty, table).count() == 0
    assert top_k.top_k(table, empty).count() == 0


def test_copies_of_the_queries_are_never_broadcast(spark):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(k, rng.normal(size=8).tolist(), 0) for k in range(300)], SCHEMA)
    vectors = top_k.scaled_vectors(table).mapInArrow(top_k._blocks, "size int, ids array<long>, vectors array<long>, longest double")
    state = top_k.scaled_vectors(table).selectExpr(
        "vec_id query_id", "vector", "0L block", "0L low", "1L width", "3L wanted")
    pairs = top_k._beside(vectors, state, top_k._select, "query_id long, vec_id long, score long")
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
