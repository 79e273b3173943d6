"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, block by block, and no score is
stored.  Tasks count scores in a histogram over the range that must hold a
query's k-th best score; the summed counts narrow that range to one bar, and
the next pass divides this bar, until the k-th score itself is known.  A last
pass keeps what reaches it, and equal scores go to the smaller vec_id.

A task reports only bars that can still hold the k-th score, at most k for
each query.  Queries are spread in blocks like the vectors, so neither side has
to fit one machine.

Defined results: vectors that are null, or hold a null or a number that isn't
finite, take no part, nor do rows without vec_id; vectors are compared with
those of their own length; a vec_id given twice is a candidate twice, and as a
query uses the smaller of its vectors; scores stay within plus or minus 2**61.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

K = 10
SCALE = 1024
BARS = 2048
BLOCK_ROWS = 2048
QUERY_BLOCK_ROWS = 512
LIMIT = 2**61


def scaled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``: each component times ``scale``, rounded down, for the vectors that take part."""
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = float(LIMIT)
    whole = F.transform(number, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(bound)), F.lit(-bound))))
    return rows.where("vec_id is not null").where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal length into blocks of rows."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        vectors = batch.column(1)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for part in np.split(at, range(BLOCK_ROWS, len(at), BLOCK_ROWS)):
                values = vectors.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False)
                longest = np.square(values.astype(float)).reshape(len(part), -1).sum(axis=1).max(initial=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(size)], pa.int32()), pa.array([ids[part]]), pa.array([values], pa.list_(pa.int64())), pa.array([longest])],
                    ["size", "ids", "vectors", "longest"])


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products without rounding."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if largest < LIMIT:
        return queries @ vectors.T
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -LIMIT, LIMIT).astype(np.int64)


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """For each block of vectors beside a block of queries: vec_ids, scores, which scores count, the queries' state."""
    def read(name: str, row: int) -> np.ndarray:
        return batch.column(name)[row].values.to_numpy(zero_copy_only=False)

    for row in range(batch.num_rows):
        size = batch.column("size")[row].as_py()
        ids = read("ids", row)
        state = {name: read(name, row) for name in ("query_id", "low", "width", "wanted")}
        queries = read("queries", row).reshape(len(state["query_id"]), size)
        scores = _scores(queries, read("vectors", row).reshape(len(ids), size))
        yield ids, scores, state["query_id"][:, None] != ids[None], state


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, scores, counted, state in _pairs(batch):
            bar = (scores - state["low"][:, None]) // state["width"][:, None]
            counted &= (bar >= 0) & (bar < BARS)
            query, _ = np.nonzero(counted)
            bars = np.bincount(query * BARS + bar[counted], minlength=len(scores) * BARS).reshape(-1, BARS)
            above = np.cumsum(bars[:, ::-1], axis=1)[:, ::-1] - bars
            query, bar = np.nonzero((bars > 0) & (above < state["wanted"][:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(state["query_id"][query]), pa.array(bar.astype(np.int32)), pa.array(bars[query, bar])], ["query_id", "bar", "n"])


def _select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, scores, counted, state in _pairs(batch):
            query, at = np.nonzero(counted & (scores >= state["low"][:, None]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(state["query_id"][query]), pa.array(ids[at]), pa.array(scores[query, at])], ["query_id", "vec_id", "score"])


def _beside(vectors: DataFrame, queries: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on every block of vectors beside every block of queries of the same length."""
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = queries.groupBy(F.size("vector").alias("size"), "block").agg(
        F.collect_list(F.struct("query_id", "vector", "low", "width", "wanted")).alias("q"))
    # The few blocks are dealt out first, so that no single task writes all copies.
    blocks = blocks.repartition(slots).select(
        "size", F.flatten("q.vector").alias("queries"), *(F.col(f"q.{name}").alias(name) for name in ("query_id", "low", "width", "wanted")),
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    spread = vectors.select("size", "ids", "vectors", F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(slots)).cast("int").alias("slot"))
    # Spark judges the copies by the size of one, and would send all of them through its driver as a broadcast.
    return spread.join(blocks.hint("merge"), ["size", "slot"]).mapInArrow(work, schema)


def top_k(queries: DataFrame, rows: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query's own vec_id is no candidate.
    """
    ship_package(rows.sparkSession)
    vectors = checkpointed(scaled_vectors(rows).mapInArrow(_blocks, "size int, ids array<long>, vectors array<long>, longest double"))
    asked = scaled_vectors(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    longest = vectors.agg(F.max("longest")).first()[0] or 0.0
    own = asked.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    # No inner product exceeds the product of the two lengths.
    reach = min(LIMIT, int((longest * (own[1] or 0.0)) ** 0.5) + 1)
    width = 1
    while width * BARS <= 2 * reach:
        width *= BARS
    block = F.pmod(F.xxhash64("query_id"), F.lit(own[0] // QUERY_BLOCK_ROWS + 1))
    asked = checkpointed(asked.withColumn("block", block))
    state = asked.withColumns({"low": F.lit(-reach), "width": F.lit(width).cast("long"), "wanted": F.lit(k).cast("long")})
    while True:
        bars = _beside(vectors, state, _count, "query_id long, bar int, n long").groupBy("query_id", "bar").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bar"))
        reached = bars.withColumn("reached", F.sum("n").over(down))
        # The first bar from above that completes the k, or the lowest there is.
        found = reached.join(state.select("query_id", "wanted"), "query_id").where(F.col("reached") - F.col("n") < F.col("wanted"))
        found = found.groupBy("query_id").agg(F.min(F.struct("bar", "reached", "n")).alias("last"))
        low = F.col("low") + F.col("last.bar") * F.col("width")
        narrower = F.lit(max(1, width // BARS)).cast("long")
        state = checkpointed(state.join(found, "query_id").select(
            "query_id", "vector", "block", low.alias("low"), narrower.alias("width"),
            (F.col("wanted") - F.col("last.reached") + F.col("last.n")).alias("wanted")))
        if width == 1:
            break
        width //= BARS
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kept = _beside(vectors, state, _select, "query_id long, vec_id long, score long")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth vector, among all."""
    rows = read_table(spark, tables_dir, "embeddings")
    return top_k(rows.where(F.col("vec_id") % 100 == 0), rows)
