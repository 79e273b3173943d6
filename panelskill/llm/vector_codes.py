"""Compression of vectors to a few bytes each, one for every part of the vector.

A vector's components become integers and are cut into parts.  Each part
position has a codebook, and a part is stored as the number of its nearest
entry, which a tree over the entries finds exactly.  Codebooks start from the
first vectors and move to the mean of their parts in a fixed number of rounds.
A round sums parts within each task, so only one row for each number in the
codebooks leaves it; codebooks are as small for any number of vectors.

Defined results: vectors that are null, or hold a null or a number that isn't
finite, take no part, nor do those of another length than the first one; parts
of a length that doesn't divide evenly differ by one component; with fewer
vectors than entries, codebooks are smaller; repeated rows each count; integer
components stay within the bound that keeps every sum of squares a long; an
empty table gives no rows and no codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.llm.gnat import NearestPoints
from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256


def integer_vectors(rows: DataFrame, scale: int = SCALE, keep: Sequence[str] = ()) -> DataFrame:
    """vec_id, ``vector`` (each component times ``scale``, rounded down) and the columns to keep, for usable vectors."""
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bound = F.floor(F.sqrt(F.lit(2.0**60) / F.greatest(F.size(number), F.lit(1))))
    whole = F.transform(number, lambda x: F.floor(F.greatest(F.least(x * scale, bound), -bound)).cast("long"))
    return rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), *keep)


def _parts(vectors: pa.Array, parts: int) -> list[np.ndarray]:
    """The vectors' parts by position, one vector a row."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.array_split(values.reshape(len(vectors), -1), parts, axis=1)


def _moved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NearestPoints(entries) for entries in codebooks]
        # The last column counts parts.
        sums = [np.zeros((len(entries), entries.shape[1] + 1), np.int64) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                for tree, total, part in zip(trees, sums, _parts(batch.column(0), len(codebooks))):
                    np.add.at(total, tree.nearest(part)[0], np.append(part, np.ones((len(part), 1), np.int64), axis=1))
        flat = np.concatenate([total.ravel() for total in sums])
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], ["place", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    flat = np.zeros(sum(entries.size + len(entries) for entries in codebooks), np.int64)
    for place, total in totals.collect():
        flat[place] = total
    moved, at = [], 0
    for entries in codebooks:
        table = flat[at:at + entries.size + len(entries)].reshape(len(entries), -1)
        at += table.size
        count = table[:, -1:]
        moved.append(np.where(count > 0, table[:, :-1] // np.maximum(count, 1), entries))
    return moved


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """The codebook of each part position, from ``integer_vectors``."""
    ordered = vectors.select("vec_id", "vector").orderBy("vec_id", "vector")
    first = ordered.first()
    if first is None:
        return []
    alike = F.size("vector") == len(first["vector"])
    start = np.array([row["vector"] for row in ordered.where(alike).limit(entries).collect()], np.int64)
    codebooks = [np.ascontiguousarray(part) for part in np.array_split(start, parts, axis=1)]
    for _ in range(rounds):
        codebooks = _moved(vectors.where(alike), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``code`` (one byte a part) and ``error`` (squared distance to the vector it stands for) in place of ``vector``."""
    size = sum(entries.shape[1] for entries in codebooks)
    kept = [name for name in vectors.columns if name != "vector"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NearestPoints(entries) for entries in codebooks]
        for batch in batches:
            found = [tree.nearest(part) for tree, part in zip(trees, _parts(batch.column(0), len(trees)))] if batch.num_rows else []
            codes = np.array([number for number, _ in found], np.uint8).T
            error = np.sum([square for _, square in found], axis=0, dtype=np.int64) if found else np.zeros(0, np.int64)
            columns = [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*kept, "code", "error"])

    schema = vectors.select(*kept).schema.add("code", "binary").add("error", "long")
    usable = vectors.where(F.size("vector") == size) if codebooks else vectors.limit(0)
    return usable.select("vector", *kept).mapInArrow(encode, schema)


def decode_vectors(codes: Iterable[bytes], codebooks: list[np.ndarray]) -> np.ndarray:
    """The integer vectors that the codes stand for."""
    numbers = np.array([list(code) for code in codes], np.int64).reshape(-1, len(codebooks))
    return np.concatenate([entries[numbers[:, part]] for part, entries in enumerate(codebooks)], axis=1)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all stored vectors, what they lose, and how much each label loses in total."""
    ship_package(spark)
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"), keep=["label"])
    codebooks = learn_codebooks(vectors)
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    coded = checkpointed(encode_vectors(vectors, codebooks))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
