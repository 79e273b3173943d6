"""Best-fit packing of tokenized documents into sequences of one length.

Documents are tokenized once, in parallel, and leave only the place, length
and checksum of their pieces.  How many sequences hold which lengths is
planned from the number of pieces of each length (:mod:`packing_plan`).  Then
the pieces of a length are numbered across the cluster and take the places the
plan has for that length, one each.

Defined results: a null text is empty and gives one piece, the end token;
repeated rows are packed as separate documents; an empty table gives no piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelskill.llm.packing_plan import plan_sequences
from panelskill.llm.text import text_columns
from panelskill.llm.tokenizer import default_folder, token_ids
from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

SEQUENCE_LENGTH = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces of one length are numbered in parts of about this size.
PART_ROWS = 100_000


def cut_points(total: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, except that the first takes what is left over."""
    first = total % longest or longest
    return [(0, first)] + [(start, longest) for start in range(first, total, longest)]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of every document's ids, closed by the end token."""
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or default_folder()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", folder), END_ID).astype("<u4")
                for piece, (start, length) in enumerate(cut_points(len(ids), longest)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:start + length].tobytes())))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return text_columns(docs).mapInArrow(pieces, PIECES)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``number``, from 0 among the pieces of the same length."""
    parts = pieces.count() // PART_ROWS + 1
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = spread.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    offsets = sizes.select(F.col("length").alias("_length"), F.col("part").alias("_part"), before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    counted = spread.withColumn("inside", inside)
    joined = counted.join(offsets, (counted["length"] == offsets["_length"]) & (counted["part"] == offsets["_part"]))
    return joined.select(*pieces.columns, (F.col("before") + F.col("inside")).alias("number"))


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of (length, first number, first sequence, offset), sorted: where the plan puts a length's pieces."""
    rows, taken, sequence = [], {}, 0
    for config, number in plan:
        offset = 0
        for length in config:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + number
            offset += length
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, longest: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of up to ``longest`` tokens."""
    counts = np.zeros(longest + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = number
    places = _places(plan_sequences(counts))
    # One sorted key for (length, number); a length has fewer than 2**48 pieces.
    keys = (places[:, 0] << 48) | places[:, 1]

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        found = places[np.searchsorted(keys, (length << 48) | number, side="right") - 1]
        sequence = found[:, 2] + number - found[:, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(found[:, 3])], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "struct<sequence_id: long, offset: long>")
    return _numbered(pieces).withColumn("place", placed("length", "number")).select(
        *pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    return pack_pieces(checkpointed(token_pieces(docs, tokenizer_dir)))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
