"""Text helpers shared by the operators.

Words are runs of bytes other than space and the control characters tab to
carriage return.  ``bytes.split()`` cuts at exactly these six characters, so
words of UTF-8 text are taken on its bytes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def _word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(value.split()) for value in utf8(texts)], pa.int64())


def word_count(text: Column | str) -> Column:
    """Number of words of a text (null: 0)."""
    return F.arrow_udf(_word_count, "long")(text)


def text_columns(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, so no other column can clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def chosen_rows(docs: DataFrame, text_key: Column, chosen: DataFrame) -> DataFrame:
    """One whole row of ``docs`` for each row of ``chosen`` (doc_id, text_key).

    Ids may be null or repeated; the key tells their texts apart.  Of several
    rows with the same id and key the one with the longest text is taken.  Rows
    are reduced before they are moved, so very many alike never meet in a task.
    """
    def identity(doc_id: Column) -> list[Column]:
        return [F.coalesce(doc_id, F.lit(0)).alias("_id"), doc_id.isNull().alias("_no_id")]

    row = F.struct(*docs.columns)
    order = F.struct(F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)), F.xxhash64(row.cast("string")))
    keyed = docs.select(text_key.alias("_key"), *identity(F.col("doc_id").cast("long")), row.alias("_row"), order.alias("_order"))
    names = ["_key", "_id", "_no_id"]
    rows = keyed.groupBy(*names).agg(F.max_by("_row", "_order").alias("_row"))
    wanted = chosen.select(F.col("text_key").alias("_key"), *identity(F.col("doc_id")))
    return rows.join(wanted, names, "left_semi").select("_row.*")
