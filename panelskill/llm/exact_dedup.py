"""Exact deduplication of texts through a bucketed index of live digests.

Texts are equal when they are identical after deleting white space.  The index
holds one entry per distinct text, bucketed by digest, and a cuckoo filter for
each bucket.  A digest that its filter doesn't report is new, so nothing is
read for it; one that is reported is verified against the bucket's content
before it counts.

Defined results: a null text counts as empty; empty texts equal each other;
rows that share a doc_id are separate copies; a row without doc_id is kept
only where no copy has one; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.llm.cuckoo import CuckooFilter
from panelskill.llm.text import WHITE_SPACE, chosen_rows, text_columns, utf8
from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

ENTRIES_PER_BUCKET = 200_000
# Copies of one text are summed in this many parts before they meet in their bucket.
SALTS = 16
SETTLED_SCHEMA = "bucket int, digest binary, copies long, best struct<length: long, order: long>, slots binary"
FILTER, STORED, RETIRED, ARRIVED = "filter", "stored", "retired", "arrived"


def _digest(texts: pa.Array) -> pa.Array:
    found = [hashlib.sha256(value.translate(None, WHITE_SPACE)).digest() for value in utf8(texts)]
    lengths = pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())
    return pa.StructArray.from_arrays([pa.array(found, pa.binary()), lengths], ["digest", "length"])


def _digest_column(text: Column) -> Column:
    return F.arrow_udf(_digest, "struct<digest: binary, length: long>")(text)


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the digest of its text without white space, its length in characters."""
    ship_package(docs.sparkSession)
    found = text_columns(docs).select("doc_id", _digest_column(F.col("text")).alias("found"))
    return found.select("doc_id", "found.digest", "found.length")


def _merged(a: tuple, b: tuple) -> tuple:
    """The better of two (length, order): the longer text, then the smaller doc_id."""
    return max(a, b, key=lambda best: (best[0], best[1] is not None, best[1] or 0))


def _placed(content: list[list], digests: Iterable[bytes]) -> dict[bytes, int]:
    """Where ``content`` holds each of ``digests``, for those that it does hold."""
    wanted = set(digests)
    return {entry[0]: place for place, entry in enumerate(content) if entry[0] in wanted}


def _entries(rows: pd.DataFrame, kind: str) -> list[list]:
    part = rows[rows["kind"] == kind]
    best = [(b["length"], None if pd.isna(b["order"]) else int(b["order"])) for b in part["best"]]
    return [list(entry) for entry in zip(part["digest"], part["copies"], best)]


def _settle_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply a bucket's retirements, then its arrivals; returns its changed content and its filter.

    A digest that the filter doesn't report is new and is stored without a
    look at the content.  Only reported ones are sought there.
    """
    content = _entries(rows, STORED)
    filters = rows.loc[rows["kind"] == FILTER, "slots"]
    whole = filters.empty
    live = CuckooFilter(len(rows)) if whole else CuckooFilter.from_bytes(filters.iloc[0])
    if whole:
        for digest, _, _ in content:
            live.insert(digest, map(itemgetter(0), content))

    retired = [entry for entry in _entries(rows, RETIRED) if entry[0] in live]
    places = _placed(content, map(itemgetter(0), retired))
    for digest, copies, _ in retired:
        if digest in places:
            content[places[digest]][1] -= copies
    for entry in content:
        if entry[1] <= 0:
            live.delete(entry[0])
    content = [entry for entry in content if entry[1] > 0]

    def store(entry: list) -> None:
        content.append(entry)
        live.insert(entry[0], map(itemgetter(0), content) if whole else None)

    reported = []
    for entry in _entries(rows, ARRIVED):
        if entry[0] in live:
            reported.append(entry)
        else:
            store(entry)
    places = _placed(content, map(itemgetter(0), reported))
    for entry in reported:
        if entry[0] in places:
            known = content[places[entry[0]]]
            known[1:] = known[1] + entry[1], _merged(known[2], entry[2])
        else:
            places[entry[0]] = len(content)
            store(entry)
    return pd.DataFrame({
        "bucket": pd.Series([rows["bucket"].iloc[0]] * (len(content) + 1), dtype="int32"),
        "digest": [digest for digest, _, _ in content] + [None],
        "copies": pd.Series([copies for _, copies, _ in content] + [None], dtype="Int64"),
        "best": pd.Series([{"length": int(length), "order": order} for _, _, (length, order) in content] + [None], dtype=object),
        "slots": pd.Series([None] * len(content) + [live.to_bytes()], dtype=object),
    })


def _reported(changes: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """The digests of a bucket's changes that its filter reports; a null stands for its whole content."""
    digests = changes["digest"].unique()
    live = None if filters.empty else CuckooFilter.from_bytes(filters["slots"].iloc[0])
    if len(digests) == 0:
        found = []
    elif live is None or not live.has_room(len(digests)):
        found = [None]
    else:
        found = [digest for digest in digests if digest in live]
    bucket = (filters if changes.empty else changes)["bucket"].iloc[0]
    return pd.DataFrame({"bucket": pd.Series([bucket] * len(found), dtype="int32"), "digest": pd.Series(found, dtype=object)})


class DigestIndex(NamedTuple):
    """The live texts of a collection, as two tables that can be stored and read back.

    ``entries`` has a row for each distinct text: digest, copies, and the best
    copy's length and complemented doc_id.  ``filters`` has a row for each
    bucket: its number, the number of buckets and the slots of its filter.
    """

    entries: DataFrame
    filters: DataFrame


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _summed_changes(digests: DataFrame, kind: str, buckets: int) -> DataFrame:
    # The bitwise complement turns the smallest doc_id into the largest value.
    best = F.struct(F.col("length"), F.bitwise_not("doc_id").alias("order"))
    summed = digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
        F.count("*").alias("copies"), F.max(best).alias("best"))
    return summed.select(_bucket(buckets).alias("bucket"), "digest", "copies", "best", F.lit(kind).alias("kind"))


def content_to_read(index: DigestIndex, changes: DataFrame) -> DataFrame:
    """What ``changes`` (bucket, digest) need of the index's content: bucket, and digest or null for all of the bucket.

    These are the digests that the filters report, and whole buckets whose
    filter is missing or has too little room and so is built anew.
    """
    pairs = changes.select("bucket", "digest").groupBy("bucket").cogroup(index.filters.groupBy("bucket"))
    return pairs.applyInPandas(_reported, "bucket int, digest binary")


def update_index(index: DigestIndex | None, arrived: DataFrame, retired: DataFrame | None = None,
                 buckets: int | None = None) -> DigestIndex:
    """The index after taking out the rows of ``retired`` and adding those of ``arrived``.

    ``arrived`` and ``retired`` are tables of :func:`text_digests`.  A text goes
    when its last copy is retired; until then its entry keeps the row it has.
    Stored filters tell which entries an update has to read; the others stay as
    they are.  When the index outgrows its buckets, all are built anew.
    """
    spark = arrived.sparkSession
    stored_buckets, entries = (None, 0) if index is None else (index.filters.agg(F.max("buckets")).first()[0], index.entries.count())
    if buckets is None:
        entries += arrived.count()
        buckets = stored_buckets
        if buckets is None or entries > 2 * ENTRIES_PER_BUCKET * buckets:
            buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries // ENTRIES_PER_BUCKET + 1)

    rows = _summed_changes(arrived, ARRIVED, buckets)
    if retired is not None:
        rows = rows.unionByName(_summed_changes(retired, RETIRED, buckets))
    untouched = None
    if index is not None:
        content = index.entries.withColumn("bucket", _bucket(buckets))
        if buckets == stored_buckets:
            rows = checkpointed(rows)
            needed = checkpointed(content_to_read(index, rows))
            digests = needed.where("digest is not null").select("digest")
            whole = needed.where("digest is null").select("bucket")
            filters = index.filters.join(whole, "bucket", "left_anti").join(rows.select("bucket").distinct(), "bucket", "left_semi")
            rows = rows.unionByName(filters.select("bucket", "slots", F.lit(FILTER).alias("kind")), allowMissingColumns=True)
            untouched = DigestIndex(
                content.join(digests, "digest", "left_anti").join(whole, "bucket", "left_anti").drop("bucket"),
                index.filters.join(rows.select("bucket").distinct(), "bucket", "left_anti"))
            content = content.join(digests, "digest", "left_semi").unionByName(content.join(whole, "bucket", "left_semi"))
        rows = rows.unionByName(content.withColumn("kind", F.lit(STORED)), allowMissingColumns=True)
    if "slots" not in rows.columns:
        rows = rows.withColumn("slots", F.lit(None).cast("binary"))
    settled = checkpointed(rows.groupBy("bucket").applyInPandas(_settle_bucket, SETTLED_SCHEMA))
    changed = DigestIndex(
        settled.where("digest is not null").select("digest", "copies", "best"),
        settled.where("digest is null").select("bucket", F.lit(buckets).alias("buckets"), "slots"))
    if untouched is None:
        return changed
    return DigestIndex(*(old.unionByName(new) for old, new in zip(untouched, changed)))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the row its text keeps, the number of equal texts and the digest.

    Of equal texts the one with the most characters stays, then the one with
    the smallest doc_id.
    """
    digests = checkpointed(text_digests(docs))
    index = update_index(None, digests).entries.select(
        "digest", F.bitwise_not("best.order").alias("keep_id"), F.col("copies").alias("group_size"))
    return digests.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    index = update_index(None, checkpointed(text_digests(docs)))
    chosen = index.entries.select(F.bitwise_not("best.order").alias("doc_id"), F.col("digest").alias("text_key"))
    return chosen_rows(docs, _digest_column(F.col("text").cast("string"))["digest"], chosen)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
