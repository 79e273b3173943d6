"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the text's shingles.  Fingerprints within four bits of each
other are linked, and linked documents form a group.

Candidates meet by key.  A fingerprint is cut into segments of 23, 23 and 18
bits.  Of four differing bits at most two fall into each of the long segments,
or one long segment has three or more and all else at most one.  So a pair
shares a Golay key of both long segments; or a Golay key of one and the whole
short one; or one long segment whole.  Only distinct fingerprints get keys,
every pair under a key is verified, and a task passes on only as many links as
it takes to hold its groups together.  A key with very many fingerprints is put
off by the task that meets it: its fingerprints are dealt into slices, and every
two slices are compared in a task of their own.

Defined results: a text that is null or has no word has fingerprint zero,
which is linked like any other; a text with fewer words than a shingle is one
shingle; repeated rows fall into one group; a null doc_id is never a group's
smallest unless all are null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.llm.components import connected_components
from panelskill.llm.golay import fuzzy_keys
from panelskill.llm.text import chosen_rows, text_columns, utf8
from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are counted at once.
BLOCK = 50_000
# Rows under one key are compared in squares of this side.
SIDE = 2_000
# Fingerprints under one key that a single task compares; also the size of a slice of more.
LARGEST_KEY = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    ends = (after - 1)[min(shingle_words, len(words)) - 1:]
    starts = np.concatenate(([0], after))[:len(ends)]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in zip(starts.tolist(), ends.tolist())),
        np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        rows = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs``."""
    ship_package(docs.sparkSession)
    return text_columns(docs).select("doc_id", _fingerprint_column(shingle_words))


def _fingerprint_column(shingle_words: int) -> Column:
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle_words) for text in utf8(texts)], pa.int64())

    return F.arrow_udf(found, "long")("text").alias("fingerprint")


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def candidate_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``values``, key) such that values within four bits share a key."""
    bits = values.view(np.uint64)
    first, second = ((bits >> np.uint64(shift) & np.uint64(0x7FFFFF)).astype(np.uint32) for shift in (0, 23))
    short = (bits >> np.uint64(46)).astype(np.int64)
    (at_first, key_first), (at_second, key_second) = fuzzy_keys(first), fuzzy_keys(second)
    number = np.bincount(at_second, minlength=len(values))
    start = np.cumsum(number) - number
    # Every key of the first segment beside every key of the second.
    repeats = number[at_first]
    inside = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    at_both = np.repeat(at_first, repeats)
    both = np.repeat(key_first.astype(np.int64), repeats) << 12 | key_second[start[at_both] + inside]
    every = np.arange(len(values))
    kinds = [
        (at_both, both),
        (at_first, key_first.astype(np.int64) << 18 | short[at_first]),
        (at_second, key_second.astype(np.int64) << 18 | short[at_second]),
        (every, first.astype(np.int64)),
        (every, second.astype(np.int64)),
    ]
    return (np.concatenate([at for at, _ in kinds]),
            np.concatenate([key | kind << 32 for kind, (_, key) in enumerate(kinds)]))


def _key_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        at, keys = candidate_keys(values)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[at])], ["key", "fingerprint"])


class _Groups:
    """Joins values into groups; tells whether a link joined two."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, value: int) -> int:
        above = self.above
        while (up := above.get(value, value)) != value:
            above[value] = above.get(up, up)
            value = up
        return value

    def join(self, a: int, b: int) -> bool:
        a, b = self.top(a), self.top(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def _close_pairs(keys: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of values within ``distance`` bits under the same key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes, sizes) <= 64
    for lag in range(1, min(64, int(sizes.max(initial=1)))):
        at = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
        a, b = values[at], values[at + lag]
        near = np.bitwise_count(a ^ b) <= distance
        yield a[near], b[near]
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        group = values[start:start + size]
        for i in range(0, size, SIDE):
            for j in range(i, size, SIDE):
                a, b = np.nonzero(np.bitwise_count(group[i:i + SIDE, None] ^ group[None, j:j + SIDE]) <= distance)
                different = a + i < b + j
                yield group[i:i + SIDE][a[different]], group[j:j + SIDE][b[different]]


def _compared(keyed: DataFrame, distance: int, largest: float) -> DataFrame:
    """Links (a, b) between fingerprints under the same key; those of a key with more than ``largest`` are
    returned as they are, in ``a`` and ``key``."""

    def rows(links: list[tuple[int, int]], keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([
            pa.array([*a, *values.view(np.int64).tolist()], pa.int64()),
            pa.array([*b, *[None] * len(keys)], pa.int64()),
            pa.array([*[None] * len(a), *keys.tolist()], pa.int64()),
        ], ["a", "b", "key"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _Groups()
        last_keys, last_values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        put_off = -1

        def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            _, at, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            large = sizes[at] > largest
            found = [pair for a, b in _close_pairs(keys[~large], values[~large], distance)
                     for pair in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist()) if groups.join(*pair)]
            return rows(found, keys[large], values[large])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            more = np.searchsorted(keys, put_off, "right")
            if more:
                yield rows([], keys[:more], values[:more])
            keys, values = np.concatenate((last_keys, keys[more:])), np.concatenate((last_values, values[more:]))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            last_keys, last_values = keys[whole:], values[whole:]
            yield linked(keys[:whole], values[:whole])
            if len(last_keys) > largest:
                put_off = last_keys[0]
                yield rows([], last_keys, last_values)
                last_keys, last_values = last_keys[:0], last_values[:0]
        yield linked(last_keys, last_values)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long, key long")


def _slice_pairs(keyed: DataFrame, size: int) -> DataFrame:
    """Deal each key's fingerprints into slices of about ``size``; every two slices meet under a key of their own."""
    slices = keyed.groupBy("key").agg((F.floor(F.count("*") / size) + 1).alias("slices"))
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("slices")), F.col("other")
    dealt = keyed.join(slices, "key").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))).where("own != other")
    pair = F.xxhash64("key", F.least("own", other), F.greatest("own", other))
    return dealt.select(F.shiftrightunsigned(pair, 1).alias("key"), "fingerprint")


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE, largest: int = LARGEST_KEY) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs of fingerprints within ``distance`` bits."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"the keys find pairs of up to {MAX_DISTANCE} differing bits")
    keyed = distinct.select("fingerprint").mapInArrow(_key_rows, "key long, fingerprint long")
    found = checkpointed(_compared(keyed, distance, largest))
    links = found.where("key is null").select("a", "b")
    put_off = found.where("key is not null").select("key", F.col("a").alias("fingerprint"))
    if put_off.isEmpty():
        return links
    return links.unionByName(_compared(_slice_pairs(put_off, largest), distance, float("inf")).select("a", "b"))


def _with_root(distinct: DataFrame, distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint of the group, to a table of distinct fingerprints."""
    roots = connected_components(fingerprint_links(distinct, distance)).select(F.col("node").alias("fingerprint"), "root")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint and component_id, the smallest doc_id its links reach."""
    rows = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    grouped = _with_root(distinct, distance)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; columns unchanged."""
    ship_package(docs.sparkSession)
    # A row without doc_id comes last.
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", _text_key(F.col("text")).alias("text_key"))
    rows = text_columns(docs).select(member.alias("member"), _fingerprint_column(shingle_words))
    distinct = checkpointed(rows.groupBy("fingerprint").agg(F.min("member").alias("member")))
    first = _with_root(distinct, distance).groupBy("root").agg(F.min("member").alias("member"))
    return chosen_rows(docs, _text_key(F.col("text").cast("string")), first.select("member.doc_id", "member.text_key"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
