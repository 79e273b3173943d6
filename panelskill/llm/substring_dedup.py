"""Remove passages that an earlier document already has.

A word goes when it lies in a window of consecutive words that also starts in
a document with a smaller doc_id.  Comparing every window of every document
would move many times the text, so repeats are sought level by level.  Windows
of about half the final length come first; of these, each final window is
stood for by the one with the smallest hash, which equal windows share.  Where
a short window is found in one document only, the longer ones around it can't
repeat and drop out.  The others are extended to twice the length and sought
again, up to the full window or until none is left.

A window that several documents of one task share is settled there, and only
its first document asks the others.  So a passage found in a third of all
documents reaches its shuffle partition once for each task's batch.

Defined results: a null text has no words; a text shorter than a window keeps
all; rows that share a doc_id take nothing from each other; a row without
doc_id neither takes nor loses words.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.llm.text import text_columns, utf8
from panelskill.sources.tables import read_table
from panelskill.storage import ship_package

WINDOW = 13
# Shorter windows repeat by chance too often to rule much out.
SHORTEST = 6
ASKED = "key long, more int, doc_id long, known boolean"
SHARED = "key long, doc_id long"


def levels(window: int) -> list[int]:
    """Window lengths to seek in turn, each at most twice the one before."""
    found = [window]
    while (half := (found[0] + 1) // 2) >= SHORTEST:
        found.insert(0, half)
    return found


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ a >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + b
    a = (a ^ a >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return a ^ a >> np.uint64(31)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every window of ``length`` words, joined from two windows of half the length."""
    if length == 1 or len(hashes) < length:
        return hashes[:max(0, len(hashes) - length + 1)]
    half = (length + 1) // 2
    halves = window_hashes(hashes, half)
    return _mixed(halves[:len(hashes) - length + 1], halves[length - half:])


def window_keys(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every full window, the smallest hash of the windows of ``length`` words inside it."""
    inner = window_hashes(hashes, length)
    full = max(0, len(hashes) - window + 1)
    keys = inner[:full].copy()
    for step in range(1, window - length + 1):
        np.minimum(keys, inner[step:step + full], out=keys)
    return keys


def _settled(keys: np.ndarray, more: np.ndarray, docs: np.ndarray, both: bool) -> pa.RecordBatch:
    """One batch's rows for the search: the first document of each key asks, the others are known to share it.

    With ``both`` the first document is known to share it too when there are others.
    """
    order = np.lexsort((docs, more, keys))
    keys, more, docs = keys[order], more[order], docs[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = (keys[1:] != keys[:-1]) | (more[1:] != more[:-1])
    new_row = new_key.copy()
    new_row[1:] |= docs[1:] != docs[:-1]
    keys, more, docs, first = keys[new_row], more[new_row], docs[new_row], new_key[new_row]
    shared = np.flatnonzero(first[:-1] & ~first[1:]) if both else np.zeros(0, np.int64)
    every = np.concatenate((np.arange(len(keys)), shared))
    known = np.concatenate((~first, np.ones(len(shared), bool)))
    by_doc = np.argsort(docs[every], kind="stable")  # rows of one document compress best together
    every, known = every[by_doc], known[by_doc]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[every].view(np.int64)), pa.array(np.where(known, 0, more[every])), pa.array(docs[every]), pa.array(known)],
        ["key", "more", "doc_id", "known"])


def _asking(length: int, window: int, before: int | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows that seek the windows of one level; ``before`` is the level that has ruled some out."""
    last = length == window

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_keys, found_more, found_docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for k, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), utf8(batch.column(1)))):
                words = text.split()
                shared = None if before is None else batch.column(2)[k].values
                if doc_id is None or len(words) < window or before is not None and shared is None:
                    continue
                hashes = word_hashes(words)
                keys = window_keys(hashes, length, window)
                more = np.zeros(len(keys), np.int32)
                if last:  # the final level compares 96 bits
                    more = (window_keys(_mixed(hashes, hashes), length, window) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                if before is not None:
                    left = np.isin(window_keys(hashes, before, window), shared.to_numpy(zero_copy_only=False).view(np.uint64))
                    keys, more = keys[left], more[left]
                elif not last:
                    keys = np.unique(keys)
                    more = more[:len(keys)]
                found_keys.append(keys)
                found_more.append(more)
                found_docs.append(np.full(len(keys), doc_id, np.int64))
            yield _settled(np.concatenate(found_keys), np.concatenate(found_more), np.concatenate(found_docs), not last)

    return ask


def _answering(both: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pass on the rows whose key a smaller doc_id has too; with ``both`` also that smallest one's.

    Rows come sorted by key and doc_id, and only the first row of the key at
    hand is carried from batch to batch.
    """
    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)]
        told = False
        for batch in batches:
            known = batch.column(3).to_numpy(zero_copy_only=False)
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            key, more, docs = (np.concatenate((old, column[~known])) for old, column in zip(carried, columns))
            found = [(columns[0][known], columns[2][known])]
            if len(key):
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (more[1:] != more[:-1])
                starts = np.flatnonzero(new)
                run = np.cumsum(new) - 1
                later = docs != docs[starts][run]
                several = np.bincount(run, weights=later) > 0
                shared = several[run] if both else later
                if told:
                    shared[0] = False
                found.append((key[shared], docs[shared]))
                told = bool(several[-1]) or told and len(starts) == 1
                carried = [column[starts[-1]:starts[-1] + 1] for column in (key, more, docs)]
            keys, ids = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["key", "doc_id"])

    return answer


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and ``windows``, the hashes of its windows that also start in a document with a smaller doc_id."""
    ship_package(docs.sparkSession)
    texts = text_columns(docs)
    found, before = None, None
    for length in levels(window):
        # The same join as in remove_repeats, so Spark shuffles the texts once for all levels.
        rows = texts if found is None else texts.join(found, "doc_id", "left")
        asked = rows.mapInArrow(_asking(length, window, before), ASKED)
        # What is known already needn't meet its key's other rows.
        place = F.when(F.col("known"), F.xxhash64("key", "doc_id")).otherwise(F.col("key"))
        sought = asked.repartition(place).sortWithinPartitions("key", "more", "doc_id")
        shared = sought.mapInArrow(_answering(length != window), SHARED)
        found = shared.groupBy("doc_id").agg(F.collect_set("key").alias("windows"))
        before = length
    return found


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: doc_id, kept_text (its kept words, one space between), n_words and n_removed."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for k, text in enumerate(utf8(batch.column(1))):
                words = text.split()
                windows = batch.column(2)[k].values
                if windows is not None:
                    hashes = window_hashes(word_hashes(words), window)
                    starts = np.flatnonzero(np.isin(hashes, windows.to_numpy(zero_copy_only=False).view(np.uint64)))
                    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
                    covered = np.cumsum(edges)[:-1] > 0
                    left = [word for word, gone in zip(words, covered.tolist()) if not gone]
                else:
                    left = words
                kept.append(b" ".join(left))
                totals.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "kept_text", "n_words", "n_removed"])

    rows = text_columns(docs).join(repeated_windows(docs, window), "doc_id", "left")
    return rows.mapInArrow(cut, "doc_id long, kept_text string, n_words long, n_removed long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents have already, and the digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
