"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters,
word edges included) in order.  A text is compared by its own list: every
n-gram adds the difference of its two places, or the profile's full length
where the profile lacks it, and the language with the smallest sum wins.

Profiles are compared in blocks of labels, so any number of labels fits a task.

Defined results: a text that is null or has no letter is ``und`` with score 0,
as is every text when no labelled text was given to learn from; equal sums go
to the label that sorts first; repeated rows each get the same answer; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package, written

PROFILE_SIZE = 400
# Labels compared in one pass; a task holds the places of all their n-grams, 32 MB at most.
BLOCK_LABELS = 200
UNKNOWN = "und"
# Text counted at once; its n-grams take about 60 bytes a character.
PART_CHARS = 500_000
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of the text as one number: three code points of 21 bits, 0 for a word edge."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if codes.size < 3:
        return np.zeros(0, np.uint64)
    pairs = codes[:-1] | codes[1:] << np.uint64(21)
    triples = (pairs[:-1] | codes[2:] << np.uint64(42))[codes[1:-1] != 0]
    return np.concatenate((codes[codes != 0], pairs, triples))


def frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams in order, equal counts by value."""
    values, counts = np.unique(grams, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def _count_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            values, counts = np.unique(ngrams(" ".join(parts.pop(lang))), return_counts=True)
            sizes.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "gram", "n"])

        for lang, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py()
            parts.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > PART_CHARS:
                yield counted(lang)
        for lang in list(parts):
            yield counted(lang)


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Each label's most frequent n-grams in order (lang, grams), over every labelled row (lang, text)."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where(
        "lang is not null and text is not null")
    counts = rows.mapInArrow(_count_parts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "gram")))["gram"].alias("grams"))


def language_of(text: Column | str, profiles: dict[str, list[int]], size: int) -> Column:
    """Struct of the predicted language and a score: 1 for the profile's own order, 0 for nothing in common.

    ``size`` is the length of the longest profile.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([gram for grams in profiles.values() for gram in grams], np.int64))
    places = np.full((len(langs), len(known) + 1), -1, np.int16)
    for k, lang in enumerate(langs):
        places[k, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def judged(value: str | None) -> tuple[str, float]:
        top = frequent(ngrams(value), size).view(np.int64) if value and langs else ()
        if not len(top):
            return UNKNOWN, 0.0
        at = np.searchsorted(known, top)
        at = np.where(known[np.minimum(at, len(known) - 1)] == top, at, len(known))
        found = places[:, at]
        apart = np.where(found < 0, size, np.abs(found - np.arange(len(top)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (size * len(top))

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        found = [judged(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            ["lang", "score"])

    return judge(text)


def held_out(doc_id: Column | str) -> Column:
    """Marks the quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _found_in(docs: DataFrame, block_labels: int) -> DataFrame:
    """``docs`` as column ``row``, and ``found``, the language of each; learned from the labels that aren't held out."""
    profiles = checkpointed(language_profiles(docs.where(~held_out("doc_id"))))
    labels, size = profiles.agg(F.count("*"), F.max(F.size("grams"))).first()
    blocks = max(1, -(-labels // block_labels))
    text = F.col("row.text").cast("string")
    judged = docs.select(F.struct(*docs.columns).alias("row"))
    for block in range(blocks):
        part = profiles.where(F.pmod(F.xxhash64("lang"), F.lit(blocks)) == block).collect()
        new = language_of(text, {row["lang"]: row["grams"] for row in part}, size or 1)
        if block == 0:
            judged = judged.withColumn("found", new)
            continue
        judged = written(judged, "languages").withColumn("new", new)
        # A block without labels finds nothing.
        closer = (F.col("new.score") > F.col("found.score")) | (F.col("found.lang") == UNKNOWN) | (
            (F.col("new.score") == F.col("found.score")) & (F.col("new.lang") < F.col("found.lang")))
        chosen = F.when(closer & (F.col("new.lang") != UNKNOWN), F.col("new")).otherwise(F.col("found"))
        judged = judged.select("row", chosen.alias("found"))
    return judged


def identify_languages(docs: DataFrame, block_labels: int = BLOCK_LABELS) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred, score."""
    return _found_in(docs.select("doc_id", "text", "lang"), block_labels).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, block_labels: int = BLOCK_LABELS) -> DataFrame:
    """``docs`` without the rows that hold no language, and with the language found where ``lang`` is null.

    Rows without a letter go.  If no row has a label to learn from, the others
    stay as they are.
    """
    found = _found_in(docs, block_labels).where(F.col("row.text").cast("string").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", F.when(F.col("found.lang") != UNKNOWN, F.col("found.lang"))).alias("lang")
    return found.select(*[lang if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
