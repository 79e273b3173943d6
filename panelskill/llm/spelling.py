"""Spelling variants: words of a corpus that differ by one edit, led back to their usual form.

Two words one edit apart share the first or the last half of the shorter one,
on the far side of the edit.  So words are dealt out by their halves, and all
that is left to compare is the rest of the words with one half in common.  The
rests of such a group are accepted from one initial state of a minimal
acceptor, and composing it with a one-edit transducer and itself enumerates the
pairs (``acceptor``).  Groups too large for one task, and groups of very long
words, are dealt out again by the halves of the rests.

Defined results: a null text has no words; repeated rows count each; a null
doc_id counts as an empty one; an empty table gives no rows.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.llm.acceptor import EditPairs
from panelskill.llm.text import text_columns, utf8
from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

SHORTEST = 7
FEWEST = 2
FORM_FACTOR = 10
# One word in so many loses a letter, which gives every corpus variants to find.
THINNED = 31
COUNTED_AT_ONCE = 200_000
LARGEST_GROUP = 50_000
LONGEST_REST = 100
KEY_LETTERS = 32


def _thinned(run: str, key: int) -> str:
    """The word, less the letter that ``key`` names if it is among those that lose one."""
    if key % THINNED:
        return run
    at = key % len(run)
    return run[:at] + run[at + 1:]


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Letter runs of whole texts and how often they occur (word, n); A-Z count as a-z."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                start = zlib.crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
                # lower() of bytes changes A-Z only.
                for run, n in Counter(runs.findall(text.lower().decode())).items():
                    counts[_thinned(run, zlib.crc32(run.encode(), start))] += n
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = text_columns(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.length("word") >= shortest) & (F.col("n") >= fewest))


def _by_halves(rows: DataFrame) -> DataFrame:
    """Deal out each group by the halves its words may share, leaving the rest: group, shorter, rest, word, n.

    ``shorter`` is the length of the shorter rest of a pair; one edit leaves
    the first or the last half of it unchanged in both.
    """
    first = F.floor(F.col("shorter") / 2).cast("int")
    last = F.col("shorter") - first
    left = F.length("rest") - last

    def dealt(side: str, shared: Column, shorter: Column, rest: Column) -> Column:
        name = F.when(F.length(shared) > KEY_LETTERS, F.sha2(shared, 256)).otherwise(shared)
        return F.struct(F.concat("group", F.lit(side), name).alias("group"), shorter.alias("shorter"), rest.alias("rest"))

    ways = F.array(dealt("<", F.left("rest", first), last, F.substr("rest", first + 1)),
                   dealt(">", F.right("rest", last), first, F.left("rest", left)))
    return rows.select(F.explode(ways).alias("way"), "word", "n").select("way.*", "word", "n")


def _compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        acceptor = EditPairs()
        found: list[tuple[tuple, tuple]] = []
        for members in batch.column(0).to_pylist():
            by_rest = {member["rest"]: (member["word"], member["n"]) for member in members}
            for one, other in acceptor.pairs(acceptor.initial_state(by_rest)):
                found.append((by_rest[one], by_rest[other]))
        both = found + [(other, one) for one, other in found]
        columns = [pa.array([a[0] for a, _ in both], pa.string()), pa.array([b[0] for _, b in both], pa.string()),
                   pa.array([b[1] for _, b in both], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])


def near_words(words: DataFrame, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """All pairs of ``words`` (word, n) one edit apart, both ways round: word, near, near_n."""
    # A pair is as long as its shorter word, which is this one or one letter shorter.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    whole = words.select(lengths, "word", "n").select(F.col("shorter").cast("string").alias("group"), "shorter", F.col("word").alias("rest"), "word", "n")
    waiting, found = _by_halves(whole), None
    while waiting is not None:
        sizes = waiting.groupBy("group").agg(F.count("*").alias("size"), F.max(F.length("rest")).alias("longest"))
        # Rests of two letters are few, as there are few letters.
        large = (F.col("size") > largest_group) & (F.col("longest") > 2) | (F.col("size") > 1) & (F.col("longest") > LONGEST_REST)
        large = checkpointed(sizes.where(large).select("group"))
        small, waiting = waiting, None if large.isEmpty() else waiting
        if waiting is not None:
            small = small.join(large, "group", "left_anti")
            waiting = checkpointed(_by_halves(waiting.join(large, "group", "left_semi")))
        members = small.groupBy("group").agg(F.collect_list(F.struct("rest", "word", "n")).alias("members"))
        pairs = members.where(F.size("members") > 1).select("members").mapInArrow(_compose, "word string, near string, near_n long")
        found = pairs if found is None else found.union(pairs)
    # A pair may share both halves, or be shorter than its group allows.
    return found.repartition("word").dropDuplicates(["word", "near"])


def usual_forms(words: DataFrame, factor: int = FORM_FACTOR, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Every word with its number of near words and its form: the most frequent of them, if ``factor`` times as frequent.

    ``root`` follows the forms to the last.
    """
    words = checkpointed(words)
    # The least of these is the most frequent, then the first in the order of code points.
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words, largest_group).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left")
    chosen = -F.col("best.minus_n") >= F.lit(factor) * F.col("n")
    formed = checkpointed(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, -F.col("best.minus_n")).alias("form_n")))
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each turn doubles the steps taken; a step multiplies n, so few turns reach every root.
    most, steps = formed.agg(F.max("n")).first()[0] or 1, 1
    while factor**steps <= most:
        roots = checkpointed(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longer words of all documents, each with its usual form."""
    ship_package(spark)
    return usual_forms(word_counts(read_table(spark, tables_dir, "documents")))
