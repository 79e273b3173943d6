"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Within a source a document is
expected in the mix in proportion to its weight, up to a highest number of
copies, so that the expected words add up to the target.  The whole part of that
number is taken for certain, and the rest is the document's odds in a sample
without replacement: each document draws random odds, and those with the
smallest, divided by the odds of their inclusion, are taken until the source's
target is met.

Weights count in steps of a sixteenth of a doubling, about 4%, so a source has a
few hundred of them at most however many documents it has.

The order is cut by sums over ranges of the rank, so only the rows of one
narrow range per source are ever sorted.  The cut is one rank per source, and
whether a document is taken follows from its own row and its source's cut.

Defined results: a null text has no words; null is a source of its own; a
source without words is targeted at 0 and taken 0 times; a document whose weight
is null or not above 0 has weight 1; rows draw
their odds by doc_id and text, so only those that share both are taken or left
together; the same input and seed give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelskill.llm.text import word_count
from panelskill.sources.tables import read_table
from panelskill.storage import checkpointed, ship_package

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
SEED = 20_240
RANK_RANGES = 65_536
WEIGHT_STEPS = 16
MAX_DOUBLINGS = 20
# A source's row takes about 100 bytes, so this many are safe to broadcast.
BROADCAST_SOURCES = 50_000


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes.  Where a share exceeds ``max_copies`` times its
    source, the excess goes to the others by weight.  The final shares are
    ``min(max_copies * size, level * weight)`` for one common level: the
    largest that any number of full sources, filled in order, leaves to the rest.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    full = weighed.withColumn("full", F.lit(float(max_copies)) * F.col("source_size"))
    order = Window.orderBy(F.col("full") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = full.withColumn("level", (F.sum("source_size").over(every) - before) / left)
    target = F.least("full", F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _drawn_by(rows: DataFrame) -> list[str]:
    """The columns that tell rows apart in the draw."""
    return [name for name in ("doc_id", "text_hash") if name in rows.columns]


def _ranked(rows: DataFrame, seed: int) -> DataFrame:
    """Add each row's Pareto rank: its random odds over the odds of its inclusion, and the range it falls in."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *_drawn_by(rows)), 11) + 0.5) / float(2**53)
    odds = draw / (1 - draw)
    rows = _with_copies(rows, _weight_step(rows), F.col("max_copies"))
    rank = F.when(F.col("share") > 0, odds * (1 - F.col("share")) / F.col("share"))
    ranked = rows.withColumn("rank", rank)
    return ranked.withColumn("range", F.floor(F.lit(RANK_RANGES) * F.col("rank") / (1 + F.col("rank"))).cast("int"))


def _weight_step(rows: DataFrame) -> Column:
    """The step a row's weight falls in; 0 stands for a weight of 1."""
    if "weight" not in rows.columns:
        return F.lit(0)
    furthest = WEIGHT_STEPS * MAX_DOUBLINGS
    step = F.round(F.log2(F.when((F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight"))) * WEIGHT_STEPS)
    return F.greatest(F.lit(-furthest), F.least(F.lit(furthest), F.coalesce(step, F.lit(0)))).cast("int")


def _with_copies(rows: DataFrame, step: Column, max_copies: Column) -> DataFrame:
    """Split the copies expected of each row into certain ones and the odds of one more."""
    copies = F.least(max_copies, F.col("level") * F.pow(F.lit(2.0), step / WEIGHT_STEPS))
    # Rounding must not turn a full document's last copy into a draw.
    whole = F.floor(copies + 1e-9)
    return rows.withColumn("whole", whole).withColumn("share", F.greatest(copies - whole, F.lit(0.0)))


def source_levels(sizes: DataFrame, weights: Sequence[float], max_copies: float) -> DataFrame:
    """One row per source: its size, target, the copies expected of weight 1, and the words left to the sample.

    The level follows from the weights as the targets do from the sources': the
    heaviest documents may be full, and the others share what is left.
    """
    steps = checkpointed(sizes.groupBy("source", _weight_step(sizes).alias("step")).agg(F.sum("size").alias("words")))
    targets = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies)
    joined = _join_sources(steps, checkpointed(targets.withColumnRenamed("source", "_source"))).drop("_source")
    order = Window.partitionBy("source").orderBy(F.desc("step"))
    heavier = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weighed = F.col("words") * F.pow(F.lit(2.0), F.col("step") / WEIGHT_STEPS)
    left = F.sum(weighed).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(left > 0, (F.col("target") - float(max_copies) * heavier) / left).otherwise(0.0)
    levels = joined.withColumn("_level", level).withColumn("level", F.max("_level").over(Window.partitionBy("source")))
    parts = _with_copies(levels, F.col("step"), F.lit(float(max_copies)))
    return parts.groupBy("source", "source_size", "target", "level").agg(F.sum(F.col("share") * F.col("words")).alias("wanted"))


def sampling_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES,
                  seed: int = SEED) -> DataFrame:
    """One row per source: its size, target, level of copies and the last place taken.

    ``sizes`` has doc_id, source and size, text_hash where ids may be null or
    repeated, and weight where documents of one source differ in it.
    """
    sources = checkpointed(source_levels(sizes, weights, max_copies).withColumn("max_copies", F.lit(float(max_copies))))
    plan = sources.withColumnRenamed("source", "_source")
    ranked = _ranked(_join_sources(sizes, plan), seed).where("share > 0")

    ranges = ranked.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    cut = ranges.withColumn("before", up_to - F.col("words")).where("before <= wanted").groupBy("source").agg(
        F.max(F.struct("range", "before")).alias("cut"))
    cut = checkpointed(cut.select(F.col("source").alias("_source"), "cut.range", "cut.before"))

    inside = ranked.withColumnRenamed("range", "_range")
    inside = _join_sources(inside.drop("_source"), cut).where("_range = range")
    place = ["rank", *_drawn_by(sizes)]
    earlier = Window.partitionBy("source").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    # A row is taken when that brings the sum nearer to what is wanted.
    near = inside.withColumn("middle", F.col("before") + F.sum("size").over(earlier) - F.col("size") / 2)
    last = near.where("middle <= wanted").groupBy("source").agg(F.max(F.struct(*place)).alias("last"))
    last = last.select(F.col("source").alias("_last_source"), "last")
    lowest = cut.select(F.col("_source").alias("_cut_source"), F.col("range").alias("cut_range"))
    return checkpointed(
        sources.join(lowest, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("_last_source")), "left")
        .select("source", "source_size", "target", "level", "max_copies", "cut_range", "last"))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join a table with one row per source, broadcast while it is known to be small."""
    small = sources.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(sources) if small else sources, rows["source"].eqNullSafe(sources["_source"]))


def mix_copies(sizes: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row."""
    ranked = _ranked(_join_sources(sizes, plan.withColumnRenamed("source", "_source")), seed)
    # Structs are compared field by field, null first, as in the plan's order.
    inside = F.struct("rank", *_drawn_by(sizes)) <= F.col("last")
    sampled = F.coalesce((F.col("range") < F.col("cut_range")) | inside, F.lit(False))
    copies = F.col("whole") + sampled.cast("long")
    return ranked.withColumn("copies", copies).select(*sizes.columns, "source_size", "target", "copies")


def _keys() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
            F.xxhash64(F.col("text").cast("string")).alias("text_hash")]


def document_sizes(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    ship_package(docs.sparkSession)
    given = [] if weight is None else [weight.cast("double").alias("weight")]
    return docs.select(*_keys(), word_count(F.col("text").cast("string")).alias("size"), *given)


def mixed_documents(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, or left out; columns unchanged.

    ``weight``, computed from the columns of ``docs``, says which documents of a source are taken more often.
    """
    plan = sampling_plan(checkpointed(document_sizes(docs, weight)))
    given = [] if weight is None else [weight.cast("double").alias("weight")]
    keys = docs.select(*_keys(), *given, F.struct(*docs.columns).alias("row"))
    taken = mix_copies(keys, plan).where("copies > 0")
    rows = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document; within a source, longer texts are taken more often."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = checkpointed(document_sizes(docs, F.log2(F.length("text") + 2)))
    mix = mix_copies(sizes, sampling_plan(sizes))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
