"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelskill.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's smallest node.

    Links are rewired in turns until each component is a star around its
    smallest node.  A turn first ties every node's larger neighbours to its
    smallest neighbour, then its smaller neighbours and itself.  The smallest
    neighbour is found by partial sums, so a node with very many links is
    never gathered in one task.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = _stored(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tied(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = _tied(large)
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b")))
        links, after = _stored(small.where("a <> b").distinct())
        if after == state:
            break
        state = after
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", F.col("b").alias("root")))


def _tied(links: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of a node ``a`` and its neighbours ``b``."""
    low = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_low"))
    return links.join(low, F.col("a") == F.col("_a")).select("a", "b", F.least("a", "_low").alias("low"))


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    stored = checkpointed(links)
    mark = F.xxhash64("a", "b")
    sums = stored.agg(F.count("*"), F.bit_xor(mark), F.sum(F.shiftright(mark, 20)))
    return stored, tuple(sums.first())
