"""Likely forecast districts for names in the other sources that match none.

Names are compared by the three-letter pieces they share.  District names are made
of few syllables, so common pieces lead from every name to most others and a table
of all pairs that share one would be far larger than the names.  Instead names
and keys are dealt out in blocks, every block of names meets every block of keys in
a task, and only each name's best key leaves it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill import storage
from panelskill.functions import district_key, typeless_key
from panelskill.sources import tables
from panelskill.storage import checkpointed

# About so many names and keys meet in a task at once.
NAMES_AT_ONCE, KEYS_AT_ONCE = 8192, 2048


def clean_name(name: Column | str) -> Column:
    """Upper case, parts joined by single underscores, without the unit's type."""
    return typeless_key(F.regexp_replace(F.trim(F.regexp_replace(F.upper(name), r"\s", " ")), r"[ _]+", "_"))


def source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The different clean names of each source other than the forecasts: source, name."""
    parts = {
        "history": (tables.DISTRICT_HISTORY, ("province", "district")),
        "clusters": (tables.DISTRICT_CLUSTERS, ("District",)),
        "boundaries": (tables.DISTRICT_BOUNDARIES, ("NAME_En", "VARNAME", "ENGTYPE")),
    }
    names = None
    for source, (table, columns) in parts.items():
        own = tables.read_table(spark, data_dir, table).select(F.lit(source).alias("source"), clean_name(F.concat_ws("_", *columns)).alias("name"))
        names = own if names is None else names.union(own)
    return names.distinct()


def _pieces(name: str) -> set[str]:
    edged = f"_{name}_"
    return {edged[at:at + 3] for at in range(len(edged) - 2)}


def best_of_block(names: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """Each name's most alike key among ``keys``, with the similarity's negative; no row for a name that shares no piece with any."""
    in_order = sorted(keys["key"])
    pieces = [_pieces(key) for key in in_order]
    row_of = {piece: row for row, piece in enumerate(set().union(*pieces))}
    has = np.zeros((len(row_of), len(in_order)), np.uint8)
    for column, of_key in enumerate(pieces):
        has[[row_of[piece] for piece in of_key], column] = 1
    sizes, found = np.array([len(of_key) for of_key in pieces]), []
    for source, name in zip(names["source"], names["name"]):
        own = _pieces(name)
        rows = [row_of[piece] for piece in own if piece in row_of]
        if rows:
            both = has[rows].sum(axis=0, dtype=np.int32)
            similarity = both / (len(own) + sizes - both)
            best = int(similarity.argmax())
            found.append((source, name, -similarity[best], in_order[best]))
    return pd.DataFrame(found, columns=["source", "name", "minus", "suggestion"])


def most_alike(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """For every (source, name): the candidate (source, key) that shares the largest part of both names' pieces.

    Returns source, name, suggestion, similarity; equals go to the key that
    sorts first, and a name that shares no piece with any gets NULL and 0.
    """
    storage.ship_package(names.sparkSession)

    def blocks(rows: DataFrame, at_once: int, name: str) -> DataFrame:
        return rows.groupBy("source").agg(F.ceil(F.count("*") / at_once).alias(name))

    def block(column: str, n: str) -> Column:
        return F.pmod(F.xxhash64(column), F.col(n))

    def each(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    sizes = blocks(names, NAMES_AT_ONCE, "n_names").join(blocks(candidates, KEYS_AT_ONCE, "n_keys"), "source")
    asked = names.join(sizes, "source").select("source", "name", block("name", "n_names").alias("of_names"), each("n_keys").alias("of_keys"))
    held = candidates.join(sizes, "source").select("source", "key", each("n_names").alias("of_names"), block("key", "n_keys").alias("of_keys"))
    meeting = ("source", "of_names", "of_keys")
    found = asked.groupBy(*meeting).cogroup(held.groupBy(*meeting)).applyInPandas(
        best_of_block, "source string, name string, minus double, suggestion string")
    best = found.groupBy("source", "name").agg(F.min(F.struct("minus", "suggestion")).alias("best"))
    best = best.select("source", "name", "best.suggestion", (-F.col("best.minus")).alias("similarity"))
    return names.join(best, ["source", "name"], "left").fillna(0.0, ["similarity"])


def district_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest unused forecast district for every name of another source that is no forecast district."""
    # Stored first, so that each stored spelling is cleaned once and not in every forecast row.
    forecasts = checkpointed(tables.read_table(spark, data_dir, tables.FORECASTS).where("fcode is not null").select("fcode").distinct())
    keys = checkpointed(forecasts.select(clean_name(district_key("fcode")).alias("key")).distinct())
    names = checkpointed(source_names(spark, data_dir))
    free = keys.select(F.explode(F.array(*map(F.lit, ("history", "clusters", "boundaries")))).alias("source"), "key")
    free = free.join(names.withColumnRenamed("name", "key"), ["source", "key"], "left_anti")
    unknown = names.join(keys.withColumnRenamed("key", "name"), "name", "left_anti").select("source", "name")
    return most_alike(unknown, free).select("source", "name", "suggestion", "similarity")


DISTRICT_KEY_SUGGESTIONS_SQL = r"""
WITH raw AS (
  SELECT 'history' AS source, province || '_' || district AS name FROM district_history
  UNION SELECT 'clusters', District FROM district_clusters
  UNION SELECT 'boundaries', NAME_En || '_' || VARNAME || '_' || ENGTYPE FROM district_boundaries
  UNION SELECT 'forecasts', replace(fcode, 'ED_', '') FROM forecasts WHERE fcode IS NOT NULL
),
tidy AS (
  SELECT source, regexp_replace(trim(regexp_replace(upper(name), '\s', ' ', 'g')), '[ _]+', '_', 'g') AS name FROM raw
),
named AS (
  SELECT DISTINCT source, replace(replace(replace(replace(name, '_DISTRICT', ''), '_CITY', ''), '_URBAN', ''), '_TOWN', '') AS name
  FROM tidy
),
known AS (SELECT name AS key FROM named WHERE source = 'forecasts'),
unknown AS (SELECT * FROM named WHERE source <> 'forecasts' AND name NOT IN (SELECT key FROM known)),
free AS (
  SELECT s.source, key FROM (SELECT DISTINCT source FROM named WHERE source <> 'forecasts') s, known
  WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.source = s.source AND n.name = key)
),
a AS (SELECT DISTINCT source, name, substr('_' || name || '_', i, 3) AS g FROM unknown, range(1, 200) t(i) WHERE i <= length(name)),
b AS (SELECT DISTINCT source, key, substr('_' || key || '_', i, 3) AS g FROM free, range(1, 200) t(i) WHERE i <= length(key)),
na AS (SELECT source, name, count(*) AS n FROM a GROUP BY ALL),
nb AS (SELECT source, key, count(*) AS n FROM b GROUP BY ALL),
shared AS (SELECT a.source, name, key, count(*) AS c FROM a JOIN b ON a.source = b.source AND a.g = b.g GROUP BY ALL),
scored AS (
  SELECT source, name, key, c / (na.n + nb.n - c) AS similarity FROM shared JOIN na USING (source, name) JOIN nb USING (source, key)
),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY source, name ORDER BY similarity DESC, key) = 1)
SELECT u.source, u.name, best.key AS suggestion, coalesce(similarity, 0.0) AS similarity
FROM unknown u LEFT JOIN best ON best.source = u.source AND best.name = u.name
"""
