"""Row-order lags over very long, skewed series without one task per series.

A lag "k rows earlier within a district, in a given order" is a window
function partitioned by the district.  That puts a whole district in one task,
and one district may hold a large share of all forecast rows.  Here the series
are cut into contiguous, evenly sized segments instead, in one linear plan:

1. Range-partition on (key, order...) and sort within partitions.  The range
   bounds are sampled over the whole composite key, so a hot district is split
   across many partitions while every partition holds one contiguous slice of
   each district's order.
2. Number rows inside each (key, partition) segment and take the lags there,
   with a window partitioned by (key, partition): every window group is at most
   one range partition.
3. Aggregate per key.  Pairs inside segments feed Spark's mergeable co-moment
   aggregates (partial aggregation, so a hot key is pre-reduced per task).
   Only the first ``max(lags)`` rows of a segment look back across a segment
   edge; the first and last ``max(lags)`` rows of every segment travel to the
   key's aggregate as a small array (at most 2*max(lags) per segment, and a key
   has at most one segment per partition).  Sorted by (segment, index) those
   edge rows are contiguous wherever a head looks back, so the crossing pairs
   are read off the array and their co-moments are merged exactly with the
   in-segment ones.

The data is shuffled by range once and by segment once, and nothing is
computed twice, so the range bounds are sampled once per query.

Row numbers and running sums per group (``running_totals``) use the same
slicing, but need two branches over the sliced rows (in-slice sums and the
per-slice offsets), so the sliced table is written once and both read it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelskill.functions import correlation_from, pearson
from panelskill.storage import written


def _unique(cols: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


def lag_name(value: str, k: int) -> str:
    return f"{value}_lag{k}"


def pair_moments(x: str, y: str) -> Column:
    """Count, means, co-moments and extremes over rows where both columns are non-NULL."""
    cx, cy = F.col(x), F.col(y)
    both = cx.isNotNull() & cy.isNotNull()
    return F.struct(
        F.regr_count(cy, cx).alias("n"), F.regr_avgx(cy, cx).alias("mx"), F.regr_avgy(cy, cx).alias("my"),
        F.regr_sxx(cy, cx).alias("sxx"), F.regr_syy(cy, cx).alias("syy"), F.regr_sxy(cy, cx).alias("sxy"),
        F.min(F.when(both, cx)).alias("x_low"), F.max(F.when(both, cx)).alias("x_high"),
        F.min(F.when(both, cy)).alias("y_low"), F.max(F.when(both, cy)).alias("y_high"),
    )


def _array_means(pairs: Column) -> Column:
    """Count and means of an array of (x, y) structs."""
    nd = F.size(pairs).cast("double")
    return F.struct(
        F.size(pairs).cast("long").alias("n"),
        F.try_divide(F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["x"]), nd).alias("mx"),
        F.try_divide(F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["y"]), nd).alias("my"),
    )


def _array_moments(pairs: Column, means: Column) -> Column:
    """Second pass: what ``pair_moments`` gives, about the means computed by ``_array_means``."""
    mx, my = means["mx"], means["my"]
    return F.struct(
        means["n"].alias("n"), mx.alias("mx"), my.alias("my"),
        F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["x"] - mx) * (p["x"] - mx)).alias("sxx"),
        F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["y"] - my) * (p["y"] - my)).alias("syy"),
        F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["x"] - mx) * (p["y"] - my)).alias("sxy"),
        F.array_min(pairs["x"]).alias("x_low"), F.array_max(pairs["x"]).alias("x_high"),
        F.array_min(pairs["y"]).alias("y_low"), F.array_max(pairs["y"]).alias("y_high"),
    )


def _joined_moments(a: Column, b: Column) -> Column:
    """Moments of the union of two pair sets: co-moments add with the between-set term d_x d_y n_a n_b / n, exactly."""
    na, nb = a["n"].cast("double"), b["n"].cast("double")
    dx, dy = b["mx"] - a["mx"], b["my"] - a["my"]
    share = nb / (na + nb)
    both = F.struct(
        (a["n"] + b["n"]).alias("n"), (a["mx"] + dx * share).alias("mx"), (a["my"] + dy * share).alias("my"),
        (a["sxx"] + b["sxx"] + dx * dx * na * share).alias("sxx"),
        (a["syy"] + b["syy"] + dy * dy * na * share).alias("syy"),
        (a["sxy"] + b["sxy"] + dx * dy * na * share).alias("sxy"),
        *[f(a[name], b[name]).alias(name) for name, f in
          (("x_low", F.least), ("x_high", F.greatest), ("y_low", F.least), ("y_high", F.greatest))],
    )
    return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(both)


def _correlation(m: Column) -> Column:
    """Pearson correlation from moments; NULL without two pairs or for a constant side.

    Whether a side is constant is decided by its extremes: the means of a
    constant fraction may round differently in two sets, which would leave a
    variance above 0.
    """
    return correlation_from(m["sxx"], m["syy"], m["sxy"], (m["x_low"] < m["x_high"]) & (m["y_low"] < m["y_high"]))


def _lagged_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, carry: str, lags: Sequence[int],
    num_partitions: int | None,
) -> DataFrame:
    """Rows cut into contiguous segments (``_part``) with lags inside them; ``_edge`` marks their first and last rows."""
    maxk = max(lags)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordering: list[Column] = [F.col(c).asc_nulls_last() for c in [*keys, *order]]

    # Contiguous, balanced slices of every series (an explicit partition
    # count, so adaptive execution keeps the slices as cut).
    tagged = (
        df.select(*_unique([*keys, *order, value, carry]))
        .repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )

    # In-segment numbering and lags; each window group is one slice.
    seg = Window.partitionBy(*keys, "_part").orderBy("_rid")
    seg_all = seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = tagged.select(
        *keys, value, carry, "_part",
        F.row_number().over(seg).alias("_i"),
        F.count(F.lit(1)).over(seg_all).alias("_n"),
        *[F.lag(value, k).over(seg).alias(lag_name(value, k)) for k in lags],
    )
    is_edge = (F.col("_i") <= maxk) | (F.col("_i") > F.col("_n") - maxk)
    return local.withColumn(
        "_edge", F.when(is_edge, F.struct(F.col("_part").alias("p"), F.col("_i").alias("i"),
                                          F.col(value).alias("v"), F.col(carry).alias("c")))
    )


def _with_lagged_correlations(per_key: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Add ``r{k}`` from the moments inside segments (``_m{k}``) and the edge rows of all segments in order (``_edges``)."""
    # Each step below reads the previous step's columns, so no large
    # expression is repeated inside another.
    e = F.col("_edges")
    crossing = {}
    for k in lags:
        # pairs whose lag crosses a segment edge: head rows (index <= k) paired
        # with the edge row k places earlier in the sorted edge array.
        pairs = F.filter(
            F.transform(
                F.sequence(F.lit(k), F.greatest(F.size(e) - 1, F.lit(k))),
                lambda j: F.when((j < F.size(e)) & (e[j]["i"] <= k),
                                 F.struct(e[j - k]["v"].alias("x"), e[j]["c"].alias("y"))),
            ),
            lambda p: p.isNotNull() & p["x"].isNotNull() & p["y"].isNotNull(),
        )
        crossing[f"_x{k}"] = pairs
    step = per_key.withColumns(crossing)
    step = step.withColumns({f"_b{k}": _array_means(F.col(f"_x{k}")) for k in lags})
    step = step.withColumns({f"_c{k}": _array_moments(F.col(f"_x{k}"), F.col(f"_b{k}")) for k in lags})
    step = step.withColumns({f"_a{k}": _joined_moments(F.col(f"_m{k}"), F.col(f"_c{k}")) for k in lags})
    return step.withColumns({f"r{k}": _correlation(F.col(f"_a{k}")) for k in lags})


def lagged_correlations(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    carry: str,
    lags: Sequence[int] = (1, 2),
    num_partitions: int | None = None,
) -> DataFrame:
    """Per ``keys`` group: Pearson correlation of ``carry`` with ``value`` in the same row
    (``r0``) and with ``value`` k rows earlier (``r{k}``), over complete pairs.

    Lags count rows of each group in ``order`` (ascending, NULLs last); rows
    equal in every order column must be interchangeable, so ``order`` should
    include ``value`` and ``carry``.
    """
    rows = _lagged_segments(df, keys, order, value, carry, lags, num_partitions)
    per_key = rows.groupBy(*keys).agg(
        pearson(value, carry).alias("r0"),
        *[pair_moments(lag_name(value, k), carry).alias(f"_m{k}") for k in lags],
        F.sort_array(F.collect_list("_edge")).alias("_edges"),
    )
    return _with_lagged_correlations(per_key, lags).select(*keys, "r0", *[f"r{k}" for k in lags])


def segment_summaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, carry: str, lags: Sequence[int] = (1, 2),
) -> DataFrame:
    """What :func:`lagged_correlations` needs to know of each ``keys`` group, to be stored and merged later.

    A group is a stretch of a longer series, such as one month of it.  It has
    a row for each slice it was cut into: moments inside the slice, and its
    first and last rows.
    """
    rows = _lagged_segments(df, keys, order, value, carry, lags, None)
    return rows.groupBy(*keys, "_part").agg(
        pair_moments(value, carry).alias("_m0"),
        *[pair_moments(lag_name(value, k), carry).alias(f"_m{k}") for k in lags],
        F.sort_array(F.collect_list("_edge")).alias("_edges"),
    )


def merged_correlations(summaries: DataFrame, keys: Sequence[str], order: Sequence[str], lags: Sequence[int] = (1, 2)) -> DataFrame:
    """:func:`lagged_correlations` of whole series, from :func:`segment_summaries` of their stretches in ``order``."""
    names = ["_m0", *[f"_m{k}" for k in lags]]
    in_order = F.sort_array(F.collect_list(F.struct(*order, "_part", *names, "_edges")))
    series = summaries.groupBy(*keys).agg(in_order.alias("_s"))

    def total(name: str) -> Column:
        moments = F.col("_s")[name]
        return F.aggregate(F.slice(moments, F.lit(2), F.size(moments)), moments[0], _joined_moments)

    per_key = series.select(*keys, *[total(name).alias(name) for name in names], F.flatten(F.col("_s")["_edges"]).alias("_edges"))
    return _with_lagged_correlations(per_key, lags).select(*keys, _correlation(F.col("_m0")).alias("r0"), *[f"r{k}" for k in lags])


def global_row_number(
    df: DataFrame, ordering: Sequence[Column], name: str = "row_number", num_partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..n in ``ordering`` without moving them to one task.

    A window with no partition would gather every row in a single task; this
    is the running row count of one group (no keys) over range slices.
    ``ordering`` should be total (break ties with a key) for the numbers to be
    repeatable.
    """
    numbered = running_totals(df, [], ordering, {name: F.lit(1)}, num_partitions)
    return numbered.withColumn(name, F.col(name).cast("long"))


SLICE, SLICE_POS = "_slice", "_slice_pos"


def range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """``df`` with ``_slice`` and ``_slice_pos``: contiguous, balanced slices of every group.

    Rows are range-partitioned and sorted on (keys, order), so a hot group
    spans many partitions and each partition holds one contiguous slice of
    it; ``_slice`` is the partition and ``_slice_pos`` increases along the
    order inside it.  The table is written once, to shared storage: a
    recomputation could sample other range bounds and cut different slices,
    and every plan that sums over the slices must see the same ones.
    ``order`` takes column names (ascending, NULLs last) or sort expressions.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_last() for c in keys]
    ordering += [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    return written(
        df.repartitionByRange(n, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(SLICE, F.spark_partition_id())
        .withColumn(SLICE_POS, F.monotonically_increasing_id()),
        "slices",
    )


def sliced_running_totals(sliced: DataFrame, keys: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Running sums of ``totals`` per group over rows that carry ``range_slices`` columns.

    Rows may have been joined or given new columns since slicing, as long as
    each keeps its slice columns.  Sums inside a slice are a window over that
    slice only; a slice's offset is the total of the same group's earlier
    slices, from a per-slice table of at most (groups + partitions) rows.
    The slice columns are kept, so further totals can reuse the slices.
    """
    keys = list(keys)
    names = list(totals)
    valued = sliced.withColumns({f"_v_{name}": c for name, c in totals.items()})
    in_slice = Window.partitionBy(*keys, SLICE).orderBy(SLICE_POS).rowsBetween(Window.unboundedPreceding, 0)
    local = valued.withColumns({f"_r_{name}": F.sum(f"_v_{name}").over(in_slice) for name in names})

    sums = valued.groupBy(*keys, SLICE).agg(*[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in names])
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(SLICE).alias("_k_slice"),
        *[F.coalesce(F.sum(f"_s_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}") for name in names],
    )
    cond = [local[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys] + [local[SLICE] == offsets["_k_slice"]]
    out = local.join(offsets, cond).withColumns({name: F.col(f"_o_{name}") + F.col(f"_r_{name}") for name in names})
    helper = [c for c in out.columns if c.startswith(("_v_", "_r_", "_o_", "_k_"))]
    return out.drop(*helper)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    totals: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Per ``keys`` group: inclusive running sums of ``totals`` in ``order``, as new columns.

    ``F.lit(1)`` gives the row number within the group.  A window partitioned
    by the group would sort a whole group in one task; here the groups are cut
    into range slices (``range_slices``) and summed slice by slice
    (``sliced_running_totals``).  Rows tied on every ``order`` column are
    numbered in an arbitrary order, so ``order`` should separate rows whose
    numbers matter.  NULL keys form their own group; with no ``keys`` the
    whole table is one group.
    """
    sliced = range_slices(df, keys, order, num_partitions)
    return sliced_running_totals(sliced, keys, totals).drop(SLICE, SLICE_POS)


def rows_with_lags(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, lags: Sequence[int]) -> DataFrame:
    """``df`` with the ``value`` of k rows earlier in each group, for every k in ``lags``.

    A lag is a join on the row's number, which no two rows of a group share, so
    a large group spreads over all tasks.
    """
    keys = list(keys)
    numbered = running_totals(df, keys, order, {"_n": F.lit(1)})
    out = numbered
    for k in lags:
        earlier = numbered.select(*keys, (F.col("_n") + k).alias("_n"), F.col(value).alias(lag_name(value, k)))
        out = out.join(earlier, [*keys, "_n"], "left")
    return out.drop("_n")


def strict_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] | None,
    value: str,
    name: str,
    where: Column | None = None,
) -> DataFrame:
    """Per group, running sum of ``value`` in ``order`` over rows where ``where`` holds.

    Strict: NULL from the first counted NULL value on, as a cumulative sum of
    a series with a gap is undefined from the gap on.  With ``order`` None the
    rows must carry ``range_slices`` columns, and the sum follows those slices.
    """
    include = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    v = F.col(value)
    total, nulls = f"_sum_{name}", f"_nulls_{name}"
    totals = {
        total: F.when(include, F.coalesce(v.cast("double"), F.lit(0.0))).otherwise(F.lit(0.0)),
        nulls: F.when(include & v.isNull(), 1).otherwise(0),
    }
    if order is None:
        summed = sliced_running_totals(df, keys, totals)
    else:
        summed = running_totals(df, keys, order, totals)
    return summed.withColumn(name, F.when(F.col(nulls) == 0, F.col(total))).drop(total, nulls)
