"""Aggregations: counts, failure rates, shares, concentration and distribution.

Every operator groups first and works on the grouped rows afterwards, so the
rows are shuffled once with map-side partial aggregation: a hot key (one busy
station, one dominant category) is pre-combined in each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.functions.labels import PASS_VALUE, fail_flag
from roadworthy.functions.text import col_of
from roadworthy.session import checkpoint_root


# Columns of frames that hold counted groups of rows in place of rows.
COUNTED = ["_rows", "_failed", "_passed"]


def counted_groups(df: DataFrame, keys: Sequence[str], verdict: str = "verdict", pass_value: str = PASS_VALUE) -> DataFrame:
    """One row per combination of ``keys`` with the number of its rows, failures and passes.

    ``group_counts`` and ``failure_counts`` take such a frame like the rows themselves, for any of the keys. So many tables
    can come from one pass over the rows.
    """
    fail = fail_flag(verdict, pass_value)
    return df.groupBy(*keys).agg(*[n.alias(c) for n, c in zip((F.count(F.lit(1)), F.count_if(fail), F.count_if(~fail)), COUNTED)])


def group_counts(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    rows = F.sum("_rows") if "_rows" in df.columns else F.count(F.lit(1))
    return df.groupBy(*keys).agg(rows.alias(count_col))


def failure_counts(
    df: DataFrame,
    keys: Sequence[str],
    verdict: str = "verdict",
    pass_value: str = PASS_VALUE,
) -> DataFrame:
    """Per key: n_reviews (all rows), n_failed, n_passed, n_unknown and fail_rate.

    fail_rate = failures / rows with a known verdict; NULL when none is known.
    """
    groups = df if "_rows" in df.columns else counted_groups(df, keys, verdict, pass_value)
    return (
        groups.groupBy(*keys)
        .agg(*[F.sum(c).alias(n) for c, n in zip(COUNTED, ("n_reviews", "n_failed", "n_passed"))])
        .withColumn("n_unknown", F.col("n_reviews") - F.col("n_failed") - F.col("n_passed"))
        .withColumn(
            "fail_rate",
            F.try_divide(F.col("n_failed").cast("double"), (F.col("n_failed") + F.col("n_passed")).cast("double")),
        )
    )


def min_support(df: DataFrame, count_col: str = "n_reviews", threshold: int = 1000) -> DataFrame:
    """Keeps groups with more than ``threshold`` rows."""
    return df.where(F.col(count_col) > F.lit(threshold))


def share_of_total(df: DataFrame, count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Adds ``count / sum(count)`` over the whole (aggregated) frame."""
    total = df.agg(F.sum(count_col).alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        share_col, F.try_divide(F.col(count_col).cast("double"), F.col("_total").cast("double"))
    ).drop("_total")


def gini(df: DataFrame, count_col: str) -> DataFrame:
    """Gini of the counts: (2 * sum(i * x_i) / sum(x) - (n + 1)) / n, x ascending.

    One row: gini, stations (n), rows (sum x). Runs on one row per group.
    """
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(F.col(count_col).asc())))
    agg = ranked.agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(count_col).alias("rows"),
        F.sum(F.col("_i") * F.col(count_col)).alias("_weighted"),
    )
    n = F.col("stations").cast("double")
    value = (F.lit(2.0) * F.col("_weighted").cast("double") / F.col("rows").cast("double") - (n + 1)) / n
    return agg.select(F.when(F.col("stations") > 0, value).alias("gini"), "stations", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal bins centred on the minimum.

    w = (max - min) / (bins - 1); a value goes to bin ceil((x - min) / w - 0.5),
    so bins are closed on the right; constant input is all in bin 0. One row
    per bin with lower and upper edges, empty bins included; no rows when the
    column has no value.
    """
    spark = df.sparkSession
    x = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_x"))
    bounds = x.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins - 1))
    bounds = bounds.withColumn("_w", w)
    binned = x.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("_w") == 0, F.lit(0))
        .otherwise(F.least(F.greatest(F.ceil((F.col("_x") - F.col("_lo")) / F.col("_w") - 0.5), F.lit(0)), F.lit(bins - 1)))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("stations"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_lo") + (F.col("bin") - 0.5) * F.col("_w")).alias("lower"),
            (F.col("_lo") + (F.col("bin") + 0.5) * F.col("_w")).alias("upper"),
            F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        )
    )


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float], bucket_size: int = 1 << 16) -> DataFrame:
    """Exact quantiles of one numeric column; one row ``q0, q1, ...`` (see ``grouped_quantiles``)."""
    one = df.select(F.lit(0).alias("_g"), F.col(column).alias("_x"))
    return grouped_quantiles(one, "_g", "_x", qs, bucket_size).drop("_g")


def grouped_quantiles(
    df: DataFrame, group: str, value: str, qs: Sequence[float], bucket_size: int = 1 << 16
) -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` by linear interpolation, distributed.

    The q-quantile lies at 0-based rank (n - 1) * q of the sorted values. The
    values are pre-aggregated into (group, value, count) triples and range
    partitioned on (group, value) into about distinct / ``bucket_size``
    partitions, but no more than the session's number of shuffle partitions; Spark samples the range bounds, so partitions hold about equal
    numbers of distinct values however the values are spread. The partition
    id is then an order-preserving bucket (materialised in the checkpoint
    folder, so the sampled bounds are fixed). Each triple gets its rank range
    from running sums within its bucket plus bucket offsets per group, and
    only the triples covering the wanted ranks feed the result. Returns one row per group
    with a non-NULL value: ``group, q0, q1, ...``.
    """
    checkpoint_root(df.sparkSession)
    values = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(group).alias("_g"), F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    ).checkpoint()
    distinct = values.count()
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, -(-distinct // bucket_size)))
    bucketed = (
        values.repartitionByRange(parts, "_g", "_v").withColumn("_b", F.spark_partition_id()).checkpoint()
    )
    within = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = bucketed.withColumn("_local_end", F.sum("_c").over(within))
    sizes = local.groupBy("_g", "_b").agg(F.max("_local_end").alias("_size"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_g", "_b",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy("_g")).alias("_n"),
    )
    ranked = local.join(offsets, ["_g", "_b"]).select(
        "_g", "_v", "_n",
        (F.col("_offset") + F.col("_local_end") - F.col("_c")).alias("_start"),
        (F.col("_offset") + F.col("_local_end")).alias("_end"),
    )
    aggs = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        for tag, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= rank) & (rank < F.col("_end"))
            aggs.append(F.max(F.when(hit, F.col("_v"))).cast("double").alias(f"_{tag}{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_f{i}"))
    row = ranked.groupBy("_g").agg(*aggs)
    return row.select(
        F.col("_g").alias(group),
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(f"q{i}")
            for i in range(len(qs))
        ],
    )


def column_quantiles(
    df: DataFrame, ends: dict[str, tuple[int, int, int]], qs: Sequence[float], cells: int = 1 << 12
) -> list[tuple]:
    """Exact quantiles of integer columns by linear interpolation: (column, q0, q1, ...) for each with values.

    ``ends`` gives each column's least and largest value and its number of values. Values are never stored or sorted:
    each wanted rank starts with its column's whole range, and one pass over the rows counts them in ``cells`` equal
    parts of each such range, which tells the part that holds the rank. After two or three passes for ids, six at most, a
    part is a single value.
    """
    wanted: dict[tuple[str, int], tuple[int, int, int]] = {}  # column and rank to a range and the rank within it
    places = {(c, q): (ends[c][2] - 1) * q for c in ends for q in qs if ends[c][2]}
    for (c, _), place in places.items():
        for rank in (math.floor(place), math.ceil(place)):
            wanted[c, rank] = ends[c][0], ends[c][1], rank
    while ranges := sorted({(c, low, high) for (c, _), (low, high, _) in wanted.items() if low < high}):
        widths = [-(-(high - low + 1) // cells) for _, low, high in ranges]
        # The ranges of a column don't overlap, so each of its values is counted in one cell, numbered across all ranges.
        cell = lambda i, c, low, width: F.expr(f"(`{c}` - {low}L) div {width}L") + i * cells
        found: dict[str, Column] = {}
        for i, ((c, low, high), width) in enumerate(zip(ranges, widths)):
            found[c] = (found[c] if c in found else F).when(F.col(c).between(low, high), cell(i, c, low, width))
        counts = df.select(F.explode(F.array(*found.values())).alias("cell")).where("cell is not null").groupBy("cell").count()
        by_range: dict[int, list[tuple[int, int]]] = {}
        for row in counts.orderBy("cell").collect():  # no more than ``cells`` rows for each range
            by_range.setdefault(row["cell"] // cells, []).append((row["cell"] % cells, row["count"]))
        for key, (low, high, rank) in wanted.items():
            if low < high:
                i = ranges.index((key[0], low, high))
                for cell, n in by_range[i]:
                    if rank < n:
                        start = low + cell * widths[i]
                        wanted[key] = start, min(high, start + widths[i] - 1), rank
                        break
                    rank -= n

    def quantile(c: str, q: float) -> float:
        place = places[c, q]
        below, above = (float(wanted[c, rank][0]) for rank in (math.floor(place), math.ceil(place)))
        return below + (above - below) * (place - math.floor(place))

    return [(c, *[quantile(c, q) for q in qs]) for c in ends if ends[c][2]]


def rank_rows(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based position without ties over a small (already aggregated) frame."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def label_lookup(df: DataFrame, column: str, labels: DataFrame, code_col: str = "code", label_col: str = "label", out_col: str = "label") -> DataFrame:
    """Adds the display label of ``column``; a code without a label labels itself, NULL stays NULL."""
    lab = labels.select(F.col(code_col).alias("_code"), F.col(label_col).alias("_label"))
    joined = df.join(lab, df[column] == lab["_code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_label"), col_of(column))).drop("_code", "_label")
