"""Dense, ordered ids without a single-partition sort.

A global ``row_number()`` would move every row into one task, and
``monotonically_increasing_id`` is neither dense nor stable. ``dense_ids``
instead splits the rows into ordered buckets (any columns whose lexicographic
order agrees with the wanted order), numbers rows within each bucket with a
partitioned window, and adds the bucket's offset: the running sum of the
counts of the buckets before it. Only the small bucket-count table is ordered
globally; it holds one row per bucket, so with buckets of up to ``2**16``
keys it has about 1.5 million rows for 100 billion keys, still one quick
sort, while each window task holds at most one bucket.

Ids depend only on the data and the order columns, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadworthy.functions.text import col_of

# Values per bucket of an ordered numeric column.
DEFAULT_BUCKET_SIZE = 1 << 16


def dense_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    buckets: Sequence[Column],
    start: int | DataFrame = 0,
) -> DataFrame:
    """Adds ``id_col`` = start + 1..N in ``order_by`` order as the first column.

    ``buckets`` are non-NULL expressions, non-decreasing in ``order_by`` order;
    rows equal in ``order_by`` may take their ids in either order. ``start`` is
    a number or a one-row, one-column DataFrame (such as the largest stored
    id), which is then computed in the same job.
    """
    names = [f"_bucket{i}" for i in range(len(buckets))]
    bucketed = df.withColumns(dict(zip(names, buckets)))
    within = Window.partitionBy(*names).orderBy(*[col_of(c) for c in order_by])
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    # Bucket sizes are counted where the input is read: one row per bucket and task
    # is shuffled for them, and the full rows are shuffled once, for the window.
    counts = bucketed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(F.broadcast(start.select(F.col(start.columns[0]).alias("_start"))))
        start_col = F.col("_start")
    else:
        start_col = F.lit(start)
    out = numbered.join(offsets, names).withColumn(
        id_col, (F.col("_offset") + F.col("_rn") + start_col).cast("bigint")
    )
    rest = [c for c in df.columns if c != id_col]
    return out.select(id_col, *rest)


def numeric_buckets(c: str | Column, size: int = DEFAULT_BUCKET_SIZE) -> list[Column]:
    """One bucket column for an ordered bigint column: ``c div size``."""
    return [F.floor(col_of(c) / F.lit(size))]


def surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    first_col: str = "row_id",
    tie_break: Sequence[str] = (),
    start: int | DataFrame = 0,
) -> DataFrame:
    """One row per distinct ``natural_key`` (NULL equal to NULL) with a dense id.

    Ids run in order of the smallest ``first_col`` holding the key, then
    ``tie_break``. Returns the key columns, ``id_col`` and ``_first``.
    """
    firsts = df.groupBy(*natural_key, *tie_break).agg(F.min(first_col).alias("_first"))
    return dense_ids(
        firsts,
        id_col,
        order_by=["_first", *tie_break],
        buckets=numeric_buckets("_first"),
        start=start,
    )


def matching_rows(df: DataFrame, keyed: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """The rows of ``df`` whose keys are in ``keyed`` (``left_semi``) or not (``left_anti``), NULL equal to NULL."""
    other = keyed.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(other[f"_s_{k}"])
        cond = c if cond is None else cond & c
    return df.join(other, cond, how)


def insert_or_ignore(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Stored rows plus the incoming rows whose key is not stored; stored rows win.

    Of incoming rows with the same key, the first by ``order_by`` is taken; without
    ``order_by``, ``incoming`` must already hold one row per key. NULL keys compare equal.
    """
    if order_by:
        row = F.min_by(F.struct(*incoming.columns), F.struct(*order_by)).alias("_row")
        incoming = incoming.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key]).agg(row).select("_row.*")
    cond = None
    for k in key:
        c = incoming[k].eqNullSafe(existing[k])
        cond = c if cond is None else cond & c
    new = incoming.join(existing.select(*key), cond, "left_anti")
    return existing.unionByName(new.select(*existing.columns))
