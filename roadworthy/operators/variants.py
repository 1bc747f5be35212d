"""Spelling-variant clusters and their connected families.

``key_clusters`` groups the distinct values of a column by a key expression
(a token fingerprint or a bigram key) and proposes the most frequent value of
each key as canonical. Work runs on distinct (value, count) pairs, so the raw
rows are reduced map-side before any key is computed.

``connected_families`` links values that share any key and labels each
connected component with its smallest value by iterated min-label
propagation over the bipartite value-key graph: two joins and two grouped
minimums per round, until no label changes. Labels are checkpointed to the
shared checkpoint folder every round so the lineage stays short and a lost
executor recomputes one round, not all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.text import is_blank


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(value, n) for the non-blank values of ``column``; values compare exactly."""
    return df.where(~is_blank(column)).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def key_clusters(counts: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    """Values whose key is shared by two or more distinct values: key, value, n, canonical.

    canonical is the key's value with the largest n, ties to the smallest value.
    """
    keyed = counts.withColumn("key", key(F.col("value")))
    per_key = keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("_values"),
        F.min_by(F.col("value"), F.struct((-F.col("n")).alias("_m"), F.col("value").alias("_v"))).alias("canonical"),
    )
    return (
        keyed.join(per_key.where(F.col("_values") >= 2), "key")
        .select("key", "value", F.col("n").cast("bigint").alias("n"), "canonical")
    )


def connected_families(links: DataFrame) -> DataFrame:
    """Connected components of a value-key graph given as (value, link) edges.

    Returns (value, family) where family is the smallest value of its component.
    """
    edges = links.select("value", "link").distinct().checkpoint()
    labels = edges.select("value").distinct().select("value", F.col("value").alias("label")).checkpoint()
    while True:
        link_labels = edges.join(labels, "value").groupBy("link").agg(F.min("label").alias("label"))
        new = edges.join(link_labels, "link").groupBy("value").agg(F.min("label").alias("label")).checkpoint()
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), "value")
            .where(F.col("label") != F.col("_old"))
            .count()
        )
        labels = new
        if changed == 0:
            return labels.select("value", F.col("label").alias("family"))
