"""Finding spelling variants of makes and models and proposing edits for them.

The edit list is made by hand; these jobs propose what it could contain. Raw
make and model values are clustered by a token fingerprint (case, accents,
punctuation and word order ignored) and by a character-bigram key (spaces
ignored too). Nothing here changes the data: a key collision can merge two
different models, so proposals are for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.keys import bigram_key, fingerprint_key
from roadworthy.operators.variants import connected_families, key_clusters, value_counts
from roadworthy.plans.inputs import edit_list, raw_rows
from roadworthy.session import checkpoint_root


def fingerprint_clusters_of(raw: DataFrame, column: str) -> DataFrame:
    return key_clusters(value_counts(raw, column), fingerprint_key)


def ngram_clusters_of(raw: DataFrame, column: str) -> DataFrame:
    return key_clusters(value_counts(raw, column), bigram_key)


def fingerprint_clusters_make(spark: SparkSession, folder: str) -> DataFrame:
    """Make spellings sharing a token fingerprint, with counts and a suggested canonical."""
    return fingerprint_clusters_of(raw_rows(spark, folder), "make")


def fingerprint_clusters_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model spellings sharing a token fingerprint, ignoring the make."""
    return fingerprint_clusters_of(raw_rows(spark, folder), "model")


def ngram_clusters_make(spark: SparkSession, folder: str) -> DataFrame:
    """Make spellings sharing a character-bigram key."""
    return ngram_clusters_of(raw_rows(spark, folder), "make")


def ngram_clusters_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model spellings sharing a character-bigram key, ignoring the make."""
    return ngram_clusters_of(raw_rows(spark, folder), "model")


def variant_families_of(raw: DataFrame, column: str = "make") -> DataFrame:
    """Values linked by a shared fingerprint or bigram key, grouped transitively."""
    counts = value_counts(raw, column)
    links = counts.select(
        "value",
        F.explode(
            F.array(
                F.concat(F.lit("f:"), fingerprint_key(F.col("value"))),
                F.concat(F.lit("b:"), bigram_key(F.col("value"))),
            )
        ).alias("link"),
    )
    families = connected_families(links)
    sized = families.join(
        families.groupBy("family").agg(F.count(F.lit(1)).alias("family_size")), "family"
    ).where(F.col("family_size") >= 2)
    return sized.join(counts, "value").select("value", "family", "family_size", F.col("n").cast("bigint").alias("n"))


def variant_families(spark: SparkSession, folder: str) -> DataFrame:
    """Families of make spellings linked by either key, with family size and row counts."""
    checkpoint_root(spark)
    return variant_families_of(raw_rows(spark, folder), "make")


def propose_value_edits_of(raw: DataFrame) -> DataFrame:
    """Cluster rows whose value differs from its canonical, shaped like the edit list."""

    def proposals(clusters: DataFrame, step: int, column: str) -> DataFrame:
        return clusters.where(F.col("value") != F.col("canonical")).select(
            F.lit(step).cast("int").alias("step"),
            F.lit(column).alias("column_name"),
            F.col("value").alias("from_value"),
            F.col("canonical").alias("to_value"),
            "n",
        )

    step2 = proposals(fingerprint_clusters_of(raw, "make"), 2, "make")
    step3 = proposals(ngram_clusters_of(raw, "make"), 3, "make").join(
        step2.select("from_value"), "from_value", "left_anti"
    )
    step5 = proposals(fingerprint_clusters_of(raw, "model"), 5, "model")
    cols = ["step", "column_name", "from_value", "to_value", "n"]
    return step2.select(cols).unionByName(step3.select(cols)).unionByName(step5.select(cols))


def propose_value_edits(spark: SparkSession, folder: str) -> DataFrame:
    """A proposed edit list from the variant clusters, for review; nothing is applied."""
    return propose_value_edits_of(raw_rows(spark, folder))


def unedited_variants_of(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Fingerprint-cluster values, not canonical, that no edit of their column covers."""
    parts = []
    for column in ("make", "model"):
        covered = edits.where(F.col("column_name") == column).select(F.col("from_value").alias("value")).distinct()
        kept = (
            fingerprint_clusters_of(raw, column)
            .where(F.col("value") != F.col("canonical"))
            .join(covered, "value", "left_anti")
        )
        parts.append(kept.select(F.lit(column).alias("column_name"), "key", "value", "n", "canonical"))
    return parts[0].unionByName(parts[1])


def unedited_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Make and model spellings that cluster with another but that no edit covers."""
    return unedited_variants_of(raw_rows(spark, folder), edit_list(spark, folder))


# ------------------------------------------ SQL stating each result (DuckDB)

def _fingerprint_sql(v: str) -> str:
    cleaned = f"regexp_replace(strip_accents(lower({v})), '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')"
    return (
        f"array_to_string(list_sort(list_distinct(list_filter(string_split_regex({cleaned}, '\\s+'), lambda t: t <> ''))), ' ')"
    )


def _bigram_sql(v: str) -> str:
    s = f"regexp_replace(strip_accents(lower({v})), '[^\\p{{L}}\\p{{N}}]', '', 'g')"
    return (
        f"CASE WHEN length({s}) < 2 THEN {s} ELSE array_to_string(list_sort(list_distinct("
        f"list_transform(range(1, length({s})), lambda i: substring({s}, i, 2)))), '') END"
    )


def _clusters_sql(column: str, key_sql) -> str:
    return f"""WITH c AS (SELECT {column} AS value, count(*) AS n FROM inspection_rows
           WHERE {column} IS NOT NULL AND {column} <> '' GROUP BY 1),
k AS (SELECT *, {key_sql('value')} AS key FROM c),
g AS (SELECT key, count(*) AS values_, arg_min(value, (-n, value)) AS canonical FROM k GROUP BY key)
SELECT k.key, k.value, CAST(k.n AS BIGINT) AS n, g.canonical FROM k JOIN g ON k.key = g.key WHERE g.values_ >= 2"""


FINGERPRINT_CLUSTERS_MAKE_SQL = _clusters_sql("make", _fingerprint_sql)
FINGERPRINT_CLUSTERS_MODEL_SQL = _clusters_sql("model", _fingerprint_sql)
NGRAM_CLUSTERS_MAKE_SQL = _clusters_sql("make", _bigram_sql)
NGRAM_CLUSTERS_MODEL_SQL = _clusters_sql("model", _bigram_sql)

PROPOSE_VALUE_EDITS_SQL = f"""WITH s2 AS (SELECT 2 AS step, 'make' AS column_name, value AS from_value, canonical AS to_value, n
            FROM ({FINGERPRINT_CLUSTERS_MAKE_SQL}) WHERE value <> canonical),
s3 AS (SELECT 3, 'make', value, canonical, n FROM ({NGRAM_CLUSTERS_MAKE_SQL})
       WHERE value <> canonical AND value NOT IN (SELECT from_value FROM s2)),
s5 AS (SELECT 5, 'model', value, canonical, n FROM ({FINGERPRINT_CLUSTERS_MODEL_SQL}) WHERE value <> canonical)
SELECT CAST(step AS INTEGER) AS step, column_name, from_value, to_value, n FROM (SELECT * FROM s2 UNION ALL SELECT * FROM s3 UNION ALL SELECT * FROM s5)"""

UNEDITED_VARIANTS_SQL = f"""SELECT 'make' AS column_name, key, value, n, canonical FROM ({FINGERPRINT_CLUSTERS_MAKE_SQL})
WHERE value <> canonical AND value NOT IN (SELECT from_value FROM value_edits WHERE column_name = 'make')
UNION ALL
SELECT 'model', key, value, n, canonical FROM ({FINGERPRINT_CLUSTERS_MODEL_SQL})
WHERE value <> canonical AND value NOT IN (SELECT from_value FROM value_edits WHERE column_name = 'model')"""
