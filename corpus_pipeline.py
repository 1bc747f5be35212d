"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``; ``run`` writes the
result of every stage as Parquet before the next one reads it, so a lost executor never repeats earlier ones.
A stage begins by deleting the intermediate tables that the stages before it left, but for those that its
``docs`` still read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from roadworthy.llm.byte_filters import keep_likely_good
from roadworthy.llm.byte_pairs import read_vocabulary
from roadworthy.llm.exact_copies import drop_copies
from roadworthy.llm.near_copies import keep_one_of_each
from roadworthy.llm.packing import pack_documents
from roadworthy.llm.quality_ratio import keep_good
from roadworthy.llm.storage import delete_written, stored, written
from roadworthy.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
left_over: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Has a stage delete what earlier ones left, and note what it leaves itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        left_over[:] = delete_written(left_over, docs)
        before = set(written)
        kept = stage(spark, docs, folder)
        left_over.extend(path for path in written if path not in before)
        return kept

    return run_stage


@tidy
def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short, repetitive, or unlike trusted text."""
    return keep_good(docs)


@tidy
def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, trained on the labels in ``folder``, takes for bad ones."""
    return keep_likely_good(docs, folder)


@tidy
def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_copies(docs)


@tidy
def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of each group of nearly equal texts."""
    return keep_one_of_each(docs)


@tidy
def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenises what is left and gives each piece its place in a training sequence."""
    return pack_documents(docs.select("doc_id", "text"), read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace("_", "-"))
    return docs
