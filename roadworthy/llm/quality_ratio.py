"""Quality rules: form counts of each document, and how much its words resemble trusted text.

The verdict compares two multinomials over hashed word n-grams (single words and
pairs): one estimated from trusted documents, one from the whole corpus. A
document's score is the log-likelihood ratio of its n-grams under the two, divided
by their number, so that long and short documents meet the same threshold. Every
document is judged by the same fixed threshold; nothing is sampled.

The number of hash buckets grows with the different n-grams of the corpus, so that a
bucket holds a few of them at any size and the rare n-grams of odd texts don't drown
among others. Most n-grams of a text are common ones. The ``FREQUENT_BUCKETS`` buckets that hold
these are counted with a map-side combined aggregate, and their ratios are sent to every task.
All other n-grams are shuffled once, to where their bucket is counted and rated. Which buckets go
which way is settled on a part of the texts and changes no count. Ratios are added up as whole
numbers, so a score doesn't depend on the order of the sum. Words are hashed once and
stored with the row numbers. Everything is built-in Spark functions.

Null and empty texts have no words: they fail the base rules. Rows repeat in the
result as often as in the input; a null id is passed through.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.llm.storage import stored
from roadworthy.sources.tables import read_table

NGRAMS_PER_BUCKET = 4
MIN_BUCKETS = 1 << 14
FREQUENT_BUCKETS = 1 << 18
# One text in this many helps to tell which buckets are frequent.
FREQUENCY_TEXTS = 16
RATIO_UNIT = 1_000_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_PERCENT = 2
# Mean log-ratio per n-gram from which a document counts as like the trusted text.
MIN_RATIO = -0.2

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
FORM = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than space, tab, newline, vertical tab, form feed and carriage return."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_hashes(docs: DataFrame, text: Column) -> DataFrame:
    """Adds ``_hashes``, the hash of each word in order, and ``_chars``, the characters in all words."""
    parts = let(
        words_of(text),
        lambda w: F.struct(
            F.transform(w, lambda x: F.xxhash64(x)).alias("hashes"), F.char_length(F.array_join(w, "")).alias("chars")
        ),
    )
    return docs.withColumn("_parts", parts).select(
        *[F.col(c) for c in docs.columns], F.col("_parts.hashes").alias("_hashes"), F.col("_parts.chars").alias("_chars")
    )


def with_repeated_words(hashed: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words inside three-word windows found twice or more in the text.

    Texts whose windows all differ are done after one hash-set pass. For the others,
    the low bits of each window's hash give way to its place, as many bits as the
    text's length needs, and sorting these numbers brings equal windows together.
    """
    size = F.size("_hashes")
    windows = F.when(
        size > 3,
        F.transform(
            F.sequence(F.lit(0), size - 3),
            lambda i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ),
    )
    mask = F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.length(F.bin(size.cast("bigint"))))
    with_windows = hashed.withColumn("_windows", windows).withColumn("_mask", mask)
    placed = F.transform(
        "_windows", lambda x, i: x.bitwiseAND(F.coalesce("_mask", F.lit(0))).bitwiseOR(i.cast("bigint"))
    )
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed))

    def starts(s: Column) -> Column:
        same = lambda x, i: F.get(s, i).bitwiseXOR(x).bitwiseAND(F.col("_mask")).eqNullSafe(F.lit(0))
        return F.transform(
            F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)),
            lambda x: x.bitwiseAND(F.bitwise_not("_mask")).cast("int"),
        )

    # Each repeated window adds those of its words that the one before it did not cover.
    covered = F.aggregate(
        F.sort_array(let(F.col("_ordered"), starts)),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    return (
        with_windows.withColumn("_ordered", ordered)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint"))
        .drop("_windows", "_mask", "_ordered")
    )


def ngrams(hashed: DataFrame, *keep: str) -> DataFrame:
    """(keep, _ngram): the hash of each word and of each pair of neighbouring words."""
    after = F.slice("_hashes", 2, F.greatest(F.size("_hashes"), F.lit(1)))
    pairs = hashed.select(*keep, F.inline(F.arrays_zip(F.col("_hashes").alias("a"), after.alias("b")))).toDF(*keep, "_a", "_b")
    both = F.array(F.xxhash64("_a"), F.when(F.col("_b").isNotNull(), F.xxhash64("_a", "_b")))
    return pairs.select(*keep, F.explode(both).alias("_ngram")).where("_ngram is not null")


def bucket_count(hashed: DataFrame) -> int:
    """A power of two that leaves at most about ``NGRAMS_PER_BUCKET`` different n-grams to a bucket."""
    different = ngrams(hashed).agg(F.approx_count_distinct("_ngram", 0.02)).first()[0]
    return max(MIN_BUCKETS, 1 << math.ceil(math.log2(max(1, different / NGRAMS_PER_BUCKET))))


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def trusted() -> Column:
    """Enough words, few markup symbols among their characters, and as varied a vocabulary as prose has.

    That is, at least number of words to the power 0.7 different words. Single symbols don't count against a
    text: in some languages and subjects each text has one.
    """
    varied = F.size(F.array_distinct("_hashes")) >= F.pow("n_words", F.lit(0.7))
    plain = 100 * F.col("n_symbols") <= MAX_SYMBOL_PERCENT * F.col("word_chars")
    return (F.col("n_words") >= MIN_WORDS) & plain & varied


def mean_ratios(hashed: DataFrame) -> DataFrame:
    """(_corpus_row, ratio): the mean over a text's n-grams of the log of their bucket's share in trusted text over its share in all text."""
    buckets = bucket_count(hashed)
    size = F.greatest(2 * F.size("_hashes") - 1, F.lit(0))
    all_n, all_t = hashed.agg(F.sum(size), F.sum(F.when(F.col("_trusted"), size))).first()
    # One is added to each count, so that no bucket has a share of zero.
    share = lambda n, total: F.log((n + 1) / F.lit(float((total or 0) + buckets)))
    ratio = lambda n, t: F.round((share(t, all_t) - share(n, all_n)) * RATIO_UNIT).cast("bigint").alias("_ratio")
    n, t = F.count(F.lit(1)), F.count_if("_trusted")

    def found(texts: DataFrame) -> DataFrame:
        return ngrams(texts, "_corpus_row", "_trusted").select("_corpus_row", "_trusted", F.pmod("_ngram", F.lit(buckets)).alias("_bucket"))

    part = found(hashed.where(F.pmod(F.xxhash64("_corpus_row"), F.lit(FREQUENCY_TEXTS)) == 0))
    frequent = part.groupBy("_bucket").agg(n.alias("n")).orderBy(F.desc("n"), "_bucket").limit(FREQUENT_BUCKETS)
    frequent = F.broadcast(stored(frequent.select("_bucket"), "frequent"))
    rated = stored(found(hashed).join(frequent, "_bucket").groupBy("_bucket").agg(ratio(n, t)), "ratios")

    bucket = Window.partitionBy("_bucket")
    rare = found(hashed).join(frequent, "_bucket", "left_anti").select("_corpus_row", ratio(n.over(bucket), t.over(bucket)))
    sums = lambda ratios: ratios.groupBy("_corpus_row").agg(F.sum("_ratio").alias("sum"), n.alias("n"))
    both = sums(found(hashed).join(F.broadcast(rated), "_bucket")).union(sums(rare))
    return both.groupBy("_corpus_row").agg((F.sum("sum") / F.sum("n") / RATIO_UNIT).alias("ratio"))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, the form counts, ratio, base_failed and kept."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Without numbers of its own the table is numbered in this one scan, whose result is stored.
    number = F.col("_corpus_row") if "_corpus_row" in docs.columns else F.monotonically_increasing_id()
    rows = docs.select(number.alias("_corpus_row"), F.col(id_col).alias("_id"), text.alias("_text"))
    counted = with_repeated_words(with_hashes(rows, F.col("_text"))).select(
        "_corpus_row",
        "_id",
        F.size("_hashes").cast("bigint").alias("n_words"),
        F.col("_chars").cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        "_hashes",
    )
    # Half of each hash tells words apart well enough for buckets.
    short = F.transform("_hashes", lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    hashed = stored(counted.withColumn("_trusted", trusted()).withColumn("_hashes", short), "words")
    sums = mean_ratios(hashed)
    return (
        hashed.select("_corpus_row", F.col("_id").alias(id_col), *FORM)
        .join(sums, "_corpus_row", "left")
        .withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO))
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Form counts and verdict of every document."""
    return score_quality(read_table(spark, folder, "documents")).drop("_corpus_row")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Verdicts find their rows by two digests of the row, 96 bits together, so the table needs no stored copy with row numbers.
    Equal rows have equal verdicts. Columns with maps, which have no digest, are left out of it.
    """
    columns = [F.col(f"`{name}`") for name, type_ in docs.dtypes if "map<" not in type_ and "variant" not in type_]
    digest = F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))
    scored = score_quality(docs.select(digest.alias("_digest"), text_col), "_digest", text_col)
    # Written first: pushed below the scoring, the filter would repeat the form counts inside itself.
    kept = stored(scored.select("_digest", "kept"), "verdicts").where("kept").select("_digest")
    return docs.withColumn("_digest", digest).join(kept, "_digest", "left_semi").drop("_digest")
