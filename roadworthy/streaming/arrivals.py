"""Structured Streaming jobs over arriving inspection files.

Raw rows arrive as Parquet files (or folders of part files) in a folder;
``pattern`` is a glob that picks those holding inspection rows. Every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it stopped and every
arriving row counts exactly once:

* ``clean_arrivals`` cleans each row as it arrives and appends it to the
  cleaned table (file sink: exactly-once through its commit log);
* ``station_counts_stream`` and ``monthly_fail_rates_stream`` keep running
  counts in the checkpointed state store and publish the whole (small) result
  table after every batch. No watermark is set: a row arriving months late
  still updates the month of its inspection, nothing is dropped;
* ``vehicle_upsert_stream`` keeps, per vehicle, the attributes of its first
  row in input order, and appends every change to a log partitioned by batch;
  the registry view resolves the log and never touches stored vehicles.

``run`` drives a query with ``availableNow``: it processes what has arrived
and stops, the batch-friendly way to run a stream on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadworthy.functions.dates import month_text, parse_inspection_date
from roadworthy.functions.labels import fail_flag
from roadworthy.plans.inputs import clean, type_staging, with_null_tokens
from roadworthy.schema import CLEANED_COLUMNS, RAW_SCHEMA, VEHICLE_ATTRIBUTES
from roadworthy.sources.tables import TableStore

DEFAULT_LOAD_TIME = "2024-01-15 00:00:00"


def arrivals(spark: SparkSession, source: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw rows from the Parquet files or folders matching ``pattern`` in ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source.rstrip('/')}/{pattern}")


def run(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Runs a stream over everything that has arrived, then stops."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path else w.start()
    query.awaitTermination()


def clean_arrivals(spark: SparkSession, stream: DataFrame, edits: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Cleans arriving rows and appends them to the cleaned table at ``sink``; returns the table."""
    cleaned = clean(stream, edits).select(*CLEANED_COLUMNS)
    run(cleaned.writeStream.format("parquet").outputMode("append"), checkpoint, sink)
    return spark.read.parquet(sink)


def _run_counts(spark: SparkSession, counts: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Runs a stream of complete counts, publishing each batch as a new version at ``sink``; returns the latest."""
    store = TableStore(spark, sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, "counts", str(batch_id))

    run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read("counts")


def station_counts_stream(spark: SparkSession, stream: DataFrame, edits: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running per-station inspection, failure and unknown-verdict counts."""
    rows = with_null_tokens(clean(stream, edits))
    counts = rows.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.coalesce(fail_flag("verdict"), F.lit(False))).alias("n_failed"),
        F.count_if(F.col("verdict").isNull()).alias("n_unknown"),
    )
    return _run_counts(spark, counts, sink, checkpoint)


def monthly_fail_rates_stream(spark: SparkSession, stream: DataFrame, edits: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running failure rates per inspection month; late rows update their own month."""
    rows = with_null_tokens(clean(stream, edits)).withColumn(
        "inspection_month", month_text(parse_inspection_date("inspection_date"))
    )
    fail = fail_flag("verdict")
    counts = rows.groupBy("inspection_month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(fail).alias("n_failed"),
        F.count_if(fail.isNotNull()).alias("_known"),
    )
    return _run_counts(spark, counts, sink, checkpoint).select(
        "inspection_month", "n_reviews", "n_failed",
        F.try_divide(F.col("n_failed").cast("double"), F.col("_known").cast("double")).alias("fail_rate"),
    )


def vehicle_upsert_stream(
    spark: SparkSession,
    stream: DataFrame,
    edits: DataFrame,
    registry: DataFrame,
    log: str,
    checkpoint: str,
    load_time: str = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Registry plus vehicles first seen in arriving rows; stored rows never change.

    Per vehicle the state holds the attributes of its smallest (src_file,
    line_no) row so far; when an earlier row arrives later the vehicle's
    attributes are replaced. Each batch's changes are appended to ``log``
    under their batch id (a rerun of a batch overwrites only its own part).
    """
    rows = type_staging(clean(stream, edits)).where(F.col("vehicle_id").isNotNull())
    firsts = rows.groupBy("vehicle_id").agg(
        F.min_by(F.struct(*VEHICLE_ATTRIBUTES), F.struct("src_file", "line_no")).alias("_a"),
        F.min(F.struct("src_file", "line_no")).alias("_key"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    run(firsts.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    return resolve_vehicle_log(spark, log, registry, load_time)


def resolve_vehicle_log(spark: SparkSession, log: str, registry: DataFrame, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """The registry with the logged vehicles it lacks, each with its earliest logged row."""
    logged = spark.read.parquet(log)
    latest = logged.groupBy("vehicle_id").agg(F.min_by("_a", "_key").alias("_a"))
    new = latest.join(registry.select("vehicle_id"), "vehicle_id", "left_anti").select(
        "vehicle_id",
        *[F.col(f"_a.{c}").alias(c) for c in VEHICLE_ATTRIBUTES],
        F.lit(load_time).cast("timestamp").alias("stored_at"),
    )
    return registry.select("vehicle_id", *VEHICLE_ATTRIBUTES, "stored_at").unionByName(new)
