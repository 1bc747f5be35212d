"""Failure-risk model: the probability that an inspection fails.

Features are vehicle age and smoothed failure log-odds of the row's
category, make, model (make|model) and station, learned on the training
split only (target encoding with an additive prior). The encodings are
grouped aggregates joined back to the rows, so high-cardinality makes and
models cost one shuffle each and no wide one-hot vectors. A logistic
regression (Spark ML, distributed) combines them. The vehicles are split by a
hash into training and held-out ones; held-out AUC measures the model.

``fail_risk_model`` returns every scored row; ``station_risk`` ranks
stations by failures beyond what their vehicles predict, and
``vehicle_risk`` ranks vehicles by predicted risk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.functions.labels import fail_flag
from roadworthy.functions.text import digits_to_long
from roadworthy.plans.analysis import vehicle_age
from roadworthy.plans.inputs import report_rows
from roadworthy.session import checkpoint_root

ENCODED = ["category", "make", "make_model", "station_code"]
PRIOR_WEIGHT = 20.0
TRAIN_SHARE = 0.8
SEED = 7


def risk_rows(rows: DataFrame) -> DataFrame:
    """Rows with a known verdict, the 0/1 label and the raw features."""
    fail = fail_flag("verdict")
    return rows.where(fail.isNotNull()).select(
        "src_file",
        "line_no",
        digits_to_long("vehicle_id").alias("vehicle_id"),
        *ENCODED,
        fail.cast("int").alias("fail"),
        vehicle_age().alias("age"),
    )


def _logit(s, n, prior, weight):
    return F.log((s + F.lit(weight) * prior) / (n - s + F.lit(weight) * (F.lit(1.0) - prior)))


def fit_encodings(
    train: DataFrame, weight: float = PRIOR_WEIGHT, encoded: Sequence[str] = ENCODED
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The overall failure rate and, per feature, the smoothed log-odds of each value."""
    prior = train.agg(F.avg("fail").alias("_p"))
    tables = {}
    for c in encoded:
        stats = train.groupBy(c).agg(F.sum("fail").alias("_s"), F.count(F.lit(1)).alias("_n"))
        tables[c] = stats.crossJoin(F.broadcast(prior)).select(
            F.col(c).alias(f"_{c}"), _logit(F.col("_s"), F.col("_n"), F.col("_p"), weight).alias(f"te_{c}")
        )
    return prior, tables


def encode(df: DataFrame, prior: DataFrame, tables: dict[str, DataFrame], weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Adds the encodings; unseen values get the prior's log-odds. Age NULL is imputed with a flag."""
    out = df.crossJoin(F.broadcast(prior))
    base = F.log(F.col("_p") / (F.lit(1.0) - F.col("_p")))
    for c, t in tables.items():
        out = out.join(t, out[c].eqNullSafe(t[f"_{c}"]), "left").drop(f"_{c}")
        out = out.withColumn(f"te_{c}", F.coalesce(F.col(f"te_{c}"), base))
    return out.withColumns(
        {
            "age_missing": F.col("age").isNull().cast("double"),
            "age_value": F.coalesce(F.col("age").cast("double"), F.lit(0.0)),
        }
    ).drop("_p")


def fail_risk_model_of(rows: DataFrame, seed: int = SEED, encoded: Sequence[str] = ENCODED) -> DataFrame:
    """Scores every row with a known verdict: p_fail, the split it belongs to, and held-out AUC.

    ``encoded`` are the features learned from their failure rates. All rows of a vehicle are in one split.
    """
    # Materialised once in the shared checkpoint folder: the split and the
    # encodings then read the same rows however often they are recomputed.
    checkpoint_root(rows.sparkSession)
    data = risk_rows(rows).checkpoint()
    vehicle = F.coalesce(F.col("vehicle_id").cast("string"), F.concat_ws(":", "src_file", "line_no"))
    in_train = F.pmod(F.xxhash64(vehicle, F.lit(seed)), F.lit(100)) < round(100 * TRAIN_SHARE)
    train, test = data.where(in_train), data.where(~in_train)
    prior, tables = fit_encodings(train, encoded=encoded)
    features = ["age_value", "age_missing", *[f"te_{c}" for c in encoded]]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="fail", maxIter=50, regParam=0.001).fit(
        assembler.transform(encode(train, prior, tables))
    )

    def score(part: DataFrame, name: str) -> DataFrame:
        scored = model.transform(assembler.transform(encode(part, prior, tables)))
        return scored.withColumn("split", F.lit(name)).withColumn(
            "p_fail", vector_to_array(F.col("probability"))[1]
        )

    held_out = score(test, "test")
    auc = BinaryClassificationEvaluator(labelCol="fail", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(held_out)
    both = score(train, "train").unionByName(held_out)
    return both.select(
        "src_file", "line_no", "vehicle_id", "station_code", "category", "make_model", "fail", "p_fail", "split",
        F.lit(auc).alias("holdout_auc"),
    )


def fail_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learned failure probability of every inspection row, with the model's held-out AUC."""
    return fail_risk_model_of(report_rows(spark, folder))


def station_risk(scored: DataFrame) -> DataFrame:
    """Per station: observed and predicted failure rates and the rank of the excess."""
    per = scored.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("fail").alias("observed_rate"), F.avg("p_fail").alias("predicted_rate")
    )
    excess = F.col("observed_rate") - F.col("predicted_rate")
    return per.withColumn("excess", excess).withColumn(
        "risk_rank", F.row_number().over(Window.orderBy(F.col("excess").desc(), F.col("station_code").asc_nulls_last()))
    )


def vehicle_risk(scored: DataFrame) -> DataFrame:
    """Per vehicle: rows and mean predicted failure probability."""
    return scored.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p_fail").alias("p_fail")
    )


def station_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by failures beyond what the model predicts for the vehicles they see.

    The station itself is no feature here: its strictness is what the ranking looks for.
    """
    of_vehicles = [c for c in ENCODED if c != "station_code"]
    return station_risk(fail_risk_model_of(report_rows(spark, folder), encoded=of_vehicles))
