"""Learned models over current payments, trained and scored with Spark ML.

``payment_status_model`` fits a logistic regression that predicts whether a payment
ends paid (status 1) from its school, payment type, currency, amount, payload line
counts and creation time; held-out payments (a stable hash split on id) are scored.
``payment_volume_forecast`` fits a Poisson regression of daily payment counts per
school on school, weekday and term-calendar features, and forecasts the days after
the data ends. Both train with distributed iterative solvers; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.dates import created_day, created_ts
from paystar.functions.payload import array_size
from paystar.functions.text import currency
from paystar.operators.invoices import PAYLOAD, with_payload

HOLDOUT_SHARE = 0.2


def status_features(current: DataFrame) -> DataFrame:
    p = with_payload(current)
    ts = created_ts(F.col("created"))
    return p.select(
        F.col("id").cast("bigint").alias("id"),
        F.coalesce(F.col("school_id").cast("string"), F.lit("none")).alias("school"),
        F.coalesce(F.col("payment_type_id").cast("string"), F.lit("none")).alias("ptype"),
        F.coalesce(currency(F.col("currency_code")), F.lit("none")).alias("cur"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(array_size(F.col(f"{PAYLOAD}.fees_payments")), F.lit(0)).cast("double").alias("n_fees"),
        F.coalesce(array_size(F.col(f"{PAYLOAD}.claims")), F.lit(0)).cast("double").alias("n_claims"),
        F.coalesce(F.hour(ts), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.month(ts), F.lit(0)).cast("double").alias("month"),
        (F.col("status") == 1).cast("double").alias("label"),
        (F.abs(F.xxhash64(F.col("id"))) % 1000 < int(HOLDOUT_SHARE * 1000)).alias("holdout"),
    ).where(F.col("status").isNotNull())


def payment_status_model(current: DataFrame) -> DataFrame:
    """Held-out payments with the probability of ending paid and the prediction.

    Adds the held-out area under the ROC curve as a column ``auc`` (one value).
    """
    data = status_features(current)
    cats = ["school", "ptype", "cur"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_v" for c in cats] + ["amount", "n_fees", "n_claims", "hour", "month"],
        outputCol="features"))
    # iterative solvers pass over the training rows many times: keep them cached
    train = data.where(~F.col("holdout")).persist()
    features = Pipeline(stages=stages).fit(train)
    regression = LogisticRegression(maxIter=50, standardization=True)
    # most schools have few payments, so how far to trust them is tried out on a part of the training rows
    strength = ParamGridBuilder().addGrid(regression.regParam, [0.01, 0.1, 1.0]).build()
    log_loss = MulticlassClassificationEvaluator(metricName="logLoss")
    best = TrainValidationSplit(estimator=regression, estimatorParamMaps=strength, evaluator=log_loss, trainRatio=0.75, seed=1).fit(features.transform(train))
    train.unpersist()
    scored = best.transform(features.transform(data.where(F.col("holdout"))))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return scored.select(
        "id", F.col("label").cast("int").alias("actual_paid"),
        vector_to_array("probability")[1].alias("p_paid"),
        F.col("prediction").cast("int").alias("predicted_paid"),
        F.lit(auc).alias("auc"),
    )


def daily_counts(current: DataFrame) -> DataFrame:
    day = created_day(F.col("created"))
    return (
        current.where(F.col("school_id").isNotNull())
        .select("school_id", day.alias("day")).where(F.col("day").isNotNull())
        .groupBy("school_id", "day").agg(F.count(F.lit(1)).alias("n_payments"))
    )


def _calendar_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.weekday("day").cast("string").alias("dow"),
        F.month("day").cast("string").alias("mon"),
        F.when(F.month("day") <= 6, "h1").otherwise("h2").alias("half"),
        F.dayofmonth("day").cast("double").alias("dom"),
    )


def payment_volume_forecast(current: DataFrame, horizon_days: int = 30) -> DataFrame:
    """(school_id, day, forecast) for the ``horizon_days`` after the last dated payment.

    Every school-day of the history is present (days without payments count 0), so
    the model learns quiet periods too. Term seasonality enters through month,
    half-year and weekday effects shared by all schools, scaled per school.
    """
    counts = daily_counts(current)
    lo, hi = counts.agg(F.min("day"), F.max("day")).first()
    schools = counts.select("school_id").distinct()
    # each school's calendar is generated from the two span dates, not joined
    history = (
        schools.select("school_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
        .join(counts, ["school_id", "day"], "left")
        .select("school_id", "day", F.coalesce("n_payments", F.lit(0)).cast("double").alias("label"))
    )
    future = schools.select("school_id", F.explode(F.sequence(
        F.date_add(F.lit(hi), 1), F.date_add(F.lit(hi), horizon_days))).alias("day"))
    cats = ["school", "dow", "mon", "half"]

    def prep(df: DataFrame) -> DataFrame:
        return _calendar_features(df).withColumn("school", F.col("school_id").cast("string"))

    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"))
    stages.append(GeneralizedLinearRegression(family="poisson", link="log", maxIter=10, regParam=0.01))
    train = prep(history).persist()
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    return model.transform(prep(future)).select(
        F.col("school_id").cast("bigint").alias("school_id"), "day",
        F.col("prediction").alias("forecast"))
