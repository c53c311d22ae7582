"""Delay models trained with Spark ML: late-arrival probability and arrival-delay minutes.

Both use the current record of each flight and only what is known when the flight is booked
(carrier, airports, calendar, scheduled clocks, distance); the regression also uses the departure
delay. Training runs distributed in Spark ML; fitted pipelines are saved for reuse along with their
test metrics.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import scheduled_hour, trim_key
from tarmac.plans.current import latest_per_flight, split_repeated
from tarmac.session import checkpoint_root

CATEGORICAL = ["carrier", "origin", "dest"]
CALENDAR = ["month", "weekday", "dep_hour", "arr_hour"]
NUMERIC = ["distance"]

# Settings the late-arrival classifier chooses from: categories, calendar values, numbers and L2 penalty.
CLASSIFIER_SETTINGS = [
    (["carrier"], [], [], 0.05),
    (["carrier"], CALENDAR, NUMERIC, 0.05),
    (CATEGORICAL, CALENDAR, NUMERIC, 0.05),
    (CATEGORICAL, CALENDAR, NUMERIC, 0.5),
]


def model_frame(flights: DataFrame) -> DataFrame:
    """Current flights with a known arrival outcome, with booking-time features."""
    single, others = split_repeated(flights, ["flight_id"])
    current = single.unionByName(latest_per_flight(others)).filter(F.col("arr_del15").isNotNull() & F.col("arr_delay").isNotNull())
    return current.select(
        "flight_id",
        "year",
        trim_key("op_unique_carrier").alias("carrier"),
        F.coalesce(F.col("origin"), F.col("origin_airport_id").cast("string")).alias("origin"),
        F.coalesce(F.col("dest"), F.col("dest_airport_id").cast("string")).alias("dest"),
        # Out-of-range calendar values fall into category 0 instead of failing the encoder.
        F.when(F.col("month").between(1, 12), F.col("month")).otherwise(0).cast("int").alias("month"),
        F.when(F.col("day_of_week").between(1, 7), F.col("day_of_week")).otherwise(0).cast("int").alias("weekday"),
        F.coalesce(scheduled_hour("crs_dep_time"), F.lit(0)).alias("dep_hour"),
        F.coalesce(scheduled_hour("crs_arr_time"), F.lit(0)).alias("arr_hour"),
        F.coalesce(F.col("distance"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.col("dep_delay"), F.lit(0.0)).alias("dep_delay"),
        F.col("arr_del15").cast("double").alias("label_late"),
        F.col("arr_delay").alias("label_minutes"),
    )


def split_by_year(frame: DataFrame, test_year: int = 2020) -> tuple[DataFrame, DataFrame]:
    return frame.filter(F.col("year") < test_year), frame.filter(F.col("year") == test_year)


def _feature_stages(categorical: list[str], calendar: list[str], numeric: list[str]):
    """Index and one-hot encode categories and calendar values, then assemble one vector."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical] + calendar,
        outputCols=[f"{c}_vec" for c in categorical + calendar],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical + calendar] + numeric, outputCol="features", handleInvalid="keep"
    )
    return [*indexers, encoder, assembler]


@dataclass
class Fitted:
    model: PipelineModel
    predictions: DataFrame
    metrics: dict


def _save_metrics(spark: SparkSession, metrics: dict, folder: str) -> None:
    frame = spark.createDataFrame([(json.dumps(metrics),)], "metrics string")
    frame.coalesce(1).write.mode("overwrite").text(f"{folder}/metrics")


def _kept(spark: SparkSession, model: PipelineModel, folder: str | None) -> PipelineModel:
    """Save the fitted pipeline and score with the reloaded copy.

    The reloaded model carries no training summary (which holds a reference to the session), so
    it ships to executors cleanly whatever state the session is in.
    """
    folder = folder or f"{checkpoint_root(spark)}/tarmac/models/{uuid.uuid4().hex}"
    model.write().overwrite().save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def _stored_frame(flights: DataFrame) -> DataFrame:
    """``model_frame`` written once, so that fits and metrics don't search for current flights again."""
    spark = flights.sparkSession
    path = f"{checkpoint_root(spark)}/tarmac/models/{uuid.uuid4().hex}/frame"
    model_frame(flights).write.parquet(path)
    return spark.read.parquet(path)


def _mean_log_loss(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-(F.col("label_late") * F.log(p) + (1 - F.col("label_late")) * F.log(1 - p)))


def _fit_late(train: DataFrame, setting: tuple, folder: str | None = None) -> PipelineModel:
    """Without calendar values and numbers few flights differ, so equal ones are one row weighted by their number."""
    *features, penalty = setting
    categorical, calendar, numeric = features
    lr = LogisticRegression(featuresCol="features", labelCol="label_late", maxIter=100, elasticNetParam=0.0)
    if calendar or numeric:
        return _kept(train.sparkSession, Pipeline(stages=[*_feature_stages(*features), lr.setRegParam(penalty)]).fit(train), folder)
    # Counted in parts, so that each weight is small beside the total and the fit takes the steps it takes with single rows.
    part = F.pmod(F.xxhash64("flight_id"), F.lit(4096)).alias("part")
    counted = train.groupBy(*categorical, "label_late", part).agg(F.count("*").cast("double").alias("weight")).cache()
    rows, squares = counted.agg(F.sum("weight"), F.sum(F.col("weight") ** 2)).first()
    # Spark scales the penalty by the features' variance, and its estimate from weighted rows is larger by this factor.
    lr.setWeightCol("weight").setRegParam(penalty * (rows - squares / rows) / max(rows - 1, 1))
    model = _kept(train.sparkSession, Pipeline(stages=[*_feature_stages(*features), lr]).fit(counted), folder)
    counted.unpersist()
    return model


def _score_late(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p_late", vector_to_array("probability")[1])


def late_arrival_classifier(spark: SparkSession, flights: DataFrame, folder: str | None = None, test_year: int = 2020) -> Fitted:
    """Logistic regression of the 15-minute late flag on booking-time features.

    Features and penalty are those of ``CLASSIFIER_SETTINGS`` with the least log loss in the year before
    ``test_year``, when fitted on the years before that. The model is then fitted on all years before
    ``test_year``, which itself guides no choice. Metrics: test log loss, the log loss of predicting the
    training late share for every flight, and the area under the ROC curve. Without flights to train on or to
    test there is no model and no prediction.
    """
    train, test = split_by_year(_stored_frame(flights), test_year)
    if train.isEmpty() or test.isEmpty():
        return Fitted(None, test.limit(0).select("flight_id", F.lit(0.0).alias("p_late")), {})
    earlier, last = split_by_year(train, test_year - 1)
    losses = [0.0]
    if not earlier.isEmpty() and not last.isEmpty():
        losses = [_score_late(_fit_late(earlier, s), last).agg(_mean_log_loss(F.col("p_late"))).first()[0] for s in CLASSIFIER_SETTINGS]
    chosen = losses.index(min(losses))
    model = _fit_late(train, CLASSIFIER_SETTINGS[chosen], folder)
    scored = _score_late(model, test)
    prior = train.agg(F.avg("label_late")).first()[0]
    found = scored.agg(
        _mean_log_loss(F.col("p_late")).alias("log_loss"),
        _mean_log_loss(F.lit(prior)).alias("baseline_log_loss"),
        F.count(F.lit(1)).alias("test_rows"),
    ).first()
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label_late", metricName="areaUnderROC"
    ).evaluate(scored)
    metrics = {**found.asDict(), "auc": auc, "train_late_share": prior, "setting": chosen, "validation_log_loss": losses}
    fitted = Fitted(model, scored.select("flight_id", "p_late"), metrics)
    if folder:
        _save_metrics(spark, metrics, folder)
    return fitted


def arrival_delay_regression(spark: SparkSession, flights: DataFrame, folder: str | None = None, test_year: int = 2020) -> Fitted:
    """Linear regression of arrival-delay minutes on the departure delay and schedule features.

    Metrics: test RMSE and the RMSE of predicting the training mean for every flight. Without flights to train on
    or to test there is no model and no prediction.
    """
    train, test = split_by_year(_stored_frame(flights), test_year)
    if train.isEmpty() or test.isEmpty():
        return Fitted(None, test.limit(0).select("flight_id", F.lit(0.0).alias("predicted")), {})
    lin = LinearRegression(featuresCol="features", labelCol="label_minutes", maxIter=100, regParam=0.01)
    stages = _feature_stages(CATEGORICAL, CALENDAR, NUMERIC + ["dep_delay"])
    model = _kept(spark, Pipeline(stages=[*stages, lin]).fit(train), folder)
    scored = model.transform(test).withColumnRenamed("prediction", "predicted")
    mean = train.agg(F.avg("label_minutes")).first()[0]
    errors = scored.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("label_minutes")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label_minutes")) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("test_rows"),
    ).first()
    metrics = {"rmse": errors["rmse"], "baseline_rmse": errors["baseline_rmse"], "train_mean": mean,
               "test_rows": errors["test_rows"]}
    fitted = Fitted(model, scored.select("flight_id", "predicted"), metrics)
    if folder:
        _save_metrics(spark, metrics, folder)
    return fitted
