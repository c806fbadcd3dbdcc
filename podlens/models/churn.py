"""Learn from past listening which active listeners will stop.

A listener is active at a time with an event in the four weeks before it, and
churns if none follows in the two weeks after it.  Training examples are taken
at several past times.  Each sees only events before its own time, and its
outcome is known before the time that scores are wanted for, so nothing later
leaks into the model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.session import path_exists

ACTIVE_DAYS, OUTCOME_DAYS = 28, 14
#: Days before the scoring time at which training examples are taken; their outcomes end by then.
EXAMPLE_AGES = (14, 21, 28, 35)
DAY = 86_400
FEATURES = ("recency", "events_7", "events_14", "events_28", "days", "plays", "completion", "longest_pause", "age")


def daily_activity(events: DataFrame) -> DataFrame:
    """One row for each listener and UTC day: all that features and outcomes need."""
    known = events.where("user_id is not null and event_timestamp is not null")
    return known.groupBy("user_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "play").alias("plays"),
        F.avg("completion_fraction").alias("completion"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))


def churn_examples(activity: DataFrame, times: list[Column]) -> DataFrame:
    """Features and the outcome of each listener active at each of the times, which are midnights."""
    day = F.col("day")
    rows = activity.select("*", F.explode(F.array(*times)).alias("at")).withColumn("to_go", F.date_diff(F.to_date("at"), day))
    before = F.col("to_go") > 0

    def recent(days: int, value: str) -> Column:
        return F.sum(F.when(before & (F.col("to_go") <= days), F.col(value)).otherwise(0))

    active = before & (F.col("to_go") <= ACTIVE_DAYS)
    grouped = rows.where(F.col("to_go") > -OUTCOME_DAYS).groupBy("user_id", "at").agg(
        F.max(F.when(before, F.col("last"))).alias("latest"), F.min(F.when(before, F.col("first"))).alias("earliest"),
        recent(7, "events").alias("events_7"), recent(14, "events").alias("events_14"), recent(28, "events").alias("events_28"),
        recent(28, "plays").alias("plays"),
        F.count_if(active).alias("days"), F.coalesce(F.avg(F.when(active, F.col("completion"))), F.lit(0.0)).alias("completion"),
        F.array_sort(F.collect_set(F.when(active, F.col("to_go")))).alias("on"), F.count_if(~before).alias("after"))
    seconds = F.unix_micros("at") / 1_000_000
    pauses = F.zip_with(F.col("on"), F.slice("on", 2, ACTIVE_DAYS), lambda a, b: F.coalesce(b - a, F.lit(0)))
    return grouped.where("days > 0").select(
        "user_id", "at", (F.col("after") == 0).alias("churned"),
        F.log1p((seconds - F.unix_micros("latest") / 1_000_000) / DAY).alias("recency"),
        F.log1p((seconds - F.unix_micros("earliest") / 1_000_000) / DAY).alias("age"),
        *(F.log1p(c).alias(c) for c in ("events_7", "events_14", "events_28", "plays")),
        F.col("days").cast("double").alias("days"), "completion", F.array_max(pauses).cast("double").alias("longest_pause"))


def fit_churn(examples: DataFrame) -> PipelineModel:
    """A logistic regression on standardised features; ``examples`` comes from ``churn_examples``."""
    steps = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
             LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(examples.withColumn("label", F.col("churned").cast("double")))


def churn_scores(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``user_id``, ``churn_probability`` and what really happened, ``churned``."""
    return model.transform(examples).select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")


def saved_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model of an earlier run; one that was only half written doesn't count."""
    return PipelineModel.load(f"{path}/model") if path_exists(spark, f"{path}/complete/_SUCCESS") else None


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(f"{path}/model")
    spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")  # written last: a mark that the rest is there
