"""Audit model for the exported overdue flag.

The flag, as the source meant it, is learned from the other fields of the current ticket state with a
gradient-boosted tree ensemble (Spark ML, distributed training).  Features:

* the overdue rule computed from the times (to the closing time, or to the
  file's arrival while open), elapsed days and hours, open/closed;
* calendar position of the creation time and the export lag;
* the flag's rate among training rows (smoothed toward the overall rate) for
  the export file, since files use different spellings of the flag, and for
  each category: status, group, request type and both units.  Categories may
  thus have any number of values.

Held-out rows are chosen by a caller-supplied predicate and never reach the
target encoding or the trainer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhouse.functions import dates as D
from deskhouse.functions.rules import is_overdue, rename_department

CATEGORICAL = ("source_file", "status", "group_", "request_type", "resp_unit", "init_unit")


def meant_overdue() -> Column:
    """The flag as the source meant it: cleaning reads any text but ``false`` as true,
    also the word for "no"."""
    said_no = F.coalesce(F.lower(F.trim("overdue_text")) == "нет", F.lit(False))
    return F.col("overdue_indicator") & ~said_no


def overdue_features(state: DataFrame) -> DataFrame:
    """Numeric and categorical feature columns of each ticket."""
    created = F.col("creation_date")
    end = F.coalesce(F.col("closing_date"), F.col("arrived_at"))
    return state.select(
        "number",
        meant_overdue().cast("double").alias("label"),
        "source_file",
        F.coalesce(is_overdue(created, F.col("closing_date"), F.col("arrived_at")), F.lit(False)).cast("double").alias("computed"),
        F.coalesce(F.datediff(F.to_date(end), F.to_date(created)), F.lit(-1)).cast("double").alias("days"),
        F.coalesce(D.hours_between(created, end), F.lit(-1.0)).alias("hours"),
        F.col("closing_date").isNull().cast("double").alias("is_open"),
        F.coalesce(D.event_hour(created), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(D.weekday_number(created, "calendar"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(D.whole_days_between(created, F.col("arrived_at")), F.lit(-1)).cast("double").alias("lag"),
        F.col("export_count").cast("double").alias("exports"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        F.coalesce(F.col("group_"), F.lit("")).alias("group_"),
        F.coalesce(F.col("request_type"), F.lit("")).alias("request_type"),
        F.coalesce(rename_department(F.col("responsibles_department")), F.lit("")).alias("resp_unit"),
        F.coalesce(rename_department(F.col("initiators_department")), F.lit("")).alias("init_unit"),
    )


def _flag_rates(train: DataFrame, column: str, overall: float, prior_weight: float = 5.0) -> DataFrame:
    """Smoothed flag rate of each value of ``column`` over the training rows."""
    counts = train.groupBy(column).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    rate = (F.col("_pos") + prior_weight * overall) / (F.col("_n") + prior_weight)
    return counts.select(column, rate.alias(f"{column}_rate"))


def predict_exported_overdue(state: DataFrame, is_test: Column, seed: int = 7) -> DataFrame:
    """(number, probability) for each held-out ticket.  ``is_test`` is a
    predicate over the ticket columns choosing the held-out rows; the model
    never sees them."""
    feats = overdue_features(state).withColumn("_test", is_test)
    train = feats.where(~F.col("_test"))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    for column in CATEGORICAL:
        rates = _flag_rates(train, column, overall)
        feats = feats.join(rates, column, "left").na.fill({f"{column}_rate": overall})
    numeric = ["computed", "days", "hours", "is_open", "hour", "weekday", "lag", "exports"]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_rate" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(feats.where(~F.col("_test")))
    test_e = feats.where(F.col("_test"))
    scored = model.transform(test_e)
    return scored.select("number", vector_to_array("probability")[1].cast("double").alias("probability"))
