"""Loss-risk model: from a lead's first day of activity, the chance it is lost within 28 days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LOST_STATUS, MAIN_PIPELINE, WON_STATUS
from ..functions.columns import is_digits, lead_key, seconds_between
from ..operators.lookups import unique_leads
from ..operators.stages import stage_positions
from ..session import bounded_broadcast
from ..sources.tables import load_table

POPULATION_FROM = dt.date(2023, 10, 2)
TRAIN_UNTIL = dt.date(2024, 1, 31)
SCORE_FROM = dt.date(2024, 2, 1)
SCORE_UNTIL = dt.date(2024, 2, 29)
HORIZON_DAYS = 28
#: Tasks over which the edits of one lead are dealt.
PIECES = 16

FEATURES = ["edits", "statuses", "top_position", "lost_first_day", "won_first_day", "active_hours",
            "fields", "cf_length", "has_reason_field", "tag_landing", "tag_website", "in_main_now",
            "tag_count", "hour_created", "weekday_created"]


def lead_features(spark: SparkSession, location: str, pipeline_id: int = MAIN_PIPELINE) -> DataFrame:
    """One row per population lead: label, creation time and first-day features."""
    log = load_table(spark, location, "lead_changes").where(is_digits("id"))
    per = log.groupBy("id").agg(
        F.min("created_at_dt").alias("created_ts"),
        F.min(F.struct("updated_at_dt", "ts_captured", "pipeline_id")).alias("first"))
    per = per.where(F.col("created_ts").isNotNull()
                    & (F.to_date("created_ts").between(F.lit(POPULATION_FROM), F.lit(SCORE_UNTIL)))
                    & (F.col("first.pipeline_id") == F.lit(str(pipeline_id))))
    # the field text becomes numbers before any shuffle, and each lead's edits are dealt over
    # PIECES tasks, so that a lead with a large share of the log does not meet in one
    text = F.coalesce("custom_fields", F.lit(""))
    edits = log.select(
        "id", "status_id", "updated_at_dt",
        (F.size(F.split(text, '"name"')) - 1).alias("fields"), F.length(text).alias("cf_length"),
        text.contains("Причина отказа").cast("int").alias("has_reason_field"),
        F.pmod(F.hash("updated_at_dt", "status_id"), F.lit(PIECES)).alias("piece"))
    copies = per.select("id", "created_ts", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"))
    rows = edits.join(copies, ["id", "piece"])
    age = seconds_between("updated_at_dt", "created_ts")
    pos = bounded_broadcast(stage_positions(load_table(spark, location, "stages"))
                            .where(F.col("pipeline_id") == F.lit(pipeline_id)).select("status_id", "position"))
    rows = rows.join(pos, "status_id", "left")
    first_day = age < F.lit(86400)
    lost_in_horizon = (F.col("status_id") == F.lit(LOST_STATUS)) & (age <= F.lit(HORIZON_DAYS * 86400))
    early = F.when(first_day, F.lit(1))
    feats = rows.groupBy("id", "created_ts").agg(
        F.max(lost_in_horizon.cast("int")).alias("label"),
        F.count(early).alias("edits"),
        F.countDistinct(F.when(first_day, F.col("status_id"))).alias("statuses"),
        F.max(F.when(first_day, F.col("position"))).alias("top_position"),
        F.max(F.when(first_day, (F.col("status_id") == F.lit(LOST_STATUS)).cast("int"))).alias("lost_first_day"),
        F.max(F.when(first_day, (F.col("status_id") == F.lit(WON_STATUS)).cast("int"))).alias("won_first_day"),
        (F.max(F.when(first_day, age)) / F.lit(3600.0)).alias("active_hours"),
        *[F.max(F.when(first_day, F.col(c))).alias(c) for c in ("fields", "cf_length", "has_reason_field")],
    )
    leads = unique_leads(load_table(spark, location, "leads"))
    tags = F.coalesce(F.col("tags"), F.lit(""))
    feats = feats.join(leads.select(F.col("id").alias("_lid"), "tags", F.col("pipeline_id").alias("_lp")),
                       lead_key("id") == F.col("_lid"), "left")
    feats = feats.select(
        "id", "created_ts", "label", *FEATURES[:9],
        F.lower(tags).contains("landing").cast("int").alias("tag_landing"),
        F.lower(tags).contains("website").cast("int").alias("tag_website"),
        (F.col("_lp") == F.lit(pipeline_id)).cast("int").alias("in_main_now"),
        F.size(F.filter(F.split(tags, ","), lambda t: F.trim(t) != F.lit(""))).alias("tag_count"),
        F.hour("created_ts").alias("hour_created"),
        F.dayofweek("created_ts").alias("weekday_created"),
    )
    return feats.na.fill(0, subset=FEATURES)


def loss_risk_model(spark: SparkSession, location: str) -> DataFrame:
    """Train on leads created up to the end of January 2024; score February's."""
    feats = lead_features(spark, location)
    day = F.to_date("created_ts")
    train = feats.where(day <= F.lit(TRAIN_UNTIL))
    score = feats.where(day.between(F.lit(SCORE_FROM), F.lit(SCORE_UNTIL)))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]).fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(score)
    return scored.select("id", vector_to_array("probability")[1].alias("p_lost"))
