"""Ingest, de-duplication and data-quality reports for the two change logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LOST_STATUS, REASON_TOKEN
from ..functions.columns import DIGITS, int_sort, lead_key, quote_piece, row_digest, seconds_between, week_monday
from ..session import bounded_broadcast, scratch_path
from ..sources.schemas import LEAD_CHANGES, STAGES, STATUS_CHANGES
from ..sources.tables import load_table, read_table, table_path

LOGS = ("lead_changes", "status_changes")
LOG_SCHEMAS = {"lead_changes": LEAD_CHANGES, "status_changes": STATUS_CHANGES}
LOG_ID_COLUMNS = {"lead_changes": ("id", "pipeline_id", "status_id"),
                  "status_changes": ("id", "pipeline_id", "old_status_id", "status_id")}
LOSS_REASON_FIELD = "Причина отказа"

CUSTOM_FIELDS_SCHEMA = T.StructType([
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("values", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
    ]))),
])


# -- ingest ------------------------------------------------------------------------

def log_problems(table: str) -> Column:
    """Text listing why a log row is unusable, or NULL for a valid row."""
    checks = [F.when(~F.coalesce(F.col(c).rlike(DIGITS), F.lit(False)), F.lit(f"{c} is not digits"))
              for c in LOG_ID_COLUMNS[table]]
    checks.append(F.when(F.col("created_at_dt").isNull(), F.lit("created_at_dt is NULL")))
    reasons = F.concat_ws("; ", *checks)
    return F.when(reasons != F.lit(""), reasons)


def ingest_log(spark: SparkSession, source: str, table: str, target: str, quarantine: str) -> None:
    """Read a log with its declared schema, set aside unusable rows with the
    reason, and write the rest partitioned by the edit date.

    Rows are regrouped by that date first, so that late rows do not leave a
    small file of every task in many dates; a large date is split again."""
    rows = read_table(spark, source, table).withColumn("reason", log_problems(table))
    (rows.where(F.col("reason").isNull()).drop("reason")
     .withColumn("update_date", F.to_date("updated_at_dt")).hint("rebalance", "update_date")
     .write.mode("overwrite").partitionBy("update_date").parquet(target))
    rows.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)


def _ingested(spark: SparkSession, location: str, table: str) -> DataFrame:
    base = scratch_path(spark, f"ingest_{table}")
    ingest_log(spark, table_path(spark, location, table), table, f"{base}/valid", f"{base}/quarantine")
    schema = T.StructType(LOG_SCHEMAS[table].fields + [T.StructField("update_date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{base}/valid").select([f.name for f in schema.fields])


def ingest_lead_changes(spark: SparkSession, location: str) -> DataFrame:
    return _ingested(spark, location, "lead_changes")


def ingest_status_changes(spark: SparkSession, location: str) -> DataFrame:
    return _ingested(spark, location, "status_changes")


def validated_stages(stages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage rows with an integer sort (plus ``sort_value``), and the others.

    Fails when a (pipeline, stage) pair occurs twice.
    """
    repeated = stages.groupBy("id", "status_id").count().where(F.col("count") > 1)
    if repeated.limit(1).count():
        raise ValueError("stage catalog has a repeated (id, status_id) pair")
    rows = stages.withColumn("sort_value", int_sort("status_sort"))
    return rows.where(F.col("sort_value").isNotNull()), rows.where(F.col("sort_value").isNull()).drop("sort_value")


def ingest_stages(spark: SparkSession, location: str) -> DataFrame:
    base = scratch_path(spark, "ingest_stages")
    valid, bad = validated_stages(load_table(spark, location, "stages"))
    valid.write.mode("overwrite").parquet(f"{base}/valid")
    bad.withColumn("reason", F.lit("status_sort is not an integer")).write.mode("overwrite").parquet(f"{base}/quarantine")
    schema = T.StructType(STAGES.fields + [T.StructField("sort_value", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{base}/valid")


def deduplicated_leads(leads: DataFrame) -> DataFrame:
    """One row per lead id; fails when an id has rows that differ."""
    conflicts = (leads.distinct().groupBy("id").count().where(F.col("count") > 1))
    if conflicts.limit(1).count():
        raise ValueError("lead list holds an id with conflicting rows")
    return leads.distinct()


def ingest_leads(spark: SparkSession, location: str) -> DataFrame:
    base = scratch_path(spark, "ingest_leads")
    deduplicated_leads(load_table(spark, location, "leads")).write.mode("overwrite").parquet(base)
    return spark.read.parquet(base)


# -- de-duplication ------------------------------------------------------------------

def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per distinct edit (all columns but ts_captured; NULL equals NULL),
    with its first capture time."""
    keys = [c for c in log.columns if c != "ts_captured"]
    return log.groupBy(*keys).agg(F.min("ts_captured").alias("ts_captured")).select(log.columns)


def dedupe_lead_changes(spark: SparkSession, location: str) -> DataFrame:
    return dedupe_log(load_table(spark, location, "lead_changes"))


def dedupe_status_changes(spark: SparkSession, location: str) -> DataFrame:
    return dedupe_log(load_table(spark, location, "status_changes"))


# -- capture process ----------------------------------------------------------------

def _both_logs(spark: SparkSession, location: str, fn) -> DataFrame:
    parts = [fn(load_table(spark, location, t)).withColumn("source", F.lit(t)) for t in LOGS]
    return parts[0].unionByName(parts[1])


def replay_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows, distinct rows and distinct edits per log and week of the edits."""
    def per_week(log: DataFrame) -> DataFrame:
        # digests stand for the edits, whose texts would fill the memory of the tasks that compare them
        edits = log.select(week_monday("updated_at_dt").alias("week_start"), "ts_captured",
                           row_digest([c for c in log.columns if c != "ts_captured"]).alias("edit"))
        copies = Window.partitionBy("edit").orderBy("ts_captured")
        marked = edits.select("week_start", (F.row_number().over(copies) == 1).alias("first"),
                              F.col("ts_captured").eqNullSafe(F.lag("ts_captured").over(copies)).alias("again"))
        return marked.groupBy("week_start").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("first") | ~F.col("again")).alias("distinct_rows"),
            F.count_if("first").alias("distinct_edits"))
    return _both_logs(spark, location, per_week).select(
        "source", "week_start", "rows", "distinct_rows", "distinct_edits")


def late_rows_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Rows captured after their week's report time, and the longest delay."""
    def per_week(log: DataFrame) -> DataFrame:
        week = week_monday("updated_at_dt")
        late = F.col("ts_captured") >= F.date_add(week, 8).cast("timestamp_ntz")
        return log.groupBy(week.alias("week_start")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(late.cast("bigint")).alias("late_rows"),
            F.max(seconds_between("ts_captured", "updated_at_dt") / F.lit(3600.0)).alias("max_delay_hours"))
    return _both_logs(spark, location, per_week).select(
        "source", "week_start", "rows", "late_rows", "max_delay_hours")


def orphan_changes(spark: SparkSession, location: str) -> DataFrame:
    """Logged ids that match no lead of the lead list, with their activity."""
    known = load_table(spark, location, "leads").select(F.col("id").alias("_lid")).distinct()

    def per_id(log: DataFrame) -> DataFrame:
        agg = log.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                    F.min("updated_at_dt").alias("first_updated_ts"),
                                    F.max("updated_at_dt").alias("last_updated_ts"))
        return agg.join(known, lead_key("id") == F.col("_lid"), "left_anti")
    return _both_logs(spark, location, per_id).select(
        "source", "id", "rows", "first_updated_ts", "last_updated_ts")


def malformed_ids(spark: SparkSession, location: str) -> DataFrame:
    """Ids that are not plain digits, and whether trimming spaces finds a lead."""
    known = load_table(spark, location, "leads").select(F.col("id").alias("_lid"), F.lit(True).alias("_in")).distinct()

    def per_id(log: DataFrame) -> DataFrame:
        bad = log.where(~F.col("id").rlike(DIGITS)).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        bad = bad.withColumn("trimmed_id", lead_key(F.trim("id")))
        out = bad.join(known, F.col("trimmed_id") == F.col("_lid"), "left")
        return out.select("id", "rows", "trimmed_id", F.coalesce("_in", F.lit(False)).alias("in_leads"))
    return _both_logs(spark, location, per_id).select("source", "id", "rows", "trimmed_id", "in_leads")


def unknown_statuses(spark: SparkSession, location: str) -> DataFrame:
    """Status values of the logs that the catalog does not list for the row's pipeline."""
    lc = load_table(spark, location, "lead_changes")
    sc = load_table(spark, location, "status_changes")
    used = (lc.select(F.lit("lead_changes.status_id").alias("column_name"), "pipeline_id", "status_id", "updated_at_dt")
            .unionByName(sc.select(F.lit("status_changes.status_id").alias("column_name"), "pipeline_id",
                                   "status_id", "updated_at_dt"))
            .unionByName(sc.where(F.col("old_status_id") != F.lit("0"))
                         .select(F.lit("status_changes.old_status_id").alias("column_name"), "pipeline_id",
                                 F.col("old_status_id").alias("status_id"), "updated_at_dt")))
    per = used.groupBy("column_name", "pipeline_id", "status_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("updated_at_dt").alias("first_seen_ts"))
    stages = bounded_broadcast(load_table(spark, location, "stages").select(
        F.col("id").alias("_pid"), F.col("status_id").alias("_sid")))
    known = (F.col("pipeline_id").try_cast("bigint") == F.col("_pid")) & (F.col("status_id") == F.col("_sid"))
    return per.join(stages, known, "left_anti")


def log_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Moves of the move log with no edit of the same lead, pipeline, stage and time."""
    keys = ["id", "pipeline_id", "old_status_id", "status_id", "updated_at_dt"]
    moves = load_table(spark, location, "status_changes").groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    edits = load_table(spark, location, "lead_changes").select("id", "pipeline_id", "status_id", "updated_at_dt").distinct()
    return moves.join(edits, ["id", "pipeline_id", "status_id", "updated_at_dt"], "left_anti").select(*keys, "copies")


def same_second_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Edits of one lead that set different stages within one second."""
    log = load_table(spark, location, "lead_changes")
    per = log.groupBy("id", "pipeline_id", "updated_at_dt").agg(
        F.array_sort(F.collect_set("status_id")).alias("statuses"), F.count(F.lit(1)).alias("rows"))
    return per.where(F.size("statuses") >= 2)


# -- custom fields -------------------------------------------------------------------

def parsed_fields(custom_fields: str | Column) -> Column:
    """The ``fields`` array of the custom-field JSON; NULL for invalid JSON.

    The text is read as the one element of an array, so that text after a valid
    object makes it invalid.
    """
    c = F.col(custom_fields) if isinstance(custom_fields, str) else custom_fields
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(CUSTOM_FIELDS_SCHEMA),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, F.element_at(found, 1)["fields"])


def json_field_value(custom_fields: str | Column, field_name: str) -> Column:
    """First value of the first field named ``field_name``, JSON-unescaped."""
    match = F.filter(parsed_fields(custom_fields), lambda f: f["name"] == F.lit(field_name))
    first = F.try_element_at(match, F.lit(1))
    return F.try_element_at(first["values"], F.lit(1))["value"]


def loss_reason_audit(spark: SparkSession, location: str) -> DataFrame:
    """Positional loss reason against the reason read from the JSON."""
    lost = load_table(spark, location, "lead_changes").where(F.col("status_id") == F.lit(LOST_STATUS))
    pairs = lost.select(quote_piece("custom_fields", REASON_TOKEN).alias("token_reason"),
                        json_field_value("custom_fields", LOSS_REASON_FIELD).alias("json_reason"))
    out = pairs.groupBy("token_reason", "json_reason").agg(F.count(F.lit(1)).alias("rows"))
    return out.withColumn("agree", F.coalesce(F.col("json_reason") == F.col("token_reason"), F.lit(False)))


def custom_field_values(spark: SparkSession, location: str) -> DataFrame:
    """One row per value of every custom field of every logged edit."""
    log = load_table(spark, location, "lead_changes").select("id", "updated_at_dt", "custom_fields")
    fields = log.select("id", "updated_at_dt", F.explode(parsed_fields("custom_fields")).alias("f"))
    values = fields.select("id", "updated_at_dt", F.col("f.id").alias("field_id"), F.col("f.name").alias("field_name"),
                           F.posexplode("f.values").alias("i", "v"))
    return values.select("id", "updated_at_dt", "field_id", "field_name",
                         (F.col("i") + 1).cast("int").alias("value_index"), F.col("v.value").alias("value"))

