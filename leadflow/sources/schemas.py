"""Declared schemas of the CRM tables and of the funnel fact table."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, D = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEAD_CHANGES = _struct(
    ("id", S), ("pipeline_id", S), ("status_id", S), ("updated_at", S),
    ("updated_at_dt", TS), ("created_at_dt", TS), ("name", S), ("custom_fields", S),
    ("ts_captured", TS),
)

STATUS_CHANGES = _struct(
    ("id", S), ("pipeline_id", S), ("old_status_id", S), ("status_id", S),
    ("updated_at_dt", TS), ("created_at_dt", TS), ("name", S), ("custom_fields", S),
    ("ts_captured", TS),
)

STAGES = _struct(("id", L), ("status_id", S), ("status_sort", S), ("status_name", S))

LEADS = _struct(("id", L), ("name", S), ("tags", S), ("pipeline_id", L))

FUNNEL = _struct(
    ("anchor_status_id", S), ("lead_id", L), ("pipeline_id", L), ("updated_ts", TS),
    ("created_ts", TS), ("stage_id", I), ("stage_name", S), ("lead_name", S), ("tags", S),
    ("custom_fields", S), ("funnel_type", S), ("loss_reason", S), ("week_start", D),
)

FUNNEL_COLUMNS = [f.name for f in FUNNEL.fields]

TABLE_SCHEMAS = {
    "lead_changes": LEAD_CHANGES,
    "status_changes": STATUS_CHANGES,
    "stages": STAGES,
    "leads": LEADS,
}
