"""Plan shape: filters reach the scan, no Python rows in the funnel, no cartesian product."""

from leadflow.config import FunnelParams
from leadflow.operators.funnel import Funnel, Weeks
from leadflow.sources.tables import CrmTables
from support import data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_funnel_plan(spark):
    tables = CrmTables.load(spark, data_dir("sf0.001"))
    funnel = Funnel(tables, FunnelParams())
    weeks = Weeks.for_run_date("2024-01-24")
    scans = _plan(funnel.pre_rows(weeks))
    assert "EqualTo(pipeline_id,4410021)" in scans
    assert "GreaterThanOrEqual(updated_at_dt,2024-01-15T00:00)" in scans
    assert "LessThan(updated_at_dt,2024-01-22T00:00)" in scans
    assert "BroadcastHashJoin" in scans
    report = _plan(funnel.report_rows(weeks))
    for plan in (scans, report):
        for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert slow not in plan


def test_scan_reads_only_needed_columns(spark):
    tables = CrmTables.load(spark, data_dir("sf0.001"))
    rows = Funnel(tables, FunnelParams()).pre_rows(Weeks.for_run_date("2024-01-24"), ("A",))
    plan = _plan(rows)
    schema = plan.split("ReadSchema: struct<id:string,pipeline_id:string,status_id")[1].split(">")[0]
    assert "custom_fields" not in schema and "name" not in schema


def test_scale_settings_fill_only_unset_keys(spark):
    from leadflow.session import apply_scale_settings
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    try:
        applied = apply_scale_settings(spark, {"spark.sql.files.maxPartitionBytes": "256m",
                                               "spark.sql.adaptive.skewJoin.enabled": "true"})
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
        assert "spark.sql.files.maxPartitionBytes" not in applied
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
