"""Writing the funnel table: append, replace, backfill resume, CSV export, state merge."""

import collections
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

import golden
from leadflow.plans.leads import current_state, merge_state, upsert_lead_state
from leadflow.plans.weekly import backfill
from leadflow.sources.schemas import LEAD_CHANGES
from leadflow.sources.tables import SchemaMismatch, check_schema
from support import spark_bag


@pytest.fixture(scope="module")
def crm(spark):
    return golden.tables(spark)


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp") + "/t"


def test_schema_check_rejects_a_wrong_type(spark, crm):
    bad = crm.lead_changes.withColumn("updated_at_dt", F.col("updated_at_dt").cast("string"))
    with pytest.raises(SchemaMismatch):
        check_schema(bad, LEAD_CHANGES, "lead_changes")
    with pytest.raises(SchemaMismatch):
        check_schema(crm.lead_changes.drop("name"), LEAD_CHANGES, "lead_changes")


def test_state_merge_skips_applied_batches(spark, crm):
    edits = crm.lead_changes
    dates = sorted(r[0] for r in edits.select(F.to_date("ts_captured")).distinct().collect())
    state_dir = fresh("state")
    upsert_lead_state(spark, edits, state_dir, dates[:3], dates_per_merge=2)
    upsert_lead_state(spark, edits, state_dir, dates, dates_per_merge=2)
    upsert_lead_state(spark, edits, state_dir, dates, dates_per_merge=2)
    whole = merge_state(None, edits).drop("_win")
    assert spark_bag(current_state(spark, state_dir)) == spark_bag(whole)


def test_history_merged_batch_by_batch_equals_one_pass(spark):
    from leadflow.plans.history import merge_status_history, status_intervals
    from leadflow.sources.tables import load_table
    from support import data_dir
    log = load_table(spark, data_dir("sf0.001"), "lead_changes")
    cuts = ["2023-11-15", "2024-01-10", "2030-01-01"]
    history, seen = None, None
    for lo, hi in zip(["1900-01-01"] + cuts[:-1], cuts):
        batch = log.where((F.col("ts_captured") >= F.lit(lo).cast("timestamp_ntz"))
                          & (F.col("ts_captured") < F.lit(hi).cast("timestamp_ntz")))
        seen = batch if seen is None else seen.unionByName(batch)
        history = merge_status_history(history, seen, batch)
        history = spark.createDataFrame(history.collect(), history.schema)
    assert spark_bag(history) == spark_bag(status_intervals(log, keep_first=True))


def test_stored_history_takes_a_late_edit_into_a_closed_interval(spark):
    from leadflow.plans.history import update_status_history

    def edit(lead, status, edited, captured):  # edits made up for the test
        return (lead, "7", status, "", dt.datetime(2025, 3, edited), None, None, None, dt.datetime(2025, 3, captured))

    log = spark.createDataFrame([edit("1", "a", 1, 1), edit("1", "b", 9, 9), edit("2", "a", 2, 2),
                                 edit("1", "c", 5, 12)], LEAD_CHANGES)
    folder, days = fresh("history"), [dt.date(2025, 3, d) for d in (1, 2, 9, 12)]

    def spans(table, lead):
        rows = table.where(F.col("id") == lead).orderBy("valid_from").collect()
        return [(r.status_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.edits) for r in rows]

    before = update_status_history(spark, log, folder, days[:3], dates_per_merge=1)
    assert spans(before, "1") == [("a", 1, 9, False, 1), ("b", 9, None, True, 1)]
    for _ in range(2):  # the second run finds every date applied
        after = update_status_history(spark, log, folder, days, dates_per_merge=1)
        assert spans(after, "1") == [("a", 1, 5, False, 1), ("c", 5, 9, False, 1), ("b", 9, None, True, 1)]
        assert spans(after, "2") == [("a", 2, None, True, 1)]


def test_partitioned_logs_give_the_same_report_and_prune(spark):
    from leadflow.config import LOG_FIRST_MONDAY
    from leadflow.operators.funnel import Funnel, Weeks
    from leadflow.plans.quality import ingest_log
    from leadflow.sources.tables import CrmTables, table_path
    from support import data_dir

    location = data_dir("sf0.01")
    base = tempfile.mkdtemp(prefix="run-partitioned-", dir="/tmp")
    for table in ("lead_changes", "status_changes"):
        ingest_log(spark, table_path(spark, location, table), table, f"{base}/{table}", f"{base}/{table}_bad")
    plain = CrmTables.load(spark, location)
    split = CrmTables.from_paths(spark, f"{base}/lead_changes", f"{base}/status_changes",
                                 table_path(spark, location, "stages"), table_path(spark, location, "leads"),
                                 edit_date_partitions=True)
    weeks = Weeks.of(LOG_FIRST_MONDAY + dt.timedelta(days=70), LOG_FIRST_MONDAY + dt.timedelta(days=84))
    # the ingest sets aside rows without an edit or creation time; the funnel skips them anyway
    want = spark_bag(Funnel(plain).report_rows(weeks))
    got_df = Funnel(split).report_rows(weeks)
    assert spark_bag(got_df) == want
    assert sum(want.values()) > 0
    for pre in (Funnel(split).new_progress_pre(weeks), Funnel(split).carried_losses_pre(weeks)):
        plan = pre._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(update_date" in plan
