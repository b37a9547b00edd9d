"""The funnel on a hand-made CRM with one lead per rule."""

import collections

import pytest

import golden
from leadflow.config import FunnelParams, report_week
from leadflow.operators.funnel import Funnel, Weeks, weekly_funnel
from support import spark_bag


@pytest.fixture(scope="module")
def crm(spark):
    return golden.tables(spark)


def test_report_week():
    assert report_week("2024-01-24") == (golden.WEEK, golden.WEEK.replace(day=21))
    assert report_week("2024-01-22")[0] == golden.WEEK
    assert report_week("2024-01-28")[0] == golden.WEEK


def test_whole_report(crm):
    got = spark_bag(weekly_funnel(crm, golden.RUN_DATE, golden.PARAMS))
    want = collections.Counter(golden.expected_rows())
    assert sum(want.values()) == 31
    assert got == want


@pytest.mark.parametrize("branch", list("ABCD"))
def test_each_branch(crm, branch):
    rows = Funnel(crm, golden.PARAMS).branch_rows(Weeks.for_run_date(golden.RUN_DATE), (branch,))
    got = collections.Counter(r[:10] for r in spark_bag(rows.drop("branch")).elements())
    want = collections.Counter(r[:10] for r in golden.expected_rows(branch))
    assert got == want


def test_new_leads_are_down_funnel_and_carried_up(crm):
    rows = Funnel(crm, golden.PARAMS).report_rows(Weeks.for_run_date(golden.RUN_DATE))
    by_type = {r["funnel_type"] for r in rows.where("lead_id in (11, 12, 14, 15, 16, 17, 20, 22)").collect()}
    assert by_type == {"up_funnel"}


def test_any_tag_rule_drops_single_tag_leads(crm):
    strict = spark_bag(weekly_funnel(crm, golden.RUN_DATE, golden.PARAMS.with_(tag_match="any")))
    lead_ids = {r[1] for r in strict}
    assert 2 not in lead_ids and 11 not in lead_ids
    assert strict == collections.Counter(
        {r: n for r, n in collections.Counter(golden.expected_rows()).items() if r[1] not in (2, 11)})


def test_fixed_reopen_position(crm):
    # with reopening tied to position 3, the move out of the lost stage (5) is no longer a reopening
    rows = weekly_funnel(crm, golden.RUN_DATE, golden.PARAMS.with_(reopen_position=3))
    assert rows.where("lead_id = 14").count() == 0


def test_partitioning_does_not_change_the_bag(spark, crm):
    shuffled = crm.__class__(
        lead_changes=crm.lead_changes.repartition(7),
        status_changes=crm.status_changes.repartition(5),
        stages=crm.stages.repartition(3), leads=crm.leads.repartition(4))
    assert spark_bag(weekly_funnel(shuffled, golden.RUN_DATE, golden.PARAMS)) == \
        spark_bag(weekly_funnel(crm, golden.RUN_DATE, golden.PARAMS))


def test_duplicate_leads_do_not_multiply_rows(spark, crm):
    doubled = crm.__class__(crm.lead_changes, crm.status_changes, crm.stages, crm.leads.unionByName(crm.leads))
    assert spark_bag(weekly_funnel(doubled, golden.RUN_DATE, golden.PARAMS)) == \
        collections.Counter(golden.expected_rows())


def test_all_pipelines_contains_the_main_one(crm):
    every = Funnel(crm, golden.PARAMS.with_(pipeline_id=None)).report_rows(Weeks.for_run_date(golden.RUN_DATE))
    assert spark_bag(every.where("pipeline_id = 1")) == collections.Counter(golden.expected_rows())
    # pipeline 2's only edit is lead 10, whose lead-list tags are empty; status 142 is its second stage
    other = spark_bag(every.where("pipeline_id = 2"))
    assert {(r[1], r[5]) for r in other} == {(10, 90), (10, 142)}


def test_default_params_describe_the_main_pipeline():
    p = FunnelParams()
    assert (p.pipeline_id, p.lost_status, p.max_sort, p.reason_token) == (4410021, "143", 10000, 54)


def test_large_reports_are_dealt_over_tasks_by_their_rows(spark, crm, monkeypatch):
    from leadflow.operators import funnel
    from leadflow.plans import weekly

    weeks = funnel.Weeks.of(golden.WEEK)
    small = spark_bag(weekly.restated_leads(crm, weeks, golden.PARAMS))
    monkeypatch.setattr(funnel, "TASK_ROWS", 1, raising=False)
    monkeypatch.setattr(weekly, "TASK_EDITS", 1, raising=False)
    rows = funnel.Funnel(crm, golden.PARAMS).report_rows(weeks)
    assert rows.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark_bag(rows) == collections.Counter(golden.expected_rows())
    assert small and spark_bag(weekly.restated_leads(crm, weeks, golden.PARAMS)) == small
