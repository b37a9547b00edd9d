"""Ingest jobs set unusable rows aside, lose none, and stop on contradictory lists."""

import datetime as dt

import pytest

from leadflow.plans.quality import deduplicated_leads, ingest_log, validated_stages
from leadflow.sources.schemas import LEAD_CHANGES

DAY = dt.datetime(2024, 1, 16, 9)


def _edits(*changes):
    """Made-up edits: a valid row with the given fields changed."""
    row = {"id": "7", "pipeline_id": "1", "status_id": "142", "updated_at_dt": DAY, "created_at_dt": DAY}
    return [tuple((row | change).get(f.name) for f in LEAD_CHANGES) for change in changes]


def test_quarantine_holds_what_the_valid_rows_lack(spark, tmp_path):
    rows = _edits({}, {}, {"id": "x7"}, {"id": "7\n"}, {"status_id": None, "created_at_dt": None},
                  {"updated_at_dt": DAY + dt.timedelta(days=1)})
    spark.createDataFrame(rows, LEAD_CHANGES).write.parquet(f"{tmp_path}/log")
    ingest_log(spark, f"{tmp_path}/log", "lead_changes", f"{tmp_path}/valid", f"{tmp_path}/quarantine")
    valid = spark.read.parquet(f"{tmp_path}/valid").collect()
    aside = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted((r["id"], r["update_date"].day) for r in valid) == [("7", 16), ("7", 16), ("7", 17)]
    assert sorted((r["id"], r["reason"]) for r in aside) == [
        ("7", "status_id is not digits; created_at_dt is NULL"), ("7\n", "id is not digits"), ("x7", "id is not digits")]


def test_contradictory_leads_stop_the_ingest(spark):
    leads = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id long, name string")
    assert sorted(r["id"] for r in deduplicated_leads(leads).collect()) == [1, 2]
    with pytest.raises(ValueError, match="conflicting"):
        deduplicated_leads(leads.union(spark.createDataFrame([(2, "b")], leads.schema)))


def test_a_repeated_stage_stops_the_ingest(spark):
    stages = spark.createDataFrame([(1, "142", "10"), (1, "143", "last")], "id long, status_id string, status_sort string")
    valid, aside = validated_stages(stages)
    assert [r["sort_value"] for r in valid.collect()] == [10]
    assert [r["status_id"] for r in aside.collect()] == ["143"]
    with pytest.raises(ValueError, match="repeated"):
        validated_stages(stages.union(stages.limit(1)))
