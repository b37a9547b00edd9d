"""Copies in the change logs are counted exactly, without moving the texts of the edits."""

import datetime as dt

from leadflow.plans.quality import replay_counts
from leadflow.sources.schemas import LEAD_CHANGES, STATUS_CHANGES

DAY = dt.datetime(2024, 1, 16, 9)


def edit(captured=DAY, **values):
    row = {"id": "7", "pipeline_id": "1", "status_id": "2", "updated_at": "3", "updated_at_dt": DAY, "name": "made-up name",
           "custom_fields": "{}", "ts_captured": captured} | values
    return tuple(row.get(f.name) for f in LEAD_CHANGES)


def test_copies_are_told_from_edits_that_look_alike(spark, tmp_path):
    later = DAY + dt.timedelta(hours=1)
    rows = [edit(), edit(), edit(later), edit(None), edit(None),
            edit(name=None), edit(name=""), edit(name="-"), edit(name="a", custom_fields="bc"), edit(name="ab", custom_fields="c"),
            edit(name="a2:bc", custom_fields=None)]
    spark.createDataFrame(rows, LEAD_CHANGES).write.parquet(f"{tmp_path}/lead_changes.parquet")
    spark.createDataFrame([], STATUS_CHANGES).write.parquet(f"{tmp_path}/status_changes.parquet")
    counts = replay_counts(spark, str(tmp_path))
    assert [tuple(r) for r in counts.collect()] == [("lead_changes", dt.date(2024, 1, 15), 11, 9, 7)]
    moved = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line]
    assert moved and not any("custom_fields" in line for line in moved)
