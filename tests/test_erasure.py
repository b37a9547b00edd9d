"""Deleted leads lose their names and custom fields in the stored logs, and nothing else changes."""

import datetime as dt
import os

from leadflow.plans.erasure import ERASE_DELETED_LEADS_SQL, erase_deleted, erase_deleted_leads
from leadflow.sources.dated_log import DatedLog
from leadflow.sources.schemas import LEAD_CHANGES, LEADS
from support import bag_diff, data_dir, duck, duck_bag, spark_bag

DAY = dt.datetime(2024, 1, 16, 9)


def edit(lead, day=0, name="made-up name", fields="{}"):
    row = {"id": lead, "pipeline_id": "1", "status_id": "2", "updated_at_dt": DAY + dt.timedelta(days=day),
           "name": name, "custom_fields": fields, "ts_captured": DAY}
    return tuple(row.get(f.name) for f in LEAD_CHANGES)


# leads 7 and 8 exist; every other id is gone
ROWS = [edit("7"), edit(" 7 "), edit("07"), edit("9"), edit("9"), edit("7x", 1), edit("8", 2), edit("9", 3, None, None),
        edit("99999999999999999999", 4, None), edit("\t7", 5, "made-up name", None)]
ERASED = {"9", "7x", "99999999999999999999", "\t7"}


def stored(spark, folder):
    log = DatedLog(spark, folder, LEAD_CHANGES)
    log.write(spark.createDataFrame(ROWS, LEAD_CHANGES))
    return log


def current_leads(spark):
    return spark.createDataFrame([(7, "a", None, 1), (7, "a", None, 1), (8, "b", None, 1)], LEADS)


def bag(log):
    return spark_bag(log.read().select(LEAD_CHANGES.fieldNames()))


def expected():
    name, fields = LEAD_CHANGES.fieldNames().index("name"), LEAD_CHANGES.fieldNames().index("custom_fields")
    return sorted((tuple(None if r[0] in ERASED and i in (name, fields) else v for i, v in enumerate(r)) for r in ROWS), key=str)


def test_only_deleted_leads_are_erased_and_no_older_copy_stays(spark, tmp_path):
    log = stored(spark, f"{tmp_path}/log")
    first = os.listdir(f"{tmp_path}/log")[0]
    assert erase_deleted(log, current_leads(spark)) == []
    assert sorted(bag(log).elements(), key=str) == expected()
    # dates without anything to erase are not written anew
    kept = sorted(d for d in os.listdir(f"{tmp_path}/log/{first}") if d.startswith("update_date="))
    assert kept == ["update_date=2024-01-18", "update_date=2024-01-19"]
    before = sorted(os.listdir(f"{tmp_path}/log"))
    assert erase_deleted(log, current_leads(spark)) == []
    assert sorted(os.listdir(f"{tmp_path}/log")) == before


def test_an_erasure_that_broke_off_is_finished_by_the_next_run(spark, tmp_path):
    folder = f"{tmp_path}/log"
    log = stored(spark, folder)
    whole = bag(log)
    broken = f"{folder}/v=2-broken"
    log.read().limit(2).write.partitionBy("update_date").parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    later = DatedLog(spark, folder, LEAD_CHANGES)
    assert bag(later) == whole
    left = erase_deleted(later, current_leads(spark))
    assert sorted(bag(later).elements(), key=str) == expected()
    # copies that other runs wrote are named, not removed
    assert any("v=1-" in p for p in left) and any("v=2-broken" in p for p in left)
    assert all(os.path.exists(p) for p in left)


def test_an_empty_log_stays_empty(spark, tmp_path):
    log = DatedLog(spark, f"{tmp_path}/log", LEAD_CHANGES)
    assert erase_deleted(log, current_leads(spark)) == [] and log.read().count() == 0


def test_both_logs_equal_the_reference_sql(spark):
    for tables in ("sf0.001", "odd"):
        want = duck_bag(duck(data_dir(tables)), ERASE_DELETED_LEADS_SQL)
        got = spark_bag(erase_deleted_leads(spark, data_dir(tables)))
        assert not bag_diff(got, want), bag_diff(got, want)


def test_few_deleted_ids_go_to_the_rows(spark, tmp_path, monkeypatch):
    log, plans = stored(spark, f"{tmp_path}/log"), []
    write = DatedLog.write

    def seen(self, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(self, rows)
    monkeypatch.setattr(DatedLog, "write", seen)
    erase_deleted(log, current_leads(spark))
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]
