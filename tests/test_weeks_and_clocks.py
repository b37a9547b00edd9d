"""Jobs over any log period, wall-clock arithmetic in any time zone, and strict input checks."""

import dataclasses
import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import golden
from leadflow.functions.columns import is_digits, micros_between
from leadflow.plans import history
from leadflow.plans.moves import _absorb
from leadflow.plans.quality import parsed_fields
from leadflow.plans.weekly import backfill
from leadflow.sources.tables import table_path
from support import data_dir, spark_bag

YEAR = dt.timedelta(weeks=52)


@pytest.fixture(scope="module")
def next_year(spark):
    """The example CRM with all log times 52 weeks later."""
    crm = golden.tables(spark)
    later = lambda log: log.withColumns({
        c: F.col(c) + F.expr("INTERVAL 364 DAYS") for c, kind in log.dtypes if kind == "timestamp_ntz"})
    return dataclasses.replace(crm, lead_changes=later(crm.lead_changes), status_changes=later(crm.status_changes))


def test_durations_ignore_the_session_time_zone(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 01:30:00' a, TIMESTAMP_NTZ'2024-03-10 03:30:00.000001' b")
    try:
        found = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.select(micros_between("b", "a")).first()[0] == 7_200_000_001
            assert times.select(micros_between("a", "b")).first()[0] == -7_200_000_001
            found.append(spark_bag(history.stage_dwell_times(spark, data_dir("sf0.01"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_digits_end_with_the_text(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("",), ("1a",)], "t string")
    assert [r[0] for r in texts.select(is_digits("t")).collect()] == [True, False, False, False]


def test_only_whole_valid_json_has_fields(spark):
    good = '{"fields": [{"id": 1, "name": "n", "values": [{"value": "v"}]}]}'
    texts = [(good, 1), (good + " more", None), (good + "," + good, None), (good.replace('"', "'"), None), ("", None), (None, None)]
    rows = spark.createDataFrame(texts, "t string, fields int")
    for r in rows.select("fields", F.when(parsed_fields("t").isNotNull(), F.size(parsed_fields("t"))).alias("got")).collect():
        assert r.got == r.fields


def test_ordered_edits_do_not_read_the_wide_columns(spark):
    plan = history.lead_change_sequence(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "custom_fields" not in plan.split("ReadSchema", 1)[1]


def test_slow_chains_are_solved_exactly():
    moves = [("a", "b", 10**7), ("b", "a", 10**7 - 2), ("b", "142", 1), ("b", "143", 1), ("x", "y", 1), ("y", "x", 1)]
    stages = [(s, None, 0) for s in ("a", "b", "x", "y", "142", "143")]
    got = _absorb(pd.DataFrame(moves + stages, columns=["src", "dst", "c"])).set_index("status_id")
    assert np.allclose(got.loc[["a", "b"], ["p_win", "p_lost"]], 0.5) and not got.loc[["x", "y"], ["p_win", "p_lost"]].any().any()


def test_tables_are_found_with_and_without_suffix(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(1).write.parquet(f"{folder}/leads")
    spark.range(1).write.parquet(f"{folder}/stages.parquet")
    assert table_path(spark, f"file://{folder}", "leads") == f"file://{folder}/leads"
    assert table_path(spark, folder, "stages") == f"{folder}/stages.parquet"
