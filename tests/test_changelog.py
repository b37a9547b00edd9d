"""Compaction of streamed tables: readers see the same rows, and nothing replaced stays for long."""

import os
import tempfile

from pyspark.sql import types as T

from leadflow.sources.changelog import ChangeLog

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
BATCHES = [[("a", 1), ("b", 1), (None, 7)], [("a", 2), ("c", 1)], [], [("b", 3)]]


def opened(spark, folder):
    return ChangeLog(spark, folder, ["id"], SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def after(count):
    return sorted({k: (k, n) for batch in BATCHES[:count] for k, n in batch}.values(), key=str)


def write(spark, log, number):
    log.write(spark.createDataFrame(BATCHES[number], SCHEMA), number)


def test_compaction_between_batches_changes_no_result(spark):
    folder = tempfile.mkdtemp(prefix="run-changelog-", dir="/tmp") + "/state"
    log = opened(spark, folder)
    assert rows(log.read()) == []
    log.compact()
    assert not os.path.exists(folder)
    for number in range(len(BATCHES)):
        write(spark, log, number)
        begun = log.read()  # a reader that starts before the compaction and ends after it
        log.compact()
        assert rows(begun) == rows(log.read()) == rows(opened(spark, folder).read()) == after(number + 1)
        write(spark, log, number)  # a replay of a batch that is compacted already
        assert rows(log.read()) == after(number + 1)
    log.remove_replaced()
    held = spark.read.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    assert rows(held) == after(len(BATCHES))
    before = os.listdir(folder)
    log.compact()
    assert os.listdir(folder) == before and log.replaced() == []


def test_compaction_that_broke_off_is_ignored_and_done_again(spark):
    folder = tempfile.mkdtemp(prefix="run-changelog-", dir="/tmp") + "/state"
    first = opened(spark, folder)
    write(spark, first, 0)
    write(spark, first, 1)
    broken = f"{folder}/upto=1-broken"
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    second = opened(spark, folder)  # a new run over the same table
    assert rows(second.read()) == after(2)
    second.compact()
    write(spark, second, 2)
    write(spark, second, 3)
    assert rows(second.read()) == after(4)
    second.compact()
    second.remove_replaced()
    # what the first run wrote is not removed, but named for the owner of the table
    assert [os.path.basename(p) for p in second.replaced()] == ["batch=0", "batch=1", "upto=1-broken"]
    assert all(os.path.exists(p) for p in second.replaced())
    assert rows(opened(spark, folder).read()) == after(4)


def test_small_changes_wait_for_their_compaction(spark):
    folder = tempfile.mkdtemp(prefix="run-changelog-", dir="/tmp") + "/state"
    log = opened(spark, folder)
    log.write(spark.range(20000).selectExpr("cast(id as string) id", "id n"), 0)
    log.compact(0.5)
    log.write(spark.createDataFrame([("5", 0)], SCHEMA), 1)
    log.compact(0.5)
    assert "batch=1" in os.listdir(folder)
    assert log.read().where("id = '5'").first().n == 0 and log.read().count() == 20000
