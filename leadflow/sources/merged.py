"""Tables kept current by merging what the change log captured, date by date."""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_literal
from ..session import remove_own_folder

def capture_dates(log: DataFrame) -> list[dt.date]:
    """The calendar dates on which rows of ``log`` were captured, oldest first.

    Fails if a row has no capture time: it would belong to no batch.
    """
    days = sorted((r[0] for r in log.select(F.to_date("ts_captured")).distinct().collect()), key=lambda d: d or dt.date.min)
    if days and days[0] is None:
        raise ValueError("the log has rows without a capture time (ts_captured), which belong to no batch")
    return days


def captured_on(log: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows captured on ``dates``: one range for each run of days, which the scan can use to skip row groups."""
    day, runs = dt.timedelta(days=1), []
    for date in sorted(dates):
        if runs and runs[-1][1] == date:
            runs[-1][1] = date + day
        else:
            runs.append([date, date + day])
    ts = F.col("ts_captured")
    return log.where(functools.reduce(lambda a, b: a | b, [(ts >= ts_literal(a)) & (ts < ts_literal(b)) for a, b in runs]))


class MergedTable:
    """A Parquet table in ``folder`` that grows by merges of capture-date batches.

    Each merge writes a new version of the table and then a small file, named for the
    version, that lists the dates it applied. A rerun or a restart skips those dates and
    counts no edit twice. A version that this object wrote is removed once its
    successor is recorded.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema

    def _files(self, name: str):
        """Hadoop's file system and the path of ``name`` in the table's folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def applied(self) -> dict[dt.date, int]:
        """The version that each date was merged into."""
        files, path = self._files("_applied")
        out = {}
        for entry in files.listStatus(path) if files.exists(path) else []:
            version = entry.getPath().getName()
            if version.isdigit():
                stream = files.open(entry.getPath())
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                out |= {dt.date.fromisoformat(date): int(version) for date in text.split()}
        return out

    def _record(self, version: int, dates: list[dt.date]) -> None:
        """Name the dates of a version, all or none: the file gets its name when it is complete."""
        files, written = self._files(f"_applied/{version}.{uuid.uuid4().hex}")
        stream = files.create(written)
        stream.write(bytearray("\n".join(d.isoformat() for d in dates).encode()))
        stream.close()
        if not files.rename(written, self._files(f"_applied/{version}")[1]):
            raise RuntimeError(f"version {version} of {self.folder} was recorded by another run")

    def _version(self, version: int) -> str:
        return f"{self.folder}/v={version}"

    def read(self) -> DataFrame:
        """The table after its last merge; without rows before the first."""
        version = max(self.applied().values(), default=0)
        if not version:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version(version))

    def merge(self, log: DataFrame, dates: list[dt.date], dates_per_merge: int,
              merge: Callable[[DataFrame | None, DataFrame, DataFrame], DataFrame]) -> None:
        """Apply the batches of ``log`` captured on ``dates``, in the given order.

        ``merge`` gets the table so far (None at first), all rows captured up to
        and with the new batches, and the new batches; it returns the new
        table. Up to ``dates_per_merge`` daily batches share one merge.
        """
        applied = self.applied()
        version = max(applied.values(), default=0)
        todo = [d for d in dates if d not in applied]
        done, mine = list(applied), None
        for i in range(0, len(todo), dates_per_merge):
            step = todo[i:i + dates_per_merge]
            done += step
            table = self.spark.read.schema(self.schema).parquet(self._version(version)) if version else None
            version += 1
            merge(table, captured_on(log, done), captured_on(log, step)).write.mode("overwrite").parquet(
                self._version(version))
            self._record(version, step)
            if mine:
                remove_own_folder(self.spark, mine)
            mine = self._version(version)
