"""A change log stored by edit date, in which single dates can be written anew."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import folder_names, path_exists, remove_own_folder
from .tables import EDIT_DATE


class DatedLog:
    """Rows of a log in ``folder``, partitioned by the calendar date of the edit.

    Each write makes a version: a folder ``v=<n>-<unique>`` with all rows of the dates that it
    holds. A date is read from the newest version that has it and that Spark has marked as
    complete, so a write that breaks off changes nothing.

    After a write, this object removes the older copies of its dates that it wrote itself.
    Those of earlier runs are left to the owner of the log; :meth:`replaced` names them. One
    job at a time may write, and readers that began before a write have to start again.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self._made: set[str] = set()

    def _dates(self) -> tuple[int, dict[str, str], list[str]]:
        """The last version's number, the live folder of each date, and all other date folders."""
        last, live, others = 0, {}, []
        versions = [(int(n[2:].split("-")[0]), n) for n in folder_names(self.spark, self.folder) if n.startswith("v=")]
        for number, name in sorted(versions):
            last, path = number, f"{self.folder}/{name}"
            complete = path_exists(self.spark, f"{path}/_SUCCESS")
            for date in folder_names(self.spark, path):
                if not date.startswith(f"{EDIT_DATE}="):
                    if date.startswith("_temporary"):
                        others.append(f"{path}/{date}")
                elif complete:
                    others += [live[date]] if date in live else []
                    live[date] = f"{path}/{date}"
                else:
                    others.append(f"{path}/{date}")
        return last, live, others

    def read(self) -> DataFrame:
        """All rows, with their edit date as ``update_date``."""
        dated = T.StructType(self.schema.fields + [T.StructField(EDIT_DATE, T.DateType())])
        by_version: dict[str, list[str]] = {}
        for path in self._dates()[1].values():
            by_version.setdefault(path.rsplit("/", 1)[0], []).append(path)
        rows = self.spark.createDataFrame([], dated)
        for i, (version, paths) in enumerate(by_version.items()):
            part = self.spark.read.schema(dated).option("basePath", version).parquet(*paths)
            rows = rows.unionByName(part) if i else part
        return rows

    def write(self, rows: DataFrame) -> None:
        """Make the log hold exactly ``rows`` on each edit date that they have."""
        number = self._dates()[0] + 1
        path = f"{self.folder}/v={number}-{uuid.uuid4().hex}"
        (rows.select(self.schema.fieldNames()).withColumn(EDIT_DATE, F.to_date("updated_at_dt"))
         .hint("rebalance", EDIT_DATE).write.partitionBy(EDIT_DATE).parquet(path))
        for old in self._dates()[2]:
            if old.rsplit("/", 1)[0] in self._made:
                remove_own_folder(self.spark, old)
        self._made.add(path)

    def replaced(self) -> list[str]:
        """Folders with older copies of rows, or with rows of a write that broke off."""
        return sorted(self._dates()[2])
