"""Tables that a stream keeps current: folders of changed rows, which compaction folds together."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import folder_bytes, folder_names, path_exists, remove_own_folder


class ChangeLog:
    """The latest row of every key, kept in ``folder`` as what each micro-batch changed.

    ``batch=<n>`` holds the rows that batch ``n`` changed. A compaction writes the latest
    row of every key to ``upto=<n>-<unique>``, which from then on stands for the batches up
    to ``n``. A folder counts once Spark has marked it as complete, so readers get the same
    rows before, during and after a compaction, and one that breaks off changes nothing.

    One stream writes the folder and compacts it between its batches. The folder belongs with
    that stream's checkpoint: a batch number that is stored already is a replay and is skipped.

    What a compaction replaced stays until the next one, for readers that have begun. Then this
    object removes the folders that it wrote itself. Those of earlier runs are left to the owner
    of the table; :meth:`replaced` names them.

    ``live`` names a boolean column, if keys can end: a key whose latest row has false there is not
    read, and a compaction drops it. Files are sorted by the columns ``order``, so that a filter on
    them skips row groups.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: T.StructType,
                 live: str | None = None, order: tuple[str, ...] = ()):
        self.spark, self.folder, self.keys, self.schema = spark, folder.rstrip("/"), keys, schema
        self.live, self.order = live, order
        self._made: set[str] = set()
        self._complete: set[str] = set()  # a folder that is complete stays so
        self._leaving: list[str] = []

    def _live(self) -> tuple[int, str | None, dict[int, str]]:
        """The last compacted batch (-1 if none), its folder, and the folders of later batches."""
        done = [n for n in folder_names(self.spark, self.folder) if n.startswith(("batch=", "upto=")) and (
            n in self._complete or path_exists(self.spark, f"{self.folder}/{n}/_SUCCESS"))]
        self._complete = set(done)
        upto, base = max(((int(n[5:].split("-")[0]), n) for n in done if n.startswith("upto=")), default=(-1, None))
        batches = {int(n[6:]): n for n in done if n.startswith("batch=")}
        return upto, base, {k: n for k, n in batches.items() if k > upto}

    def has(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` is stored, so that its rows count already."""
        upto, _, batches = self._live()
        return batch_id <= upto or batch_id in batches

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.order) if self.order else rows

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that batch ``batch_id`` changed, one for each key."""
        if not self.has(batch_id):
            path = f"{self.folder}/batch={batch_id}"
            self._sorted(rows.select(self.schema.fieldNames())).write.mode("overwrite").parquet(path)
            self._made.add(path)

    def read(self, narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The latest row of every key; no rows before the first batch.

        ``narrow`` filters the stored rows before the latest ones are chosen. Of a key whose latest row
        it drops, it has to drop all others too.
        """
        upto, base, batches = self._live()
        names = self.schema.fieldNames()
        compacted = self.spark.read.schema(self.schema).parquet(f"{self.folder}/{base}") if base else None
        if not batches:
            return narrow(compacted if base else self.spark.createDataFrame([], self.schema))
        numbered = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType())])
        rows = (self.spark.read.schema(numbered).option("basePath", self.folder)
                .parquet(*[f"{self.folder}/{n}" for n in batches.values()]))
        if base:
            rows = rows.unionByName(compacted.withColumn("batch", F.lit(upto).cast("bigint")))
        values = [c for c in names if c not in self.keys]
        latest = narrow(rows).groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
        if self.live:
            latest = latest.where(F.col(f"_row.{self.live}"))
        return latest.select([F.col(c) if c in self.keys else F.col(f"_row.{c}").alias(c) for c in names])

    def versions(self) -> DataFrame | None:
        """The stored rows of every key, those that later batches replaced included; None before the first batch."""
        _, base, batches = self._live()
        paths = [f"{self.folder}/{n}" for n in [base, *batches.values()] if n]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else None

    def compact(self, share: float = 0.0) -> None:
        """Fold the batches since the last compaction into one folder with a row for every key.

        Does nothing while those batches hold fewer bytes than ``share`` of the last compacted
        folder. With a fixed share the rewriting stays in proportion to what the stream writes.
        """
        _, base, batches = self._live()
        if not batches:
            return
        if base and share:
            new = sum(folder_bytes(self.spark, f"{self.folder}/{n}") for n in batches.values())
            if new < share * folder_bytes(self.spark, f"{self.folder}/{base}"):
                return
        path = f"{self.folder}/upto={max(batches)}-{uuid.uuid4().hex}"
        self._sorted(self.read()).write.parquet(path)
        self.remove_replaced()
        self._made.add(path)
        self._leaving = [f"{self.folder}/{n}" for n in [base, *batches.values()] if n]

    def remove_replaced(self) -> None:
        """Remove what the last compaction replaced, as far as this object wrote it.

        For the end of a job, when no reader is still at work on the replaced folders.
        """
        for path in self._leaving:
            if path in self._made:
                remove_own_folder(self.spark, path)
                self._made.remove(path)
        self._leaving = []

    def replaced(self) -> list[str]:
        """Folders that no new reader uses: superseded, or left by a compaction that broke off.

        To be called while no compaction runs.
        """
        upto, base, _ = self._live()
        return sorted(
            f"{self.folder}/{n}" for n in folder_names(self.spark, self.folder)
            if (n.startswith("upto=") and n != base) or (n.startswith("batch=") and int(n[6:]) <= upto))
