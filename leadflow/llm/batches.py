"""Helpers shared by the corpus jobs: new columns computed batch by batch, and intermediate tables."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import scratch_path
from .words import groups


def add_columns(docs: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: str,
                text: str = "text") -> DataFrame:
    """Add the columns declared in ``fields`` (a DDL string), computed from a few documents at a time.

    ``compute`` gets a record batch and returns one array per new column. An existing column with the
    name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(docs.schema) if f.name.lower() not in names]
    schema = StructType([docs.schema[i] for i in kept] + list(new))
    titles = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, text):
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + compute(part), titles)

    return docs.mapInArrow(run, schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it. The files go when
    the driver's file system closes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(where)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps before the next step writes its own.

    Spark deletes them once the driver has collected the objects that stand for them, which can
    otherwise take half an hour.
    """
    for _ in range(2):  # what the first round frees may hold on to more
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)  # the files go in the background


def read_corpus(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``tables``, stored as ``name.parquet``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
