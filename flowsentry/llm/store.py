"""Intermediate tables of the text operators, on storage that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowsentry.session import checkpoint_root
from flowsentry.sources.tables import table_path


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts are worked on in pieces far smaller than this.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run in the block hand rows to Python in batches of a few megabytes.

    Spark and its Python workers each hold a task's batch, and keep the memory
    of the largest one.  By default that is ten thousand whole texts.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/flowsentry-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back, which cuts its lineage.

    Later stages reread the table instead of repeating the work, also after
    an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Tables that one computation needs on its way, deleted together at its end.

    A DataFrame that outlives the ``with`` block must not read any of them.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, []

    def __enter__(self) -> Tables:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``stored``, until the end of the block."""
        path = new_folder(self.spark, name)
        self.paths.append(path)
        with small_batches(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error) -> None:
        context = self.spark.sparkContext
        for name in self.paths:
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
