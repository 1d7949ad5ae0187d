"""Intermediate results, stored where all executors see them."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import checkpoint_dir

#: Rows that travel to and from Python at once. Whole texts are long, and both sides keep the memory of their largest batch.
BATCH_ROWS = 1_000


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name on the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back.

    This cuts the lineage, so lost executors cost nothing that was stored, and gives the
    planner the table's real size: it broadcasts a side of a join only when that is small.
    The files are deleted when the program ends. With ``partition_by``, there is a folder for each value, and readers skip others.
    ``compression`` names a codec other than the session's.
    """
    return _stored_at(df, scratch_path(df.sparkSession, "table"), partition_by, compression)


def _stored_at(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str | None = None) -> DataFrame:
    with setting(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for as long as the block lasts."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _shuffles_deleted(spark: SparkSession) -> AbstractContextManager[None]:
    """Spark deletes the shuffle files of each query within once it has ended; those of many steps would add up otherwise."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def settled(df: DataFrame) -> DataFrame:
    """``stored``, for jobs of many steps: the shuffle files of the query are deleted at once."""
    with _shuffles_deleted(df.sparkSession):
        return stored(df)


@contextmanager
def meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``settled`` for as long as the block lasts. What is built from the table must be stored within the block."""
    path = scratch_path(df.sparkSession, "table")
    with _shuffles_deleted(df.sparkSession):
        table = _stored_at(df, path)
    try:
        yield table
    finally:
        _delete(df.sparkSession, path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder from ``scratch_path`` when the program ends."""
    atexit.register(_delete, spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is None:  # the session was stopped before the program ended
        return
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
