"""Idempotent per-batch output and latest-per-key reads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.sources import store


def _first_committed(spark: SparkSession, batch_dir) -> str | None:
    """The first attempt folder under one batch folder whose commit finished."""
    fs, _, jvm = store._fs(spark, str(batch_dir))
    attempts = sorted(a.getPath().toString() for a in fs.listStatus(batch_dir)
                      if a.isDirectory() and a.getPath().getName().startswith("attempt="))
    done = [a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a}/_SUCCESS"))]
    return done[0] if done else None


def _committed_attempts(spark: SparkSession, path: str) -> list[str]:
    """The first committed attempt folder of each batch under ``path``."""
    fs, root, _ = store._fs(spark, path)
    if not fs.exists(root):
        return []
    found = (_first_committed(spark, b.getPath()) for b in fs.listStatus(root)
             if b.isDirectory() and b.getPath().getName().startswith("batch_id="))
    return [a for a in found if a]


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write one micro-batch's rows under ``path/batch_id=N`` unless already committed.

    Each try writes a fresh ``attempt=<id>`` folder; a try counts once Spark's
    job commit has written its ``_SUCCESS`` marker. A batch replayed after a
    failure is skipped when a try committed, and otherwise written again
    beside any half-written try, which readers ignore. Returns False on a
    skipped replay.
    """
    target = f"{path}/batch_id={batch_id}"
    spark = df.sparkSession
    fs, target_path, _ = store._fs(spark, target)
    if fs.exists(target_path) and _first_committed(spark, target_path):
        return False
    df.write.partitionBy(*partition_by).parquet(f"{target}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed batches of an output folder, with their ``batch_id``.

    Only one committed try of each batch is read.
    """
    attempts = _committed_attempts(spark, path)
    if not attempts:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    df = spark.read.option("basePath", path).schema(f"{schema}, batch_id bigint, attempt string").parquet(*attempts)
    return df.drop("attempt")


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the greatest ``batch_id`` for each key (NULL keys allowed)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
               .drop("_rn", "batch_id")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
