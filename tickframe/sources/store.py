"""Versioned Parquet tables for merges and upserts.

A table at ``path`` is a series of complete versions ``version=NNNNNN``.
A version becomes visible only when Spark's job commit has written its
``_SUCCESS`` marker, so readers see either the old or the new table, never
a half-written one. A merge writes a new version; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return f"{path}/{_PREFIX}{versions[-1]:06d}" if versions else None


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest committed version, or ``None`` (an empty frame when ``schema`` is given).

    Pass ``schema`` (a ``StructType`` or DDL string) whenever a version may
    hold no rows: an empty write leaves no file to infer a schema from.
    """
    latest = latest_path(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(latest)


def write_version(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and return its folder."""
    versions = committed_versions(spark, path)
    fs, p, _ = _fs(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/{_PREFIX}{nxt:06d}"
    while fs.exists(_fs(spark, target)[1]):
        nxt += 1
        target = f"{path}/{_PREFIX}{nxt:06d}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
