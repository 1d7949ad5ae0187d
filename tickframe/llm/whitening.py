"""Whiten embeddings: decorrelate their main components and scale each to variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.exact_dedup import chunk_id
from tickframe.llm.tables import read_table
from tickframe.sources.interim import stored

COMPONENTS = 16
#: An embedding's entries become whole numbers, so that sums over any number of rows are exact.
STEPS, SHIFT = 64, 1_000_000
#: Directions with less than this share of the variance hold rounding errors only.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a fit learns: ``n`` vectors (or rows) with ``sums`` per dimension; a component in each column of ``axes``."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    trace: float


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps. Vectors that are null or hold null, NaN or infinite entries are left out."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")) + SHIFT)
    return rows.where(finite).select("vec_id", steps.alias("x"))


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Each different ``x`` once, with ``copies`` and a short ``key``; and the salt under which all keys differ.

    Copies are counted before the shuffle, so one vector in a third of all rows costs no more than another.
    """
    found = stored(vectors.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    salt = 0
    while not found.groupBy(chunk_id(F.col("x"), salt)).count().where("count > 1").isEmpty():
        salt += 1
    return found.withColumn("key", chunk_id(F.col("x"), salt)), salt


def covariance(vectors: DataFrame, column: str, size: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``column`` (arrays of ``size``) with row weights ``weight``, each vector centred before it is multiplied.

    A task returns one row per dimension, whatever it has read; these are added up by Spark.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = centred(batch.column(column).flatten().to_numpy().reshape(-1, size))
            total += y.T @ (y * batch.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = vectors.select(column, "weight").mapInArrow(multiply, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    found = cells.toPandas().sort_values("cell")["total"].to_numpy()
    return (found.reshape(size, size) if found.size else np.zeros((size, size))) / max(n, 1)


def weigh(distinct: DataFrame, count_copies: bool) -> DataFrame:
    return distinct.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS, count_copies: bool = False) -> Whitening:
    """Fit on each different vector once, or with ``count_copies`` as often as it occurs.

    The commonest length of the vectors (the larger of equals) is the number of dimensions. What the
    Spark driver holds has dimensions² entries and does not grow with the rows.
    """
    weighted = weigh(distinct, count_copies)
    sizes = weighted.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    size, n = sizes or (0, 0)
    if not size:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    fitted = weighted.where(F.size("x") == size)
    sums = [r[0] for r in fitted.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("weight") * F.col("col")).alias("s")).orderBy("pos").select("s").collect()]
    variances, axes = np.linalg.eigh(covariance(fitted, "x", size, n, lambda x: (n * x - np.array(sums)) / n))
    trace = float(variances.sum())
    kept = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > LEAST_SHARE * trace]
    return Whitening(n, sums, variances[kept], axes[:, kept], trace)


def whiten(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """Add ``whitened`` (one number per component) and ``deviation``, the squared distance from the mean times n².

    Vectors of another length than the fitted ones are left out. ``deviation`` is exact: should it ever exceed a long,
    Spark's overflow check stops the job.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = fit.axes / np.sqrt(fit.variances)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(fit.sums))
            found = ((fit.n * x - np.array(fit.sums)) / fit.n) @ scaled
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], names=[*batch.schema.names, "whitened"])

    schema = ", ".join(f"`{c}` {t}" for c, t in distinct.dtypes)
    sums = F.array(*(F.lit(s).cast("long") for s in fit.sums)) if fit.sums else F.expr("CAST(array() AS array<bigint>)")
    apart = F.zip_with("x", sums, lambda x, s: fit.n * x - s)
    return (distinct.where((F.size("x") == len(fit.sums)) & F.lit(fit.n > 0)).mapInArrow(project, f"{schema}, whitened array<double>")
            .withColumn("deviation", F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)))


def whiten_rows(rows: DataFrame, components: int = COMPONENTS, count_copies: bool = False) -> DataFrame:
    """Whiten ``rows`` (``vec_id``, ``embedding``), each different vector once.

    Returns one row per usable row of the input: ``vec_id``, ``whitened``, ``n``, ``deviation``, ``explained`` (each component's
    share of the variance) and ``identity_error``, how far the covariance of the whitened vectors is from the identity.
    Components without variance are left out; with a single different vector that is all of them.
    Only ids and short keys of the rows are shuffled, not their vectors.
    """
    vectors = whole_vectors(rows)
    distinct, salt = distinct_vectors(vectors)
    fit = fit_whitening(distinct, components, count_copies)
    done = stored(weigh(whiten(distinct, fit), count_copies).select("key", "whitened", "deviation", "weight"))
    size = len(fit.variances)
    error = float(np.abs(covariance(done, "whitened", size, fit.n, lambda y: y) - np.eye(size)).max()) if size else 0.0
    explained = F.array(*(F.lit(float(e / fit.trace)) for e in fit.variances)) if size else F.expr("CAST(array() AS array<double>)")
    return (vectors.select("vec_id", chunk_id(F.col("x"), salt).alias("key")).join(done, "key")
            .select("vec_id", "whitened", F.lit(fit.n).cast("long").alias("n"), "deviation", explained.alias("explained"), F.lit(error).alias("identity_error")))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each."""
    found = whiten_rows(read_table(spark, data_dir, "embeddings"))
    return (found.select("*", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                    F.get("explained", F.col("at")).alias("explained"), "identity_error"))
