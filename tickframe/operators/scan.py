"""Ordered running totals that do not put a whole group into one task.

A plain ``Window.partitionBy(keys).orderBy(order)`` running sum sends every
row of a key to one task; one run, contract or stratum may hold a third of
all rows. Here rows are range-partitioned on ``(keys, order)`` so that each
chunk is a contiguous slice of the global order. Each chunk is scanned on
its own, chunk totals (one row per key and chunk) are turned into offsets,
and the offsets are joined back. The result is exact and independent of the
chunking.

The chunked rows are checkpointed (reliably, to the session's checkpoint
folder) before they are used twice: range boundaries come from sampling, and
two separate evaluations of the same plan may sample different boundaries
and so disagree on chunk ids. A checkpoint fixes one assignment and also
survives the loss of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import checkpoint_dir, shuffle_partitions

_CHUNK = "_chunk"
_POS = "_pos"


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` plus the chunk id, treating NULL keys as equal."""
    on = [*keys, _CHUNK]
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(on)],
                           *[c for c in right.columns if c not in on])
    cond = [left[k].eqNullSafe(renamed[f"_r{i}"]) for i, k in enumerate(on)]
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r{i}" for i in range(len(on))])


def _chunked(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             chunks: int | None, positions: bool = False) -> DataFrame:
    """Range-partitioned, checkpointed rows with their chunk id.

    With ``positions``, rows are also sorted within their chunk and numbered
    (``_pos`` rises by one per row inside a chunk), in the same stage as the
    range exchange, so ranks need no further shuffle or window over rows.
    """
    spark = df.sparkSession
    n = chunks or shuffle_partitions(spark)
    checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *_cols(keys), *_cols(order))
    if positions:
        ranged = (ranged.sortWithinPartitions(*_cols(keys), *_cols(order))
                        .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = ranged.withColumn(_CHUNK, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                value: Column, out: str = "cum", chunks: int | None = None) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``value`` per ``keys`` in ``order``.

    ``order`` must make rows of one key unique for the result to be
    deterministic (ties are summed in an arbitrary but consistent order).
    """
    ranged = _chunked(df, keys, order, chunks).withColumn("_v", value)
    local_w = (Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_lc", F.sum("_v").over(local_w))
    totals = ranged.groupBy(*keys, _CHUNK).agg(F.sum("_v").alias("_tot"))
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, _CHUNK, F.sum("_tot").over(before).alias("_off"))
    joined = _join_on_keys(local, offsets, keys)
    zero = F.lit(0).cast(joined.schema["_lc"].dataType)
    result = joined.withColumn(out, F.coalesce(F.col("_off"), zero) + F.col("_lc"))
    return result.drop("_v", "_lc", "_off", _CHUNK)


def row_number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                        out: str = "rn", chunks: int | None = None,
                        size: str | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order`` (unique).

    With ``size``, also add that column holding the number of rows of the key.

    Plan: one range exchange on ``(keys, order)``, a sort within each chunk
    and a running row number, all in one stage; then a per-(key, chunk)
    aggregate (first position and count, at most one row per key and chunk)
    gives each chunk's offset, and is joined back. No window runs over the
    rows themselves.
    """
    ranged = _chunked(df, keys, order, chunks, positions=True)
    per_chunk = ranged.groupBy(*keys, _CHUNK).agg(F.min(_POS).alias("_p0"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    cols = [*keys, _CHUNK, "_p0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")]
    if size:
        cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(size))
    joined = _join_on_keys(ranged, per_chunk.select(*cols), keys)
    result = joined.withColumn(out, F.col("_off") + (F.col(_POS) - F.col("_p0")) + F.lit(1))
    return result.drop(_POS, "_p0", "_off", _CHUNK)


def running_peak(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 value: Column, initial_peak: Column | None = None,
                 chunks: int | None = None, index: str | None = None) -> DataFrame:
    """Add ``cum``, ``peak`` and ``drawdown`` for an ordered series of values.

    ``cum`` is the running sum, ``peak`` the running maximum of ``cum`` (and
    of ``initial_peak`` when given, e.g. 0), ``drawdown = peak - cum``. With
    ``index``, also the 1-based position of the row in ``order``.
    """
    ranged = _chunked(df, keys, order, chunks).withColumn("_v", value)
    local_w = (Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (ranged.withColumn("_lc", F.sum("_v").over(local_w))
                   .withColumn("_lm", F.max("_lc").over(local_w))
                   .withColumn("_li", F.count(F.lit(1)).over(local_w)))
    totals = local.groupBy(*keys, _CHUNK).agg(F.sum("_v").alias("_tot"), F.max("_lc").alias("_mx"),
                                              F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    with_off = (totals.withColumn("_off", F.sum("_tot").over(before))
                      .withColumn("_ioff", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    zero = F.lit(0).cast(local.schema["_lc"].dataType)
    with_off = with_off.withColumn("_off", F.coalesce(F.col("_off"), zero))
    offsets = with_off.select(
        *keys, _CHUNK, "_off", "_ioff",
        F.max(F.col("_off") + F.col("_mx")).over(before).alias("_prev_peak"))
    joined = _join_on_keys(local, offsets, keys)
    cum = F.col("_off") + F.col("_lc")
    own_peak = F.col("_off") + F.col("_lm")
    peak = F.greatest(F.coalesce(F.col("_prev_peak"), own_peak), own_peak)
    if initial_peak is not None:
        peak = F.greatest(peak, initial_peak.cast(local.schema["_lc"].dataType))
    result = (joined.withColumn("cum", cum).withColumn("peak", peak)
                    .withColumn("drawdown", F.col("peak") - F.col("cum")))
    if index:
        result = result.withColumn(index, F.col("_ioff") + F.col("_li"))
    return result.drop("_v", "_lc", "_lm", "_li", "_off", "_ioff", "_prev_peak", _CHUNK)
