"""Encoded datasets of labelled windows: angular and Markov fields,
normalised and standardised sequences, and their resized image form.

All encoders are narrow projections over one row per sample. Channel bounds
come from the window aggregate (``p_lo``, ``p_hi``, ``q_lo``, ``q_hi``), and
each array that a later lambda reads is materialised in its own projection
(see :func:`tickframe.functions.arrays.pinned`), so per-sample work is
linear in the output size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickframe.functions import arrays as A
from tickframe.functions import fields
from tickframe.operators import windows as W
from tickframe.operators.splits import exact_split
from tickframe.sources.interim import stored

KEYS = ["source", "sample_id"]
# Field values that go from Python to Spark at once, 8 bytes each.
BATCH_VALUES = 2_000_000


def encodable_windows(trades: DataFrame, width: int = 50, threshold: float = 5, labelled: DataFrame | None = None) -> DataFrame:
    """Labelled windows with ``ticks``, channel bounds and ``price``/``quantity`` arrays.

    ``labelled``: the windows wanted, when their labels are known already; their ticks are then all that is gathered.
    """
    if labelled is None:
        w = W.label_time_windows(trades, width, threshold, with_bounds=True)
    else:
        w = labelled.join(W.window_ticks(W.index_window_trades(trades), width, with_bounds=True), W.WINDOW_KEYS)
    return w.withColumn("price", A.channel(F.col("ticks"), "price")) \
            .withColumn("quantity", A.channel(F.col("ticks"), "quantity"))


def _angular_ok() -> F.Column:
    return ((F.col("n_ticks") > 1) & (F.col("p_lo") < F.col("p_hi"))
            & (F.col("q_lo") < F.col("q_hi")))


def minmax_normalize(windows: DataFrame) -> DataFrame:
    """Both channels of each window scaled to [-1, 1] (zeros when constant)."""
    p, q = F.col("price"), F.col("quantity")
    return windows.select(
        *KEYS,
        A.pinned(p, A.minmax(p, F.col("p_lo"), F.col("p_hi"))).alias("price_x"),
        A.pinned(q, A.minmax(q, F.col("q_lo"), F.col("q_hi"))).alias("quantity_x"))


def _angular_inputs(windows: DataFrame) -> DataFrame:
    """Encodable windows with ``n`` and both channels scaled to [-1, 1]
    (``price_x``, ``quantity_x``), in one projection of the window rows."""
    p, q = F.col("price"), F.col("quantity")
    return windows.where(_angular_ok()).select(
        *KEYS, F.col("n_ticks").cast("int").alias("n"),
        A.pinned(p, A.minmax(p, F.col("p_lo"), F.col("p_hi"))).alias("price_x"),
        A.pinned(q, A.minmax(q, F.col("q_lo"), F.col("q_hi"))).alias("quantity_x"))


def _with_angular(windows: DataFrame) -> DataFrame:
    """Angular fields of the encodable windows: ``n``, ``price_field``, ``quantity_field``."""
    px, qx = F.col("price_x"), F.col("quantity_x")
    return _angular_inputs(windows).select(
        *KEYS, "n",
        A.pinned(px, A.angular_field(px)).alias("price_field"),
        A.pinned(qx, A.angular_field(qx)).alias("quantity_field"))


def angular_field(windows: DataFrame) -> DataFrame:
    """Gramian angular summation field per channel of each encodable window."""
    return _with_angular(windows).select(*KEYS, "n", "price_field", "quantity_field")


def _bins(windows: DataFrame) -> DataFrame:
    p, q = F.col("price"), F.col("quantity")
    return windows.where(F.col("n_ticks") > 2).select(
        *KEYS, "window_start", "label", F.col("n_ticks").cast("int").alias("n"),
        A.pinned(p, A.uniform_bins(p, F.col("p_lo"), F.col("p_hi"))).alias("price_bins"),
        A.pinned(q, A.uniform_bins(q, F.col("q_lo"), F.col("q_hi"))).alias("quantity_bins"))


def uniform_bins(windows: DataFrame) -> DataFrame:
    """Five equal-width bins per channel for windows with more than two ticks."""
    return _bins(windows).select(*KEYS, "price_bins", "quantity_bins")


def _matrices(windows: DataFrame) -> DataFrame:
    b = _bins(windows)
    pb, qb = F.col("price_bins"), F.col("quantity_bins")
    codes = b.select("*", A.pinned(pb, A.step_codes(pb)).alias("_pc"),
                     A.pinned(qb, A.step_codes(qb)).alias("_qc"))
    pc, qc = F.col("_pc"), F.col("_qc")
    counts = codes.select("*", A.pinned(pc, A.transition_counts(pc)).alias("_pk"),
                          A.pinned(qc, A.transition_counts(qc)).alias("_qk"))
    pk, qk = F.col("_pk"), F.col("_qk")
    return counts.select(*KEYS, "window_start", "label", "n", "price_bins", "quantity_bins",
                         A.pinned(pk, A.transition_shares(pk)).alias("price_w"),
                         A.pinned(qk, A.transition_shares(qk)).alias("quantity_w"))


def transition_matrix(windows: DataFrame) -> DataFrame:
    """5 x 5 bin-to-bin transition shares per channel, row-major."""
    return _matrices(windows).select(*KEYS, "price_w", "quantity_w")


def _markov(windows: DataFrame) -> DataFrame:
    m = _matrices(windows)
    pb, qb, pw, qw = (F.col(c) for c in ("price_bins", "quantity_bins", "price_w", "quantity_w"))
    return m.select(*KEYS, "window_start", "label", "n",
                    F.when(pb.isNotNull() & pw.isNotNull(), A.markov_field(pb, pw)).alias("price_field"),
                    F.when(qb.isNotNull() & qw.isNotNull(), A.markov_field(qb, qw)).alias("quantity_field"))


def markov_field(windows: DataFrame) -> DataFrame:
    """Markov transition field per channel of windows with more than two ticks."""
    return _markov(windows).select(*KEYS, "n", "price_field", "quantity_field")


def _field_dataset(fields: DataFrame, data) -> DataFrame:
    return fields.select(*KEYS, "window_start", "label", "split",
                         F.col("n").cast("int").alias("size"), data.alias("data"))


def angular_splits(windows: DataFrame, seed: int = 42, light: DataFrame | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Exact train / val / test assignment of the angular-encodable windows,
    stratified by year and label: ``source, sample_id, window_start, label, year, n, split``.

    ``light``: the same windows without ticks (``label_time_windows(...,
    with_ticks=False)``); when given, splits are assigned on it, before any
    tick array is built. ``more``: further columns of the windows to return.
    """
    if light is not None:
        ok = light.where((F.col("n_ticks") > 1) & (F.col("min_price") < F.col("max_price"))
                         & (F.col("min_quantity") < F.col("max_quantity")))
    else:
        ok = windows.where(_angular_ok())
    keys = ok.select(*KEYS, *more, "window_start", "label", F.year("window_start").alias("year"),
                     F.col("n_ticks").cast("int").alias("n"))
    return exact_split(keys, ["year", "label"], KEYS, seed)


def _half(c: F.Column) -> F.Column:
    return F.transform(c, lambda g: (g + F.lit(1.0)) / F.lit(2.0))


def angular_field_dataset(windows: DataFrame, seed: int = 42,
                          light: DataFrame | None = None) -> DataFrame:
    """Three-channel angular fields ((G + 1) / 2 per channel, then a zero plane)
    with exact splits stratified by year and label (see :func:`angular_splits`).
    """
    assigned = angular_splits(windows, seed, light)
    joined = assigned.join(_with_angular(windows).drop("n"), KEYS, "inner")
    data = A.stack_channels([_half(F.col("price_field")), _half(F.col("quantity_field"))], F.col("n"))
    return _field_dataset(joined, data)


def _fields_by_batch(windows: DataFrame, encode: Callable[..., np.ndarray], size: int, zero_planes: int, keep: Sequence[str],
                     height: int | None = None) -> DataFrame:
    """The columns ``keep``, ``size`` and ``data`` with a plane for prices, one for quantities and ``zero_planes`` empty ones.

    ``encode`` makes the planes of many windows at a time (see :mod:`tickframe.functions.fields`): element by element, large
    fields take Spark many times longer. Batches go back in parts of bounded size, however large a field is.
    ``height``: rows of a plane, if not ``size``.
    """
    planes, height = 2 + zero_planes, height or size
    rows = max(1, BATCH_VALUES // (planes * height * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                data = np.zeros((batch.num_rows, planes, height, size))
                for plane, name in enumerate(("price", "quantity")):
                    ticks, lo, hi = (batch.column(c) for c in (name, f"{name[0]}_lo", f"{name[0]}_hi"))
                    starts = ticks.offsets.to_numpy().astype(np.int64)
                    data[:, plane] = encode(ticks.flatten().to_numpy(), starts - starts[0], lo.to_numpy(), hi.to_numpy(), size)
                yield _with_data(batch, data, keep, size=pa.array(np.full(batch.num_rows, size, np.int32)))

    return windows.select(*keep, "price", "quantity", "p_lo", "p_hi", "q_lo", "q_hi").mapInArrow(
        run, _schema(windows, keep, "size int, data array<double>"))


def _schema(samples: DataFrame, keep: Sequence[str], more: str) -> str:
    return ", ".join([*(f"{k} {samples.schema[k].dataType.simpleString()}" for k in keep), more])


def _with_data(batch: pa.RecordBatch, data: np.ndarray, keep: Sequence[str], **more: pa.Array) -> pa.RecordBatch:
    """The columns ``keep`` of a batch with ``more`` columns and one row of ``data`` each."""
    ends = np.arange(len(data) + 1, dtype=np.int32) * data[0].size
    columns = {k: batch.column(k) for k in keep} | more | {"data": pa.ListArray.from_arrays(pa.array(ends), pa.array(data.reshape(-1)))}
    return pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


def resized_angular_fields(windows: DataFrame, size: int = 128) -> DataFrame:
    """Angular fields of the encodable windows at a fixed side ``size``.

    Equal, value for value, to :func:`resize_field` of
    :func:`angular_field_dataset`, but built from each channel's sampled
    series, so a window of ``n`` ticks costs ``size * size`` values instead of
    ``n * n`` (a busy window at the open may hold thousands of ticks).
    Output: ``source, sample_id, size, data``.
    """
    return _fields_by_batch(windows.where(_angular_ok()), fields.resized_angular, size, 1, KEYS)


def averaged_angular_fields(windows: DataFrame, size: int, keep: Sequence[str] = KEYS) -> DataFrame:
    """Angular fields of the encodable windows, averaged over ``size`` x ``size`` equal areas.

    The mean of an area of the field equals the field of the means of ``x`` and of
    ``sqrt(1 - x^2)`` over its two stretches of ticks, so every tick counts and no ``n * n``
    field is built. Output: ``size`` and ``data`` as in :func:`resized_angular_fields`, beside the columns ``keep``. Join what else a
    sample needs to ``windows`` and keep it, as fields are far larger than the ticks they are made of.
    """
    return _fields_by_batch(windows.where(_angular_ok()), fields.averaged_angular, size, 1, keep)


@F.arrow_udf(ArrayType(DoubleType()))
def _planes(means: pa.Array) -> pa.Array:
    values = fields.planes_of_means(means.flatten().to_numpy().reshape(len(means), -1))
    ends = np.arange(len(means) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def averaged_angular_features(windows: DataFrame, size: int, keep: Sequence[str] = KEYS) -> DataFrame:
    """``features``, the price and the quantity plane of :func:`averaged_angular_fields`, beside the columns ``keep``.

    For jobs that read the fields many times. Stored are only the ``means`` that a field is made of, ``size / 2`` times fewer
    values than its planes have; each reader makes the fields of the rows that it keeps. Fitting starts from ``means`` as well.
    """
    means = _fields_by_batch(windows.where(_angular_ok()), fields.angular_means, size, 0, keep, height=2)
    return stored(means.select(*keep, F.col("data").alias("means"))).withColumn("features", _planes("means"))


def averaged_markov_fields(windows: DataFrame, size: int, keep: Sequence[str] = KEYS) -> DataFrame:
    """Markov fields of the windows with more than two ticks, averaged over ``size`` x ``size`` equal areas.

    The mean of an area is the bin shares of its two stretches of ticks times the transition matrix, so every tick counts
    and no ``n * n`` field is built. Output: ``size`` and ``data``, price plane first, then quantity, beside the columns ``keep``.
    """
    return _fields_by_batch(windows.where("n_ticks > 2"), fields.averaged_markov, size, 0, keep)


def markov_field_dataset(windows: DataFrame, seed: int = 42,
                         light: DataFrame | None = None) -> DataFrame:
    """Three-channel Markov fields with exact splits stratified by label.

    ``light`` as in :func:`angular_field_dataset`.
    """
    m = _markov(windows)
    src = light if light is not None else windows
    keys = src.where(F.col("n_ticks") > 2).select(*KEYS, "label")
    assigned = exact_split(keys, ["label"], KEYS, seed)
    joined = m.join(assigned.select(*KEYS, "split"), KEYS, "inner")
    data = A.stack_channels([F.col("price_field"), F.col("quantity_field")], F.col("n"))
    return _field_dataset(joined, data)


def resize_field(fields: DataFrame, size: int = 128) -> DataFrame:
    """Nearest-index resize of three-channel fields to ``size`` x ``size``."""
    d = F.col("data")
    # The new side is added in a second projection: an alias named ``size``
    # next to the input's ``size`` would be picked up inside the lambda.
    out = fields.select(*KEYS, A.pinned(d, A.resize(d, F.col("size"), size)).alias("data"))
    return out.select(*KEYS, F.lit(size).alias("size"), "data")


def normalize_channels(resized: DataFrame) -> DataFrame:
    """Resized fields normalised with the image models' channel means and deviations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1) for at in range(whole.num_rows)):
                yield _with_data(batch, fields.normalized_planes(batch.column("data").flatten().to_numpy())[None], KEYS)

    return resized.select(*KEYS, "data").mapInArrow(run, _schema(resized, KEYS, "data array<double>"))


def standardize_sample(windows: DataFrame) -> DataFrame:
    """Each window's channels z-scored by its own mean and population deviation."""
    p, q = F.col("price"), F.col("quantity")
    means = windows.select(*KEYS, "price", "quantity",
                           A.pinned(p, A.mean_of(p)).alias("_pm"), A.pinned(q, A.mean_of(q)).alias("_qm"))
    pm, qm = F.col("_pm"), F.col("_qm")

    def var(v, m):
        return A.mean_of(F.transform(v, lambda x: (x - m) * (x - m)))

    def deviation(v, m):
        # Rounding may leave a tiny deviation on a constant channel, so its bounds decide.
        return F.when(F.array_min(v) < F.array_max(v), F.sqrt(A.pinned(v, var(v, m)))).otherwise(0.0)

    sds = means.select("*", deviation(p, pm).alias("_ps"), deviation(q, qm).alias("_qs"))
    feats = F.concat(A.zscore(p, pm, F.col("_ps")), A.zscore(q, qm, F.col("_qs")))
    return sds.select(*KEYS, feats.cast("array<float>").alias("features"))
