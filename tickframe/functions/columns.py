"""Scalar ``Column`` helpers shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

PRICE_TYPE = "decimal(18,4)"

# The two classes of the trend label and the two actions of a signal file.
UP = "up_trend"
NO_UP = "no_up_trend"
DO_ACTION = "Do action"
NO_ACTION = "No Action"

# Contract prefixes of the index futures the windowing jobs keep.
INDEX_PREFIXES = ("TXF", "MXF")

# A tick time is H:mm:ss with a fraction of 1 to 6 digits.
TICK_TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"
TICK_DATE_PATTERN = r"^[0-9]{8}$"

# Layouts a trade-log time may use; anything else is unreadable.
LOG_TIME_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm")

# Sample names end in _yyyyMMdd_HHmmss (the window's end time).
SAMPLE_NAME_PATTERN = r"^(.*)_([0-9]{8}_[0-9]{6})$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: str | Column) -> Column:
    """Decimal price, NULL when the text is not a number."""
    return col_(c).try_cast(PRICE_TYPE)


def parse_quantity(c: str | Column) -> Column:
    """Whole-number quantity, NULL when the text is not an integer."""
    return col_(c).try_cast("bigint")


def parse_tick_time(date_col: str | Column, time_col: str | Column) -> Column:
    """Zone-less timestamp from ``yyyyMMdd`` and ``H:mm:ss.f`` (1-6 digits).

    Three fraction digits are milliseconds. A time without a fraction, or any
    other text, gives NULL.
    """
    d, t = col_(date_col), col_(time_col)
    ok = d.rlike(TICK_DATE_PATTERN) & t.rlike(TICK_TIME_PATTERN)
    return F.when(ok, _wall_time(d, t))


def _wall_time(date: Column, time: Column) -> Column:
    """Timestamp without a zone from ``yyyyMMdd`` and a clock time.

    The text never becomes an instant of the session's zone, in which times at a clock change do not exist.
    """
    day = F.concat_ws("-", F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2))
    return F.concat_ws(" ", day, time).try_cast("timestamp_ntz")


def normalize_symbol(c: str | Column) -> Column:
    """Contract id: outer white space of any kind removed, '/' turned into '_'."""
    stripped = F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")
    return F.translate(stripped, "/", "_")


def has_index_prefix(symbol: str | Column, prefixes=INDEX_PREFIXES) -> Column:
    s = col_(symbol)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | s.startswith(p)
    return cond


def keep_for_windows(symbol: str | Column, max_length: int | None = 5,
                     prefixes=INDEX_PREFIXES) -> Column:
    """Index-futures filter of the time-window jobs (outright months only)."""
    cond = has_index_prefix(symbol, prefixes)
    if max_length is not None:
        cond = cond & (F.length(col_(symbol)) <= max_length)
    return cond


def format_stamp(ts: str | Column) -> Column:
    """``yyyyMMdd_HHmmss`` of a timestamp, as its wall clock shows it."""
    return F.translate(F.substring(col_(ts).cast("string"), 1, 19), " -:", "_")


def sample_id(symbol: str | Column, stamp_ts: str | Column) -> Column:
    """``<symbol>_<yyyyMMdd_HHmmss>`` stamped with the given time."""
    return F.concat(col_(symbol), F.lit("_"), format_stamp(stamp_ts))


def strip_png(name: str | Column) -> Column:
    return F.regexp_replace(col_(name), r"\.png$", "")


def name_contract(stem: str | Column) -> Column:
    """Contract part of a sample name; NULL when the name has no time suffix."""
    s = col_(stem)
    return F.when(s.rlike(SAMPLE_NAME_PATTERN), F.regexp_extract(s, SAMPLE_NAME_PATTERN, 1))


def name_time(stem: str | Column) -> Column:
    """Window time encoded in a sample name's suffix, NULL when absent."""
    s = col_(stem)
    suffix = F.regexp_extract(s, SAMPLE_NAME_PATTERN, 2)
    clock = F.concat_ws(":", F.substring(suffix, 10, 2), F.substring(suffix, 12, 2), F.substring(suffix, 14, 2))
    return F.when(s.rlike(SAMPLE_NAME_PATTERN), _wall_time(suffix, clock))


def parse_log_time(c: str | Column, formats=LOG_TIME_FORMATS) -> Column:
    """Lenient trade-log time: the first layout that reads, else NULL."""
    text = col_(c)
    return F.coalesce(*[F.when(F.try_to_timestamp(text, F.lit(f)).isNotNull(), F.to_timestamp_ntz(text, F.lit(f)))
                        for f in formats])


def trade_side(type_col: str | Column) -> Column:
    """'Entry' or 'Exit' by case-sensitive substring, else NULL."""
    t = col_(type_col)
    return F.when(t.contains("Entry"), F.lit("Entry")).when(t.contains("Exit"), F.lit("Exit"))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from start to end (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(60_000_000.0)


def class_name(label: str | Column) -> Column:
    """Fold raw label names to the two classes; NULL stays NULL."""
    lab = col_(label)
    return F.when(lab == UP, F.lit(UP)).when(lab.isNotNull(), F.lit(NO_UP))


def is_up(label: str | Column) -> Column:
    """1 for an up-trend label, 0 for any other non-null label."""
    lab = col_(label)
    return F.when(lab == UP, F.lit(1)).when(lab.isNotNull(), F.lit(0))


def to_action(prediction: str | Column) -> Column:
    """Class name to signal action; other values pass through."""
    p = col_(prediction)
    return (F.when(p == UP, F.lit(DO_ACTION)).when(p == NO_UP, F.lit(NO_ACTION)).otherwise(p))


def argmax2(logits: str | Column) -> Column:
    """Index of the larger of two logits, 0 on ties."""
    z = col_(logits)
    return F.when(z.getItem(1) > z.getItem(0), F.lit(1)).otherwise(F.lit(0))


@F.pandas_udf(DoubleType())
def _logistic_of_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    # The C library's exp, once per distinct difference: NumPy's vectorised one differs between processors.
    differences, place = np.unique((a - b).to_numpy(), return_inverse=True)
    powers = [math.exp(d) if d < 709 else math.inf for d in differences.tolist()]
    return pd.Series((1.0 / (1.0 + np.array(powers, dtype=float)))[place])


def p_up(logits: str | Column) -> Column:
    """Softmax probability of class 1: 1 / (1 + exp(z0 - z1)).

    Evaluated in Arrow batches rather than with Spark's ``exp``:
    the JVM's ``exp`` differs from the C library's in the last bit for a few
    per cent of inputs, and probabilities feed tie-aware metrics (AUC counts
    equal scores as half), so they must equal the values that the C library
    gives, as DuckDB and plain Python do.
    """
    z = col_(logits)
    return _logistic_of_difference(z.getItem(0), z.getItem(1))


def p_no(logits: str | Column) -> Column:
    """Softmax probability of class 0: 1 / (1 + exp(z1 - z0)), as :func:`p_up`."""
    z = col_(logits)
    return _logistic_of_difference(z.getItem(1), z.getItem(0))


def logsumexp2(logits: str | Column) -> Column:
    """log(exp z0 + exp z1), computed without overflow."""
    z = col_(logits)
    m = F.greatest(z.getItem(0), z.getItem(1))
    return m + F.log(F.exp(z.getItem(0) - m) + F.exp(z.getItem(1) - m))


def cross_entropy2(logits: str | Column, y: str | Column) -> Column:
    """Row cross-entropy of a two-logit score against class y."""
    z = col_(logits)
    zy = F.when(col_(y) == 1, z.getItem(1)).otherwise(z.getItem(0))
    return logsumexp2(z) - zy


def above(p: str | Column, threshold: float) -> Column:
    """1 when p is strictly above the threshold, else 0."""
    return (col_(p) > F.lit(threshold)).cast("int")
