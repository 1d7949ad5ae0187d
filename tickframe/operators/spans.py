"""Match events to the time spans that hold them, by an equi-join on short stretches of time.

Spans all have one length and time is cut into stretches of that length, so a span touches two
of them. Spans and events meet where their stretch is the same; no event is compared with all spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stretch(time: Column, seconds: int) -> Column:
    since = F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.date_trunc("SECOND", time).cast("timestamp_ntz"))
    return F.floor(since / seconds)


def events_in_spans(spans: DataFrame, events: DataFrame, seconds: int, keys: Sequence[str] = ()) -> DataFrame:
    """Pairs of a span and an event with ``span_start <= at < span_start + seconds`` and equal ``keys``.

    ``spans`` has ``span_start`` and ``events`` has ``at``, both timestamps without a zone; other columns
    are kept and must differ in name. Spans and events without a partner are left out, as are null times.
    """
    first = _stretch(F.col("span_start"), seconds)
    wide = spans.where("span_start IS NOT NULL").withColumn("_stretch", F.explode(F.array(first, first + 1)))
    placed = events.where("at IS NOT NULL").withColumn("_stretch", _stretch(F.col("at"), seconds))
    end = F.col("span_start") + F.expr(f"INTERVAL {seconds} SECONDS")
    return (wide.join(placed, ["_stretch", *keys])
            .where((F.col("span_start") <= F.col("at")) & (F.col("at") < end)).drop("_stretch"))
