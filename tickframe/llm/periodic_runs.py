"""Find stretches of text that repeat themselves over and over, and collapse them to one period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tokens import slices, texts_as_bytes, type_of

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: A lag is looked at closely only where this many probes in a row agree.
PROBES = 6


def numbered(words: list[bytes]) -> np.ndarray:
    """Each word as a number, equal words alike."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(word, len(seen)) for word in words], np.int64)


def dense_segments(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int]]:
    """Segments that can hold a run, as (start, end).

    Each word of a run stands in it once a period or oftener, so at least ``least_periods`` times. A word that is rarer
    within its segment can't belong to a run and splits the segment; this goes on in the parts until nothing changes.
    """
    found, open_segments = [], [(0, len(words))]
    while open_segments:
        start, end = open_segments.pop()
        if end - start < least_words:
            continue
        _, word, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = start + np.flatnonzero(count[word] < least_periods)
        if rare.size:
            cuts = np.concatenate(([start - 1], rare, [end]))
            wide = np.flatnonzero(np.diff(cuts) > least_words)
            open_segments += [(int(cuts[k]) + 1, int(cuts[k + 1])) for k in wide]
        else:
            found.append((start, end))
    return sorted(found)


def equal_stretches(words: np.ndarray, lag: int, least: int) -> Iterator[tuple[int, int]]:
    """Maximal stretches, ``least`` long or longer, in which each word equals the one ``lag`` further on.

    In long segments every ``step``-th place is probed first. A stretch holds ``PROBES`` probes in a row, so it can't be
    missed, and all lags together cost little more than the segment's length times its logarithm.
    """
    size = len(words) - lag
    step = least // (PROBES + 1)
    if step > 1:
        hits = words[:size:step] == words[lag::step]
        if np.count_nonzero(hits) < PROBES:
            return
        edges = np.flatnonzero(np.diff(np.concatenate(([False], hits, [False])).astype(np.int8)))
        areas = [(max(0, (a - 1) * step), min(size, b * step + 1)) for a, b in edges.reshape(-1, 2).tolist() if b - a >= PROBES]
    else:
        areas = [(0, size)]
    for low, high in areas:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], words[low:high] == words[low + lag:high + lag], [False])).astype(np.int8)))
        yield from ((low + a, low + b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least)


def runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), by start and then period.

    A run is a stretch whose words recur after its smallest period, with at least ``least_words`` words and
    ``least_periods`` periods, that can't be longer on either side.
    """
    found: dict[tuple[int, int], int] = {}
    for start, end in dense_segments(words, least_words, least_periods):
        part = words[start:end]
        for lag in range(1, len(part) // least_periods + 1):
            for low, high in equal_stretches(part, lag, max(least_words, least_periods * lag) - lag):
                found.setdefault((start + low, high - low + lag), lag)  # a multiple of the period gives the same stretch again
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in found:
        keep[start + period:start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep).tolist())


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs and collapsed text of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``runs`` (an array of ``start``, ``length`` and ``period``, counted in words from 0) and
    ``collapsed``, the text without its repetitions, as UTF-8 bytes. Words stand between ASCII white space. A text without
    words gives no runs and an empty text. Documents are independent of each other, so nothing is shuffled.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists, texts = [], []
            for text in batch.column("text").to_pylist():
                words = text.split()
                lists.append(runs(numbered(words), least_words, least_periods) if len(words) >= least_words else [])
                texts.append(collapsed(words, lists[-1]))
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            columns = np.array([run for found in lists for run in found], np.int64).reshape(-1, 3).T
            items = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), items), pa.array(texts, pa.binary())],
                                             names=["doc_id", "runs", "collapsed"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(
        scan, f"doc_id {type_of(docs, 'doc_id')}, runs array<struct<start: long, length: long, period: long>>, collapsed binary")


def strongest(found: Column) -> Column:
    """The run with the most periods; of equals the one that starts first, then the shortest period."""
    def ahead(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(found, F.get(found, F.lit(0)), ahead)


def report_runs(docs: DataFrame) -> DataFrame:
    """For each document: how many runs it has, the strongest one, and digests of all runs and of the collapsed text."""
    best = strongest(F.col("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
