"""Token counts of a corpus for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.tokens import slices, texts_as_bytes, tokenizer_path, type_of, word_coder
from tickframe.sources.interim import stored

#: Lengths are summed in ranges of so many first, so that no window runs over all of them.
RANGE = 4096


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``tokens``, the number of ids of the whole text; 0 for an empty or null one."""
    path = tokenizer or tokenizer_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(path)
        for batch in slices(batches):
            found = [len(ids) // 4 for ids in coder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "tokens"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(count, f"doc_id {type_of(docs, 'doc_id')}, tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per occurring length, with sums that answer questions about any context limit.

    ``lengths`` has ``tokens``. Returns ``tokens``, ``docs`` (documents of this length),
    ``docs_up_to`` and ``tokens_up_to`` (this length or shorter), ``docs_beyond`` and
    ``tokens_beyond`` (longer ones) and ``tokens_kept``: all tokens if texts were cut at this length.
    """
    exact = stored(lengths.groupBy("tokens").agg(F.count(F.lit(1)).alias("docs")))
    exact = exact.withColumn("range", F.floor(F.col("tokens") / RANGE))
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = exact.groupBy("range").agg(F.sum("docs").alias("d"), F.sum(F.col("docs") * F.col("tokens")).alias("t"))
    ranges = ranges.select(F.col("range").alias("part"), *(
        F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{name}") for c in "dt" for name, w in (("later", later), ("all", total))))
    longer = Window.partitionBy("range").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    beyond = {"docs": F.col("docs"), "tokens": F.col("docs") * F.col("tokens")}
    found = exact.select("*", *(F.coalesce(F.sum(v).over(longer), F.lit(0)).alias(f"{k}_longer") for k, v in beyond.items()))
    found = (found.join(ranges, F.col("range") == F.col("part"))
             .withColumn("docs_beyond", F.col("docs_longer") + F.col("d_later"))
             .withColumn("tokens_beyond", F.col("tokens_longer") + F.col("t_later")))
    return found.select(
        "tokens", "docs", (F.col("d_all") - F.col("docs_beyond")).alias("docs_up_to"),
        (F.col("t_all") - F.col("tokens_beyond")).alias("tokens_up_to"), "docs_beyond", "tokens_beyond",
        (F.col("t_all") - F.col("tokens_beyond") + F.col("docs_beyond") * F.col("tokens")).alias("tokens_kept"))


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: ``context``, ``docs_cut``, ``tokens_kept`` and ``tokens_lost``."""
    rows = histogram.withColumn("context", F.explode(F.array(*(F.lit(x).cast("long") for x in limits))))
    over, tokens = F.col("tokens") > F.col("context"), F.col("docs") * F.col("tokens")
    kept = F.col("docs") * F.least("tokens", "context")
    return rows.groupBy("context").agg(F.sum(F.when(over, F.col("docs")).otherwise(0)).alias("docs_cut"),
                                       F.sum(kept).alias("tokens_kept"), F.sum(tokens - kept).alias("tokens_lost"))


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """For each share, the least length that so many of the documents do not exceed: ``share``, ``tokens``."""
    rows = histogram.withColumn("share", F.explode(F.array(*map(F.lit, shares))))
    reached = F.col("docs_up_to") >= F.col("share") * (F.col("docs_up_to") + F.col("docs_beyond"))
    return rows.where(reached).groupBy("share").agg(F.min("tokens").alias("tokens"))


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the corpus's document lengths in tokens, with sums for every context limit."""
    return length_histogram(token_lengths(read_table(spark, data_dir, "documents")))
