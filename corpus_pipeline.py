"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. All but the last return the columns of
``documents``; the last writes the sequences and says where every document's tokens are. ``STAGES`` lists them, and
``run`` applies them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.exact_dedup import find_exact_copies
from tickframe.llm.mixing import mix_sources, word_count
from tickframe.llm.packing import packed_sequences, places_in
from tickframe.llm.simhash import find_near_copies
from tickframe.llm.tables import read_table
from tickframe.llm.toxicity import fit_toxicity, score_toxicity
from tickframe.sources.interim import stored


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``, which is stored first: a short list is broadcast."""
    ids = stored(dropped.select(F.col("doc_id").alias("dropped_id")))
    return docs.join(ids, F.col("doc_id") == F.col("dropped_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))
    return without(docs, scores.where("score >= 0.5"))


def rows_once(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that share both id and text. Only rows whose id stands several times are compared."""
    several = stored(docs.groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1 AND repeated_id IS NOT NULL"))
    same = F.col("doc_id") == F.col("repeated_id")
    return docs.join(several, same, "left_anti").union(docs.join(several, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with identical texts, and one row of a repeated one."""
    return without(rows_once(docs), find_exact_copies(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with linked fingerprints."""
    return without(docs, find_near_copies(docs).where("doc_id != component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    mixed = mix_sources(docs.withColumn("mixed_size", word_count("text")), size="mixed_size")
    repeated = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*(F.col("document")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the training sequences and tell from them where every document's tokens are."""
    return places_in(stored(packed_sequences(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
