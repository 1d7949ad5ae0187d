"""Find documents with identical texts by comparing recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.sources.interim import stored

#: A chunk ends before a word that begins with "a", after 512 characters at least and 4,096 at most.
#: Its content alone decides, so that a passage gives the same chunks wherever it stands.
CHUNK = r"(?s).{512,4096}?(?= a)|.{1,4096}"


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, salt: int) -> Column:
    """128 bits of hash."""
    return F.struct(F.xxhash64(F.lit(2 * salt), chunk).alias("high"), F.xxhash64(F.lit(2 * salt + 1), chunk).alias("low"))


def verified_salt(texts: DataFrame) -> int:
    """A salt under which no two different chunks of the corpus share an identifier.

    The chunks are deduplicated by their text, which moves each distinct chunk once; what is
    left must have one identifier each. The first salt serves unless hashes collide.
    """
    salt = 0
    while True:
        distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(chunk_id(F.col("chunk"), salt).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return salt
        salt += 1


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by identical text.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of its group, which
    stays), ``group_size``, ``kept`` and ``text_sha256``. Null counts as the empty text. Of rows
    that repeat the kept id too, every one is marked as kept.

    Texts are equal when their ordered lists of verified chunk identifiers are. These lists are
    under a hundredth of the texts; grouping sums them up before the shuffle, and only lists that
    occur more than once are joined back.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    salt = verified_salt(texts)
    recipe = F.transform(chunks(F.col("text")), lambda chunk: chunk_id(chunk, salt))
    recipes = stored(texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe")))
    groups = (recipes.groupBy("recipe").agg(F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("rows"))
              .where("rows > 1").withColumnRenamed("recipe", "shared"))
    keep = F.coalesce("last", "doc_id")
    return (recipes.join(stored(groups), F.col("recipe") == F.col("shared"), "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("rows", F.lit(1)).alias("group_size"),
                    (keep == F.col("doc_id")).alias("kept"), "text_sha256"))


def find_corpus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and which row of each group stays."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))
