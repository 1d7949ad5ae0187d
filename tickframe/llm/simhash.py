"""Near-copies by SimHash: fingerprints that differ in few bits meet at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickframe.llm.components import connected_components
from tickframe.llm.tables import read_table
from tickframe.llm.tokens import slices, texts_as_bytes, type_of
from tickframe.sources.interim import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set when over half of the shingles' hashes have it; zero without words.

    Words lie between ASCII white space, A to Z in lower case. Fewer words than a shingle are one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(row), HASH_SEED) for row in rows], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(scan, f"doc_id {type_of(docs, 'doc_id')}, bits long")


def anchors(bits: str) -> Column:
    """All anchors near a fingerprint, so that any two fingerprints within 2 bits share one.

    The anchors are the words of the perfect Hamming code on the lower 63 bits, with the top bit
    free: a covering code of radius 1. Two fingerprints within 2 bits have a point between them
    that is within 1 bit of both, and that point has an anchor within 1 bit. So each fingerprint
    goes to the anchors of all points within half the threshold: 33 of them, and an anchor meets
    2,081 different fingerprints at most, whatever the size of the corpus.

    The syndrome names the position whose bit must flip to reach the code; flipping two positions
    whose exclusive or is the syndrome reaches it as well.
    """
    checks = [sum(1 << (p - 1) for p in range(1, 64) if p >> k & 1) for k in range(6)]
    syndrome = " + ".join(f"{1 << k} * (bit_count({bits} & {mask}L) % 2)" for k, mask in enumerate(checks))
    flip = "shiftleft(1L, {0} - 1)"
    nearest = f"IF(s = 0, {bits}, {bits} ^ {flip.format('s')})"
    return F.expr(f"""flatten(transform(array({syndrome}), s -> concat(
        array({nearest}, {nearest} ^ shiftleft(1L, 63)),
        transform(filter(sequence(1, 63), i -> i < (i ^ s)), i -> {bits} ^ {flip.format('i')} ^ {flip.format('(i ^ s)')}))))""")


def linked_to_first(found: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one anchor, the first one it reaches in steps of at most ``max_bits``."""
    near = np.bitwise_count((found[:, None] ^ found[None, :]).view(np.uint64)) <= max_bits
    first = np.arange(len(found))
    while True:
        least = np.where(near, first[None, :], len(found)).min(1)
        if (least == first).all():
            return found[first]
        first = least


def near_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between different fingerprints within ``max_bits`` (0 to 2), compared anchor by anchor.

    ``points`` has distinct ``bits``. Returns ``low`` and ``high``. Fingerprints that meet are
    linked by a tree, not by all pairs; what is connected stays so.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the anchors cover distances of 0 to 2 bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for found in batch.column("met"):
                found = np.sort(found.values.to_numpy())
                first = linked_to_first(found, max_bits)
                low.append(first[first != found])
                high.append(found[first != found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low)), pa.array(np.concatenate(high))], names=["low", "high"])

    met = (points.select("bits", F.explode(anchors("bits")).alias("anchor")).groupBy("anchor")
           .agg(F.collect_list("bits").alias("met")).where(F.size("met") > 1).select("met"))
    return met.mapInArrow(compare, "low long, high long")


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``bits`` and ``component_id``, the smallest id
    of the group. Equal fingerprints are one point from the start, so thousands of copies cost no
    more than one. Documents without words share the fingerprint zero and are linked like others.
    """
    marked = stored(fingerprints(docs, shingle_words))
    points = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")))
    reached = connected_components(near_links(points, max_bits))
    named = points.join(reached, F.col("bits") == F.col("node"), "left").withColumn("component", F.coalesce("component", "bits"))
    linked = stored(named.where("node IS NOT NULL OR rows > 1").select("bits", "component", "first"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    shared = stored(linked.join(smallest, "component").select(F.col("bits").alias("point"), "component_id"))
    return (marked.join(shared, F.col("bits") == F.col("point"), "left")
            .select("doc_id", "bits", F.coalesce("component_id", "doc_id").alias("component_id")))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = find_near_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
