"""Pack documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.tokens import token_pieces

SEQUENCE_TOKENS = 4096
#: Pieces that one task packs. More do not pack better: about one sequence per group stays part-filled.
PIECES_PER_GROUP = 16_384


def sum_of_squares_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each length, placed in the given order.

    ``open_at[g]`` counts the sequences with ``g`` tokens left. Each length goes where the sum
    of the squares of these counts becomes smallest, so that no gap piles up; a new sequence
    opens only when no open one has room. Lengths in falling order give the fewest sequences.
    """
    open_at = np.zeros(room + 1, np.int64)
    with_gap: dict[int, list[int]] = defaultdict(list)
    sequence, offset, opened = [], [], 0
    for length in lengths:
        before, after = open_at[length:], open_at[:room + 1 - length]
        # (n - 1)² + (m + 1)² - n² - m² = 2 (m - n) + 2; a full sequence leaves the counts, so there m's part falls away.
        change = 2 * (after - before) + 2
        change[0] = 1 - 2 * before[0]
        gaps = np.flatnonzero(before)
        if gaps.size:
            gap = int(gaps[change[gaps].argmin()]) + length
            target = with_gap[gap].pop()
            open_at[gap] -= 1
        else:
            gap, target, opened = room, opened, opened + 1
        sequence.append(target)
        offset.append(room - gap)
        if gap > length:
            with_gap[gap - length].append(target)
            open_at[gap - length] += 1
    return sequence, offset


def place_pieces(pieces: DataFrame, groups: int, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` (1 to ``room``).

    Rows are dealt evenly to ``groups`` tasks by a hash of document and piece, and each packs its
    own. Inside a group the order is fixed by length and id, so a task that runs again after a
    lost executor packs alike.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        rows = pa.Table.from_batches(found).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = sum_of_squares_fit(rows.column("length").to_pylist(), room)
        first = TaskContext.get().partitionId() << 32
        rows = rows.append_column("sequence_id", pa.array(np.array(sequence, np.int64) + first))
        yield from rows.append_column("offset", pa.array(offset, pa.int64())).to_batches(max_chunksize=1000)

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return pieces.repartition(groups, "doc_id", "piece").mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def packing_groups(docs: DataFrame, room: int) -> int:
    """Tasks to deal the pieces to, by an estimate of their number: a token has about four bytes, a long document many pieces."""
    pieces = F.sum(F.lit(1) + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / (4 * room))).alias("pieces")
    return -(-int(docs.agg(pieces).first()[0] or 0) // PIECES_PER_GROUP) or 1


def pack_documents(docs: DataFrame, room: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go: one row per piece of a document.

    Only documents longer than ``room`` are cut. Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` (a digest of the piece's ids), ``sequence_id`` and ``offset``.
    The ids themselves do not move: ``packed_sequences`` builds the sequences.
    """
    groups = packing_groups(docs, room)
    pieces = token_pieces(docs, room, tokenizer)
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), groups, room)


def packed_sequences(docs: DataFrame, room: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """The training sequences: ``sequence_id``, ``length``, ``ids`` (the pieces' ids in order) and ``parts``.

    ``parts`` lists each piece's ``offset``, ``doc_id``, ``piece``, ``start`` and ``length``. Ids of documents may
    repeat: the tokens travel with their piece. A sequence holds at most ``room`` pieces, which bounds each group.
    """
    groups = packing_groups(docs, room)
    placed = place_pieces(token_pieces(docs, room, tokenizer), groups, room)
    part = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    grouped = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.sort_array(F.collect_list(part)).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return grouped.select("sequence_id", "length", joined.alias("ids"), F.transform("parts", lambda part: part.dropFields("ids")).alias("parts"))


def places_in(sequences: DataFrame) -> DataFrame:
    """The rows of ``pack_documents``, read from the sequences themselves."""
    parts = sequences.select("sequence_id", "ids", F.explode("parts").alias("part"))
    own = F.substring("ids", (4 * F.col("part.offset") + 1).cast("int"), (4 * F.col("part.length")).cast("int"))
    return parts.select("part.doc_id", "part.piece", "part.start", "part.length", F.crc32(own).alias("ids_crc32"), "sequence_id", "part.offset")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 4,096 tokens as possible."""
    return pack_documents(read_table(spark, data_dir, "documents"))
