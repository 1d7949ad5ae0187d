"""Remove passages that an earlier document already has, located by automata built from the repeated phrases.

The steps, each on what the one before it has left:

1. ``anchors``: a few short word sequences stand for each document. Two equal windows of words have an anchor in common.
2. ``shared_windows``: only windows whose anchor occurs in several documents are compared, by their hashes.
3. ``repeated_phrases``: their text is cut from the first document that has it.
4. ``find_repeats``: each batch of documents is streamed through automata of the phrases that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.tokens import slices, texts_as_bytes, type_of
from tickframe.sources.interim import meanwhile, settled

WINDOW_WORDS = 13
ANCHOR_WORDS = 7
#: A phrase is cut after so many windows; the next begins with the window after that.
PHRASE_WINDOWS = 1_000
#: Words of phrases in one automaton, which needs about 100 bytes for each.
AUTOMATON_WORDS = 500_000
#: Words hashed at a time, so that the numbers in between stay in the processor's cache.
BLOCK_WORDS = 50_000
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(FACTOR).integers(1, 2**64, 256, np.uint64)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS[SPACES] = 0


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(factor: int, count: int) -> np.ndarray:
    found = np.full(count, factor, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def word_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word, the sum of its letters' numbers times powers of a factor. ``text`` has bytes, ``starts`` its words."""
    found = np.empty(len(starts), np.uint64)
    up = down = np.ones(0, np.uint64)
    for at in range(0, len(starts), BLOCK_WORDS):
        own = starts[at:at + BLOCK_WORDS]
        end = starts[at + BLOCK_WORDS] if at + BLOCK_WORDS < len(starts) else len(text)
        if len(up) < end - own[0]:
            up, down = powers(FACTOR, end - own[0]), powers(pow(FACTOR, -1, 2**64), end - own[0])
        letters = LETTERS[text[own[0]:end]] * up[:end - own[0]]
        found[at:at + BLOCK_WORDS] = np.add.reduceat(letters, own - own[0]) * down[own - own[0]]
    return mixed(found)


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words, put together from those of 1, 2, 4 and so on."""
    def joined(left: np.ndarray, length: int, right: np.ndarray, more: int) -> np.ndarray:
        count = max(len(words) - length - more + 1, 0)
        return left[:count] * np.uint64(pow(FACTOR, more, 2**64)) + right[length:length + count]

    part, length, total, done = words, 1, words, 0
    while done < size:
        if size & length:
            total = joined(part, length, total, done) if done else part
            done += length
        if done < size:
            part, length = joined(part, length, part, length), 2 * length
    return mixed(total[:max(len(words) - size + 1, 0)])


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class Windows(NamedTuple):
    """The windows of a batch of texts: the row, the first word, the bytes in the joined text, the hash, the anchor, and a hash of both neighbours."""

    row: np.ndarray
    word: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    anchor: np.ndarray
    around: np.ndarray


def windows(texts: list[bytes], size: int) -> tuple[bytes, Windows]:
    """All texts joined, and their windows. A window's anchor is the least hash of the shorter sequences in it, so equal windows have the same one."""
    text = b"\n".join([b"", *texts, b""])
    letters = np.frombuffer(text, np.uint8)
    space = SPACES[letters]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    first = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    at = np.flatnonzero(first[row + 1] - np.arange(len(row)) >= size)
    if not at.size:
        none = np.zeros(0, np.uint64)
        return text, Windows(at, at, at, at, none, none, none)
    words = word_hashes(letters, starts)
    short = min(ANCHOR_WORDS, size)
    anchor = least_of(rolling(words, short), size - short + 1)
    row, found = row[at], rolling(words, size)[at]
    before, after = np.roll(found, 1), np.roll(found, -1)
    new = np.flatnonzero(np.diff(row, prepend=-1))
    before[new], after[new - 1] = 0, 0
    return text, Windows(row, at, starts[at], ends[at + size - 1], found, anchor[at], mixed(before * np.uint64(3) + after))


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def anchors(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``anchor`` of every document, an anchor about once for each stretch in which it is the least."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, found = windows(batch.column("text").to_pylist(), size)
            new = np.ones(len(found.row), bool)
            new[1:] = (found.anchor[1:] != found.anchor[:-1]) | (found.row[1:] != found.row[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(found.row[new])), signed(found.anchor[new])], names=["doc_id", "anchor"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(scan, f"doc_id {type_of(docs, 'doc_id')}, anchor long")


def in_several(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that more than one document has, with the first document. Summed up before the shuffle."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")


def lists_of(rows: DataFrame, item: Column | str) -> DataFrame:
    """``of_id`` and ``items``, a list for each document, which is about as long as the document at most."""
    return rows.groupBy(F.col("doc_id").alias("of_id")).agg(F.collect_set(item).alias("items"))


def shared_windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``hash`` and ``around`` of all windows whose anchor several documents have."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, found = windows(batch.column("text").to_pylist(), size)
            shared = np.isin(found.anchor.view(np.int64), batch.column("items").flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(found.row[shared])), signed(found.hash[shared]), signed(found.around[shared])],
                                             names=["doc_id", "hash", "around"])

    with meanwhile(anchors(docs, size)) as marks, meanwhile(in_several(marks, "anchor").select(F.col("anchor").alias("common"))) as common:
        shared = settled(lists_of(marks.join(common, F.col("anchor") == F.col("common"), "left_semi"), "anchor"))
    marked = texts_as_bytes(docs, "doc_id").join(shared, F.col("doc_id") == F.col("of_id"))
    return marked.select("doc_id", "text", "items").mapInArrow(scan, f"doc_id {type_of(docs, 'doc_id')}, hash long, around long")


def cut_phrases(text: bytes, found: Windows, alike: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Cut phrases from ``text``: the row, the hash of the first window and the words.

    ``found`` has the windows that their document is the first to have, and ``alike`` says whether they stand between the same
    neighbours everywhere. Only such windows are joined, so a phrase occurs as a whole wherever a part of it does.
    """
    follows = (np.diff(found.word) == 1) & (np.diff(found.row) == 0) & alike[1:] & alike[:-1]
    edges = [0, *(np.flatnonzero(~follows) + 1).tolist(), len(alike)]
    for low, high in zip(edges, edges[1:], strict=False):
        for at in range(low, high, PHRASE_WINDOWS):
            words = text[found.begin[at]:found.end[min(at + PHRASE_WINDOWS, high) - 1]]
            yield int(found.row[at]), int(found.hash[at].view(np.int64)), b" ".join(words.split())


def repeated_phrases(docs: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """Phrases that occur in several documents: ``hash`` of the first window, ``phrase`` and ``first_id``, the first document with it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, found = windows(batch.column("text").to_pylist(), size)
            edges = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
            own, alike = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for k, items in enumerate(batch.column("items")):
                firsts, same = (items.values.field(name).to_numpy(zero_copy_only=False) for name in ("hash", "alike"))
                hashes, order = found.hash[edges[k]:edges[k + 1]].view(np.int64), np.argsort(firsts)
                place = order[np.minimum(np.searchsorted(firsts, hashes, sorter=order), len(order) - 1)]
                hit = np.flatnonzero(firsts[place] == hashes)
                own.append(hit + edges[k])
                alike.append(same[place[hit]])
            firsts = np.concatenate(own)
            phrases = set(cut_phrases(text, Windows(*(column[firsts] for column in found)), np.concatenate(alike)))
            rows, keys, phrases = zip(*phrases, strict=True) if phrases else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(phrases, pa.binary()), batch.column("doc_id").take(pa.array(rows, pa.int64()))],
                                             names=["hash", "phrase", "first_id"])

    several = (shared.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"), F.min("around").alias("least"), F.max("around").alias("most"))
               .where("doc_id < last_id"))
    lists = settled(lists_of(several, F.struct("hash", (F.col("least") == F.col("most")).alias("alike"))))
    firsts = texts_as_bytes(docs, "doc_id").join(lists, F.col("doc_id") == F.col("of_id"))
    return firsts.select("doc_id", "text", "items").mapInArrow(scan, f"hash long, phrase binary, first_id {type_of(docs, 'doc_id')}")


def automata(phrases: dict[bytes, int], numbers: dict[bytes, int]) -> Iterator[ahocorasick.Automaton]:
    """Automata for ``phrases`` and their values, each of a bounded size. Their letters are whole words, numbered in ``numbers``."""
    def empty() -> ahocorasick.Automaton:
        return ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)

    machine, size = empty(), 0
    for phrase, value in phrases.items():
        words = tuple([numbers.setdefault(word, len(numbers) + 1) for word in phrase.split(b" ")])
        machine.add_word(words, (len(words), value))
        size += len(words)
        if size > AUTOMATON_WORDS:
            machine.make_automaton()
            yield machine
            machine, size = empty(), 0
    if len(machine):
        machine.make_automaton()
        yield machine


def find_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each text every word in a window of ``size`` words that also stands in a document with a smaller id.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other
    words joined by spaces, as UTF-8 bytes. Windows are judged on the texts as given. Words stand between ASCII white space; a
    null text has none. Rows without an id stay whole and count for no other. Rows that share an id don't take from each other.

    Windows are first compared by 64 bits of hash. What is removed has been compared word by word; a passage could be
    missed only if a window of it shares its hash with a different one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.split() for t in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").to_pylist()
            items = batch.column("items").flatten()
            phrases = dict(zip(items.field("phrase").to_pylist(), items.field("first_id").to_pylist(), strict=True))
            touched = np.flatnonzero(batch.column("items").is_valid().to_numpy(zero_copy_only=False)).tolist()
            edges = {k: np.zeros(len(texts[k]) + 1, np.int64) for k in touched}
            numbers: dict[bytes, int] = {}
            for machine in automata(phrases, numbers):
                for k in touched:
                    line = tuple([numbers.get(word, 0) for word in texts[k]])
                    for end, (length, first) in machine.iter(line):
                        if first < ids[k]:
                            edges[k][end + 1 - length] += 1
                            edges[k][end + 1] -= 1
            kept, removed = [b" ".join(words) for words in texts], [0] * len(texts)
            for k in touched:
                stays = np.cumsum(edges[k][:-1]) == 0
                kept[k] = b" ".join(compress(texts[k], stays.tolist()))
                removed[k] = len(stays) - int(stays.sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    with meanwhile(shared_windows(docs, size)) as shared:
        phrases = settled(repeated_phrases(docs, shared, size).withColumnRenamed("hash", "key"))
        occurring = shared.join(phrases, (F.col("hash") == F.col("key")) & (F.col("first_id") < F.col("doc_id")))
        lists = settled(lists_of(occurring, F.struct("phrase", "first_id")))
    texts = texts_as_bytes(docs, "doc_id").join(lists, F.col("doc_id") == F.col("of_id"), "left")
    return texts.select("doc_id", "text", "items").mapInArrow(
        scan, f"doc_id {type_of(docs, 'doc_id')}, n_words long, n_removed long, kept binary")


def remove_corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in repeated passages, and a digest of the rest."""
    found = find_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
