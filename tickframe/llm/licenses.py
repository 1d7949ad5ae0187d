"""Find license notices in texts, in full or slightly changed."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from tickframe.llm.notices import NOTICES
from tickframe.llm.tables import read_table
from tickframe.llm.tokens import slices, texts_as_bytes, type_of

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Window sizes in shingles. A notice takes the least size that holds it, at most half as much again as it has.
SIZES = sorted({2 ** k for k in range(16)} | {3 * 2 ** k for k in range(15)})
#: MinHash values per window, each a band of its own. A window is two steps of a size long, so a notice of which
#: 0.8 are left is 0.25 alike to it at least: all 48 bands miss it once in a million.
BANDS = 48
EDGES = b".,;:!?\"'()[]{}<>*#/|%-"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Shingles that are hashed at once, over several texts.
BATCH = 100_000


def words_in(text: bytes) -> list[bytes]:
    """The words in lower case and without signs at their edges; signs alone, as before commented lines, are none."""
    return [word for word in (word.strip(EDGES) for word in text.lower().split()) if word]


def shingles(words: list[bytes]) -> list[int]:
    """Hashes of all runs of five words; a shorter text is one run."""
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False) if len(words) > SHINGLE_WORDS else [words] * bool(words)
    return [xxh64_intdigest(b" ".join(run)) for run in runs]


class Match(NamedTuple):
    """A notice between two words, the last one included; ``held`` counts the notice's words that are there."""

    notice: int
    first: int
    last: int
    contained: float
    held: int


class NoticeIndex:
    """Finds notices in batches of texts."""

    def __init__(self, notices: Sequence[str]):
        words = [words_in(n.encode()) for n in notices]
        self.held = [np.unique(np.array(shingles(w) if len(w) >= SHINGLE_WORDS else [], np.uint64)) for w in words]
        self.every = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.held]))
        self.factors = np.random.default_rng(11).integers(1, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
        self.by_size: dict[int, list[int]] = {}
        for at, held in enumerate(self.held):
            if held.size:
                self.by_size.setdefault(min(s for s in SIZES if s >= held.size), []).append(at)
        self.least = np.array([[self.mixed(held, band).min() if held.size else 0 for held in self.held] for band in range(BANDS)], np.uint64)
        #: Notices of fewer than five words by their longest word, with its place in them.
        self.short: dict[bytes, list[tuple[int, int, list[bytes]]]] = {}
        for at, run in enumerate(words):
            if 0 < len(run) < SHINGLE_WORDS:
                longest = max(run, key=len)
                self.short.setdefault(longest, []).append((at, run.index(longest), run))

    def mixed(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Another order of the hashes for each band."""
        mixed = hashes * self.factors[band]
        return (mixed ^ (mixed >> np.uint64(29))) * self.factors[band]

    def retrieve(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Notice, start and end of the windows that share a band with it."""
        found = set()
        known = np.flatnonzero(np.isin(hashes, self.every))
        for size, notices in self.by_size.items() if known.size else ():
            # Only windows that hold a run of some notice can share a band with one.
            steps = np.unique(known // size)
            steps = np.union1d(steps, np.maximum(steps - 1, 0))
            windows = hashes[np.minimum(steps[:, None] * size + np.arange(2 * size), len(hashes) - 1)]
            alike = np.zeros((len(notices), len(steps)), bool)
            for band in range(BANDS):
                alike |= self.least[band, notices][:, None] == self.mixed(windows, band).min(1)
            found.update((notices[n], int(steps[i]) * size, (int(steps[i]) + 2) * size) for n, i in np.argwhere(alike))
        return found

    def find(self, texts: list[list[int]]) -> list[list[Match]]:
        """The notices in each text, given by its shingles, whose shingles it holds to at least ``CONTAINED``."""
        matches: list[list[Match]] = [[] for _ in texts]
        hashes = np.array([h for text in texts for h in text], np.uint64)
        if not hashes.size:
            return matches
        ends = np.cumsum([len(text) for text in texts])
        for notice, start, end in sorted(self.retrieve(hashes)):
            held = start + np.flatnonzero(np.isin(hashes[start:end], self.held[notice]))
            owners = np.searchsorted(ends, held, "right")
            for text in np.unique(owners).tolist():
                own = held[owners == text]
                before = int(ends[text]) - len(texts[text])
                matches[text].extend(self._closest(notice, (own - before).tolist(), hashes[own].tolist()))
        return matches

    def _closest(self, notice: int, places: list[int], hashes: list[int]) -> Iterator[Match]:
        """The shortest stretch with all the different shingles, then what is left before and after it."""
        rest = [(0, len(places))]
        while rest:
            start, end = rest.pop()
            different = len(set(hashes[start:end]))
            share = different / self.held[notice].size
            if share < CONTAINED:
                continue
            seen: dict[int, int] = {}
            best = start, end - 1
            for at in range(start, end):
                seen.pop(hashes[at], None)
                seen[hashes[at]] = at
                oldest = next(iter(seen.values()))
                if len(seen) == different and places[at] - places[oldest] < places[best[1]] - places[best[0]]:
                    best = oldest, at
            rest += [(start, best[0]), (best[1] + 1, end)]
            yield Match(notice, places[best[0]], places[best[1]] + SHINGLE_WORDS - 1, share, different + SHINGLE_WORDS - 1)

    def find_short(self, words: list[bytes]) -> list[Match]:
        """The notices of fewer than five words, which must stand there word by word."""
        if self.short.keys().isdisjoint(words):
            return []
        return [Match(notice, at - before, at - before + len(run) - 1, 1.0, len(run))
                for at, word in enumerate(words) if word in self.short
                for notice, before, run in self.short[word] if at >= before and words[at - before:at - before + len(run)] == run]


def outermost(matches: list[Match]) -> list[Match]:
    """Leave out what lies by more than half within notices of which more words are there.

    That is a notice's own short form, another version of it, or the same place seen from an overlapping window.
    """
    kept: list[Match] = []
    covered = np.zeros(max((m.last for m in matches), default=0) + 1, bool)
    for m in sorted(matches, key=lambda m: (-m.held, m.last - m.first, m.first, m.notice)):
        if covered[m.first:m.last + 1].mean() <= 0.5:
            covered[m.first:m.last + 1] = True
            kept.append(m)
    return sorted(kept, key=lambda m: m.first)


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``license``, ``start``, ``end`` (exclusive, in code points), ``contained``.

    ``notices`` pairs identifiers with texts; those of fewer than five words are found only unchanged.
    Whole texts are searched. A notice within a longer one gives no row of its own. Texts without a notice, null and
    empty ones give no row; a repeated row gives its notices again.
    """
    names = [name for name, _ in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex([text for _, text in notices])
        for batch in slices(batches):
            rows, found = [], []

            def search(first: int, texts: list[bytes], held: list[list[int]], short: list[list[Match]], rows: list = rows, found: list = found) -> None:
                for at, matches in enumerate(index.find(held)):
                    matches = outermost(matches + short[at])
                    places = [m.span() for m in WORD.finditer(texts[at]) if m[0].strip(EDGES)] if matches else []
                    for m in matches:
                        start, end = places[m.first][0], places[min(m.last, len(places) - 1)][1]
                        before = len(texts[at][:start].decode())
                        rows.append(first + at)
                        found.append((names[m.notice], before, before + len(texts[at][start:end].decode()), m.contained))

            texts, held, short, first, size = [], [], [], 0, 0
            for row, text in enumerate(batch.column("text").to_pylist()):
                texts.append(text)
                words = words_in(text)
                held.append(shingles(words))
                short.append(index.find_short(words))
                size += len(held[-1])
                if size >= BATCH:
                    search(first, texts, held, short)
                    texts, held, short, first, size = [], [], [], row + 1, 0
            search(first, texts, held, short)
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            columns = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                                             names=["doc_id", "license", "start", "end", "contained"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(
        scan, f"doc_id {type_of(docs, 'doc_id')}, license string, start long, end long, contained double")


def find_corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the corpus and where it stands."""
    return find_licenses(read_table(spark, data_dir, "documents"))
