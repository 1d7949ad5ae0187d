"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.tokens import slices, texts_as_bytes, type_of

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: One of these stands in every text that has an assignment.
HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
QUOTES = "\"'`.,;:()[]{}<>!?*&%$#|"

OUTSIDE, BEGIN, INSIDE = range(3)
#: The tagger learns from so many texts with pattern matches and so many others, drawn by a hash of their ids.
LESSON_TEXTS = 1500
#: Words of a lesson: a match or an unusual word stands in its middle.
LESSON_WORDS = 13
#: Words that a task remembers, which bounds its memory.
WORDS_KEPT = 300_000

Span = tuple[int, int, str]


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def pattern_spans(text: str, longest_word: int | None = None) -> list[Span]:
    """Start, end and kind of the fixed patterns' matches, in code points.

    ``longest_word`` saves the search for long hexadecimal numbers where no word is long enough.
    """
    found, lower = [], text.lower()
    if any(hint in lower for hint in HINTS):
        found += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    if longest_word is None or longest_word >= 32:
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return in_order(found)


def features_of(word: bytes) -> tuple[list[str], str]:
    """What a word tells about itself by shape, and the name by which its neighbours know it."""
    text = word.decode()
    core = text.strip(QUOTES) or text
    length = min(len(core), 40) // 4
    if core.isalpha():
        own = [f"letters {length}", f"word {core.lower()[:20]}"]
    else:
        digits = sum(c.isdigit() for c in core)
        switches = sum(a.isdigit() != b.isdigit() for a, b in zip(core, core[1:], strict=False))
        signs = "".join(sorted({c for c in core[:200] if not c.isalnum()}))[:4]
        own = [f"length {length}", f"digits {8 * digits // len(core)}", f"digits {8 * digits // len(core)} {length}",
               f"switches {min(switches, 6)}", f"signs {signs}", f"capitals {core.isupper()} {length}"]
    return own, core.lower()[:20]


class Tagger:
    """A conditional random field over the tags outside, begin and inside.

    A word's score for a tag sums the weights of its own features, of the words before and after
    it, and of the share of unusual words in the file; ``steps`` weighs pairs of neighbouring tags.
    """

    def __init__(self, weights: dict[str, np.ndarray], steps: np.ndarray):
        self.weights, self.steps = weights, steps
        self.none = np.zeros(3, np.float32)
        #: What the steps to and from begin or inside can gain over those of "outside". A word whose score for
        #: "outside" leads by more is outside on the best path, so only the stretches between need Viterbi.
        self.lead = (steps - steps[:, :1]).max(0).clip(0)[1:] + (steps - steps[:1]).max(1).clip(0)[1:]
        #: Words that the lessons named; all other words of plain letters differ in length only and share a row of scores.
        self.named = {feature.split(" ", 1)[1] for feature in weights if feature.startswith(("word ", "before ", "after "))}
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.scores = np.stack([self._score([f"letters {n}"], "") for n in range(11)])

    def _score(self, own: list[str], name: str) -> np.ndarray:
        """Scores of a word itself, of the word after it and of the word before it, and whether it is unusual."""
        get = self.weights.get
        return np.concatenate([sum((get(f, self.none) for f in own), self.none), get(f"before {name}", self.none),
                               get(f"after {name}", self.none), [unusual(own)]]).astype(np.float32)

    def _learn(self, words: set[bytes]) -> None:
        rows, size = [], len(self.scores)
        for word in words.difference(self.places):
            core = word.decode().strip(QUOTES)
            if core.isalpha() and core.lower()[:20] not in self.named:
                self.places[word] = min(len(core), 40) // 4
            else:
                self.places[word] = size + len(rows)
                rows.append(self._score(*features_of(word)))
        if rows:
            self.scores = np.concatenate([self.scores, rows])

    def tag(self, words: list[bytes]) -> list[tuple[int, int]]:
        """First and last word of each tagged stretch."""
        if len(self.places) > WORDS_KEPT:
            self.forget()
        self._learn(set(words))
        rows = self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]
        scores = rows[:, :3] + rows[:, 9].mean() * self.weights.get("file", self.none)
        scores[1:] += rows[:-1, 3:6]
        scores[:-1] += rows[1:, 6:9]
        unsure = np.flatnonzero((scores[:, :1] - scores[:, 1:] <= self.lead).any(1))
        found = []
        for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1) if unsure.size else []:
            tags = best_tags(scores[run], self.steps, run[0] > 0, run[-1] < len(words) - 1)
            for at, tag in zip(run.tolist(), tags, strict=True):
                if tag == INSIDE and found and found[-1][1] == at - 1:
                    found[-1] = (found[-1][0], at)
                elif tag != OUTSIDE:
                    found.append((at, at))
        return found


def unusual(own: list[str]) -> bool:
    return not own[0].startswith("letters")


def best_tags(scores: np.ndarray, steps: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
    """Viterbi: the best tags of a stretch, given whether words outside stand around it."""
    best = scores[0] + (steps[OUTSIDE] if after_outside else 0)
    back = []
    for score in scores[1:]:
        total = best[:, None] + steps
        back.append(total.argmax(0))
        best = total.max(0) + score
    if before_outside:
        best = best + steps[:, OUTSIDE]
    tags = [int(best.argmax())]
    for came in reversed(back):
        tags.append(int(came[tags[-1]]))
    return tags[::-1]


Lesson = tuple[list[bytes], list[int], float]


def lessons(text: bytes, per_text: int = 3) -> list[Lesson]:
    """Stretches of a text with the tags that the patterns give and the file's share of unusual words.

    They lie around matches, and around unusual words that match nothing, which teach what is no secret.
    """
    places = [m.span() for m in WORD.finditer(text)]
    if not places:
        return []
    words, decoded, tags = [text[a:b] for a, b in places], text.decode(), [OUTSIDE] * len(places)
    starts = np.array([a for a, _ in places])
    for start, end, _ in pattern_spans(decoded):
        start, end = len(decoded[:start].encode()), len(decoded[:end].encode())
        first, last = np.searchsorted(starts, [start, end - 1], "right") - 1
        for at in range(first, last + 1):
            tags[at] = tags[at] or (INSIDE if at > first else BEGIN)
    odd = [unusual(features_of(w)[0]) for w in words]
    middles = [at for at, tag in enumerate(tags) if tag == BEGIN][:per_text]
    middles += [at for at, tag in enumerate(tags) if tag == OUTSIDE and odd[at]][:per_text] + [len(words) // 2]
    half, share = LESSON_WORDS // 2, sum(odd) / len(odd)
    return [(words[max(m - half, 0):m + half + 1], tags[max(m - half, 0):m + half + 1], share) for m in middles]


def fit_tagger(taught: list[Lesson], rounds: int = 80, rate: float = 0.5) -> Tagger:
    """Maximise the likelihood of the lessons' tags by gradient ascent (forward and backward sums)."""
    names: dict[str, int] = {"": 0, "file": 1}
    held = np.zeros((len(taught), LESSON_WORDS, 8), np.int64)
    tags = np.zeros((len(taught), LESSON_WORDS), np.int64)
    real = np.zeros((len(taught), LESSON_WORDS), np.float32)
    share = np.array([x[2] for x in taught], np.float32)
    for row, (words, given, _) in enumerate(taught):
        told = [features_of(w) for w in words]
        for at, (own, _) in enumerate(told):
            near = [f"before {name}" for _, name in told[max(at - 1, 0):at]] + [f"after {name}" for _, name in told[at + 1:at + 2]]
            for place, feature in enumerate([*own, *near]):
                held[row, at, place] = names.setdefault(feature, len(names))
        tags[row, :len(words)], real[row, :len(words)] = given, 1
    weights, steps = np.zeros((len(names), 3), np.float32), np.zeros((3, 3), np.float32)
    if not taught:
        return Tagger({}, steps)
    truth = np.eye(3, dtype=np.float32)[tags] * real[..., None]
    both = real[:, 1:] * real[:, :-1]
    pairs = np.einsum("nta,ntb,nt->ab", truth[:, :-1], truth[:, 1:], both)
    memory, step_memory = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(rounds):
        scores = (weights[held].sum(2) + share[:, None, None] * weights[1]) * real[..., None]
        chances, expected = chain_marginals(scores, steps, both)
        wrong = (truth - chances * real[..., None]) / len(taught)
        slope = np.stack([np.bincount(held.ravel(), np.repeat(wrong[..., c].ravel(), held.shape[2]), len(names)) for c in range(3)], 1)
        slope[0] = 0
        slope[1] = (wrong * share[:, None, None]).sum((0, 1))
        slope -= 1e-5 * weights
        step_slope = (pairs - expected) / len(taught) - 1e-4 * steps
        memory += slope ** 2
        step_memory += step_slope ** 2
        weights += (rate * slope / np.sqrt(memory)).astype(np.float32)
        steps += (rate * step_slope / np.sqrt(step_memory)).astype(np.float32)
    return Tagger({name: weights[at] for name, at in names.items() if at}, steps)


def chain_marginals(scores: np.ndarray, steps: np.ndarray, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of every tag at every word, and the expected number of each pair of neighbouring tags."""
    def spread(x: np.ndarray) -> np.ndarray:
        top = x.max(1, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(1, keepdims=True)))[:, 0]

    length = scores.shape[1]
    ahead, back = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
    for t in range(1, length):
        ahead.append(scores[:, t] + spread(ahead[-1][:, :, None] + steps * both[:, t - 1, None, None]))
    for t in range(length - 1, 0, -1):
        back.append(spread(((scores[:, t] + back[-1])[:, None, :] + steps * both[:, t - 1, None, None]).transpose(0, 2, 1)))
    back = back[::-1]
    whole = spread(ahead[-1])[:, None, None]
    chances = np.exp(np.stack([a + b for a, b in zip(ahead, back, strict=True)], 1) - whole)
    expected = np.zeros((3, 3))
    for t in range(1, length):
        joint = ahead[t - 1][:, :, None] + steps + (scores[:, t] + back[t])[:, None, :] - whole
        expected += (np.exp(np.minimum(joint, 0)) * both[:, t - 1, None, None]).sum(0)
    return chances, expected


def find_in_text(text: bytes, tagger: Tagger) -> list[Span]:
    """Pattern matches, and tagged stretches that overlap none of them."""
    words = text.split()
    if not words:
        return []
    decoded = text.decode()
    spans = pattern_spans(decoded, max(map(len, words)))
    if stretches := tagger.tag(words):
        places = [m.span() for m in WORD.finditer(text)]
        for first, last in stretches:
            start = len(text[:places[first][0]].decode())
            seen = text[places[first][0]:places[last][1]].decode()
            start, seen = start + len(seen) - len(seen.lstrip(QUOTES)), seen.strip(QUOTES)
            if seen and all(b <= start or a >= start + len(seen) for a, b, kind in spans if kind != "learned"):
                spans.append((start, start + len(seen), "learned"))
    return in_order(spans)


def draw_lessons(docs: DataFrame, texts: int = LESSON_TEXTS) -> list[Lesson]:
    """Lessons from ``texts`` documents that seem to hold a secret and from as many others."""
    small = F.lower("text")
    hinted = F.coalesce(F.col("text").contains("AKIA"), F.lit(False))
    for hint in HINTS:
        hinted |= F.coalesce(small.contains(hint), F.lit(False))
    kinds = [docs.where(chosen).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for chosen in (hinted, ~hinted)]
    picks = F.broadcast(kinds[0].union(kinds[1]).select(F.col("doc_id").alias("pick")).distinct())
    taught = texts_as_bytes(docs.join(picks, F.col("doc_id") == F.col("pick")), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [lesson for text in batch.column("text").to_pylist() for lesson in lessons(text)]
            words, tags, share = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.binary())), pa.array(tags, pa.list_(pa.int32())),
                                              pa.array(share, pa.float64())], names=["words", "tags", "share"])

    rows = taught.mapInArrow(cut, "words array<binary>, tags array<int>, share double").collect()
    return sorted(([bytes(w) for w in r["words"]], list(r["tags"]), r["share"]) for r in rows)


def find_secrets(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``start``, ``end`` (exclusive, in code points) and ``kind``.

    Every whole text is searched; null and empty texts have none. Without a ``tagger`` one is fitted
    on a bounded draw of the texts, with the fixed patterns as teachers.
    """
    tagger = tagger or fit_tagger(draw_lessons(docs))
    learned = (tagger.weights, tagger.steps)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tagger(*learned)
        for batch in slices(batches):
            found = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_in_text(t, own)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], names=["doc_id", "secrets"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(
        scan, f"doc_id {type_of(docs, 'doc_id')}, secrets array<struct<start: long, end: long, kind: string>>")


def find_corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "learned")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *map(counted, KINDS[:3]),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
