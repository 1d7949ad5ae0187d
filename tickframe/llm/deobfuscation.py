"""Read disguised words ("1d10t", "i d i o t", "idiooot") back by a noisy-channel model.

A disguised word is a lattice: each sign seen stands for one or more letters, or for none.
Viterbi finds the path that is likeliest under a character model of the corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tokens import slices, texts_as_bytes

#: Letters that signs commonly stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
}
#: Costs in natural logarithms: a sign read as a letter, a sign or space that stands for nothing,
#: a letter that only repeats the one before it, and a space that does part two words.
READ_AS, SKIP, REPEAT, PART = 1.5, 3.0, 2.0, 4.0
#: Symbols of the character model: word boundary, a to z (accents folded), any other letter.
SYMBOLS = 28
OTHER = SYMBOLS - 1
LETTER = rf"(?:[^\W_]|[{re.escape(''.join(c for c in LOOKALIKES if not c.isalnum()))}])"
SPACED = re.compile(rf"(?<![^\s\"'(\[{{«„“‘]){LETTER}(?:[ \t.*_-]+{LETTER}){{2,}}(?![^\s.,;:?!\"')\]}}…»”’*_-])")
#: A letter twice in a row or a sign that may stand for one.
DISGUISED = re.compile(rf"(.)\1|[{re.escape(''.join(LOOKALIKES))}]")
EDGES = " \t\n\r.,;:?!\"'()[]{}<>|*&%#…«»„“”‘’"

OPENING = "".join(c for c in EDGES if c not in LOOKALIKES)


def symbol(char: str) -> int:
    base = unicodedata.normalize("NFD", char.lower())[:1]
    if "a" <= base <= "z":
        return ord(base) - 96
    return OTHER if char.isalpha() else 0


def symbol_table() -> np.ndarray:
    return np.array([symbol(chr(c)) for c in range(0x250)] + [OTHER], np.int32)


def character_model(docs: DataFrame) -> np.ndarray:
    """Costs ``[a, b, c]`` of symbol ``c`` after ``a`` and ``b``, counted over all texts.

    Each task sums its own counts; at most 28³ sums reach the driver, whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = symbol_table(), np.zeros(SYMBOLS ** 3, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                codes = np.frombuffer(f"  {text.decode()} ".encode("utf-32-le"), "<u4")
                s = table[np.minimum(codes, 0x250)]
                s = s[np.r_[True, (s[1:] != 0) | (s[:-1] != 0)]]
                s = np.r_[0, s]
                found += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS ** 3)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["triple", "seen"])

    sums = texts_as_bytes(docs).mapInArrow(count, "triple long, seen long").groupBy("triple").agg(F.sum("seen").alias("seen"))
    counts = np.full(SYMBOLS ** 3, 0.01)
    for triple, seen in sums.collect():
        counts[triple] += seen
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return (-np.log(counts / counts.sum(2, keepdims=True))).astype(np.float32)


class Restorer:
    """Restores words; ``costs`` is the character model."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()

    def choices(self, char: str, last: str) -> list[tuple[str, float]]:
        """What a sign may stand for, with the channel's cost."""
        if char.isalpha():
            return [(char, 0.0), ("", REPEAT)] if char == last else [(char, 0.0)]
        if char == " ":
            return [("", 0.0), (" ", PART)]
        return [("", SKIP), *((letter, READ_AS) for letter in LOOKALIKES.get(char, ""))]

    def decode(self, seen: str) -> str:
        """The likeliest reading of a lower-case word or spaced run of letters.

        A state holds the last two symbols; paths are linked lists, so long words cost linear time.
        """
        states: dict = {(0, 0): (0.0, None)}
        last = ""
        for char in seen:
            options = [(written, price, symbol(written) if written else 0) for written, price in self.choices(char, last)]
            reached: dict = {}
            for (a, b), (cost, path) in states.items():
                row = self.costs[a][b]
                for written, price, s in options:
                    state, total = ((b, s), cost + price + row[s]) if written else ((a, b), cost + price)
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, (written, path) if written else path)
            states, last = reached, char
        _, path = min(((cost + self.costs[a][b][0], path) for (a, b), (cost, path) in states.items()), key=lambda x: x[0])
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))

    def restore(self, word: str) -> list[str]:
        """A lower-case word without white space as it is written, and what else it may stand for."""
        core = word.strip(EDGES)
        seen = word.lstrip(OPENING).rstrip(".,;:?\"')]}")
        if core.isalpha() and not DISGUISED.search(seen if seen[:1] in LOOKALIKES else core):
            return [core]
        if not re.search(r"[^\W\d_]", core) and LOOKALIKES.keys().isdisjoint(core):
            return []
        read = self.decode(re.sub(r"([^\w$@€£])\1\1+$", "", seen)).split()
        return [core, *(w for w in read if w != core)]

    def spaced_words(self, text: str) -> Iterator[str]:
        """Words written letter by letter in a lower-case text."""
        for run in SPACED.finditer(text):
            yield from self.decode(re.sub(r"[ \t.*_-]+", " ", run[0])).split()
