"""Token ids of whole texts.

The tokenizer splits at white space before it merges, so the ids of a text are those of its
words, one after the other. Each task encodes a distinct word once and remembers its ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
#: A task forgets its words beyond this number, which bounds its memory.
WORDS_KEPT = 250_000
#: Lower-case letters that no normaliser changes, with at most one full stop or comma.
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,]?)")
WORD_END = "</w>"


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each of the 256 bytes."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordCoder(dict):
    """Maps a word (UTF-8 bytes) to its ids (little-endian unsigned 32-bit)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self._prepare_plain_words(json.loads(text)["model"])

    def _prepare_plain_words(self, model: dict) -> None:
        """Words of plain letters need merges only: tiktoken does them several times faster.

        A zero byte stands for the word-end mark. A last letter with its mark is one symbol
        from the start, so these pairs rank before all merges.
        """
        symbols, vocab = byte_symbols(), model["vocab"]
        byte_of = {s: bytes([b]) for b, s in enumerate(symbols)}
        names = [*symbols, *(s + WORD_END for s in symbols)]
        names += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks: dict[bytes, int] = {}
        for name in names:
            core = name.removesuffix(WORD_END)
            raw = b"".join(byte_of[c] for c in core) + b"\0" * (core != name)
            ranks.setdefault(raw, len(ranks))
        self.merger = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks,
                                        special_tokens={})
        self.ids = np.zeros(len(ranks), "<u4")
        self.ends = np.zeros(len(ranks), bool)
        for name in names:
            core = name.removesuffix(WORD_END)
            rank = ranks[b"".join(byte_of[c] for c in core) + b"\0" * (core != name)]
            self.ids[rank], self.ends[rank] = vocab[name], core != name
        self.marks = {m: np.array([vocab[m + WORD_END]], "<u4").tobytes() if m else b"" for m in ("", ".", ",")}

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode words that are not known yet."""
        plain, other = [], []
        for word in words:
            text = word.decode()
            if match := PLAIN_WORD.fullmatch(text.lower()):
                plain.append((word, match[1], match[2]))
            else:
                other.append((word, text))
        if plain:
            ranks = np.array(self.merger.encode_ordinary("".join(f"{core}\0" for _, core, _ in plain)))
            ids = self.ids[ranks].tobytes()
            start = 0
            for (word, _, mark), stop in zip(plain, (4 * (np.flatnonzero(self.ends[ranks]) + 1)).tolist(), strict=True):
                self[word] = ids[start:stop] + self.marks[mark]
                start = stop
        encoded = self.tokenizer.encode_batch([text for _, text in other], add_special_tokens=False)
        for (word, _), found in zip(other, encoded, strict=True):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        self.learn([word])
        return self[word]

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        for at in range(0, len(texts), 500):
            split = [text.split() for text in texts[at:at + 500]]
            if len(self) > WORDS_KEPT:
                self.clear()
            self.learn(set().union(*split).difference(self))
            for words in split:
                yield b"".join(map(self.__getitem__, words))


def word_coder(path: str) -> WordCoder:
    """One coder per Python worker, kept from task to task.

    The worker's copy of this module is made anew for each task, where the library isn't installed. So the coder is kept with
    a module that stays, and found there by its path.
    """
    kept = vars(tiktoken).setdefault("_word_coders", {})
    if path not in kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        kept.clear()
        kept[path] = WordCoder(path)
    return kept[path]


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def texts_as_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the text as UTF-8 bytes, a null text as none."""
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts and results at a time."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def token_pieces(docs: DataFrame, limit: int, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``limit`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). An empty text gives one piece
    that holds ``end_id`` alone. Repeated rows give repeated pieces.
    """
    path = tokenizer or tokenizer_path()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(path)
        for batch in slices(batches):
            rows, piece, start, ids = [], [], [], []
            for row, text in enumerate(coder.encode(batch.column("text").to_pylist())):
                text += end
                for number, at in enumerate(range(0, len(text), 4 * limit)):
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    ids.append(text[at:at + 4 * limit])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return texts_as_bytes(docs, "doc_id").mapInArrow(
        cut, f"doc_id {type_of(docs, 'doc_id')}, piece int, start long, length long, ids binary")
