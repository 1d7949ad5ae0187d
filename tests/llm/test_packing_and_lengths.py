import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from tickframe.llm import lengths, packing, tokens

TOKENIZER = Tokenizer.from_file(tokens.tokenizer_path(os.environ["TOKENIZER_DIR"]))


def ids_of(text):
    return np.array(TOKENIZER.encode(text or "", add_special_tokens=False).ids, "<u4")


@settings(deadline=None, max_examples=150)
@given(st.text(alphabet=st.sampled_from("aAzßéÉ ñ.,'\n\t\x1c\x85　́0129<|>endoftextİΣς漢🙂"), max_size=60))
def test_word_by_word_ids_equal_whole_text_ids(text):
    assert next(tokens.word_coder(tokens.tokenizer_path()).encode([text.encode()])) == ids_of(text).tobytes()


def test_special_tokens_inside_a_text():
    text = "a<|endoftext|>b <|startoftext|> c"
    assert next(tokens.word_coder(tokens.tokenizer_path()).encode([text.encode()])) == ids_of(text).tobytes()


def test_every_token_has_one_place(documents):
    docs = documents(*ODD)
    rows = packing.pack_documents(docs, room=100).collect()
    texts = {i: np.append(ids_of(t), 1).astype("<u4") for i, t in ODD}
    assert sum(r["length"] for r in rows) == sum(len(texts[i]) for i, _ in ODD)
    places = defaultdict(list)
    for r in rows:
        part = texts[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert r["start"] == 100 * r["piece"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert len(places) <= -(-sum(r["length"] for r in rows) // 100) + 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_sequences_hold_the_placed_ids(documents):
    docs = documents((1, "some words here"), (2, "and others"), (3, None))
    got = packing.packed_sequences(docs, room=50).collect()
    want = sorted(int(i) for t in ("some words here", "and others", "") for i in [*ids_of(t), 1])
    assert sorted(np.concatenate([np.frombuffer(r["ids"], "<u4") for r in got]).tolist()) == want


def test_repeated_documents_fill_sequences_once(documents):
    texts = {1: "some words here " * 9, 2: "and others", 3: None}
    docs = documents(*[(i, text) for i, text in texts.items() for _ in range(3)])
    sequences = packing.packed_sequences(docs, room=20).cache()
    got = sequences.collect()
    assert all(r["length"] <= 20 and len(r["ids"]) == 4 * r["length"] for r in got)
    assert sum(r["length"] for r in got) == 3 * sum(len(ids_of(t)) + 1 for t in texts.values())
    key = lambda r: (r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"])
    assert sorted(map(key, packing.places_in(sequences).collect())) == sorted(map(key, packing.pack_documents(docs, room=20).collect()))


def test_fit_leaves_little_room():
    lengths_ = sorted(np.random.default_rng(1).integers(1, 101, 3000).tolist(), reverse=True)
    sequence, _ = packing.sum_of_squares_fit(lengths_, 100)
    assert max(sequence) + 1 <= 1.03 * sum(lengths_) / 100 + 1


def test_histogram_answers_every_limit(documents, spark):
    docs = documents(*ODD)
    counts = sorted(len(ids_of(t)) for _, t in ODD)
    table = lengths.length_histogram(lengths.token_lengths(docs))
    rows = {r["tokens"]: r for r in table.collect()}
    assert sorted(rows) == sorted(set(counts))
    for n, r in rows.items():
        assert r["docs_up_to"] == sum(c <= n for c in counts) and r["tokens_beyond"] == sum(c for c in counts if c > n)
        assert r["tokens_kept"] == sum(min(c, n) for c in counts)
    for r in lengths.at_limits(table, [1, 3, 10**6]).collect():
        assert r["tokens_kept"] == sum(min(c, r["context"]) for c in counts)
        assert r["docs_cut"] == sum(c > r["context"] for c in counts)
    assert {r["share"]: r["tokens"] for r in lengths.length_quantiles(table, [0.5, 1.0]).collect()} == {0.5: counts[3], 1.0: counts[-1]}
    assert lengths.length_histogram(lengths.token_lengths(docs.limit(0))).count() == 0


def test_long_documents_spread_over_several_tasks(documents, monkeypatch):
    """Groups are sized by pieces: few documents of many pieces each don't meet in one task."""
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    docs = documents(*[(i, "many words " * 2_000) for i in range(20)])
    assert packing.packing_groups(docs, 64) == 35
    assert packing.packing_groups(docs.limit(0), 64) == 1
