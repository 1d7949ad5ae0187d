import random

import pytest

from tests.llm.conftest import ODD
from tickframe.llm import repeated_passages


def plainly(rows, size=13):
    """Words kept of each row, by looking every window up in all documents."""
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in texts:
        for k in range(len(words) - size + 1):
            key = tuple(words[k:k + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k:k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def got(docs, size=13):
    return sorted((r["doc_id"], r["n_words"], r["n_removed"], bytes(r["kept"])) for r in repeated_passages.find_repeats(docs, size).collect())


def made_up_documents(rng, count, vocabulary):
    """Texts that share passages of all lengths, some changed or repeated within a text; made up for the test."""
    word = lambda: f"w{rng.randrange(vocabulary)}"
    passages = [[word() for _ in range(rng.choice([5, 12, 13, 14, 30, 200]))] for _ in range(15)]
    rows = []
    for i in rng.sample(range(10 * count), count):
        words = []
        for _ in range(rng.randrange(6)):
            part = list(rng.choice(passages))
            cut = rng.randrange(len(part))
            words += [word() for _ in range(rng.randrange(20))]
            words += rng.choice([part, part[cut:], part[:cut], [*part[:cut], "new", *part[cut:]], part * 2])
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows + [(max(rows)[0] + 1, rows[0][1]), (max(rows)[0] + 2, rows[0][1])]


@pytest.mark.parametrize("vocabulary", [3, 5_000])
def test_repeats_against_every_window(documents, vocabulary):
    rows = made_up_documents(random.Random(vocabulary), 80, vocabulary)
    assert got(documents(*rows)) == plainly(rows)


def test_repeats_of_odd_rows(documents):
    copied = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [*ODD, (8, "long word " * 20_000), (9, copied), (9, copied), (10, f"{copied} x {copied.title()}"), (11, copied.replace("one", "bone")), (12, f"Ünïcode {copied} 漢字")]
    assert got(documents(*rows)) == plainly(rows)
    assert got(documents(*rows).limit(0)) == []


def test_rows_without_an_id_stay_whole(documents):
    text = " ".join(map(str, range(20)))
    found = {r["doc_id"]: r["n_removed"] for r in repeated_passages.find_repeats(documents((None, text), (4, text), (5, text))).collect()}
    assert found == {None: 0, 4: 0, 5: 20}
