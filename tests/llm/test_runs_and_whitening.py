import hashlib
import math
import random

import numpy as np
import pytest

from tests.llm.conftest import ODD
from tickframe.llm import periodic_runs, whitening


def all_runs(words, least_words=24, least_periods=3):
    """By the definition, lag by lag."""
    n, found = len(words), []
    for q in range(1, n // least_periods + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(least_words, least_periods * q):
                part = words[i:i + length]
                if not any(all(part[k] == part[k + p] for k in range(length - p)) for p in range(1, q)):
                    found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found)


def made_up_words(rng):
    """Random words with repeated passages and single changed words in them; made up for the test."""
    words = []
    for _ in range(rng.randint(1, 5)):
        words += [rng.choice("abcdefgh") + str(rng.randint(0, rng.choice([2, 40]))) for _ in range(rng.randint(0, 60))]
        period = [rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40, 90]))]
        part = period * rng.randint(2, 7) + period[:rng.randint(0, len(period))]
        if rng.random() < 0.3:
            part[rng.randrange(len(part))] = "changed"
        words += part
    return words


def test_runs_against_every_lag():
    rng = random.Random(5)
    for _ in range(150):
        words = [w.encode() for w in made_up_words(rng)]
        assert periodic_runs.runs(periodic_runs.numbered(words)) == all_runs(words), words


def test_runs_of_documents(documents):
    verse = " ".join(f"w{i}" for i in range(9))
    rows = [*ODD, (8, "start " + "la " * 30 + "end"), (9, f"{verse} {verse}\n{verse}\t w0"), (10, "x " * 23), (11, "a b " * 12 + "c " * 24)]
    got = {r["doc_id"]: r for r in periodic_runs.report_runs(documents(*rows)).collect()}
    assert periodic_runs.report_runs(documents(*rows)).count() == len(rows)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i in (1, 2, 3, 4, 5, 10):
        assert (got[i]["n_runs"], got[i]["start"], got[i]["exponent_milli"], got[i]["runs_sha256"]) == (0, None, None, digest(""))
    assert tuple(got[8])[1:] == (1, 1, 30, 1, 30_000, digest("1,30,1\n"), digest("start la end"))
    assert tuple(got[9])[1:] == (1, 0, 28, 9, 3111, digest("0,28,9\n"), digest(verse))
    assert tuple(got[11])[1:] == (2, 24, 24, 1, 24_000, digest("0,24,2\n24,24,1\n"), digest("a b c"))
    assert tuple(got[7])[1:5] == (1, 0, 40_000, 2)
    assert periodic_runs.find_runs(documents(*rows).limit(0)).count() == 0


ROWS = "vec_id long, embedding array<float>, key string, n string, x int"


def vectors(count, size, seed=3):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, size)) @ rng.normal(size=(size, size))).astype(np.float32)


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_against_numpy(spark, count_copies):
    found = vectors(300, 6)
    found = np.concatenate([found, np.repeat(found[:3], 50, 0)])
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "k", None, None) for i, v in enumerate([*found.tolist(), *bad])] + [(0, found[0].tolist(), None, "n", 1)]
    got = whitening.whiten_rows(spark.createDataFrame(rows, ROWS), 4, count_copies).collect()
    assert sorted(r["vec_id"] for r in got) == [0, *range(len(found))]
    x = np.floor(64 * found.astype(float)).astype(np.int64) + 1_000_000
    fit = np.concatenate([x, x[:1]]) if count_copies else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = {r["vec_id"]: r["whitened"] for r in got}
    want = (x - fit.mean(0)) @ (axes / np.sqrt(values))[:, ::-1][:, :4]
    assert np.abs(np.abs(want) - np.abs([white[i] for i in range(len(x))])).max() < 1e-6
    one = got[0]
    assert one["n"] == len(fit) and one["identity_error"] < 1e-9
    assert np.allclose(one["explained"], (values / values.sum())[::-1][:4])
    for r in got:
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], fit.sum(0), strict=True))


def test_whitening_of_few_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None, None), (2, [1.0, 2.0], None, None, None)], ROWS)
    assert [(r["whitened"], r["n"], r["deviation"]) for r in whitening.whiten_rows(same).collect()] == [([], 1, 0)] * 2
    assert whitening.whiten_rows(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [0.0, 0.0], None, None, None), (2, [1.0, 1.0], None, None, None)], ROWS)
    assert sorted(round(r["whitened"][0] ** 2, 9) for r in whitening.whiten_rows(line).collect()) == [1, 1]
