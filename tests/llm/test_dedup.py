import random

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.conftest import ODD
from tickframe.llm import components, exact_dedup, simhash


def test_exact_copies_against_plain_grouping(documents):
    rows = [*ODD, (8, "long word " * 20_000), (9, "long word " * 19_999 + "long words"), (10, "One two")]
    got = exact_dedup.find_exact_copies(documents(*rows)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        same = [i for i, t in rows if (t or "") == (texts[r["doc_id"]] or "")]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
    assert exact_dedup.find_exact_copies(documents(*rows).limit(0)).count() == 0


def test_chunks_join_to_the_text(documents):
    text = "".join(random.Random(3).choice("ab  c\n漢") for _ in range(30_000))
    parts = documents((1, text)).select(exact_dedup.chunks("text")).first()[0]
    assert "".join(parts) == text and max(map(len, parts)) <= 4096


def test_fingerprint_by_majority():
    words = b"The quick brown Fox jumps".lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"The quick\tbrown  Fox jumps") == want
    assert simhash.fingerprint(b"Two words") == xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_anchors_miss_no_link(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(-2**63, 2**63, 60)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, False)) for b in base for n in (1, 2, 3, 4)]
    signed = {int(np.array([x & (2**64 - 1)], np.uint64).view(np.int64)[0]) for x in [*map(int, base), *near, 0, 1, 3, 7, 1 << 63]}
    points = spark.createDataFrame([(x,) for x in signed], "bits long")
    got = {r["node"]: r["component"] for r in components.connected_components(simhash.near_links(points)).collect()}
    label = {x: x for x in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            least = min(label[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
            if least < label[a]:
                label[a], changed = least, True
    assert {x: got.get(x, x) for x in signed} == label


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(path + star, "low long, high long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}}


def test_near_copies_of_odd_rows(documents):
    got = {r["doc_id"]: r["component_id"] for r in simhash.find_near_copies(documents(*ODD)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}
    assert simhash.find_near_copies(documents(*ODD).limit(0)).count() == 0
