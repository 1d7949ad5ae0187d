import zlib
from itertools import product

import pytest
from pyspark.sql import functions as F

from tickframe.llm import mixing, resharding


def targets_of(sizes, weights, epochs=3):
    """Clamp one source after the other."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        level = (sum(sizes.values()) - sum(fixed.values())) / max(sum(weights[s] for s in free), 1e-9)
        over = [s for s in free if level * weights[s] > epochs * sizes[s]]
        if not over:
            return fixed | {s: level * weights[s] for s in free}
        fixed |= {s: epochs * sizes[s] for s in over}


def test_mix_reaches_its_targets(documents):
    rows = [(i, "w " * (1 + i % 7), s) for i, s in enumerate(["b"] * 900 + ["a"] * 100 + [None] * 30 + ["c"] * 5)] + [(5000, None, "a"), (5001, "", "d")]
    docs = documents(*rows).drop("size").withColumn("size", mixing.word_count("text"))
    got = mixing.mix_sources(docs).select("document.doc_id", F.col("document.source").alias("source"), "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes = {s: sum(r["size"] for r in got if r["source"] == s) for s in ("a", "b", "c", "d", None)}
    want = targets_of(sizes, dict(zip(("a", "b", "c", "d", None), (1, 2, 3, 1, 2), strict=True)))
    for source, target in want.items():
        own = [r for r in got if r["source"] == source]
        assert all(r["copies"] <= 3 and r["source_size"] == sizes[source] and r["target"] == pytest.approx(target) for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 4
    again = mixing.mix_sources(docs).select("document.doc_id", "copies").collect()
    assert sorted(again) == sorted((r["doc_id"], r["copies"]) for r in got)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_flow_costs_the_least():
    supply, room, cost = [3, 2], [2, 2, 2], [[0, 1, 5], [2, 0, 1]]
    flow = resharding.least_cost_flow(supply, room, cost)
    assert [sum(f) for f in flow] == supply and all(sum(f[j] for f in flow) <= room[j] for j in range(3))
    every = [(a, b) for a in product(range(4), repeat=3) for b in product(range(3), repeat=3)
             if sum(a) == 3 and sum(b) == 2 and all(x + y <= 2 for x, y in zip(a, b, strict=True))]
    price = lambda plan: sum(n * c for row, prices in zip(plan, cost, strict=True) for n, c in zip(row, prices, strict=True))
    assert price(flow) == min(map(price, every))


def test_shards_are_even_and_little_moves(documents, tmp_path):
    docs = documents(*[(i, "x" * (i % 50)) for i in range(3000)]).drop("size", "shard").withColumn("size", F.length("text") + 1)
    docs = docs.withColumn("old_shard", F.when(F.col("doc_id") % 3 < 2, 0).otherwise((F.col("doc_id") % 4).cast("int")))
    placed = resharding.reshard(docs, 4).cache()
    rows = placed.collect()
    held = {s: [r for r in rows if r["shard"] == s] for s in range(4)}
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    assert len(rows) == 3000 and max(sizes) - min(sizes) <= 60
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in held.values())
    before = [sum(r["size"] for r in rows if r["old_shard"] == s) for s in range(4)]
    surplus = sum(max(b - sum(before) / 4, 0) for b in before)
    assert sum(r["size"] for r in rows if r["old_shard"] != r["shard"]) <= surplus + 100
    written = resharding.rewrite_shards(docs.drop("old_shard"), placed, f"{tmp_path}/shards")
    back = docs.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert written == [0, 1, 2, 3] and back.count() == 3000
    assert resharding.reshard(docs.limit(0), 4).count() == 0


def test_documents_move_to_their_new_shards(documents, spark, tmp_path):
    # Shard 3 has its even share already and keeps its rows; shards 4 and 5 are given up. One row stands there twice.
    sizes = {0: 500, 1: 100, 2: 100, 3: 300, 4: 150, 5: 50}
    rows = [(1000 * s + i // 2 * 2 if i < 2 else 1000 * s + i, "é" * 4 + "x", str(s)) for s, n in sizes.items() for i in range(n)]
    docs = documents(*rows).drop("size", "shard").withColumn("old_shard", F.col("source").cast("int"))
    got = resharding.reshard_documents(docs, 4, f"{tmp_path}/shards").collect()
    files = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, *_ in rows)
    crc = zlib.crc32(("é" * 4 + "x").encode())
    assert {(r["size"], r["text_crc32"]) for r in got} == {(10, crc)}
    changed = {r["shard"] for r in files}
    assert {0, 1, 2} <= changed and {r["text"] for r in files} == {"é" * 4 + "x"}
    assert sorted((r["doc_id"], r["shard"], r["slot"]) for r in files) == sorted((r["doc_id"], r["shard"], r["slot"]) for r in got if r["shard"] in changed)
    assert len({(r["shard"], r["slot"]) for r in got}) == len(rows)
    still = resharding.reshard_documents(docs.where("old_shard = 3").withColumn("old_shard", F.lit(0)), 1, f"{tmp_path}/still")
    assert still.count() == 300 and spark.read.schema("doc_id long").parquet(f"{tmp_path}/still").count() == 0


def test_corpus_is_written_anew(documents, spark, tmp_path):
    documents(*[(i, "word " * (i % 9), "abc"[i % 3]) for i in range(300)]).drop("size", "shard").write.parquet(f"{tmp_path}/documents.parquet")
    got = resharding.reshard_corpus(spark, str(tmp_path))
    assert got.count() == 300 and all("/shards-" in path for path in got.inputFiles())
