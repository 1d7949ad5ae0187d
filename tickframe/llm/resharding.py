"""Rebalance shards by moving as few bytes as possible."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.tokens import type_of
from tickframe.sources.interim import delete_at_exit, scratch_path, stored

#: Each old shard is cut into so many blocks by a hash of the id; blocks move whole.
BLOCKS = 4096


def least_cost_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units to send from each supplier to each receiver at the least total cost.

    Augments along cheapest paths (Dijkstra with potentials). ``sum(room)`` must cover ``sum(supply)``.
    """
    suppliers, receivers = len(supply), len(room)
    left, free = list(supply), list(room)
    flow = [[0] * receivers for _ in supply]
    potential = [0] * (suppliers + receivers)
    while any(left):
        far = [float("inf")] * (suppliers + receivers)
        came = [-1] * (suppliers + receivers)
        heap = [(0, i) for i in range(suppliers) if left[i]]
        for _, i in heap:
            far[i] = 0
        heapq.heapify(heap)
        while heap:
            distance, node = heapq.heappop(heap)
            if distance > far[node]:
                continue
            if node < suppliers:
                steps = [(suppliers + j, cost[node][j]) for j in range(receivers)]
            else:
                steps = [(i, -cost[i][node - suppliers]) for i in range(suppliers) if flow[i][node - suppliers]]
            for other, price in steps:
                reached = distance + price + potential[node] - potential[other]
                if reached < far[other]:
                    far[other], came[other] = reached, node
                    heapq.heappush(heap, (reached, other))
        end = min((j for j in range(receivers) if free[j]), key=lambda j: far[suppliers + j] + potential[suppliers + j])
        limit = far[suppliers + end]
        potential = [p + min(f, limit) for p, f in zip(potential, far, strict=True)]
        path, node = [], suppliers + end
        while came[node] >= 0:
            path.append((came[node], node))
            node = came[node]
        amount = min([left[node], free[end], *(flow[b][a - suppliers] for a, b in path if a >= suppliers)])
        for a, b in path:
            if a < suppliers:
                flow[a][b - suppliers] += amount
            else:
                flow[b][a - suppliers] -= amount
        left[node] -= amount
        free[end] -= amount
    return flow


def even_rooms(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def reshard(docs: DataFrame, shards: int, old: str = "old_shard", size: str = "size") -> DataFrame:
    """Assign rows to ``shards`` shards of nearly equal bytes, moving as few bytes as can be.

    ``docs`` has ``doc_id``, ``old`` (the shard that holds the row now, from 0) and ``size`` in
    bytes. A row that stays in the shard of the same number costs nothing, any other move its
    bytes. The flow between shards is solved on their sizes alone; then the blocks of each old
    shard, the largest first, go where most of its flow is left.
    Returns the columns of ``docs`` with ``shard`` and ``slot`` (from 0, without gaps).

    An old shard has at most 4,096 blocks, so the new sizes differ by a few of its smallest. The
    driver reads one sum per old shard, so their number must be moderate.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
    rows = docs.withColumn("block", block)
    blocks = stored(rows.groupBy(F.col(old).alias("from"), F.col("block").alias("part"))
                    .agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")))
    sizes = {r["from"]: r["bytes"] for r in blocks.groupBy("from").agg(F.sum("bytes").alias("bytes")).collect()}
    held = sorted(sizes)
    flow = least_cost_flow([sizes[i] for i in held], even_rooms(sum(sizes.values()), shards),
                           [[int(i != j) for j in range(shards)] for i in held])

    def share_out(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["bytes", "part"], ascending=[False, True])
        left = dict(enumerate(flow[held.index(found["from"].iloc[0])]))
        shard = []
        for amount in found["bytes"].tolist():
            shard.append(max(left, key=left.__getitem__))
            left[shard[-1]] -= amount
        return found.assign(shard=shard)

    targets = blocks.groupBy("from").applyInPandas(share_out, f"from {type_of(docs, old)}, part int, bytes long, rows long, shard int")
    earlier = Window.partitionBy("shard").orderBy("from", "part").rowsBetween(Window.unboundedPreceding, -1)
    plan = stored(targets.select("from", "part", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))

    # A block is one range of (shard, first), so rows move once, to where they stand in order.
    located = rows.join(F.broadcast(plan), (F.col(old) == F.col("from")) & (F.col("block") == F.col("part"))).repartitionByRange("shard", "first")
    place = F.row_number().over(Window.partitionBy("shard", "first").orderBy("doc_id")) - 1
    return located.withColumn("place", place).select(*docs.columns, "shard", (F.col("first") + F.col("place")).alias("slot"))


def changed_shards(placed: DataFrame, old: str = "old_shard") -> list[int]:
    """The new shards that gain or lose rows."""
    steps = placed.groupBy(F.col(old).alias("from"), F.col("shard").alias("to")).agg(F.count(F.lit(1)).alias("rows")).collect()
    return sorted({r["to"] for r in steps} & {s for r in steps if r["from"] != r["to"] for s in (r["from"], r["to"])})


def rewrite_shards(docs: DataFrame, placed: DataFrame, path: str, old: str = "old_shard") -> list[int]:
    """Write the shards that gain or lose rows to new folders ``path/shard=N``; return their numbers.

    ``placed`` has ``doc_id``, ``old``, ``shard`` and ``slot`` for the rows of ``docs``, whose ids
    must be unique. Shards that are not named keep their files.
    """
    numbers = changed_shards(placed, old)
    target = placed.where(F.col("shard").isin(numbers)).select(F.col("doc_id").alias("placed_id"), "shard", "slot")
    rows = docs.join(target, F.col("doc_id") == F.col("placed_id")).drop("placed_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return numbers


def reshard_documents(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """Place whole documents in ``shards`` even shards and write those that change to ``path/shard=N``.

    ``docs`` has ``doc_id``, ``text``, ``old_shard`` and any other columns; ids may repeat. Returns ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, from the new files and, for shards that keep theirs, from ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    placed = reshard(docs.withColumn("placed_size", size), shards, size="placed_size").drop("placed_size")
    numbers = changed_shards(placed)
    changed = F.col("shard").isin(numbers)
    placed.where(changed).drop("old_shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.drop("old_shard").schema).parquet(path)
    columns = ["doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "shard", "slot"]
    found = written.select(*columns)
    return found if len(numbers) == shards else found.union(placed.where(~changed).select(*columns))


def reshard_corpus(spark: SparkSession, data_dir: str, old_shards: int = 12, shards: int = 8) -> DataFrame:
    """Bring documents that are sharded by source to eight shards of equal size, and write these."""
    docs = read_table(spark, data_dir, "documents")
    source = F.crc32(F.coalesce("source", F.lit("")).cast("binary"))
    path = scratch_path(spark, "shards")
    delete_at_exit(spark, path)
    placed = reshard_documents(docs.withColumn("old_shard", F.pmod(source, F.lit(old_shards)).cast("int")), shards, path)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
