"""Resharding of a document table with the fewest bytes moved.

A table lies in shards, and each shard in blocks of documents. When shards are added or have grown
apart, a minimum-cost flow from the old shard sizes to the new capacities says how many bytes go
from where to where; a byte costs nothing if it stays. Blocks that make up these amounts change
their shard, and the files of every shard that gains or loses a block are written anew.

Documents of equal text share a block, so copies stay together, unless the copies of one text
outweigh a whole shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of the whole table. Their number bounds what the driver plans with; if some outweigh a
#: shard, there are up to as many for their texts, and for the copies of texts that do so alone.
BLOCKS = 4096
#: Documents of a shard that are numbered together.
NUMBERED_ROWS = 100_000


def size_of(text: Column) -> Column:
    """Bytes a document takes: its text in UTF-8 and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def block_of(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(BLOCKS)).cast("int")


def minimum_cost_flow(supply: dict[int, int], capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """Amounts to ship from old to new shards so that all supply is placed at the least cost.

    Staying costs 0 and moving 1 for each byte. Repeats the cheapest augmenting path; a path may
    take back what an earlier one has shipped.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = dict(supply), dict(capacity)
    while any(left.values()):
        # Cheapest way to each node; old shards are ("old", i) and new ones ("new", j).
        cost = {("old", i): 0 for i, amount in left.items() if amount}
        before: dict[tuple, tuple] = {}
        changed = True
        while changed:
            changed = False
            for i in supply:
                for j in capacity:
                    price = int(i != j)
                    steps = [(("old", i), ("new", j), price)]
                    if flow[i, j]:
                        steps.append((("new", j), ("old", i), -price))
                    for a, b, p in steps:
                        if a in cost and cost[a] + p < cost.get(b, float("inf")):
                            cost[b], before[b], changed = cost[a] + p, a, True
        ends = [j for j in capacity if room[j] and ("new", j) in cost]
        if not ends:
            raise ValueError("the new shards cannot hold all documents")
        node = ("new", min(ends, key=lambda j: (cost["new", j], j)))
        path = [node]
        while path[-1] in before:
            path.append(before[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min(left[path[0][1]], room[node[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new"))
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[node[1]] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def plan_moves(blocks: Iterable[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block) that moves, from rows (old shard, block, bytes).

    Capacities are equal up to a byte. Blocks are taken largest first while they fit the amount
    that is to move; what remains open at the end is less than a small block.
    """
    held: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for shard, block, size in blocks:
        held[shard].append((size, block))
    supply = {shard: sum(size for size, _ in own) for shard, own in held.items()}
    total = sum(supply.values())
    capacity = {j: total // shards + (j < total % shards) for j in range(shards)}
    moves: dict[tuple[int, int], int] = {}
    open_amount = {edge: amount for edge, amount in minimum_cost_flow(supply, capacity).items() if edge[0] != edge[1]}
    for shard, own in held.items():
        for size, block in sorted(own, reverse=True):
            targets = [edge for edge, amount in open_amount.items() if edge[0] == shard and amount >= size]
            if targets:
                edge = max(targets, key=lambda e: (open_amount[e], -e[1]))
                open_amount[edge] -= size
                moves[shard, block] = edge[1]
            elif shard not in capacity:
                # A shard that is given up keeps nothing.
                edge = max((e for e in open_amount if e[0] == shard), key=open_amount.get)
                open_amount[edge] -= size
                moves[shard, block] = edge[1]
    return moves


def reshard(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """Spread ``docs`` over shards 0 to ``shards - 1`` of nearly equal bytes.

    ``docs`` has ``doc_id``, ``text`` and ``shard``, the shard a row lies in now (null: none yet).
    The files of affected shards are written below ``path``, one folder for each shard; the rows
    of other shards stay where they are. Returns all rows with their columns and new ``shard``.
    A null text counts as one byte; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    placed = docs.withColumn("shard", F.coalesce(F.col("shard").cast("int"), F.lit(-1))).withColumn("_block", block_of(F.col("text")))

    def measured(rows: DataFrame) -> list[tuple[int, int, int]]:
        return [tuple(r) for r in rows.groupBy("shard", "_block").agg(F.sum(size_of(F.col("text")))).collect()]

    blocks = measured(placed)
    total = sum(size for _, _, size in blocks)
    outsized = sorted({block for _, block, size in blocks if size > total // shards})
    if outsized:
        text, within = F.xxhash64("text"), F.col("_block").isin(outsized)
        sizes = placed.where(within).groupBy("shard", text.alias("hash")).agg(F.sum(size_of(F.col("text"))).alias("size"))
        # Fewer than there are new shards, as each outweighs one.
        copied = sorted({r.hash for r in sizes.where(F.col("size") > total // shards).collect()})
        by_row = BLOCKS + F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
        by_text = 2 * BLOCKS + F.pmod(F.xxhash64("text", F.lit(1)), F.lit(BLOCKS)).cast("int")
        parts = F.when(text.isin(copied), by_row).otherwise(by_text)
        placed = placed.withColumn("_block", F.when(within, parts).otherwise(F.col("_block")))
        blocks = measured(placed)
    moves = plan_moves(blocks, shards) if blocks else {}
    affected = sorted({old for old, _ in moves} | set(moves.values()))
    # One row for each moved block, so at most the number of blocks in all old shards.
    table = spark.createDataFrame([(*k, v) for k, v in moves.items()], "shard int, _block int, _to int")
    result = placed.join(F.broadcast(table), ["shard", "_block"], "left").withColumn("shard", F.coalesce("_to", "shard")).drop("_block", "_to")
    if not affected:
        return result
    result.where(F.col("shard").isin(affected)).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(result.schema).parquet(path)
    return written.unionByName(result.where(~F.col("shard").isin(affected)))


def number_rows(placed: DataFrame) -> DataFrame:
    """Adds ``slot``, which counts the rows of each ``shard`` from 0 without a gap.

    Rows are numbered in groups of bounded size, after the sizes of the groups before them.
    """
    rows = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    most = rows.agg(F.max("n")).first()[0] or 0
    grouped = placed.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(most // NUMBERED_ROWS + 1)))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("doc_id"))
    return grouped.withColumn("_row", within).join(starts, ["shard", "_group"]).withColumn(
        "slot", F.col("_start") + F.col("_row") - 1
    ).drop("_group", "_row", "_start")
