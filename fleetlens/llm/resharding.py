"""Move documents between shards so that new sizes are met and the fewest bytes move.

Each old shard is read as blocks of documents with a hash in common. A
minimum-cost flow from old shards, with their bytes, to new ones, with their
capacities, says how much goes where; keeping a byte in its shard costs
nothing. Blocks are then chosen to make up the flows, and only shards that
give blocks away are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.common import stored
from fleetlens.session import new_shared_path

#: Blocks of each old shard. With the number of shards this bounds what the
#: driver reads and every task receives.
BLOCKS = 1 << 12


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units from each supply to each capacity that together cost least.

    Sends along the cheapest path that is left until all supply is placed.
    """
    if sum(capacity) < sum(supply):
        raise ValueError("the new shards are too small")
    rows, columns = len(supply), len(capacity)
    flow, left, room = [[0] * columns for _ in supply], list(supply), list(capacity)
    while any(left):
        best = [0 if left[i] else None for i in range(rows)] + [None] * columns
        came: list[int | None] = [None] * (rows + columns)
        changed = True
        while changed:  # paths run forward to a new shard and back over what it got already
            changed = False
            for i in range(rows):
                for j in range(columns):
                    for a, b, price, open_ in ((i, rows + j, cost[i][j], True), (rows + j, i, -cost[i][j], flow[i][j] > 0)):
                        if open_ and best[a] is not None and (best[b] is None or best[a] + price < best[b]):
                            best[b], came[b], changed = best[a] + price, a, True
        end = min((j for j in range(columns) if room[j]), key=lambda j: best[rows + j])
        path = [rows + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[end], *(flow[b][a - rows] for a, b in steps if a >= rows)])
        for a, b in steps:
            if a < rows:
                flow[a][b - rows] += amount
            else:
                flow[b][a - rows] -= amount
        left[path[0]] -= amount
        room[end] -= amount
    return flow


def place_blocks(sizes: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """The new shard of every (old shard, block), for new shards of equal size."""
    old = sorted({s for s, _ in sizes})
    share, more = divmod(sum(sizes.values()), shards)
    capacity = [share + (j < more) for j in range(shards)]
    flow = cheapest_flow([sum(n for (s, _), n in sizes.items() if s == i) for i in old], capacity, [[int(i != j) for j in range(shards)] for i in old])
    due = {(i, j): flow[k][j] for k, i in enumerate(old) for j in range(shards)}
    total, placed = [0] * shards, {}
    # Large blocks first, each to where most of its shard's flow is still due.
    for (i, b), n in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        j = max(range(shards), key=lambda j: (min(due[i, j], capacity[j] - total[j]), i == j, -j))
        placed[i, b] = j
        due[i, j] -= n
        total[j] += n
    return placed


def text_size(text: Column) -> Column:
    """UTF-8 bytes and one for the end; null has none."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def reshard(docs: DataFrame, shards: int, shard_col: str = "shard", id_col: str = "doc_id", text_col: str = "text",
            blocks: int = BLOCKS) -> DataFrame:
    """The documents in `shards` shards of nearly equal bytes, with all columns.

    shard_col (an integer; null counts as 0) tells where a document is now and
    afterwards where it belongs. Adds `slot`, its place in the shard from 0
    without gaps. Shards that only receive or keep documents are read where
    they are; what others held is written to new files under the shared folder,
    by shard. Rows that repeat an id lie in the same block. An empty table
    stays empty.
    """
    old, block = F.coalesce(F.col(shard_col), F.lit(0)).cast("int"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int")
    table = (docs.groupBy(old.alias("old"), block.alias("block"))
             .agg(F.sum(text_size(F.col(text_col))).alias("bytes"), F.count("*").alias("n")).collect())
    placed = place_blocks({(r["old"], r["block"]): r["bytes"] for r in table}, shards) if table else {}
    rows, slots = [], [0] * shards
    for r in sorted(table):
        j = placed[r["old"], r["block"]]
        rows.append((r["old"], r["block"], j, slots[j]))
        slots[j] += r["n"]
    spark = docs.sparkSession
    plan = stored(spark.createDataFrame(rows, "_old int, _block int, _shard int, _before long"), "block-plan")
    givers = sorted({i for (i, _), j in placed.items() if i != j})

    others = [c for c in docs.columns if c != shard_col]
    moved = docs.select(*others, old.alias("_old"), block.alias("_block"))
    path = new_shared_path(spark, "shards")
    (moved.filter(F.col("_old").isin(givers)).join(F.broadcast(plan), ["_old", "_block"])
     .write.partitionBy("_shard").parquet(path))
    written = spark.read.schema(spark.read.parquet(path).schema if givers else moved.join(plan, ["_old", "_block"]).schema).parquet(path)
    stay = moved.filter(~F.col("_old").isin(givers)).join(F.broadcast(plan), ["_old", "_block"])
    both = stay.unionByName(written).withColumn("_nth", F.expr(f"row_number() over (partition by _old, _block order by `{id_col}`)"))
    return both.select(*others, F.col("_shard").cast("int").alias(shard_col), (F.col("_before") + F.col("_nth") - 1).alias("slot"))
