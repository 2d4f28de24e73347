"""Iterative graph algorithms on DataFrames.

Each round is a few joins and grouped aggregates. A round reads the
previous round's state more than once (for a join and for a union), so
without a cut the logical plan would grow exponentially with the rounds;
caching does not shorten a plan. Round state is therefore checkpointed to
the session's shared checkpoint folder every ``checkpoint_every`` rounds
(default: every round) and cached in between. An executor lost mid-run
replays at most the rounds since the last checkpoint. Only a row count per
round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.graph import Graph, shuffled_anew
from fleetlens.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class _RoundState:
    """Keeps round results: cached each round, checkpointed every few rounds."""

    def __init__(self, checkpoint_every: int):
        self.every = max(1, checkpoint_every)
        self.rounds = 0
        self.cached: list[DataFrame] = []

    def keep(self, df: DataFrame, new_round: bool = True) -> DataFrame:
        if new_round:
            self.rounds += 1
        if self.rounds % self.every == 0:
            out = _cut(df)
            self.release()
        else:
            out = df.cache()
            self.cached.append(out)
        return out

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached = []


def _by_source(edges: DataFrame) -> DataFrame:
    """The edges partitioned and sorted by ``src`` and kept, so that no later join on it moves or sorts them.

    They are persisted, since a checkpoint would forget how they are partitioned,
    and filled at once, since only then does Spark's planner know it too.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = edges.repartition(partitions, "src").sortWithinPartitions("src").persist()
    kept.count()
    return kept


def propagate(graph: Graph, initial: DataFrame, send, merge, improves,
              max_rounds: int = 100_000, checkpoint_every: int = 1) -> DataFrame:
    """Message passing until no vertex changes (a Pregel loop on DataFrames).

    ``initial`` is ``(id, value)`` for the vertices that start active. Each
    round joins the vertices changed in the last round to their out-edges;
    ``send(col_of_value, edge_cols)`` gives the message, ``merge`` (an
    aggregate such as ``F.min``) combines a recipient's messages, and
    ``improves(new, old)`` says whether a merged message replaces the stored
    value (``old`` is null for a vertex not reached yet). Returns ``(id,
    value)`` for every vertex ever reached. Raises after ``max_rounds``.
    """
    edges = _by_source(graph.edges)
    best = _cut(initial.select("id", "value"))
    frontier = best
    rounds = 0
    state = _RoundState(checkpoint_every)
    while True:
        offers = (frontier.join(edges, frontier["id"] == edges["src"])
                  .groupBy(F.col("dst").alias("id"))
                  .agg(merge(send(F.col("value"))).alias("value")))
        improved = (offers.join(best.withColumnRenamed("value", "old"), "id", "left")
                    .where(improves(F.col("value"), F.col("old")))
                    .select("id", "value"))
        improved = state.keep(improved)
        if improved.isEmpty():
            edges.unpersist()
            return best
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("message passing did not converge")
        kept = best.join(improved.select("id"), "id", "left_anti")
        best = state.keep(kept.unionByName(improved), new_round=False)
        frontier = improved


def shortest_distances(graph: Graph, source, weight: str = "weight",
                       max_rounds: int = 100_000, checkpoint_every: int = 1) -> DataFrame:
    """Least total weight of a directed path from ``source`` to each vertex.

    Frontier-based Bellman-Ford on ``propagate``: only vertices whose
    distance improved in a round send along their out-edges in the next one,
    so a round costs the frontier's edges plus one merge. Rounds equal the
    largest hop count of a shortest path. Edges with null weight are not
    followed. Returns ``(id, distance)`` for every vertex, 0.0 at the source
    and +Infinity when unreachable. Raises if ``max_rounds`` pass without
    convergence (a negative cycle).
    """
    weighted = Graph(graph.vertices, graph.edges.where(F.col(weight).isNotNull())
                     .select("src", "dst", F.col(weight).cast("double").alias("w")))
    start = graph.vertices.where(F.col("id") == F.lit(source)).select(
        "id", F.lit(0.0).alias("value"))
    best = propagate(weighted, start, send=lambda d: d + F.col("w"), merge=F.min,
                     improves=lambda new, old: old.isNull() | (new < old),
                     max_rounds=max_rounds, checkpoint_every=checkpoint_every)
    inf = F.lit(float("inf"))
    return (graph.vertices.select("id").join(best, "id", "left")
            .select("id", F.coalesce("value", inf).alias("distance")))


def _follow(e: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs whose ``b`` has a link ``(a, m)`` of its own get ``m`` instead and count as ``moved``."""
    return (e.join(links.select(F.col("a").alias("b"), "m"), "b", "left")
            .select("a", F.coalesce("m", "b").alias("b"), F.col("m").isNotNull().alias("moved")))


def _smallest(e: DataFrame) -> DataFrame:
    """Each node's smallest neighbour ``m``, if one is smaller than itself."""
    return shuffled_anew(e.groupBy("a").agg(F.min("b").alias("m")))


def _large_star(e: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest node of its star."""
    return _follow(e, _smallest(e)).select("a", "b").distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them; these neighbours count as ``moved``."""
    other = F.col("b") != F.col("m")
    return (e.join(_smallest(e), "a")
            .select(F.when(other, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"), other.alias("moved"))
            .groupBy("a", "b").agg(F.max("moved").alias("moved")))


def connected_components(graph: Graph, max_rounds: int = 1000,
                         checkpoint_every: int = 1) -> DataFrame:
    """Label every vertex with the smallest id of its component (direction ignored).

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    turn every component into a star around its smallest id in a number of
    rounds logarithmic in the component size, even for long chains, where
    plain min-label propagation would need as many rounds as the chain is
    long. Work per round is grouped minima and joins on node ids, so no
    component is gathered into one task. A pair of neighbours is kept once, as
    the larger node ``a`` and the smaller ``b``. As soon as no node has two
    smaller neighbours the pairs are trees, each with the smallest id at its
    root, and one join a round halves every node's distance from it. Returns
    ``(id, component)``.
    """
    pairs = (graph.edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")))
    e = _cut(pairs.distinct())
    state = _RoundState(checkpoint_every)
    trees = False
    for _ in range(max_rounds):
        e = state.keep(_follow(e, e.select("a", F.col("b").alias("m"))) if trees else _small_star(_large_star(e)))
        if e.where("moved").isEmpty():
            if trees:
                break
            trees = True
    else:
        raise RuntimeError("connected components did not converge")
    return (graph.vertices.select("id").join(e, F.col("id") == F.col("a"), "left")
            .select("id", F.coalesce("b", "id").alias("component")))


def component_summary(graph: Graph, name: str = "name") -> DataFrame:
    """``(component, members, links, named, lead_name)`` of each connected group.

    ``links`` counts edges, ``named`` the vertices with a name, and
    ``lead_name`` is that of the smallest id. Edges are counted per source
    before they meet their component, so a hub's edges travel as one number.
    """
    links = graph.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("links"))
    rows = graph.vertices.select("id", name).join(connected_components(graph), "id").join(links, "id", "left")
    return rows.groupBy("component").agg(
        F.count("*").alias("members"), F.coalesce(F.sum("links"), F.lit(0)).alias("links"), F.count(name).alias("named"),
        F.max(F.when(F.col("id") == F.col("component"), F.col(name))).alias("lead_name"))


def influence(graph: Graph, damping: float = 0.85, tolerance: float = 0.001, block: int = 5,
              max_blocks: int = 200) -> DataFrame:
    """``(id, score)``: each vertex's base of ``1 - damping`` plus what its in-neighbours pass on.

    A vertex passes ``damping`` times its score on, in equal parts along its
    out-edges; parallel edges and self-loops count one by one, and a vertex
    without out-edges passes nothing. The scores grow from the base towards
    the one solution. If every vertex gained between ``low`` and ``high`` times
    as much in a block of rounds as in the block before, so it will in all later
    ones. With ``high`` below 1, what is still to come then lies between
    ``gain * low / (1 - low)`` and ``gain * high / (1 - high)``. The middle is
    added, and the loop ends when half the distance is within ``tolerance`` of
    every score. So the error is bounded for each vertex, not just on average.

    Edges are merged per pair, partitioned by source once and never moved
    again; a round shuffles one partial sum per task and recipient. A block
    of rounds is one job.
    """
    base = 1.0 - damping
    degree = graph.edges.groupBy("src").agg(F.count("*").alias("degree"))
    pairs = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(shuffled_anew(degree), "src")
    pairs = _by_source(pairs.select("src", "dst", (damping * F.col("n") / F.col("degree")).alias("share")))
    start = _cut(graph.vertices.select("id", F.lit(base).alias("score")))
    scores = _cut(start.withColumn("gain", F.lit(None).cast("double")))
    for _ in range(max_blocks):
        now = scores.select("id", "score")
        for _ in range(block):
            passed = now.withColumnRenamed("id", "src").join(pairs, "src").select(
                F.col("dst").alias("id"), (F.col("score") * F.col("share")).alias("score"))
            now = start.unionByName(passed).groupBy("id").agg(F.sum("score").alias("score"))
        before = scores.select("id", F.col("score").alias("old"), F.col("gain").alias("old_gain"))
        scores = _cut(now.join(before, "id").select("id", "score", "old_gain", (F.col("score") - F.col("old")).alias("gain")))
        # Gains at the limit of floating-point numbers are no gains.
        gain = F.when(F.col("gain") > 1e-12 * F.col("score"), F.col("gain")).otherwise(0.0)
        rate = gain / F.col("old_gain")
        most = scores.agg(F.max(F.when(gain > 0, rate).otherwise(0.0)).alias("high"),
                          F.min(F.when(F.col("old_gain") > 1e-12 * F.col("score"), rate)).alias("low"),
                          F.max(gain / F.col("score")).alias("gain"), F.count("old_gain").alias("known")).first()
        if not most["gain"]:
            pairs.unpersist()
            return scores.select("id", "score")
        if most["known"] and most["high"] < 1:
            low, high = (rate / (1 - rate) for rate in (most["low"], most["high"]))
            if most["gain"] * (high - low) / 2 <= tolerance:
                pairs.unpersist()
                return scores.select("id", (F.col("score") + gain * (low + high) / 2).alias("score"))
    raise RuntimeError("influence scores did not converge")
