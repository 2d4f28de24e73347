import heapq
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import graph_algorithms
from fleetlens.operators.graph import Graph
from fleetlens.operators.graph_algorithms import component_summary, connected_components, influence, shortest_distances
from fleetlens.sources.edge_list import read_edge_list, write_edge_list, write_names

# Made-up depots by age in years, and made-up routes between them with their tolls.
AGES = {11: 7, 12: 31, 13: 19, 14: 31, 15: 4}
WEIGHTED = [(11, 12, 6), (11, 13, 1), (12, 14, 2), (13, 12, 3), (13, 14, 9), (14, 13, 1), (14, 14, 5), (13, 12, 4)]


@pytest.fixture(scope="module")
def followers(spark):
    v = spark.createDataFrame([(i, f"m{i}", a) for i, a in AGES.items()], "id long, name string, age int")
    e = spark.createDataFrame(WEIGHTED, "src long, dst long, weight int")
    return Graph.from_tables(v, e)


def as_dict(df, key="id", value=None):
    rows = df.collect()
    value = value or [c for c in df.columns if c != key][0]
    return {r[key]: r[value] for r in rows}


def test_degrees(followers):
    rows = {r.id: (r.in_degree, r.out_degree) for r in followers.degrees().collect()}
    want = {i: (sum(d == i for _, d, _ in WEIGHTED), sum(s == i for s, _, _ in WEIGHTED)) for i in AGES}
    assert rows == {i: n for i, n in want.items() if n != (0, 0)}


def test_max_degrees_ties_to_smallest_id(followers):
    got = {r.direction: (r.id, r.degree) for r in followers.max_degrees().collect()}
    assert got == {"in": (12, 3), "out": (13, 3), "total": (13, 5)}


def test_subgraph_keeps_edges_between_kept_vertices(followers):
    sub = followers.subgraph(F.col("age") >= 19)
    assert sorted(r.id for r in sub.vertices.collect()) == [12, 13, 14]
    assert sorted((r.src, r.dst) for r in sub.edges.collect()) == sorted((s, d) for s, d, _ in WEIGHTED if s != 11)


def test_messages(followers):
    avg = followers.aggregate_messages(F.col("src_age"), F.avg, where=F.col("src_age") > F.col("dst_age"))
    assert as_dict(avg) == {13: 31.0}
    oldest = followers.aggregate_messages(F.struct(F.col("src_age").alias("a"), (-F.col("src")).alias("n")), F.max)
    assert {k: -v["n"] for k, v in as_dict(oldest).items()} == {12: 13, 13: 14, 14: 12}


@pytest.mark.parametrize("source,want", [
    (11, {11: 0.0, 12: 4.0, 13: 1.0, 14: 6.0, 15: float("inf")}),
    (15, {11: float("inf"), 12: float("inf"), 13: float("inf"), 14: float("inf"), 15: 0.0}),
])
def test_shortest_distances_fixture(followers, source, want):
    assert as_dict(shortest_distances(followers, source)) == want


def depot_graph(spark, extra_vertices=(), extra_edges=()):
    """A few made-up depots and the goods sent between them."""
    v = [(20, "north", "hub"), (21, "east", "yard"), (22, "south", "yard"), (23, "west", "kiosk")] + list(extra_vertices)
    e = [(21, 20, "coal"), (22, 21, "salt"), (22, 23, "wool"), (20, 23, "rope")] + list(extra_edges)
    return Graph.from_tables(spark.createDataFrame(v, "id long, name string, role string"),
                             spark.createDataFrame(e, "src long, dst long, relation string"))


def test_placeholders_and_components(spark):
    g = depot_graph(spark, [(30, "isle", "kiosk")], [(30, 9, "x"), (21, 9, "x")])
    listed = {r.id: r.listed for r in g.vertices.collect()}
    assert listed == {9: False, 20: True, 21: True, 22: True, 23: True, 30: True}
    labels = as_dict(connected_components(g))
    assert set(labels.values()) == {9}
    kept = g.subgraph(F.col("listed"))
    assert sorted(r.id for r in kept.vertices.collect()) == [20, 21, 22, 23, 30]


def test_neighbor_ids(spark):
    g = depot_graph(spark, extra_edges=[(22, 40, "x")])
    assert {k: list(v) for k, v in as_dict(g.neighbor_ids()).items()} == {
        20: [21, 23], 21: [20, 22], 22: [21, 23, 40], 23: [20, 22], 40: [22]}


def test_reverse_twice_is_identity(followers):
    twice = followers.reverse().reverse().edges
    assert sorted(twice.collect()) == sorted(followers.edges.collect())


def union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in n_ids}


def test_components_match_union_find_on_long_chain(spark):
    rnd = random.Random(3)
    ids = list(range(1, 401))
    chain = [(i, i + 1) for i in range(100, 399)]           # one long path, built descending
    chain = [(b, a) for a, b in chain][::-1]
    other = [(rnd.randint(1, 99), rnd.randint(1, 99)) for _ in range(80)]
    edges = chain + other + [(7, 7)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = as_dict(connected_components(Graph(v, e)))
    assert got == union_find(ids, edges)


def test_component_rounds_keep_each_pair_of_neighbours_once(spark, monkeypatch):
    kept, cut = [], graph_algorithms._cut
    monkeypatch.setattr(graph_algorithms, "_cut", lambda df: kept.append(cut(df)) or kept[-1])
    # Repeated, reversed and half-empty edges, loops, ids below zero, a hub and a path.
    edges = [(5, -3), (-3, 5), (5, -3), (8, 8), (9, None), (None, 9), (None, None), (-7, -3)]
    edges += [(100, i) for i in range(60, 100)] + [(i + 1, i) for i in range(20, 50)]
    ids = [None, 5, 5, -3, -7, 8, 9, *range(20, 51), *range(60, 101)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    want = union_find([i for i in ids if i is not None], [x for x in edges if None not in x])
    got = [tuple(r) for r in connected_components(Graph(v, e)).collect()]
    assert sorted(got, key=str) == sorted([(i, want.get(i)) for i in ids], key=str)
    joined = len({frozenset(x) for x in edges if None not in x and x[0] != x[1]})
    for state in kept:
        pairs = [(r.a, r.b) for r in state.collect()]
        assert all(a > b for a, b in pairs) and len(set(pairs)) == len(pairs) <= joined


def dijkstra(n_ids, edges, source):
    adj = {}
    for s, d, w in edges:
        if w is not None:
            adj.setdefault(s, []).append((d, w))
    dist = {source: 0.0}
    pq = [(0.0, source)]
    while pq:
        du, u = heapq.heappop(pq)
        if du > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if du + w < dist.get(v, float("inf")):
                dist[v] = du + w
                heapq.heappush(pq, (dist[v], v))
    return {i: dist.get(i, float("inf")) for i in n_ids}


def test_shortest_distances_match_dijkstra(spark):
    rnd = random.Random(11)
    ids = list(range(60))
    edges = [(rnd.randrange(60), rnd.randrange(60), rnd.choice([None, 1, 2, 5, 9])) for _ in range(180)]
    edges += [(i, i + 1, 1) for i in range(40, 59)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight int")
    assert as_dict(shortest_distances(Graph(v, e), 0)) == dijkstra(ids, edges, 0)


def test_join_mask_and_outer_join(spark):
    g = depot_graph(spark, extra_edges=[(22, 40, "x")])
    table = spark.createDataFrame([(1, "A"), (21, "C"), (30, "D"), (23, "G")], "id long, label string")
    joined = g.join_vertices(table, name=F.concat(F.col("name"), F.lit("/"), F.col("label")))
    names = {r.id: r.name for r in joined.vertices.collect()}
    assert names == {20: "north", 21: "east/C", 22: "south", 23: "west/G", 40: None}
    outer = g.outer_join_vertices(table, lambda df: [F.coalesce("label", F.lit("none")).alias("label")])
    assert {r.id: r.label for r in outer.vertices.collect()} == {20: "none", 21: "C", 22: "none", 23: "G", 40: "none"}
    masked = g.mask(depot_graph(spark))
    assert sorted(r.id for r in masked.vertices.collect()) == [20, 21, 22, 23]
    assert sorted((r.src, r.dst) for r in masked.edges.collect()) == [(20, 23), (21, 20), (22, 21), (22, 23)]


def test_map_triplets(spark):
    t = depot_graph(spark).map_triplets(relation=F.concat(F.col("src_name"), F.lit(">"), F.col("dst_name")))
    assert sorted(r.relation for r in t.edges.collect()) == ["east>north", "north>west", "south>east", "south>west"]


def plain_influence(ids, edges, damping=0.85):
    out = {i: sum(s == i for s, _ in edges) for i in ids}
    scores = dict.fromkeys(ids, 1 - damping)
    for _ in range(400):
        scores = {i: 1 - damping + damping * sum(scores[s] / out[s] for s, d in edges if d == i) for i in ids}
    return scores


def test_influence_is_within_its_tolerance(spark):
    rnd = random.Random(4)
    ids = list(range(40))
    edges = [(rnd.randrange(30), rnd.randrange(35)) for _ in range(90)]
    edges += [(1, 2), (2, 3), (3, 1), (36, 37), (37, 36), (5, 5), (5, 5)]     # cycles, repeated self-loops
    edges += [(i, 7) for i in range(20)]
    g = Graph(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    want = plain_influence(ids, edges)
    for tolerance in (0.05, 0.001):
        got = as_dict(influence(g, tolerance=tolerance))
        assert got.keys() == want.keys()
        assert all(abs(got[i] - want[i]) <= tolerance * want[i] for i in ids)


def test_kept_edges_are_joined_without_moving_or_sorting_them(spark):
    edges = graph_algorithms._by_source(spark.range(900).select((F.col("id") % 31).alias("src"), F.col("id").alias("dst")))
    scores = spark.range(31).withColumnRenamed("id", "src").hint("merge")
    plan = scores.join(edges, "src")._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    executed = scores.join(edges, "src")._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert executed.count("Exchange") == 1 and executed.count("Sort [") == 1
    edges.unpersist()


def test_influence_without_edges(spark):
    g = Graph(spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([], "src long, dst long"))
    assert as_dict(influence(g)) == {1: pytest.approx(0.15), 2: pytest.approx(0.15)}


def test_joins_split_a_hot_vertex(spark, scratch):
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    links = spark.range(0, 40000, 1, 8).select((F.col("id") % 997).alias("src"), F.when(F.col("id") % 3 > 0, 5).otherwise(
        F.col("id") % 991).cast("long").alias("dst"))
    links.write.parquet(f"{scratch}/links")
    people = spark.range(1000).select("id", (F.col("id") % 90).cast("int").alias("age"))
    g = Graph.from_tables(people, spark.read.parquet(f"{scratch}/links"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for df in (g.triplets(), g.subgraph(F.col("age") > 30).edges, g.aggregate_messages(F.col("src_age"), F.avg)):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_rounds_leave_the_edges_in_place(spark, monkeypatch):
    plans = []
    keep = graph_algorithms._RoundState.keep

    def noted(self, df, new_round=True):
        out = keep(self, df, new_round)
        if new_round:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out
    monkeypatch.setattr(graph_algorithms._RoundState, "keep", noted)
    e = spark.createDataFrame([(i, i + 1, 1) for i in range(6)], "src long, dst long, weight int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shortest_distances(Graph(spark.range(7), e), 0).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) >= 6
    for plan in plans:
        # The persisted edges show the one exchange that made them.
        exchanged = [line for line in plan.splitlines() if "Exchange" in line and "REPARTITION_BY_NUM" not in line]
        assert exchanged and not any("src#" in line for line in exchanged), plan


def test_group_summary_from_two_files(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (9, 8)], "src long, dst long")
    people = spark.createDataFrame([(1, "a,\nb"), (2, None), (8, ""), (77, "alone")], "id long, name string")
    write_edge_list(edges, f"{scratch}/edges")
    write_names(people, f"{scratch}/names")
    got = component_summary(read_edge_list(spark, f"{scratch}/edges", f"{scratch}/names"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 2, 1, "a, b"), (3, 1, 1, 0, None), (8, 2, 1, 1, "")]
