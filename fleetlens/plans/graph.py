"""Member-graph jobs.

Vertices are the distinct ``members`` rows (member_id, name, age, role),
plus a placeholder with null attributes for every link endpoint that has no
member row. Edges are all ``member_links`` rows (src, dst, weight,
relation), self-loops and parallel edges kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import text_or_null
from fleetlens.operators.graph import Graph, shuffled_anew
from fleetlens.operators.graph_algorithms import connected_components as components
from fleetlens.operators.graph_algorithms import influence
from fleetlens.operators.graph_algorithms import shortest_distances as distances
from fleetlens.session import read_table


def member_graph(spark: SparkSession, tables_dir: str) -> Graph:
    return Graph.from_tables(read_table(spark, tables_dir, "members"),
                             read_table(spark, tables_dir, "member_links"),
                             id_col="member_id")


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "member_id")


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex set with placeholders (listed false) for unknown endpoints."""
    return _named(member_graph(spark, tables_dir).vertices).select(
        "member_id", "name", "age", "role", "listed")


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link with name, age and role of both ends."""
    return member_graph(spark, tables_dir).triplets(["name", "age", "role"]).select(
        "src", "dst", "weight", "relation", "src_name", "src_age", "src_role",
        "dst_name", "dst_age", "dst_role")


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of vertices (placeholders included) and edges."""
    return member_graph(spark, tables_dir).counts()


def older_members(spark: SparkSession, tables_dir: str, age: int = 30) -> DataFrame:
    """Vertices strictly older than ``age``."""
    v = member_graph(spark, tables_dir).vertices
    return _named(v.where(F.col("age") > age)).select("member_id", "name", "age")


def heavy_links(spark: SparkSession, tables_dir: str, weight: int = 5) -> DataFrame:
    """Links heavier than ``weight`` with the names at both ends."""
    g = member_graph(spark, tables_dir)
    heavy = Graph(g.vertices, g.edges.where(F.col("weight") > weight))
    return heavy.triplets(["name"]).select("src", "dst", "weight", "src_name", "dst_name")


def member_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In, out and total degree of every vertex with at least one link."""
    return _named(member_graph(spark, tables_dir).degrees()).select(
        "member_id", "in_degree", "out_degree", "degree")


def member_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its out-degree, 0 when it has none."""
    return _named(member_graph(spark, tables_dir).with_degrees()).select(
        "member_id", "out_degree")


def balanced_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (isolated ones included)."""
    d = member_graph(spark, tables_dir).with_degrees()
    return _named(d.where(F.col("in_degree") == F.col("out_degree"))).select(
        "member_id", "in_degree", "out_degree")


def tagged_member_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names tagged ``name--in_degree`` for vertices with incoming links."""
    d = member_graph(spark, tables_dir).with_degrees()
    name = (F.when(F.col("in_degree") > 0,
                   F.concat(text_or_null(F.col("name")), F.lit("--"),
                            F.col("in_degree").cast("string")))
            .otherwise(F.col("name")))
    return _named(d).select("member_id", name.alias("name"), "age", "role")


def max_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex of largest in, out and total degree (ties to the smallest id)."""
    return _named(member_graph(spark, tables_dir).max_degrees()).select(
        "direction", "member_id", "degree")


def shifted_member_ages(spark: SparkSession, tables_dir: str, years: int = 10) -> DataFrame:
    """Every vertex with its age raised by ``years``."""
    g = member_graph(spark, tables_dir).map_vertices(age=F.col("age") + years)
    return _named(g.vertices).select("member_id", "name", "age")


def doubled_link_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link with its weight doubled."""
    links = read_table(spark, tables_dir, "member_links")
    return links.select("src", "dst", (F.col("weight") * 2).alias("weight"), "relation")


def link_relation_labels(spark: SparkSession, tables_dir: str, suffix: str = "role") -> DataFrame:
    """Every link with its relation text followed by ``suffix``."""
    links = read_table(spark, tables_dir, "member_links")
    return links.select("src", "dst", "weight",
                        F.concat(F.col("relation"), F.lit(suffix)).alias("label"))


def reversed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links with their direction flipped."""
    links = read_table(spark, tables_dir, "member_links")
    return Graph(links.select(F.col("src").alias("id")), links).reverse().edges.select(
        "src", "dst", "weight", "relation")


def adult_graph(spark: SparkSession, tables_dir: str, age: int = 30) -> Graph:
    """Members aged ``age`` or more and the links among them."""
    return member_graph(spark, tables_dir).subgraph(F.col("age") >= age)


def adult_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between members aged 30 or more (the kept vertices: ``adult_graph``)."""
    return adult_graph(spark, tables_dir).edges.select("src", "dst", "weight", "relation")


def avg_older_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age of strictly older followers per member, one value per link."""
    g = member_graph(spark, tables_dir)
    msgs = g.aggregate_messages(F.col("src_age"), F.avg,
                                where=F.col("src_age") > F.col("dst_age"), out="avg_age")
    return _named(msgs)


def inbound_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receiving member: sorted ``src--dst`` names and ``src--dstRole`` texts."""
    t = member_graph(spark, tables_dir).triplets(["name", "role"], last="src")
    src = text_or_null(F.col("src_name"))
    pairs = t.select(F.col("dst").alias("member_id"),
                     F.concat(src, F.lit("--"), text_or_null(F.col("dst_name"))).alias("n"),
                     F.concat(src, F.lit("--"), text_or_null(F.col("dst_role"))).alias("r"))
    return pairs.groupBy("member_id").agg(
        F.array_join(F.array_sort(F.collect_list("n")), "++").alias("names"),
        F.array_join(F.array_sort(F.collect_list("r")), "++").alias("roles"))


def oldest_follower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, the oldest member linking to it (ties to the smallest id), if any."""
    g = member_graph(spark, tables_dir)
    best = g.aggregate_messages(
        F.struct(F.col("src_age").alias("age"), (-F.col("src")).alias("neg_id")),
        F.max, where=F.col("src_age").isNotNull(), out="best")
    return (g.vertices.select("id").join(best, "id", "left")
            .select(F.col("id").alias("member_id"),
                    (-F.col("best.neg_id")).alias("follower_id"),
                    F.col("best.age").alias("follower_age")))


def neighbor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, the sorted ids linked to it in either direction."""
    return _named(member_graph(spark, tables_dir).neighbor_ids())


def shortest_distances(spark: SparkSession, tables_dir: str, source: int = 1000) -> DataFrame:
    """Weighted directed distance from ``source`` to every vertex."""
    return _named(distances(member_graph(spark, tables_dir), source))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest member_id of each vertex's component, direction ignored."""
    return _named(components(member_graph(spark, tables_dir)))


def valid_components_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Full-graph components of listed members, and the links among them."""
    g = member_graph(spark, tables_dir)
    labels = components(g)
    listed = g.subgraph(F.col("listed"))
    rows = labels.join(listed.vertices.select("id"), "id", "left_semi")
    return _named(rows), listed.edges


def valid_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components computed on the full graph, reported for listed members only."""
    return valid_components_graph(spark, tables_dir)[0]


def member_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence score of every vertex, high for those whom other influential members link to."""
    return _named(influence(member_graph(spark, tables_dir)))


def filled_member_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex's role; an unknown one is the commonest among its contacts, if any has one.

    Each link counts once, in either direction; ties go to the smallest role.
    """
    g = member_graph(spark, tables_dir)
    unknown = g.vertices.where(F.col("role").isNull()).select("id")
    known = g.vertices.where(F.col("role").isNotNull()).select(F.col("id").alias("other"), "role")
    contacts = g.edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))))
    counts = (contacts.join(shuffled_anew(unknown), "id", "left_semi").join(shuffled_anew(known), "other")
              .groupBy("id", "role").agg(F.count("*").alias("n")))
    common = counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), "role")).getField("role").alias("common"))
    filled = g.map_vertices(filled=F.lit(False)).join_vertices(common, role=F.col("common"), filled=F.lit(True))
    return _named(filled.vertices).select("member_id", "role", "filled")


def mutual_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between two members that a link in the opposite direction answers."""
    links = read_table(spark, tables_dir, "member_links").where(F.col("src") != F.col("dst"))
    g = Graph(links.select(F.col("src").alias("id")), links)
    return g.mask(g.reverse()).edges


def link_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link as "<name> is the <relation> of <name>"; ends without a record are John Doe."""
    def name(end: str) -> Column:
        return F.when(F.col(f"{end}_listed"), text_or_null(F.col(f"{end}_name"))).otherwise("John Doe")
    g = member_graph(spark, tables_dir)
    told = Graph(g.vertices.select("id", "name", "listed"), g.edges).map_triplets(sentence=F.concat(
        name("src"), F.lit(" is the "), F.col("relation"), F.lit(" of "), name("dst")))
    return told.edges.select("src", "dst", "sentence")


def member_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with the balance of the customer of the same number, 0 if there is none."""
    customers = read_table(spark, tables_dir, "customer").select(
        F.col("c_custkey").cast("long").alias("key"), F.col("c_acctbal").cast("double").alias("balance"), F.lit(True).alias("found"))
    matched = F.col("found").isNotNull()
    rich = member_graph(spark, tables_dir).outer_join_vertices(customers, lambda _: [
        F.col("name"), matched.alias("matched"), F.when(matched, F.col("balance")).otherwise(0.0).alias("balance")], key="key")
    return _named(rich.vertices)


# Equivalent SQL ----------------------------------------------------------------

_GRAPH = """v AS (
    SELECT DISTINCT member_id, name, age, role, true AS listed FROM members
    UNION ALL
    SELECT DISTINCT x AS member_id, NULL, NULL::INTEGER, NULL, false
    FROM (SELECT src AS x FROM member_links UNION SELECT dst FROM member_links)
    WHERE x NOT IN (SELECT member_id FROM members)
),
e AS (SELECT * FROM member_links),
deg AS (
    SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
        SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e) GROUP BY id
),
vd AS (
    SELECT v.*, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree
    FROM v LEFT JOIN deg ON v.member_id = deg.id
)"""


def _g(body: str) -> str:
    return "WITH " + _GRAPH + "\n" + body


GRAPH_VERTICES_SQL = _g("SELECT member_id, name, age, role, listed FROM v")
GRAPH_TRIPLETS_SQL = _g("""SELECT e.src, e.dst, e.weight, e.relation, s.name AS src_name, s.age AS src_age,
       s.role AS src_role, d.name AS dst_name, d.age AS dst_age, d.role AS dst_role
FROM e JOIN v s ON e.src = s.member_id JOIN v d ON e.dst = d.member_id""")
GRAPH_COUNTS_SQL = _g("SELECT (SELECT count(*) FROM v)::BIGINT AS vertices, (SELECT count(*) FROM e)::BIGINT AS edges")
OLDER_MEMBERS_SQL = _g("SELECT member_id, name, age FROM v WHERE age > 30")
HEAVY_LINKS_SQL = _g("""SELECT e.src, e.dst, e.weight, s.name AS src_name, d.name AS dst_name
FROM e JOIN v s ON e.src = s.member_id JOIN v d ON e.dst = d.member_id WHERE e.weight > 5""")
MEMBER_DEGREES_SQL = _g("SELECT id AS member_id, in_degree, out_degree, in_degree + out_degree AS degree FROM deg")
MEMBER_OUT_DEGREES_SQL = _g("SELECT member_id, out_degree FROM vd")
BALANCED_MEMBERS_SQL = _g("SELECT member_id, in_degree, out_degree FROM vd WHERE in_degree = out_degree")
TAGGED_MEMBER_NAMES_SQL = _g("""SELECT member_id,
       CASE WHEN in_degree > 0 THEN coalesce(name, 'null') || '--' || in_degree ELSE name END AS name, age, role
FROM vd""")
MAX_DEGREE_SQL = _g("""SELECT * FROM (
  (SELECT 'in' AS direction, id AS member_id, in_degree AS degree FROM deg ORDER BY in_degree DESC, id LIMIT 1)
  UNION ALL
  (SELECT 'out', id, out_degree FROM deg ORDER BY out_degree DESC, id LIMIT 1)
  UNION ALL
  (SELECT 'total', id, in_degree + out_degree FROM deg ORDER BY in_degree + out_degree DESC, id LIMIT 1))""")
SHIFTED_MEMBER_AGES_SQL = _g("SELECT member_id, name, age + 10 AS age FROM v")
DOUBLED_LINK_WEIGHTS_SQL = "SELECT src, dst, weight * 2 AS weight, relation FROM member_links"
LINK_RELATION_LABELS_SQL = "SELECT src, dst, weight, relation || 'role' AS label FROM member_links"
REVERSED_LINKS_SQL = "SELECT dst AS src, src AS dst, weight, relation FROM member_links"
ADULT_SUBGRAPH_SQL = _g("""SELECT e.* FROM e
WHERE e.src IN (SELECT member_id FROM v WHERE age >= 30) AND e.dst IN (SELECT member_id FROM v WHERE age >= 30)""")
AVG_OLDER_FOLLOWERS_SQL = _g("""SELECT e.dst AS member_id, avg(s.age) AS avg_age
FROM e JOIN v s ON e.src = s.member_id JOIN v d ON e.dst = d.member_id
WHERE s.age > d.age GROUP BY e.dst""")
INBOUND_LABELS_SQL = _g("""SELECT e.dst AS member_id,
       string_agg(coalesce(s.name, 'null') || '--' || coalesce(d.name, 'null'), '++'
                  ORDER BY coalesce(s.name, 'null') || '--' || coalesce(d.name, 'null')) AS names,
       string_agg(coalesce(s.name, 'null') || '--' || coalesce(d.role, 'null'), '++'
                  ORDER BY coalesce(s.name, 'null') || '--' || coalesce(d.role, 'null')) AS roles
FROM e JOIN v s ON e.src = s.member_id JOIN v d ON e.dst = d.member_id GROUP BY e.dst""")
OLDEST_FOLLOWER_SQL = _g("""SELECT v.member_id, f.follower_id, f.follower_age FROM v LEFT JOIN (
    SELECT dst, arg_max(src, (s.age, -src)) AS follower_id, max(s.age) AS follower_age
    FROM e JOIN v s ON e.src = s.member_id WHERE s.age IS NOT NULL GROUP BY dst) f ON v.member_id = f.dst""")
NEIGHBOR_IDS_SQL = _g("""SELECT v.member_id, coalesce(n.neighbors, []::BIGINT[]) AS neighbors FROM v LEFT JOIN (
    SELECT id, list(nb ORDER BY nb) AS neighbors FROM (
        SELECT src AS id, dst AS nb FROM e UNION ALL SELECT dst, src FROM e) GROUP BY id) n
ON v.member_id = n.id""")
SHORTEST_DISTANCES_SQL = _g("""
, paths AS (
    WITH RECURSIVE walk(id, dist) USING KEY (id) AS (
        SELECT 1000::BIGINT, 0.0::DOUBLE FROM v WHERE member_id = 1000
        UNION
        SELECT e.dst, min(walk.dist + e.weight) FROM walk JOIN e ON e.src = walk.id
        LEFT JOIN recurring.walk AS known ON known.id = e.dst
        WHERE e.weight IS NOT NULL
        GROUP BY e.dst, known.dist
        HAVING known.dist IS NULL OR min(walk.dist + e.weight) < known.dist
    )
    SELECT * FROM walk
)
SELECT v.member_id, coalesce(paths.dist, 'Infinity'::DOUBLE) AS distance FROM v LEFT JOIN paths ON v.member_id = paths.id""").replace("\n\n, paths", ",\npaths")
CONNECTED_COMPONENTS_SQL = _g("""
, und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
comp AS (
    WITH RECURSIVE lab(id, c) USING KEY (id) AS (
        SELECT member_id, member_id FROM v
        UNION
        SELECT und.a, min(lab.c) FROM lab JOIN und ON und.b = lab.id
        JOIN recurring.lab AS cur ON cur.id = und.a
        GROUP BY und.a, cur.c HAVING min(lab.c) < cur.c
    )
    SELECT * FROM lab
)
SELECT id AS member_id, c AS component FROM comp""").replace("\n\n, und", ",\nund")
VALID_COMPONENTS_SQL = CONNECTED_COMPONENTS_SQL + "\nWHERE id IN (SELECT member_id FROM members)"

FILLED_MEMBER_ROLES_SQL = _g("""SELECT v.member_id, coalesce(v.role, c.role) AS role, v.role IS NULL AND c.role IS NOT NULL AS filled
FROM v LEFT JOIN (
    SELECT id, arg_min(role, (-n, role)) AS role FROM (
        SELECT x.id, o.role, count(*) AS n
        FROM (SELECT src AS id, dst AS other FROM e UNION ALL SELECT dst, src FROM e) x
        JOIN v o ON o.member_id = x.other WHERE o.role IS NOT NULL GROUP BY x.id, o.role)
    GROUP BY id) c ON v.member_id = c.id""")

MUTUAL_LINKS_SQL = """SELECT * FROM member_links a WHERE src <> dst
AND EXISTS (SELECT 1 FROM member_links b WHERE b.src = a.dst AND b.dst = a.src)"""

LINK_SENTENCES_SQL = _g("""SELECT e.src, e.dst,
       CASE WHEN s.listed THEN coalesce(s.name, 'null') ELSE 'John Doe' END || ' is the ' || e.relation || ' of '
       || CASE WHEN d.listed THEN coalesce(d.name, 'null') ELSE 'John Doe' END AS sentence
FROM e JOIN v s ON e.src = s.member_id JOIN v d ON e.dst = d.member_id""")

MEMBER_BALANCES_SQL = _g("""SELECT v.member_id, v.name, c_custkey IS NOT NULL AS matched,
       CASE WHEN c_custkey IS NULL THEN 0 ELSE c_acctbal END::DOUBLE AS balance
FROM v LEFT JOIN customer ON c_custkey = v.member_id""")
