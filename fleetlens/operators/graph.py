"""Directed property multigraphs as a pair of DataFrames.

``vertices`` has one row per ``id`` plus attribute columns; ``edges`` has
``src``, ``dst`` and attribute columns. Parallel edges and self-loops are
kept. Every operator is a plain DataFrame plan (joins and grouped
aggregates), so Spark partitions, shuffles and, with AQE, splits skewed
join keys such as high in-degree vertices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffled_anew(df: DataFrame) -> DataFrame:
    """The same rows, of which Spark no longer knows how they are partitioned.

    A join shuffles such a side itself, and only joins with two shuffled sides
    can split the rows of a hot key, such as the edges of a vertex that a
    large share of them names. A one-row generator does it without a copy.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


class Graph:
    """An immutable (vertices, edges) pair."""

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        self.vertices = vertices
        self.edges = edges

    @classmethod
    def from_tables(cls, vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                    src_col: str = "src", dst_col: str = "dst",
                    listed_col: str | None = "listed") -> Graph:
        """Build a graph; an edge endpoint without a vertex row gets null attributes.

        Rows sharing an id are copies and collapse to one (deduplicating on
        the id alone also partitions the vertices the way later joins on the
        id need them). With ``listed_col`` a boolean column tells real rows
        from placeholders.
        """
        v = vertices.withColumnRenamed(id_col, "id").dropDuplicates(["id"])
        e = edges.withColumnRenamed(src_col, "src").withColumnRenamed(dst_col, "dst")
        ends = (e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
                .join(v.select("id"), "id", "left_anti"))
        attrs = [c for c in v.columns if c != "id"]
        missing = ends.select("id", *[F.lit(None).cast(v.schema[c].dataType).alias(c)
                                      for c in attrs])
        if listed_col:
            v = v.withColumn(listed_col, F.lit(True))
            missing = missing.withColumn(listed_col, F.lit(False))
        return cls(v.unionByName(missing), e)

    # structure ----------------------------------------------------------

    def _ends(self, name: str, attrs: list[str] | tuple[str, ...] = ()) -> DataFrame:
        """The vertices as one end of an edge: ``name`` and ``<name>_<attribute>`` columns."""
        return shuffled_anew(self.vertices.select(
            F.col("id").alias(name), *[F.col(a).alias(f"{name}_{a}") for a in attrs]))

    def triplets(self, attrs: list[str] | None = None, last: str = "dst") -> DataFrame:
        """Each edge with the attributes of both ends as ``src_<a>`` and ``dst_<a>``.

        ``last`` is the end joined last. Rows grouped by an end afterwards
        should have the other end there, so that the grouping shuffles sums
        and not edges.
        """
        attrs = attrs if attrs is not None else [c for c in self.vertices.columns if c != "id"]
        edges = self.edges
        for end in ("src", "dst") if last == "dst" else ("dst", "src"):
            edges = edges.join(self._ends(end, attrs), end, "left")
        return edges

    def counts(self) -> DataFrame:
        """One row: numbers of vertices and edges, in one aggregate."""
        tagged = (self.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
                  .unionByName(self.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
        return tagged.agg(F.sum("v").cast("long").alias("vertices"),
                          F.sum("e").cast("long").alias("edges"))

    def degrees(self) -> DataFrame:
        """``(id, in_degree, out_degree, degree)`` for vertices with an edge.

        Both ends of every edge are counted in one pass and one shuffle; a
        self-loop adds one to each direction and two to the total.
        """
        ends = self.edges.select(F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
        d = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                   F.sum("o").cast("long").alias("out_degree"))
        return d.withColumn("degree", F.col("in_degree") + F.col("out_degree"))

    def with_degrees(self) -> DataFrame:
        """Every vertex with in- and out-degree, 0 when it has no edge."""
        d = self.degrees().drop("degree")
        return (self.vertices.join(d, "id", "left")
                .withColumn("in_degree", F.coalesce("in_degree", F.lit(0).cast("long")))
                .withColumn("out_degree", F.coalesce("out_degree", F.lit(0).cast("long"))))

    def max_degrees(self) -> DataFrame:
        """``(direction, id, degree)`` for 'in', 'out' and 'total'; ties to the smallest id.

        Three maxima of one aggregate over the degree table, no sort.
        """
        d = self.degrees()

        def best(c: str) -> Column:
            return F.max(F.struct(F.col(c).alias("deg"), (-F.col("id")).alias("neg_id")))
        agg = d.agg(best("in_degree").alias("i"), best("out_degree").alias("o"),
                    best("degree").alias("t"))

        def row(name: str, c: str) -> Column:
            return F.struct(F.lit(name).alias("direction"),
                            (-F.col(c).getField("neg_id")).alias("id"),
                            F.col(c).getField("deg").alias("degree"))
        return agg.select(F.inline(F.array(row("in", "i"), row("out", "o"), row("total", "t"))))

    def reverse(self) -> Graph:
        """Every edge flipped."""
        cols = [F.col("dst").alias("src"), F.col("src").alias("dst")]
        others = [c for c in self.edges.columns if c not in ("src", "dst")]
        return Graph(self.vertices, self.edges.select(*cols, *others))

    def subgraph(self, vertex_pred: Column | None = None,
                 edge_pred: Column | None = None) -> Graph:
        """Matching vertices, and matching edges whose two ends are both kept."""
        v = self.vertices.where(vertex_pred) if vertex_pred is not None else self.vertices
        e = self.edges.where(edge_pred) if edge_pred is not None else self.edges
        kept = Graph(v, e)
        e = e.join(kept._ends("src"), "src", "left_semi").join(kept._ends("dst"), "dst", "left_semi")
        return Graph(v, e.select(*self.edges.columns))

    def mask(self, other: Graph) -> Graph:
        """Keep the vertices and (src, dst) edges also present in ``other``."""
        v = self.vertices.join(other.vertices.select("id"), "id", "left_semi")
        e = self.edges.join(other.edges.select("src", "dst").distinct(), ["src", "dst"],
                            "left_semi")
        return Graph(v, e.select(*self.edges.columns))

    def map_vertices(self, **cols: Column) -> Graph:
        return Graph(self.vertices.withColumns(cols), self.edges)

    def map_edges(self, **cols: Column) -> Graph:
        return Graph(self.vertices, self.edges.withColumns(cols))

    def map_triplets(self, **cols: Column) -> Graph:
        """Rewrite edge attributes with both endpoints' attributes in scope.

        ``cols`` are expressions over triplet columns (``src_<a>``, ``dst_<a>``
        and the edge's own columns); the vertex set is unchanged.
        """
        t = self.triplets()
        keep = [c for c in self.edges.columns if c not in cols]
        return Graph(self.vertices, t.select(*keep, *[e.alias(n) for n, e in cols.items()]))

    def join_vertices(self, table: DataFrame, key: str = "id", **cols: Column) -> Graph:
        """Merge attributes from ``table`` into matched vertices; others stay as they are.

        ``cols`` maps attribute names to expressions over the vertex and
        table columns; no vertex is added or removed. ``table`` is expected to
        have at most one row per key.
        """
        t = table.withColumnRenamed(key, "id").withColumn("_matched", F.lit(True))
        joined = self.vertices.join(t.select("id", "_matched", *[c for c in t.columns
                                                                 if c not in ("id", "_matched")
                                                                 and c not in self.vertices.columns]),
                                    "id", "left")
        out = []
        for c in self.vertices.columns:
            if c in cols:
                out.append(F.when(F.col("_matched"), cols[c]).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        return Graph(joined.select(*out), self.edges)

    def outer_join_vertices(self, table: DataFrame, build: Callable[[DataFrame], list[Column]],
                            key: str = "id") -> Graph:
        """Rewrite every vertex from an optional match in ``table`` (left join)."""
        t = table.withColumnRenamed(key, "id")
        joined = self.vertices.join(t, "id", "left")
        return Graph(joined.select("id", *build(joined)), self.edges)

    # messages -----------------------------------------------------------

    def aggregate_messages(self, message: Column, agg: Callable[[Column], Column],
                           where: Column | None = None, to: str = "dst",
                           out: str = "msg") -> DataFrame:
        """Send ``message`` (an expression over triplet columns) along each edge.

        Qualifying edges (``where``) deliver to ``to`` ('dst' or 'src'); the
        messages of a recipient are merged with ``agg``. Only recipients
        appear. Built-in aggregates are combined map-side before the shuffle.
        """
        t = self.triplets(last="src" if to == "dst" else "dst")
        if where is not None:
            t = t.where(where)
        return (t.select(F.col(to).alias("id"), message.alias("_m"))
                .groupBy("id").agg(agg(F.col("_m")).alias(out)))

    def neighbor_ids(self) -> DataFrame:
        """Per vertex, the sorted ids at the other end of its edges (both directions).

        Parallel edges repeat ids and a self-loop lists the vertex twice;
        a vertex without edges gets an empty list.
        """
        pairs = self.edges.select(F.inline(F.array(
            F.struct(F.col("src").alias("id"), F.col("dst").alias("n")),
            F.struct(F.col("dst").alias("id"), F.col("src").alias("n")))))
        lists = pairs.groupBy("id").agg(F.array_sort(F.collect_list("n")).alias("neighbors"))
        return (self.vertices.select("id").join(lists, "id", "left")
                .select("id", F.coalesce("neighbors", F.array().cast("array<long>"))
                        .alias("neighbors")))
