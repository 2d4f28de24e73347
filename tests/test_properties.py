"""Property tests: JVM string rules against Python models, graph invariants."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.text import jvm_split, trim_controls, utf16_length
from fleetlens.operators.graph import Graph

CONTROL = "".join(chr(i) for i in range(0x21))
ALPHABET = st.sampled_from(["a", "B", " ", "\t", "\r", "\n", "\x00", "é", "😀", ","])
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(s, sep):
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(ALPHABET, max_size=10), min_size=1, max_size=40))
def test_string_rules_match_jvm_models(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", jvm_split(F.col("v"), "\t").alias("tab"),
                     jvm_split(F.col("v"), ",").alias("comma"),
                     trim_controls(F.col("v")).alias("trim"),
                     utf16_length(F.col("v")).alias("n")).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert list(r.tab) == java_split(v, "\t")
        assert list(r.comma) == java_split(v, ",")
        assert r.trim == v.strip(CONTROL)
        assert r.n == len(v.encode("utf-16-le")) // 2


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=60))
def test_degrees_sum_to_twice_the_edges(spark, edges):
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(i,) for i in range(13)], "id long")
    g = Graph.from_tables(v, e)
    d = g.degrees().agg(F.sum("in_degree"), F.sum("out_degree"), F.sum("degree")).first()
    n = len(edges)
    assert tuple(x or 0 for x in d) == (n, n, 2 * n)
    assert g.vertices.count() == 13
