"""Plain edge-list text files: one ``src dst`` pair of decimal ids per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.graph import Graph


def write_edge_list(edges: DataFrame, path: str, comment: str = "# src dst",
                    src: str = "src", dst: str = "dst") -> None:
    """Write ``src dst`` lines (and one ``#`` comment line) as text part files."""
    spark = edges.sparkSession
    header = spark.createDataFrame([(comment,)], "value string")
    lines = edges.select(F.concat_ws(" ", F.col(src).cast("string"),
                                     F.col(dst).cast("string")).alias("value"))
    header.unionByName(lines).write.mode("errorifexists").text(path)


def write_names(vertices: DataFrame, path: str, id_col: str = "id", name_col: str = "name") -> None:
    """Write ``id,name`` lines of the vertices that have a name; line breaks in it become spaces."""
    (vertices.where(F.col(name_col).isNotNull())
     .select(F.concat(F.col(id_col).cast("string"), F.lit(","), F.translate(name_col, "\r\n", "  ")).alias("value"))
     .write.mode("errorifexists").text(path))


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """``(id, name)`` of ``id,name`` lines; a name is all text after the first comma.

    Of several names of an id the smallest is taken.
    """
    comma = F.instr("value", ",")
    lines = spark.read.text(path).where(comma > 0)
    return (lines.select(F.substring_index("value", ",", 1).try_cast("long").alias("id"),
                         F.expr("substring(value, instr(value, ',') + 1)").alias("name"))
            .where(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name")))


def read_edge_list(spark: SparkSession, path: str, names_path: str | None = None) -> Graph:
    """A graph from edge-list text: ``#`` lines skipped, fields split on whitespace.

    Vertices are the ids that appear on the lines; each line is one edge. With
    ``names_path`` they carry the names of that file, which adds no vertices.
    """
    lines = spark.read.text(path).where(~F.col("value").startswith("#"))
    parts = F.split(F.trim(F.col("value")), r"\s+")
    edges = (lines.select(F.get(parts, 0).try_cast("long").alias("src"),
                          F.get(parts, 1).try_cast("long").alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    if names_path:
        vertices = vertices.join(read_names(spark, names_path), "id", "left")
    return Graph(vertices, edges)
