"""JSON-lines files: one object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Times are written in full; Spark's default would cut them to milliseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json(df: DataFrame, path: str) -> None:
    """Write one object per row; null fields are left out."""
    (df.write.mode("errorifexists").option("timestampNTZFormat", TIME_FORMAT)
     .option("timestampFormat", TIME_FORMAT + "XXX").json(path))


def read_json(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read JSON lines with the given schema, or one inferred from all lines.

    An inferred schema costs a pass over the files, holds only the fields that
    occur and leaves times as text.
    """
    reader = spark.read.option("timestampNTZFormat", TIME_FORMAT).option("timestampFormat", TIME_FORMAT + "XXX")
    return (reader.schema(schema) if schema else reader).json(path)


def conformed(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """The schema's columns in their types; a column that no object had is null."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in fields])
