"""Text-line aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import split_words, trim_controls, utf16_length


def words(df: DataFrame, col: str = "value", out: str = "word") -> DataFrame:
    """One row per space-separated token (JVM split rules), other columns kept."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(split_words(F.col(col))).alias(out))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences per exact token; partial counts are combined map-side."""
    return words(df.select(col), col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def total_trimmed_length(df: DataFrame, col: str = "value") -> DataFrame:
    """Sum of UTF-16 lengths after JVM trimming; 0 for no rows."""
    return df.agg(F.coalesce(F.sum(utf16_length(trim_controls(F.col(col)))),
                             F.lit(0)).cast("long").alias("total"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
