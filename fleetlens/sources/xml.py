"""XML configuration files flattened into delimited bulk-load records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.text import write_tsv


def read_xml_rows(spark: SparkSession, path: str, row_tag: str, schema: str | None = None) -> DataFrame:
    """One row per ``row_tag`` element; attributes become ``_<name>`` columns."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


# Scheduler pool files: <allocations><pool name="..."><schedulingMode/>
# <weight/><minShare/></pool>...</allocations>.
POOL_SCHEMA = "_name string, schedulingMode string, weight string, minShare string"


def pool_table(spark: SparkSession, path: str) -> DataFrame:
    """Scheduler pools as ``(pool_name, scheduling_mode, weight, min_share)``.

    A missing child element gives null; numbers are parsed leniently.
    """
    pools = read_xml_rows(spark, path, "pool", POOL_SCHEMA)
    return pools.select(F.col("_name").alias("pool_name"),
                        F.trim("schedulingMode").alias("scheduling_mode"),
                        F.trim("weight").try_cast("int").alias("weight"),
                        F.trim("minShare").try_cast("int").alias("min_share"))


def write_bulk_records(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write headerless tab-separated records for a bulk loader."""
    write_tsv(df, path, single_file)


def write_pool_file(pools: DataFrame, path: str) -> None:
    """Write ``(pool_name, scheduling_mode, weight, min_share)`` rows as pool XML."""
    (pools.select(F.col("pool_name").alias("_name"),
                  F.col("scheduling_mode").alias("schedulingMode"),
                  F.col("weight").cast("string").alias("weight"),
                  F.col("min_share").cast("string").alias("minShare"))
     .write.format("xml").option("rootTag", "allocations").option("rowTag", "pool")
     .mode("errorifexists").save(path))
