"""Asset inventory jobs: matching, upserting and searching asset records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import relational as rel
from fleetlens.session import read_table
from fleetlens.sources.json import conformed, read_json


def asset_update_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update with the base records of the same ip (base columns prefixed)."""
    return rel.match_updates(read_table(spark, tables_dir, "asset_ips"),
                             read_table(spark, tables_dir, "asset_ip_updates"), "ip")


def upsert_assets(base: DataFrame, updates: DataFrame) -> DataFrame:
    """One current record per ip: latest updated_at, an update winning ties."""
    return rel.latest_per_key(base, updates.select(*base.columns), "ip", "updated_at")


def asset_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset inventory after applying the update batch."""
    return upsert_assets(read_table(spark, tables_dir, "asset_ips"),
                         read_table(spark, tables_dir, "asset_ip_updates"))


#: An asset record as the JSON files hold it.
ASSET_SCHEMA = "ip string, hostname string, owner string, os string, tags array<string>, updated_at timestamp_ntz"


def field_changes(old: DataFrame, new: DataFrame, key: str = "ip", order_col: str = "updated_at") -> DataFrame:
    """``(key, field, old_value, new_value)`` for each field that the newest new record changes.

    Of several records of a key the latest counts, and a new one only if it is
    not earlier than the old one. Values are compared in their own types, null
    being equal to null alone, and returned as text. Both sides are reduced to
    one record per key before they are shuffled, once, together.
    """
    fields = [c for c in old.columns if c not in (key, order_col)]
    record = F.struct(order_col, *fields)
    sides = (old.select(key, record.alias("old"), F.lit(None).cast(old.select(record).schema[0].dataType).alias("new"))
             .unionByName(new.select(key, F.lit(None).cast(new.select(record).schema[0].dataType).alias("old"), record.alias("new")))
             .where(F.col(key).isNotNull()))
    latest = sides.groupBy(key).agg(*[F.max_by(side, f"{side}.{order_col}").alias(side) for side in ("old", "new")])
    late = F.col(f"new.{order_col}") < F.col(f"old.{order_col}")
    changes = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").cast("string").alias("old_value"),
                                 F.col(f"new.{f}").cast("string").alias("new_value"),
                                 (~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}"))).alias("changed")) for f in fields])
    return (latest.where(F.col("new").isNotNull() & ~F.coalesce(late, F.lit(False)))
            .select(key, F.inline(changes)).where("changed").drop("changed"))


def asset_changes(spark: SparkSession, assets_path: str, updates_path: str, schema: str | None = None) -> DataFrame:
    """What a batch of asset updates changes, field by field, both read from JSON lines.

    The files' schemas are inferred unless one is given.
    """
    old, new = (conformed(read_json(spark, path, schema), ASSET_SCHEMA) for path in (assets_path, updates_path))
    return field_changes(old, new)


def asset_text_search(spark: SparkSession, tables_dir: str, needle: str = "dor") -> DataFrame:
    """Asset rows whose rendered text contains ``needle`` anywhere."""
    return rel.search_rows(read_table(spark, tables_dir, "asset_ips"), needle)


ASSET_UPDATE_MATCH_SQL = """
SELECT b.ip AS base_ip, b.hostname AS base_hostname, b.owner AS base_owner, b.os AS base_os,
       b.tags AS base_tags, b.updated_at AS base_updated_at, u.*
FROM asset_ips b RIGHT JOIN asset_ip_updates u ON b.ip = u.ip"""

# Ties beyond (updated_at, source) may pick any row, so the equivalent SQL is
# only exact where those are unique, which the tests check.
ASSET_UPSERT_SQL = """
WITH both_rows AS (
    SELECT *, 'base' AS source, 0 AS r FROM asset_ips WHERE ip IS NOT NULL
    UNION ALL
    SELECT *, 'update' AS source, 1 AS r FROM asset_ip_updates WHERE ip IS NOT NULL
)
SELECT ip, hostname, owner, os, tags, updated_at, source
FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY updated_at DESC, r DESC) AS rn FROM both_rows)
WHERE rn = 1"""
