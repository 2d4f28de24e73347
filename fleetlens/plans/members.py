"""First-look queries over the ``members`` table (member_id, name, age, role)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import text_or_null
from fleetlens.operators.aggregations import count_by
from fleetlens.session import read_table

SHARED_VIEW = "members_shared"


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def member_age_next_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member with age plus one (null stays null)."""
    m = members(spark, tables_dir)
    return m.select("member_id", "name", (F.col("age") + 1).alias("age_next"))


def member_age_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members strictly older than 21."""
    return members(spark, tables_dir).where(F.col("age") > 21)


def member_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per age; unknown age is a group."""
    return count_by(members(spark, tables_dir), "age")


def _teens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members(spark, tables_dir).where(F.col("age").between(13, 19))


def teen_member_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Name: <name>' for members aged 13 to 19."""
    return _teens(spark, tables_dir).select(
        "member_id", F.concat(F.lit("Name: "), text_or_null(F.col("name"))).alias("label"))


def teen_member_value_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and age as a name-to-text map for members aged 13 to 19."""
    return _teens(spark, tables_dir).select(
        "member_id",
        F.create_map(F.lit("name"), F.col("name"),
                     F.lit("age"), F.col("age").cast("string")).alias("fields"))


def share_view(df: DataFrame, name: str) -> None:
    """Publish ``df`` as a view every session of this application can read."""
    df.createOrReplaceGlobalTempView(name)


def shared_member_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members read back through a global view from a second session."""
    share_view(members(spark, tables_dir), SHARED_VIEW)
    other = spark.newSession()
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(f"SELECT * FROM {db}.{SHARED_VIEW}")


MEMBER_AGE_NEXT_YEAR_SQL = "SELECT member_id, name, age + 1 AS age_next FROM members"
MEMBER_AGE_FILTER_SQL = "SELECT * FROM members WHERE age > 21"
MEMBER_AGE_GROUPS_SQL = "SELECT age, count(*)::BIGINT AS count FROM members GROUP BY age"
TEEN_MEMBER_LABELS_SQL = """
SELECT member_id, 'Name: ' || coalesce(name, 'null') AS label FROM members WHERE age BETWEEN 13 AND 19"""
TEEN_MEMBER_VALUE_MAPS_SQL = """
SELECT member_id, MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS fields
FROM members WHERE age BETWEEN 13 AND 19"""
SHARED_MEMBER_VIEW_SQL = "SELECT * FROM members"
