"""Yearly name-count files: ``names/<region>/yobYYYY.txt`` lines ``name,sex,count``.

The ``name_files`` table holds one row per file line with its file name;
``read_name_files`` reads the same layout straight from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import jvm_split, trim_controls
from fleetlens.operators.telemetry import top_by
from fleetlens.session import read_table
from fleetlens.sources.text import read_lines


def name_rows(files: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """``(birth, name, sex, count)`` text rows; lines with under 3 fields are skipped.

    ``birth`` is the 4 characters before ``.txt`` in the file name; count is
    kept exactly as read (a CR line end stays).
    """
    parts = jvm_split(F.col(line_col), ",")
    return (files.select(F.substring(F.col(file_col), -8, 4).alias("birth"), parts.alias("_p"))
            .where(F.size("_p") >= 3)
            .select("birth", F.get("_p", 0).alias("name"), F.get("_p", 1).alias("sex"),
                    F.get("_p", 2).alias("count")))


def read_name_files(spark: SparkSession, glob: str) -> DataFrame:
    """Read every yearly file matching ``glob`` (e.g. ``names/*/yob*.txt``) as rows.

    Lines end at LF only, so a CR before it stays in the count text.
    """
    lines = read_lines(spark, glob, line_sep="\n").withColumnRenamed("value", "line")
    return name_rows(lines)


def count_value(c="count") -> F.Column:
    """A count read as a decimal number, trimmed of characters up to U+0020, else null."""
    text = trim_controls(F.col(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def name_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed line tagged with its birth year."""
    return name_rows(read_table(spark, tables_dir, "name_files"))


def birth_count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all counts (null if none is numeric)."""
    return name_file_rows(spark, tables_dir).agg(F.sum(count_value()).alias("total"))


def births_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of counts per birth year, over all regions."""
    return (name_file_rows(spark, tables_dir).groupBy("birth")
            .agg(F.sum(count_value()).alias("total")))


def births_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of counts per sex code."""
    return (name_file_rows(spark, tables_dir).groupBy("sex")
            .agg(F.sum(count_value()).alias("total")))


def top_names(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` (sex, name) pairs with the largest total, ties by sex then name."""
    totals = (name_file_rows(spark, tables_dir).groupBy("sex", "name")
              .agg(F.sum(count_value()).alias("total"))
              .where(F.col("total").isNotNull()))
    return top_by(totals, "total", k, ("sex", "name")).select(
        F.col("rank").cast("int"), "sex", "name", "total")


_ROWS = r"""rows_ AS (
    SELECT substr(file_name, length(file_name) - 7, 4) AS birth, p[1] AS name, p[2] AS sex, p[3] AS count
    FROM (SELECT file_name, string_split(regexp_replace(line, ',+$', ''), ',') AS p,
                 regexp_replace(line, ',+$', '') AS stripped FROM name_files)
    WHERE len(p) >= 3 AND stripped <> ''
),
vals AS (
    SELECT *, TRY_CAST(regexp_replace(count, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS v FROM rows_
)"""

NAME_FILE_ROWS_SQL = "WITH " + _ROWS + "\nSELECT birth, name, sex, count FROM rows_"
BIRTH_COUNT_TOTAL_SQL = "WITH " + _ROWS + "\nSELECT sum(v) AS total FROM vals"
BIRTHS_BY_YEAR_SQL = "WITH " + _ROWS + "\nSELECT birth, sum(v) AS total FROM vals GROUP BY birth"
BIRTHS_BY_SEX_SQL = "WITH " + _ROWS + "\nSELECT sex, sum(v) AS total FROM vals GROUP BY sex"
TOP_NAMES_SQL = "WITH " + _ROWS + """,
totals AS (SELECT sex, name, sum(v) AS total FROM vals GROUP BY sex, name HAVING sum(v) IS NOT NULL)
SELECT (row_number() OVER (ORDER BY total DESC, sex, name))::INTEGER AS rank, sex, name, total
FROM totals ORDER BY rank LIMIT 20"""
