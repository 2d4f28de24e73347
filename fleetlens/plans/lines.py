"""Batch jobs over arriving text lines (``feed_lines``: received_at, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.aggregations import total_trimmed_length
from fleetlens.operators.aggregations import word_count as count_words
from fleetlens.session import read_table


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each exact space-separated token."""
    return count_words(read_table(spark, tables_dir, "feed_lines"), "value")


def trimmed_length_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total UTF-16 length of all lines after JVM trimming."""
    return total_trimmed_length(read_table(spark, tables_dir, "feed_lines"), "value")


# Tokens of a value split on single spaces, trailing spaces dropped: an
# all-space value has none, the empty value one empty token.
WORDS_CTE = """words AS (
    SELECT unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM feed_lines
)"""

WORD_COUNT_SQL = "WITH " + WORDS_CTE + "\nSELECT word, count(*)::BIGINT AS count FROM words GROUP BY word"

TRIMMED_LENGTH_TOTAL_SQL = r"""
WITH t AS (SELECT regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM feed_lines)
SELECT coalesce(sum(length(s) + length(regexp_replace(s, '[^\x{10000}-\x{10FFFF}]', '', 'g'))), 0)::BIGINT AS total
FROM t"""
