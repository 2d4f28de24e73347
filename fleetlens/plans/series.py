"""Windowed series jobs: site moving averages and device trailing sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.windows import moving_stats, trailing_sum
from fleetlens.session import read_table


def site_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred three-row mean and frame size of daily users per site."""
    daily = read_table(spark, tables_dir, "site_daily")
    return moving_stats(daily, ["site"], [F.col("day"), F.col("user_cnt").asc_nulls_first()],
                        "user_cnt", 1, 1)


def device_trailing_sum(spark: SparkSession, tables_dir: str, seconds: int = 3) -> DataFrame:
    """Per device event, the device's event count over the trailing ``seconds``."""
    events = read_table(spark, tables_dir, "device_events")
    return trailing_sum(events, "udid", "time", "count", seconds).select(
        "udid", "time", "count", F.col("trailing_sum").cast("long"))


SITE_MOVING_AVERAGE_SQL = """
SELECT site, day, user_cnt,
       avg(user_cnt) OVER w AS moving_avg, count(*) OVER w AS moving_count
FROM site_daily
WINDOW w AS (PARTITION BY site ORDER BY day, user_cnt NULLS FIRST ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""

DEVICE_TRAILING_SUM_SQL = """
SELECT e.udid, e.time, e.count,
       (SELECT sum(x.count) FROM device_events x WHERE x.udid = e.udid AND x.time BETWEEN e.time - 2 AND e.time)::BIGINT
       AS trailing_sum
FROM device_events e"""
