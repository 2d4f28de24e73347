"""Moving windows over keyed series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def moving_stats(df: DataFrame, keys: list[str], order: list, col: str,
                 before: int = 1, after: int = 1) -> DataFrame:
    """Mean of non-null ``col`` and row count over a rows frame per key.

    The frame is ``before`` rows back to ``after`` rows ahead and shrinks at
    the ends of a key's series.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-before, after)
    return df.select("*", F.avg(col).over(w).alias("moving_avg"),
                     F.count(F.lit(1)).over(w).alias("moving_count"))


def trailing_sum(df: DataFrame, key: str, time_col: str, value_col: str,
                 seconds: int = 3, bucket_seconds: int = 3600,
                 out: str = "trailing_sum") -> DataFrame:
    """Per row, the key's sum of ``value_col`` over times in ``[t - seconds + 1, t]``.

    Rows of equal time are all in each other's frame. The work is split so
    that one very busy key does not end up in one task:

    1. values are summed per (key, time), combined map-side;
    2. those per-second sums are windowed per (key, time bucket). A sum
       whose time is within ``seconds - 1`` of the next bucket is copied
       into it as look-back context, so every frame is complete inside one
       bucket; copies are dropped after the window;
    3. the per-second result is joined back to the rows.
    """
    if seconds < 1:
        raise ValueError("seconds must be 1 or more")
    bucket_seconds = max(bucket_seconds, seconds)
    t = F.col(time_col)
    per_time = df.groupBy(key, time_col).agg(F.sum(value_col).alias("_s"))
    bucket = F.floor(t / bucket_seconds)
    near_end = (t - bucket * bucket_seconds) >= bucket_seconds - (seconds - 1)
    placed = per_time.select(
        key, time_col, "_s",
        F.explode(F.when(near_end, F.array(F.struct(bucket.alias("b"), F.lit(False).alias("copy")),
                                           F.struct((bucket + 1).alias("b"), F.lit(True).alias("copy"))))
                  .otherwise(F.array(F.struct(bucket.alias("b"), F.lit(False).alias("copy")))))
        .alias("_p"))
    w = (Window.partitionBy(key, F.col("_p.b")).orderBy(time_col)
         .rangeBetween(-(seconds - 1), 0))
    sums = (placed.select(key, time_col, F.col("_p.copy").alias("_copy"),
                          F.sum("_s").over(w).alias(out))
            .where(~F.col("_copy")).drop("_copy"))
    return df.join(sums, [key, time_col], "left")
