"""Word counts over a stream of text lines.

The source is a folder that keeps receiving files (Parquet with
``received_at timestamp, value string`` rows, or plain text). A query's
progress lives in its checkpoint folder, so a restart picks up the files
not yet processed and never counts a file twice. Sinks are written with
``foreachBatch`` into Parquet, keyed by batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.aggregations import words

FEED_SCHEMA = "received_at timestamp_ntz, value string"


def read_line_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                     schema: str = FEED_SCHEMA, files_per_batch: int | None = None,
                     text: bool = False, arrival_col: str | None = None) -> DataFrame:
    """A streaming DataFrame of the files under ``source_dir`` matching ``pattern``.

    With ``arrival_col`` every row also carries the time at which its batch
    was received.
    """
    reader = spark.readStream.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(source_dir) if text else reader.schema(schema).parquet(source_dir)
    return lines.withColumn(arrival_col, F.current_timestamp()) if arrival_col else lines


def running_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running count per exact token (JVM space-split rules)."""
    return words(lines.select(col), col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def windowed_counts(lines: DataFrame, time_col: str, duration: str, slide: str | None = None,
                    col: str = "value", watermark: str | None = None) -> DataFrame:
    """Counts per (window, token) of ``time_col``; windows aligned to the epoch.

    Rows without a time are dropped. With ``watermark`` (e.g. '1 minute'),
    rows later than that behind the newest time seen are discarded and the
    state of closed windows is freed; the time column is then read as a
    session-time-zone timestamp, which a watermark requires.
    """
    t = F.col(time_col)
    if watermark:
        lines = lines.withColumn(time_col, t.cast("timestamp")).withWatermark(time_col, watermark)
    rows = words(lines.where(F.col(time_col).isNotNull()).select(time_col, col), col)
    w = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    out_type = "timestamp_ntz" if watermark else None
    counts = rows.groupBy(w.alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))

    def bound(name: str) -> F.Column:
        c = F.col(f"window.{name}")
        return c.cast(out_type) if out_type else c
    return counts.select(bound("start").alias("window_start"), bound("end").alias("window_end"),
                         "word", "count")


def write_batches(result: DataFrame, out_dir: str, checkpoint_dir: str, mode: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start ``result`` writing each batch to ``out_dir/batch=<id>``.

    ``mode`` is 'complete' (each batch holds the whole result), 'update'
    (only rows changed in the batch) or 'append' (only final rows). With
    ``available_now`` the query processes what has arrived and stops.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (result.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_complete(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of the newest batch of a complete-mode sink."""
    df = spark.read.parquet(out_dir)
    last = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == last).drop("batch")


def last_update_per_key(spark: SparkSession, out_dir: str, key: str, value: str) -> DataFrame:
    """For an update-mode sink, the most recently emitted value per key."""
    df = spark.read.parquet(out_dir)
    return df.groupBy(key).agg(F.max_by(value, "batch").alias(value))


def all_appended(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row an append-mode sink has emitted."""
    return spark.read.parquet(out_dir).drop("batch")
