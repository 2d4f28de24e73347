"""Streaming jobs run over the tables folder as a file source.

Each job streams its table's Parquet file from the tables folder, runs
until everything that has arrived is processed (``availableNow``), and
returns what its sink holds. Checkpoints and sinks go to fresh folders
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import new_shared_path
from fleetlens.streaming import lifecycle as life
from fleetlens.streaming import word_counts as wc

#: A glob, so that a single file and a folder of files are both read.
FEED_FILES = "feed_lines.parque[t]"


def _run(result: DataFrame, spark: SparkSession, mode: str) -> str:
    out = new_shared_path(spark, "stream-out")
    q = wc.write_batches(result, out, new_shared_path(spark, "stream-checkpoint"), mode)
    q.awaitTermination()
    return out


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wc.read_line_stream(spark, f"{tables_dir.rstrip('/')}/{FEED_FILES}")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts, the complete table emitted each batch; the last one."""
    out = _run(wc.running_counts(_feed(spark, tables_dir)), spark, "complete")
    return wc.latest_complete(spark, out)


def running_word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts emitting changed words; the last count per word."""
    out = _run(wc.running_counts(_feed(spark, tables_dir)), spark, "update")
    return wc.last_update_per_key(spark, out, "word", "count")


def tumbling_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second window of arrival time."""
    out = _run(wc.windowed_counts(_feed(spark, tables_dir), "received_at", "10 seconds"),
               spark, "complete")
    return wc.latest_complete(spark, out)


def sliding_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in 20-second windows sliding every 5 seconds."""
    out = _run(wc.windowed_counts(_feed(spark, tables_dir), "received_at", "20 seconds",
                                  "5 seconds"), spark, "complete")
    return wc.latest_complete(spark, out)


def arrival_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-second window of the moment each line was received.

    Every batch emits the full result in window order; the last one is returned.
    """
    lines = wc.read_line_stream(spark, f"{tables_dir.rstrip('/')}/{FEED_FILES}", arrival_col="arrived_at")
    counts = wc.windowed_counts(lines, "arrived_at", "10 seconds").orderBy("window_start", "word")
    return wc.latest_complete(spark, _run(counts, spark, "complete")).orderBy("window_start", "word")


def watermarked_word_count(spark: SparkSession, tables_dir: str, delay: str = "1 minute") -> DataFrame:
    """10-second window counts that drop lines later than ``delay`` and free closed windows.

    Append mode emits a window once the watermark passes its end; windows
    still open when the input runs out stay unemitted.
    """
    counts = wc.windowed_counts(_feed(spark, tables_dir), "received_at", "10 seconds",
                                watermark=delay)
    return wc.all_appended(spark, _run(counts, spark, "append"))


def app_lifecycle_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lifecycle table upserted from the log table read as a file stream."""
    root = new_shared_path(spark, "lifecycle-table")
    lines = life.read_log_stream(spark, f"{tables_dir.rstrip('/')}/device_log_lines.parque[t]")
    q = life.start_lifecycle_stream(lines, root, new_shared_path(spark, "lifecycle-checkpoint"))
    q.awaitTermination()
    return life.lifecycle_table(spark, root)


WINDOW_WORDS = """words AS (
    SELECT received_at, unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []
                       ELSE string_split(rtrim(value, ' '), ' ') END) AS word
    FROM feed_lines WHERE received_at IS NOT NULL
)"""

TUMBLING_WORD_COUNT_SQL = "WITH " + WINDOW_WORDS + """
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
       time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS window_end, word,
       count(*)::BIGINT AS count
FROM words GROUP BY ALL"""

SLIDING_WORD_COUNT_SQL = "WITH " + WINDOW_WORDS + """,
starts AS (
    SELECT word, time_bucket(INTERVAL 5 SECOND, received_at) - INTERVAL (5 * k) SECOND AS window_start
    FROM words, range(4) t(k)
)
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, word, count(*)::BIGINT AS count
FROM starts GROUP BY ALL"""
