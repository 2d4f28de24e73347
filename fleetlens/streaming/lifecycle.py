"""The app-lifecycle table kept current from arriving log files.

Each micro-batch adds the lifecycle rows of its new lines, one per identity,
to a Parquet table. Reading the table takes the maximum of each time per
identity. So a batch costs what it adds, and because maxima are kept, a batch
replayed after a crash changes nothing. ``compacted`` writes the merged rows
as a new table when many small batches have piled up. No aggregation state is
kept in the stream itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators import telemetry as tel

LOG_SCHEMA = "file_name string, line_no long, value string"


def read_log_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                    files_per_batch: int | None = None, text: bool = False) -> DataFrame:
    """New log rows (Parquet ``file_name, line_no, value``) or raw text lines."""
    reader = spark.readStream.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if text:
        return reader.option("recursiveFileLookup", "true").text(source_dir)
    return reader.schema(LOG_SCHEMA).parquet(source_dir)


def start_lifecycle_stream(lines: DataFrame, table_root: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start adding every micro-batch of ``lines`` to the table at ``table_root``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        tel.app_lifecycle(batch).write.mode("append").parquet(table_root)

    writer = (lines.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(add))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def lifecycle_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current lifecycle table: one row per identity."""
    return tel.latest_times(spark.read.parquet(table_root))


def compacted(spark: SparkSession, table_root: str, new_root: str) -> None:
    """Write the current table to a new folder, where a stream started on it may go on."""
    lifecycle_table(spark, table_root).write.mode("errorifexists").parquet(new_root)
