"""Line-oriented text sources and the tab-separated sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, skip_bad_files: bool = False,
               with_file_name: bool = True, line_sep: str | None = None) -> DataFrame:
    """Scan text (plain or gzip, by extension) as ``(file_name, value)``.

    ``path`` may be a folder or a glob such as ``logs/*/*.gz``. A gzip file
    cannot be split, so each is one task; plain text splits by block size.
    With ``skip_bad_files`` unreadable (corrupt) and vanished files are
    skipped instead of failing the job. By default a line ends at LF, CRLF
    or CR; ``line_sep="\n"`` splits at LF only and keeps a CR in the line.
    """
    reader = spark.read
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if skip_bad_files:
        reader = (reader.option("ignoreCorruptFiles", "true")
                  .option("ignoreMissingFiles", "true"))
    df = reader.text(path)
    if with_file_name:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def read_log_folder(spark: SparkSession, input_dir: str, skip_bad_files: bool = True,
                    pattern: str = "*/*.gz") -> DataFrame:
    """Collector log files under dated folders (``<input_dir>/YYYYMMDD/*.gz``)."""
    return read_lines(spark, f"{input_dir.rstrip('/')}/{pattern}", skip_bad_files)


def write_tsv(df: DataFrame, path: str, single_file: bool = True,
              mode: str = "errorifexists") -> None:
    """Write headerless tab-separated text.

    ``single_file`` gathers the result into one part file after all upstream
    work ran in parallel (a shuffle to one partition, not a coalesce, so the
    aggregation before it keeps its parallelism). For very large outputs pass
    ``single_file=False`` and let every task write its own part.
    The default mode refuses to overwrite an existing output.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).option("sep", "\t").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks.

    Unsplittable input (a few large gzip files, a small Parquet file with
    one row group) arrives in fewer partitions than there are cores, and the
    JSON parse after it would then run on a handful of tasks. A large, well
    split input already has enough partitions and passes through untouched,
    so this never adds a shuffle where the scan is already parallel.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the plan as it is.
        return df
    return df.repartition(target) if partitions < target else df


def read_delimited(spark: SparkSession, path: str, names: list[str], sep: str = ",",
                   types: dict[str, str] | None = None) -> DataFrame:
    """Split text lines on ``sep`` (no quoting) into named columns.

    Every field is read as text; columns named in ``types`` are then trimmed
    and cast leniently (a bad value becomes null). Extra fields are ignored,
    missing ones are null.
    """
    raw = (spark.read.option("sep", sep).option("quote", "").option("escape", "")
           .option("header", "false").schema(", ".join(f"`{n}` string" for n in names))
           .csv(path))
    types = types or {}
    return raw.select(*[F.trim(F.col(n)).try_cast(types[n]).alias(n) if n in types else F.col(n)
                        for n in names])
