"""Telemetry jobs: lifecycle, inventory, firmware and collector reports.

Every job reads the ``device_log_lines`` table ``(file_name, line_no,
value)``, one row per collector log line, or the gzip log folders it was
loaded from (``run_*`` functions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import telemetry as tel
from fleetlens.operators.envelope import DEVICE_BODY, classify_lines, parse_envelopes
from fleetlens.session import read_table
from fleetlens.sources.text import read_log_folder, spread, write_tsv

LOG_TABLE = "device_log_lines"


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-lines table, spread over the cores when the scan is narrow."""
    return spread(read_table(spark, tables_dir, LOG_TABLE))


def day_of(file_name_col) -> F.Column:
    """The YYYYMMDD folder of a log file (the folder after 'message/')."""
    return F.regexp_extract(file_name_col, r"message/([0-9]{8})/", 1)


def app_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest install, update and uninstall time per device and app identity."""
    return tel.app_lifecycle(log_lines(spark, tables_dir))


def app_lifecycle_item_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle table where batched apps take every field from the app itself."""
    return tel.app_lifecycle(log_lines(spark, tables_dir), times_from="item")


def app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported app occurrence with its derived times, before grouping."""
    return tel.app_events(log_lines(spark, tables_dir))


def app_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct app identities from direct full or update inventory messages."""
    return tel.app_inventory(log_lines(spark, tables_dir))


def firmware_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct boot-image fingerprints per device, arm64 pair in table layout."""
    return tel.firmware_fingerprints(log_lines(spark, tables_dir), swap_arm64=True)


def firmware_fingerprints_straight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct boot-image fingerprints, each arm64 column from its own path."""
    return tel.firmware_fingerprints(log_lines(spark, tables_dir), swap_arm64=False)


def firmware_build_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per firmware fingerprint."""
    return tel.firmware_build_counts(
        tel.firmware_fingerprints(log_lines(spark, tables_dir), swap_arm64=True))


def package_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices reporting each package in direct inventories."""
    return tel.package_devices(tel.direct_inventory_rows(log_lines(spark, tables_dir)))


def top_packages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` packages on the most distinct devices, ties by name."""
    counts = package_device_counts(spark, tables_dir).where(F.col("pkg_name").isNotNull())
    return tel.top_by(counts, "devices", k, ("pkg_name",)).select(
        F.col("rank").cast("int"), "pkg_name", "devices")


def approx_package_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per package (HyperLogLog, ~1% error)."""
    return tel.approx_package_devices(tel.direct_inventory_rows(log_lines(spark, tables_dir)))


def _valid_device_lines(lines: DataFrame) -> DataFrame:
    return parse_envelopes(lines, DEVICE_BODY, keep=("file_name",)).select(
        "file_name", "source", F.col("body").getField("udid").alias("udid"))


def collector_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines and distinct devices per collector source address.

    Counted in two grouping steps (per source and device, then per source)
    so a collector that carries a third of all traffic is still spread over
    many tasks in the first step and pre-aggregated in the second.
    """
    valid = _valid_device_lines(log_lines(spark, tables_dir))
    per_device = valid.groupBy("source", "udid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("source").agg(
        F.sum("n").alias("lines"),
        F.count("udid").alias("devices"))


def approx_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting devices per day folder (HyperLogLog)."""
    valid = _valid_device_lines(log_lines(spark, tables_dir))
    return (valid.groupBy(day_of(F.col("file_name")).alias("day"))
            .agg(F.approx_count_distinct("udid", 0.01).cast("double")
                 .alias("devices_estimate")))


def log_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be read as a message envelope, with the reason."""
    return (classify_lines(log_lines(spark, tables_dir), DEVICE_BODY,
                           keep=("file_name", "line_no"))
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def log_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: its lines, repeated rows, missing line numbers and rejected lines.

    Rows equal in file and line number are copies of one line. Counting the
    copies of each line first keeps a file that was read many times small.
    ``require_valid_lines`` is the strict counterpart.
    """
    checked = classify_lines(log_lines(spark, tables_dir), DEVICE_BODY, keep=("file_name", "line_no"))
    lines = checked.groupBy("file_name", "line_no").agg(F.count("*").alias("copies"), F.max("reason").alias("reason"))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), (F.sum("copies") - F.count("*")).alias("repeated"),
        (F.max("line_no") + 1 - F.count("*")).alias("missing"), F.count("reason").alias("rejected"))


def quarantine_lines(lines: DataFrame, quarantine_dir: str) -> dict[str, int]:
    """Write rejected lines (with their text and reason) to ``quarantine_dir``.

    Returns the numbers of accepted and rejected lines, counted during the write.
    """
    counts = Observation()
    classified = classify_lines(lines, DEVICE_BODY, keep=tuple(lines.columns)).observe(
        counts, F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    (classified.where(F.col("reason").isNotNull()).drop("source", "body")
     .write.mode("errorifexists").parquet(quarantine_dir))
    return counts.get


# Jobs over raw log folders: read gzip text under dated folders, skip
# unreadable files, write one headerless TSV file, refuse to overwrite.

def run_app_lifecycle(spark: SparkSession, input_dir: str, output_path: str,
                      times_from: str = "wrapper", single_file: bool = True) -> None:
    lines = spread(read_log_folder(spark, input_dir))
    write_tsv(tel.app_lifecycle(lines, times_from), output_path, single_file)


def run_app_inventory(spark: SparkSession, input_dir: str, output_path: str,
                      single_file: bool = True) -> None:
    write_tsv(tel.app_inventory(spread(read_log_folder(spark, input_dir))), output_path, single_file)


def run_firmware_fingerprints(spark: SparkSession, input_dir: str, output_path: str,
                              swap_arm64: bool = True, single_file: bool = True) -> None:
    write_tsv(tel.firmware_fingerprints(spread(read_log_folder(spark, input_dir)), swap_arm64),
              output_path, single_file)


def late_upload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder: valid lines, lines received on an earlier UTC day, and the largest delay.

    A line's receive day is the UTC date of its second field (epoch
    milliseconds); lines whose receive time is not a number count as valid
    but never as late. Collectors re-upload old files, and this shows how
    much of a day folder is back-filled and how far back it reaches.
    """
    lines = log_lines(spark, tables_dir)
    valid = parse_envelopes(lines, DEVICE_BODY, keep=("file_name", "value"))
    ms = F.get(F.split(F.col("value"), "\t"), 1).try_cast("long")
    # Outside years 1..9999 a value is no usable time (and would overflow).
    received_ms = F.when(ms.between(-62135596800000, 253402300799999), ms)
    folder = F.to_date(day_of(F.col("file_name")), "yyyyMMdd")
    # The UTC day from epoch arithmetic, whatever the session time zone.
    received = F.date_from_unix_date(F.floor(received_ms / 86_400_000).cast("int"))
    delay = F.datediff(folder, received)
    return (valid.select(day_of(F.col("file_name")).alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("delay") > 0).alias("late_lines"),
                 F.coalesce(F.max(F.when(F.col("delay") > 0, F.col("delay"))), F.lit(0))
                 .alias("max_days_late")))
