"""What the collector logs say about devices and the apps on them over time.

All jobs read the ``device_log_lines`` table. A device is an (agent_id, udid)
pair, null parts included. The equivalent SQL is in ``telemetry_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.json import epoch_or_zero
from fleetlens.operators import telemetry as tel
from fleetlens.plans.telemetry import day_of, log_lines

DEVICE = ("agent_id", "udid")

#: 1 January 10000 UTC in epoch milliseconds; later install times are mistakes.
YEAR_10000_MS = 253_402_300_800_000


def firmware_changes(reports: DataFrame) -> DataFrame:
    """What each device's set of fingerprints gained and lost between its reporting days.

    ``reports`` has a ``day``, the device and the fingerprint columns. Days are
    numbered per device. A fingerprint reported on day k but not on day k - 1
    was gained; one reported on day k but not on day k + 1 was lost then. So
    no set is ever gathered: each fingerprint only looks at its own days.
    """
    reports = reports.select("day", *DEVICE, *tel.FINGERPRINT).distinct()
    device, each = ", ".join(DEVICE), ", ".join((*DEVICE, *tel.FINGERPRINT))
    days = reports.select("day", *DEVICE).distinct().selectExpr(
        "day as on_day", *[f"{c} as on_{c}" for c in DEVICE],
        *[f"{value} over (partition by {device} order by day) as {name}" for name, value in
          {"k": "row_number()", "previous_day": "lag(day)", "next_day": "lead(day)"}.items()])
    same = F.col("day") == F.col("on_day")
    for c in DEVICE:
        same &= F.col(c).eqNullSafe(F.col(f"on_{c}"))
    seen = reports.join(days, same).select(
        "*", F.expr(f"lag(k) over (partition by {each} order by k)").alias("before"),
        F.expr(f"lead(k) over (partition by {each} order by k)").alias("after"))

    def change(name: str, from_day: str, to_day: str, happened) -> F.Column:
        return F.when(happened, F.struct(F.col(from_day).alias("previous_day"), F.col(to_day).alias("day"),
                                         F.lit(name).alias("change")))
    gained = change("gained", "previous_day", "day",
                    F.col("previous_day").isNotNull() & ~F.col("before").eqNullSafe(F.col("k") - 1))
    lost = change("lost", "day", "next_day", F.col("next_day").isNotNull() & ~F.col("after").eqNullSafe(F.col("k") + 1))
    return (seen.select(*DEVICE, F.explode(F.array_compact(F.array(gained, lost))).alias("c"), *tel.FINGERPRINT)
            .select(*DEVICE, "c.previous_day", "c.day", "c.change", *tel.FINGERPRINT))


def device_firmware_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints that a device gained or lost since its previous reporting day."""
    reports = tel.firmware_reports(log_lines(spark, tables_dir), keep=("file_name",))
    return firmware_changes(reports.withColumn("day", day_of(F.col("file_name"))))


def installed_apps(events: DataFrame) -> DataFrame:
    """Apps still on each device, with the version of their last install or update.

    One grouped maximum per device and package: the change time with the
    version reported for it, and the last uninstall. An app is gone when that
    uninstall is not older than the last change.
    """
    changed = F.greatest("install_time", "update_time", F.lit(0))
    state = (events.where(F.col("pkg_name").isNotNull()).groupBy(*DEVICE, "pkg_name")
             .agg(F.max(F.struct(changed.alias("at"), "ver_name")).alias("last"), F.max("uninstall_time").alias("gone")))
    return (state.where((F.col("gone") <= 0) | (F.col("gone") < F.col("last.at")))
            .select(*DEVICE, "pkg_name", "last.ver_name", F.col("last.at").alias("last_change")))


def device_installed_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps now installed on each device after all reported installs, updates and removals."""
    return installed_apps(tel.app_events(log_lines(spark, tables_dir), times_from="item"))


def _apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.app_rows(log_lines(spark, tables_dir), times_from="item")


def app_uninstall_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package, the share of its devices that reported an uninstall."""
    removed = (F.col("type") == "uninstall") & (epoch_or_zero("update_time") > 0)
    per_device = (_apps(spark, tables_dir).groupBy("pkg_name", *DEVICE)
                  .agg(F.max(F.when(removed, 1).otherwise(0)).alias("removed")))
    counts = per_device.groupBy("pkg_name").agg(F.count("*").alias("devices"),
                                                F.sum("removed").alias("uninstalled_devices"))
    return counts.withColumn("uninstall_rate", F.col("uninstalled_devices") / F.col("devices"))


def daily_app_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that installed each package, by the UTC day of the install time."""
    installed = epoch_or_zero("install_time")
    day = F.date_from_unix_date(F.floor(F.col("installed") / 86_400_000).cast("int"))
    return (_apps(spark, tables_dir).select("pkg_name", *DEVICE, installed.alias("installed"))
            .where((F.col("installed") > 0) & (F.col("installed") < YEAR_10000_MS))
            .select(day.alias("day"), "pkg_name", *DEVICE).distinct()
            .groupBy("day", "pkg_name").agg(F.count("*").alias("devices")))


def package_signers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certificates of each package with their devices; several signers hint at repackaged apps."""
    carried = _apps(spark, tables_dir).select("pkg_name", "cert_md5", *DEVICE).dropna(subset=["pkg_name", "cert_md5"])
    devices = carried.distinct().groupBy("pkg_name", "cert_md5").agg(F.count("*").alias("devices"))
    return devices.withColumn("signers", F.expr("count(*) over (partition by pkg_name)"))
