"""Device-telemetry tables built from collector log lines.

Apps are reported in two ways:

* direct: a body with ``protol_type`` 'apkinfo' and ``apk_flag`` 'all'
  (full inventory) or 'update' lists apps in ``data``;
* batched: a 'multi_message' body lists sub-messages in ``data``; each
  'apkinfo' sub-message flagged 'all' or 'update' lists apps in its own
  ``data``.

Both kinds are turned into one array per line and exploded once, so a single
scan feeds every app row. The lifecycle table then groups by the nine-column
app identity with map-side partial aggregation, so a device that reports the
same app thousands of times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json import epoch_or_zero
from fleetlens.functions.text import LINE_BREAK_LITERALS, SCRUB_LITERALS, scrub
from fleetlens.operators.envelope import (
    APPS_BODY, ROM_BODY, parse_envelopes,
)

# The app identity: device, then the app as reported.
IDENTITY = ("agent_id", "udid", "pkg_name", "app_name", "ver_name", "cert_md5",
            "ver_code", "cert_issure", "md5")
TIMES = ("install_time", "update_time", "uninstall_time")
INVENTORY_FLAGS = ("all", "update")

# Fields a batched app takes from its wrapping sub-message (the default) ...
WRAPPER_FIELDS = ("pkg_name", "cert_md5", "ver_code", "md5", "type",
                  "install_time", "update_time")
# ... and those it always takes from itself.
ITEM_FIELDS = ("app_name", "ver_name", "cert_issure")

# Boot-image paths of a rom_file map.
ARM_ART = "/system/framework/arm/boot.art"
ARM_OAT = "/system/framework/arm/boot.oat"
ARM64_ART = "/system/framework/arm64/boot.art"
ARM64_OAT = "/system/framework/arm64/boot.oat"
FINGERPRINT = ("arm_art", "arm_oat", "arm64_art", "arm64_oat")

_RAW_APP = ("pkg_name", "app_name", "ver_name", "cert_md5", "ver_code",
            "cert_issure", "md5", "type", "install_time", "update_time")


def _app_struct(item: Column, wrapper: Column | None, batched: bool) -> Column:
    fields = []
    for name in _RAW_APP:
        src = wrapper if (wrapper is not None and name in WRAPPER_FIELDS) else item
        fields.append(src.getField(name).alias(name))
    fields.append(F.lit(batched).alias("batched"))
    return F.struct(*fields)


def _reported_apps(body: Column, times_from: str) -> Column:
    """All app records of one body as one array (empty when none)."""
    flagged = body.getField("apk_flag").isin(*INVENTORY_FLAGS)
    direct = (body.getField("protol_type") == "apkinfo") & flagged
    batched = body.getField("protol_type") == "multi_message"
    data = body.getField("data")

    direct_apps = F.transform(F.filter(data, lambda e: e.isNotNull()),
                              lambda e: _app_struct(e, None, False))

    def sub_apps(sub: Column) -> Column:
        wrapper = sub if times_from == "wrapper" else None
        return F.transform(F.filter(sub.getField("data"), lambda e: e.isNotNull()),
                           lambda e: _app_struct(e, wrapper, True))

    subs = F.filter(data, lambda s: (s.getField("protol_type") == "apkinfo")
                    & s.getField("apk_flag").isin(*INVENTORY_FLAGS)
                    & s.getField("data").isNotNull())
    batched_apps = F.flatten(F.transform(subs, sub_apps))
    return (F.when(direct & data.isNotNull(), direct_apps)
            .when(batched & data.isNotNull(), batched_apps))


def app_rows(lines: DataFrame, times_from: str = "wrapper",
             value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per reported app, raw text fields, before any cleaning.

    ``times_from='wrapper'`` takes pkg_name, cert_md5, ver_code, md5, type
    and times of a batched app from its sub-message, as the collectors'
    original consumer did; ``'item'`` takes every field from the app itself.
    """
    if times_from not in ("wrapper", "item"):
        raise ValueError("times_from must be 'wrapper' or 'item'")
    env = parse_envelopes(lines, APPS_BODY, value_col, keep)
    body = F.col("body")
    return env.select(
        *keep,
        body.getField("agent_id").alias("agent_id"),
        body.getField("udid").alias("udid"),
        F.inline(_reported_apps(body, times_from)))


def lifecycle_times(type_col: Column, install: Column, update: Column) -> list[Column]:
    """install_time is copied; update_time counts for 'reinstall', uninstall for 'uninstall'."""
    upd = epoch_or_zero(update)
    zero = F.lit(0).cast("long")
    return [epoch_or_zero(install).alias("install_time"),
            F.when(type_col == "reinstall", upd).otherwise(zero).alias("update_time"),
            F.when(type_col == "uninstall", upd).otherwise(zero).alias("uninstall_time")]


def app_events(lines: DataFrame, times_from: str = "wrapper",
               control_chars: bool = False, value_col: str = "value") -> DataFrame:
    """Every reported app occurrence with cleaned text and derived times."""
    apps = app_rows(lines, times_from, value_col)
    cleaned = {c: scrub(F.col(c), SCRUB_LITERALS, control_chars) for c in ITEM_FIELDS}
    return apps.select(
        *[cleaned.get(c, F.col(c)).alias(c) for c in IDENTITY],
        "type",
        *lifecycle_times(F.col("type"), F.col("install_time"), F.col("update_time")),
        "batched")


def app_lifecycle(lines: DataFrame, times_from: str = "wrapper",
                  control_chars: bool = False, value_col: str = "value") -> DataFrame:
    """Latest install, update and uninstall time per app identity.

    Each maximum is taken on its own, so the three times may come from
    different reports. Repeated lines change nothing.
    """
    return latest_times(app_events(lines, times_from, control_chars, value_col))


def latest_times(rows: DataFrame) -> DataFrame:
    """One row per app identity with the maximum of each time."""
    return rows.groupBy(*IDENTITY).agg(*[F.max(t).alias(t) for t in TIMES])


def direct_inventory_rows(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """App identities of direct inventory messages (repeats kept).

    Only newlines and TABs are removed, and only from app_name and
    cert_issure; every other field stays exactly as sent.
    """
    env = parse_envelopes(lines, APPS_BODY, value_col)
    body = F.col("body")
    direct = ((body.getField("protol_type") == "apkinfo")
              & body.getField("apk_flag").isin(*INVENTORY_FLAGS))
    apps = env.where(direct).select(
        body.getField("agent_id").alias("agent_id"),
        body.getField("udid").alias("udid"),
        F.explode(F.filter(body.getField("data"), lambda e: e.isNotNull())).alias("app"))
    app = F.col("app")
    cols = []
    for c in IDENTITY:
        if c in ("agent_id", "udid"):
            cols.append(F.col(c))
        elif c in ("app_name", "cert_issure"):
            cols.append(scrub(app.getField(c), LINE_BREAK_LITERALS).alias(c))
        else:
            cols.append(app.getField(c).alias(c))
    return apps.select(*cols)


def app_inventory(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct app identities of direct inventory messages (nulls equal)."""
    return direct_inventory_rows(lines, value_col).distinct()


def package_devices(inventory_rows: DataFrame) -> DataFrame:
    """Distinct devices per pkg_name (null pkg_name is a group).

    A device is an (agent_id, udid) pair, null parts included. Two grouping
    steps instead of a distinct aggregate: the first spreads on the full
    (package, device) key, the second is pre-aggregated map-side, so a
    package on most devices does not land on one task.
    """
    return (inventory_rows.select("pkg_name", "agent_id", "udid").distinct()
            .groupBy("pkg_name").agg(F.count(F.lit(1)).alias("devices")))


def approx_package_devices(inventory_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct devices per pkg_name.

    Duplicates do not change a sketch, so this runs on raw rows without a
    distinct step: one map-side-combined aggregation.
    """
    return (inventory_rows.groupBy("pkg_name")
            .agg(F.approx_count_distinct(F.struct("agent_id", "udid"), rsd)
                 .cast("double").alias("devices_estimate")))


def top_by(df: DataFrame, by: str, k: int, tie_break: tuple[str, ...]) -> DataFrame:
    """The first ``k`` rows by ``by`` descending then ``tie_break``, with rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge,
    so only ``k`` rows per task travel; the rank is then numbered on those.
    """
    from pyspark.sql import Window
    order = [F.col(by).desc()] + [F.col(c).asc() for c in tie_break]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def firmware_reports(lines: DataFrame, swap_arm64: bool = True, value_col: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Every boot-image fingerprint in start-up messages, repeats included.

    With ``swap_arm64=True`` (the established table layout) arm64_art holds
    the arm64 boot.oat digest and arm64_oat the boot.art digest.
    """
    env = parse_envelopes(lines, ROM_BODY, value_col, keep)
    body = F.col("body")
    items = env.where(body.getField("protol_type") == "start_info").select(
        *keep, body.getField("agent_id").alias("agent_id"),
        body.getField("udid").alias("udid"),
        F.explode(F.filter(body.getField("data"),
                           lambda e: (e.getField("protol_type") == "rom_file")
                           & e.getField("rom_file").isNotNull())).alias("item"))
    rom = F.col("item").getField("rom_file")
    art64, oat64 = (ARM64_OAT, ARM64_ART) if swap_arm64 else (ARM64_ART, ARM64_OAT)
    paths = (ARM_ART, ARM_OAT, art64, oat64)
    return items.select(*keep, "agent_id", "udid",
                        *[rom.getItem(path).alias(name) for name, path in zip(FINGERPRINT, paths)])


def firmware_fingerprints(lines: DataFrame, swap_arm64: bool = True,
                          value_col: str = "value") -> DataFrame:
    """Distinct boot-image fingerprints per device."""
    return firmware_reports(lines, swap_arm64, value_col).distinct()


def firmware_build_counts(fingerprints: DataFrame) -> DataFrame:
    """Distinct devices per four-value fingerprint (nulls equal)."""
    return (fingerprints.select(*FINGERPRINT, "agent_id", "udid").distinct()
            .groupBy(*FINGERPRINT).agg(F.count(F.lit(1)).alias("devices")))
