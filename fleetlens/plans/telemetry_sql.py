"""Equivalent SQL (DuckDB dialect) for the telemetry jobs.

Each constant states in plain SQL what the Spark job of the same name
returns, reading the ``device_log_lines`` table. The tests run both and
compare the rows. The SQL parses JSON with DuckDB's own parser, so it checks
the Spark envelope parser independently.
"""

# Valid envelopes: trailing TABs dropped, exactly three TAB fields, the third
# (trimmed of characters up to U+0020) a JSON object whose body is an object.
_ENVELOPES = r"""
split_lines AS (
    SELECT file_name, line_no, value,
           string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS parts
    FROM device_log_lines
),
payloads AS (
    SELECT file_name, line_no, value, len(parts) AS n_fields,
           regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
           CASE WHEN len(parts) = 3
                THEN regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS payload
    FROM split_lines
),
checked AS (
    SELECT *,
           CASE WHEN n_fields <> 3 OR regexp_replace(value, '\t+$', '') = '' AND value <> '' THEN 'fields'
                WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'json'
                WHEN coalesce(json_type(payload, '$.body'), '') <> 'OBJECT' THEN 'body'
           END AS reason
    FROM payloads
),
bodies AS (
    SELECT file_name, source, json_extract(payload, '$.body') AS b FROM checked WHERE reason IS NULL
)"""

_APPS = _ENVELOPES + r""",
direct_apps AS (
    SELECT json_extract_string(b, '$.agent_id') AS agent_id,
           json_extract_string(b, '$.udid') AS udid,
           unnest(json_extract(b, '$.data[*]')) AS app, NULL::JSON AS sub, false AS batched
    FROM bodies
    WHERE json_extract_string(b, '$.protol_type') = 'apkinfo'
      AND json_extract_string(b, '$.apk_flag') IN ('all', 'update')
      AND json_type(b, '$.data') = 'ARRAY'
),
subs AS (
    SELECT json_extract_string(b, '$.agent_id') AS agent_id,
           json_extract_string(b, '$.udid') AS udid,
           unnest(json_extract(b, '$.data[*]')) AS sub
    FROM bodies
    WHERE json_extract_string(b, '$.protol_type') = 'multi_message'
      AND json_type(b, '$.data') = 'ARRAY'
),
batched_apps AS (
    SELECT agent_id, udid, unnest(json_extract(sub, '$.data[*]')) AS app, sub, true AS batched
    FROM subs
    WHERE json_extract_string(sub, '$.protol_type') = 'apkinfo'
      AND json_extract_string(sub, '$.apk_flag') IN ('all', 'update')
      AND json_type(sub, '$.data') = 'ARRAY'
),
all_apps AS (
    SELECT * FROM direct_apps WHERE json_type(app) = 'OBJECT'
    UNION ALL
    SELECT * FROM batched_apps WHERE json_type(app) = 'OBJECT'
)"""


def _events(field_source: str) -> str:
    """App rows with cleaned text and derived times.

    ``field_source`` is ``'wrapper'`` (batched apps take pkg_name, cert_md5,
    ver_code, md5, type and times from the sub-message) or ``'item'``.
    """
    def pick(field: str, from_wrapper: bool) -> str:
        if from_wrapper and field_source == "wrapper":
            return (f"CASE WHEN batched THEN json_extract_string(sub, '$.{field}') "
                    f"ELSE json_extract_string(app, '$.{field}') END")
        return f"json_extract_string(app, '$.{field}')"

    def clean(expr: str) -> str:
        return f"replace(replace(replace({expr}, chr(10), ''), chr(9), ''), '\\p{{C}}', '')"

    def epoch(expr: str) -> str:
        return (f"coalesce(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') "
                f"THEN TRY_CAST({expr} AS BIGINT) END, 0)")

    return _APPS + f""",
raw_events AS (
    SELECT agent_id, udid,
           {pick('pkg_name', True)} AS pkg_name,
           {clean(pick('app_name', False))} AS app_name,
           {clean(pick('ver_name', False))} AS ver_name,
           {pick('cert_md5', True)} AS cert_md5,
           {pick('ver_code', True)} AS ver_code,
           {clean(pick('cert_issure', False))} AS cert_issure,
           {pick('md5', True)} AS md5,
           {pick('type', True)} AS type,
           {pick('install_time', True)} AS raw_install,
           {pick('update_time', True)} AS raw_update,
           batched
    FROM all_apps
),
events AS (
    SELECT agent_id, udid, pkg_name, app_name, ver_name, cert_md5, ver_code, cert_issure, md5, type,
           {epoch('raw_install')} AS install_time,
           CASE WHEN type = 'reinstall' THEN {epoch('raw_update')} ELSE 0 END AS update_time,
           CASE WHEN type = 'uninstall' THEN {epoch('raw_update')} ELSE 0 END AS uninstall_time,
           batched
    FROM raw_events
)"""


_IDENTITY = "agent_id, udid, pkg_name, app_name, ver_name, cert_md5, ver_code, cert_issure, md5"

APP_EVENTS_SQL = "WITH" + _events("wrapper") + f"""
SELECT {_IDENTITY}, type, install_time, update_time, uninstall_time, batched FROM events"""

APP_LIFECYCLE_SQL = "WITH" + _events("wrapper") + f"""
SELECT {_IDENTITY}, max(install_time) AS install_time, max(update_time) AS update_time,
       max(uninstall_time) AS uninstall_time
FROM events GROUP BY ALL"""

APP_LIFECYCLE_ITEM_FIELDS_SQL = "WITH" + _events("item") + f"""
SELECT {_IDENTITY}, max(install_time) AS install_time, max(update_time) AS update_time,
       max(uninstall_time) AS uninstall_time
FROM events GROUP BY ALL"""

_INVENTORY = _APPS + r""",
inventory AS (
    SELECT DISTINCT agent_id, udid,
           json_extract_string(app, '$.pkg_name') AS pkg_name,
           replace(replace(json_extract_string(app, '$.app_name'), chr(10), ''), chr(9), '') AS app_name,
           json_extract_string(app, '$.ver_name') AS ver_name,
           json_extract_string(app, '$.cert_md5') AS cert_md5,
           json_extract_string(app, '$.ver_code') AS ver_code,
           replace(replace(json_extract_string(app, '$.cert_issure'), chr(10), ''), chr(9), '') AS cert_issure,
           json_extract_string(app, '$.md5') AS md5
    FROM all_apps WHERE NOT batched
)"""

APP_INVENTORY_SQL = "WITH" + _INVENTORY + "\nSELECT * FROM inventory"

PACKAGE_DEVICE_COUNTS_SQL = "WITH" + _INVENTORY + """
SELECT pkg_name, count(*)::BIGINT AS devices
FROM (SELECT DISTINCT pkg_name, agent_id, udid FROM inventory) GROUP BY pkg_name"""

TOP_PACKAGES_SQL = "WITH" + _INVENTORY + """,
counts AS (
    SELECT pkg_name, count(*)::BIGINT AS devices
    FROM (SELECT DISTINCT pkg_name, agent_id, udid FROM inventory)
    WHERE pkg_name IS NOT NULL GROUP BY pkg_name
)
SELECT (row_number() OVER (ORDER BY devices DESC, pkg_name))::INTEGER AS rank, pkg_name, devices
FROM counts ORDER BY rank LIMIT 20"""


def _firmware(swap_arm64: bool) -> str:
    art64, oat64 = ("boot.oat", "boot.art") if swap_arm64 else ("boot.art", "boot.oat")
    return _ENVELOPES + f""",
items AS (
    SELECT json_extract_string(b, '$.agent_id') AS agent_id,
           json_extract_string(b, '$.udid') AS udid,
           unnest(json_extract(b, '$.data[*]')) AS item
    FROM bodies
    WHERE json_extract_string(b, '$.protol_type') = 'start_info' AND json_type(b, '$.data') = 'ARRAY'
),
fingerprints AS (
    SELECT DISTINCT agent_id, udid,
           json_extract_string(item, '$.rom_file."/system/framework/arm/boot.art"') AS arm_art,
           json_extract_string(item, '$.rom_file."/system/framework/arm/boot.oat"') AS arm_oat,
           json_extract_string(item, '$.rom_file."/system/framework/arm64/{art64}"') AS arm64_art,
           json_extract_string(item, '$.rom_file."/system/framework/arm64/{oat64}"') AS arm64_oat
    FROM items
    WHERE json_extract_string(item, '$.protol_type') = 'rom_file'
      AND json_type(item, '$.rom_file') = 'OBJECT'
)"""


FIRMWARE_FINGERPRINTS_SQL = "WITH" + _firmware(True) + "\nSELECT * FROM fingerprints"
FIRMWARE_FINGERPRINTS_STRAIGHT_SQL = "WITH" + _firmware(False) + "\nSELECT * FROM fingerprints"
FIRMWARE_BUILD_COUNTS_SQL = "WITH" + _firmware(True) + """
SELECT arm_art, arm_oat, arm64_art, arm64_oat, count(*)::BIGINT AS devices
FROM (SELECT DISTINCT arm_art, arm_oat, arm64_art, arm64_oat, agent_id, udid FROM fingerprints)
GROUP BY ALL"""

COLLECTOR_LINE_COUNTS_SQL = "WITH" + _ENVELOPES + """
SELECT source, count(*)::BIGINT AS lines,
       count(DISTINCT json_extract_string(b, '$.udid'))::BIGINT AS devices
FROM bodies GROUP BY source"""

LOG_LINE_QUARANTINE_SQL = "WITH" + _ENVELOPES + """
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"""

# Exact distinct devices per day; the job returns an estimate of this.
DAILY_ACTIVE_DEVICES_SQL = "WITH" + _ENVELOPES + """
SELECT regexp_extract(file_name, 'message/([0-9]{8})/', 1) AS day,
       count(DISTINCT json_extract_string(b, '$.udid'))::DOUBLE AS devices_estimate
FROM bodies GROUP BY 1"""

# Exact distinct devices per package; the job returns an estimate of this.
PACKAGE_DEVICES_EXACT_SQL = "WITH" + _INVENTORY + """
SELECT pkg_name, count(*)::DOUBLE AS devices_estimate
FROM (SELECT DISTINCT pkg_name, agent_id, udid FROM inventory) GROUP BY pkg_name"""

LATE_UPLOAD_COUNTS_SQL = "WITH" + _ENVELOPES + r""",
valid AS (
    SELECT regexp_extract(file_name, 'message/([0-9]{8})/', 1) AS day,
           date_diff('day', CAST(make_timestamp(TRY_CAST(split_part(value, chr(9), 2) AS BIGINT) * 1000) AS DATE),
                     strptime(regexp_extract(file_name, 'message/([0-9]{8})/', 1), '%Y%m%d')::DATE) AS delay
    FROM checked WHERE reason IS NULL
)
SELECT day, count(*)::BIGINT AS lines, count(*) FILTER (WHERE delay > 0)::BIGINT AS late_lines,
       coalesce(max(delay) FILTER (WHERE delay > 0), 0)::INTEGER AS max_days_late
FROM valid GROUP BY day"""


_DAY = "regexp_extract(file_name, 'message/([0-9]{8})/', 1)"

DEVICE_FIRMWARE_CHANGES_SQL = "WITH" + _firmware(True).replace(
    "SELECT json_extract_string(b, '$.agent_id')", f"SELECT {_DAY} AS day, json_extract_string(b, '$.agent_id')").replace(
    "SELECT DISTINCT agent_id", "SELECT DISTINCT day, agent_id") + """,
days AS (
    SELECT *, lag(day) OVER (PARTITION BY agent_id, udid ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT day, agent_id, udid FROM fingerprints)
),
sides AS (
    SELECT d.previous_day, d.day, f.day = d.day AS later, f.* EXCLUDE (day)
    FROM days d JOIN fingerprints f ON f.agent_id IS NOT DISTINCT FROM d.agent_id
        AND f.udid IS NOT DISTINCT FROM d.udid AND f.day IN (d.day, d.previous_day)
    WHERE d.previous_day IS NOT NULL
)
SELECT agent_id, udid, previous_day, day, CASE WHEN bool_and(later) THEN 'gained' ELSE 'lost' END AS change,
       arm_art, arm_oat, arm64_art, arm64_oat
FROM sides GROUP BY ALL HAVING count(*) = 1"""

DEVICE_INSTALLED_APPS_SQL = "WITH" + _events("item") + """,
changes AS (
    SELECT agent_id, udid, pkg_name, ver_name, greatest(install_time, update_time, 0) AS changed, uninstall_time,
           max(greatest(install_time, update_time, 0)) OVER w AS last_change, max(uninstall_time) OVER w AS gone
    FROM events WHERE pkg_name IS NOT NULL WINDOW w AS (PARTITION BY agent_id, udid, pkg_name)
)
SELECT agent_id, udid, pkg_name, max(ver_name) AS ver_name, last_change
FROM changes WHERE changed = last_change AND NOT (gone > 0 AND gone >= last_change) GROUP BY ALL"""

APP_UNINSTALL_RATE_SQL = "WITH" + _events("item") + """,
per_device AS (
    SELECT pkg_name, agent_id, udid, max(uninstall_time) > 0 AS removed FROM events GROUP BY ALL
)
SELECT pkg_name, count(*)::BIGINT AS devices, count(*) FILTER (WHERE removed)::BIGINT AS uninstalled_devices,
       count(*) FILTER (WHERE removed) / count(*) AS uninstall_rate
FROM per_device GROUP BY pkg_name"""

DAILY_APP_INSTALLS_SQL = "WITH" + _events("item") + """,
installs AS (
    SELECT DISTINCT CAST(make_timestamp(install_time * 1000) AS DATE) AS day, pkg_name, agent_id, udid
    FROM events WHERE install_time > 0 AND install_time < 253402300800000
)
SELECT day, pkg_name, count(*)::BIGINT AS devices FROM installs GROUP BY ALL"""

PACKAGE_SIGNERS_SQL = "WITH" + _events("item") + """,
carried AS (
    SELECT DISTINCT pkg_name, cert_md5, agent_id, udid FROM events WHERE pkg_name IS NOT NULL AND cert_md5 IS NOT NULL
)
SELECT pkg_name, cert_md5, count(*)::BIGINT AS devices, (count(*) OVER (PARTITION BY pkg_name))::BIGINT AS signers
FROM carried GROUP BY pkg_name, cert_md5"""

LOG_FILE_AUDIT_SQL = "WITH" + _ENVELOPES + """,
lines AS (SELECT file_name, line_no, count(*) AS copies, count(reason) > 0 AS bad FROM checked GROUP BY ALL)
SELECT file_name, count(*)::BIGINT AS lines, (sum(copies) - count(*))::BIGINT AS repeated,
       (max(line_no) + 1 - count(*))::BIGINT AS missing, count(*) FILTER (WHERE bad)::BIGINT AS rejected
FROM lines GROUP BY file_name"""
