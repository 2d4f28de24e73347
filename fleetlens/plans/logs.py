"""Account log jobs: network lines matched to authentication records.

``auth_log`` lines are ``account TAB tel TAB epoch_s TAB ok|fail`` and
``net_log`` lines ``account TAB epoch_s TAB src_ip TAB dst_ip TAB port TAB
bytes TAB url``. Keys are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import relational as rel
from fleetlens.session import read_table


def auth_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, tel)`` of auth lines with at least two fields."""
    return rel.split_records(read_table(spark, tables_dir, "auth_log"), "line", "\t", 2,
                             key=0, tel=1).drop("line")


def net_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, net_line)``: the account field and the whole line."""
    return rel.key_by_first_field(read_table(spark, tables_dir, "net_log"), "line",
                                  value_name="net_line")


def log_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network lines paired with auth records of the same key (inner join)."""
    return (net_records(spark, tables_dir)
            .join(auth_records(spark, tables_dir), "key", "inner")
            .select("key", "net_line", "tel"))


def log_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key on either side: its sorted network lines and sorted tel values."""
    return rel.cogroup(net_records(spark, tables_dir), auth_records(spark, tables_dir),
                       "key", "net_line", "tel", "net_lines", "tels")


def log_cogroup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cogroup as one printable line per key."""
    return rel.render_cogroup(log_cogroup(spark, tables_dir), "net_lines", "tels")


#: Leading fields of both logs.
AUTH_FIELDS = "account string, tel string, time long, result string"
NET_FIELDS = "account string, time long, src_ip string, dst_ip string, port string, bytes long"


def net_log_last_login(spark: SparkSession, tables_dir: str, span: int = 3600) -> DataFrame:
    """Each network line with the account's latest successful login not after it, if any.

    ``span`` is the stretch of seconds within which an account's lines are
    ordered together; it affects only how the work is spread.
    """
    def read(table: str, fields: str) -> DataFrame:
        records = rel.typed_records(read_table(spark, tables_dir, table), "line", "\t", fields)
        return records.where(F.col("time").isNotNull())
    logins = read("auth_log", AUTH_FIELDS).where(F.col("result") == "ok")
    lines = read("net_log", NET_FIELDS).select("account", "time", "src_ip", "dst_ip", "bytes")
    return rel.latest_before(lines, logins, "account", "time", "tel", "login_time", span)


def net_asset_enrich(spark: SparkSession, tables_dir: str,
                     max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Network records with the host name and owner of their source address."""
    net = rel.split_records(read_table(spark, tables_dir, "net_log"), "line", "\t", 3,
                            account=0, src_ip=2).drop("line")
    assets = read_table(spark, tables_dir, "asset_ips").select("ip", "hostname", "owner")
    joined = rel.lookup_join(net, assets, lambda f, d: f["src_ip"] == d["ip"], "left",
                             max_broadcast_rows)
    return joined.select("account", "src_ip", "hostname", "owner")


_AUTH = r"""auth AS (
    SELECT parts[1] AS key, parts[2] AS tel
    FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS parts,
                 regexp_replace(line, '\t+$', '') AS stripped FROM auth_log)
    WHERE len(parts) >= 2 AND stripped <> ''
),
net AS (
    SELECT split_part(line, chr(9), 1) AS key, line AS net_line FROM net_log
)"""

LOG_JOIN_SQL = "WITH " + _AUTH + """
SELECT net.key, net_line, tel FROM net JOIN auth ON net.key = auth.key"""

_COGROUP = "WITH " + _AUTH + """,
keys AS (SELECT key FROM net UNION SELECT key FROM auth),
cg AS (
    SELECT k.key,
           coalesce((SELECT list(net_line ORDER BY net_line) FROM net WHERE net.key = k.key), []) AS net_lines,
           coalesce((SELECT list(tel ORDER BY tel) FROM auth WHERE auth.key = k.key), []) AS tels
    FROM keys k
)"""

LOG_COGROUP_SQL = _COGROUP + "\nSELECT key, net_lines, tels FROM cg"

LOG_COGROUP_REPORT_SQL = _COGROUP + """
SELECT key, key || ' --- ' || coalesce(list_aggregate(list_transform(net_lines, lambda x: ' -A- ' || x), 'string_agg', ''), '')
       || coalesce(list_aggregate(list_transform(tels, lambda x: ' -B- ' || x), 'string_agg', ''), '') AS report
FROM cg"""

NET_ASSET_ENRICH_SQL = r"""
WITH net AS (
    SELECT parts[1] AS account, parts[3] AS src_ip
    FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS parts FROM net_log)
    WHERE len(parts) >= 3
)
SELECT account, src_ip, hostname, owner FROM net LEFT JOIN asset_ips ON net.src_ip = asset_ips.ip"""


NET_LOG_LAST_LOGIN_SQL = r"""
WITH auth AS (
    SELECT p[1] AS account, p[3]::BIGINT AS login_time, min(p[2]) AS tel
    FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM auth_log)
    WHERE len(p) >= 4 AND regexp_full_match(p[3], '[0-9]{1,18}') AND p[4] = 'ok' GROUP BY ALL
),
net AS (
    SELECT p[1] AS account, p[2]::BIGINT AS time, p[3] AS src_ip, p[4] AS dst_ip,
           CASE WHEN regexp_full_match(p[6], '[0-9]{1,18}') THEN p[6]::BIGINT END AS bytes
    FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p FROM net_log)
    WHERE len(p) >= 6 AND regexp_full_match(p[2], '[0-9]{1,18}')
)
SELECT net.*, login_time, tel FROM net ASOF LEFT JOIN auth ON net.account = auth.account AND net.time >= auth.login_time"""
