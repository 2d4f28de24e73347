"""Telemetry parsing on hand-made collector lines (all values made up for the tests)."""

import json

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import telemetry as tel
from fleetlens.operators.envelope import RejectedLine, classify_lines, parse_envelopes, require_valid_lines
from tests.conftest import rows_of


def app(**kw):
    base = {"pkg_name": "p", "app_name": "A", "ver_name": "1", "cert_md5": "c", "ver_code": "1",
            "cert_issure": "CN=x", "md5": "m"}
    base.update(kw)
    return base


def line(body, source="10.0.0.1", tail=""):
    return f"{source}\t1772373088000\t{json.dumps({'head': {}, 'body': body})}{tail}"


def direct(apps, flag="all", **kw):
    return {"protol_type": "apkinfo", "agent_id": "ag", "udid": "u1", "apk_flag": flag,
            "data": apps, **kw}


def lines_df(spark, values):
    return spark.createDataFrame([(f"message/20260301/f.gz", i, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, value string")


def times(df):
    return sorted(tuple(r[t] for t in tel.TIMES) for r in df.collect())


@pytest.mark.parametrize("typ,install,update,want", [
    ("install", 100, 150, (100, 0, 0)),
    ("whatever", 100, 150, (100, 0, 0)),
    ("reinstall", 100, 200, (100, 200, 0)),
    ("uninstall", 90, 300, (90, 0, 300)),
    ("INSTALL", "100", 7, (100, 0, 0)),
    (None, None, None, (0, 0, 0)),
])
def test_lifecycle_times(spark, typ, install, update, want):
    a = app(type=typ, install_time=install, update_time=update)
    got = tel.app_lifecycle(lines_df(spark, [line(direct([a]))]))
    assert times(got) == [want]


def test_maxima_are_taken_separately(spark):
    vals = [line(direct([app(type=t, install_time=i, update_time=u)]))
            for t, i, u in [("install", 100, 150), ("reinstall", 100, 200), ("uninstall", 90, 300)]]
    got = tel.app_lifecycle(lines_df(spark, vals + vals))
    assert times(got) == [(100, 200, 300)]


def test_batched_fields_from_wrapper_or_item(spark):
    sub = {"protol_type": "apkinfo", "apk_flag": "update", "type": "reinstall",
           "install_time": 10, "update_time": 20,
           "data": [app(type="uninstall", install_time=30, update_time=40)]}
    other = {"protol_type": "heartbeat", "data": {"x": 1}}
    body = {"protol_type": "multi_message", "agent_id": "ag", "udid": "u1", "data": [other, sub]}
    df = lines_df(spark, [line(body)])
    assert times(tel.app_lifecycle(df)) == [(10, 20, 0)]
    assert times(tel.app_lifecycle(df, times_from="item")) == [(30, 0, 40)]
    row = tel.app_lifecycle(df).first()
    assert row["pkg_name"] is None and row["app_name"] == "A"
    assert tel.app_inventory(df).count() == 0


@pytest.mark.parametrize("value", [
    line(direct([app()], flag="none")),
    line(direct([app()], flag="ALL")),
    line(direct([])),
    line(direct({"pkg_name": "p"})),
    "10.0.0.1\t123",
    "10.0.0.1\t1\t{}\textra",
    "10.0.0.1\t1\t{\"body\": {\"protol_type\": \"apkinfo\"",
    "10.0.0.1\t1\t{\"head\": {}}",
    "10.0.0.1\t1\t{\"body\": null}",
    "",
    "\t\t\t",
])
def test_lines_that_give_no_apps(spark, value):
    assert tel.app_lifecycle(lines_df(spark, [value])).count() == 0


def test_trailing_tab_and_padding_are_accepted(spark):
    v = line(direct([app(type="install", install_time=5)]), source="  10.0.0.1 ", tail="\t\t")
    v = v.replace("\t{", "\t \n{")
    assert times(tel.app_lifecycle(lines_df(spark, [v]))) == [(5, 0, 0)]


def test_text_cleaning_differs_between_tables(spark):
    a = app(app_name="A\nB\tC\\p{C}\r", ver_name="1\t2", cert_issure="CN=\nx")
    df = lines_df(spark, [line(direct([a]))])
    life = tel.app_lifecycle(df).first()
    inv = tel.app_inventory(df).first()
    assert (life["app_name"], life["ver_name"], life["cert_issure"]) == ("ABC\r", "12", "CN=x")
    assert (inv["app_name"], inv["ver_name"], inv["cert_issure"]) == ("ABC\\p{C}\r", "1\t2", "CN=x")


def test_firmware_arm64_columns(spark):
    rom = {"/system/framework/arm64/boot.art": "x", "/system/framework/arm64/boot.oat": "y"}
    body = {"protol_type": "start_info", "agent_id": "ag", "udid": "u1",
            "data": [{"protol_type": "boot_info"}, {"protol_type": "rom_file", "rom_file": rom},
                     {"protol_type": "rom_file", "rom_file": "not a map"}]}
    df = lines_df(spark, [line(body), line(body)])
    crossed = tel.firmware_fingerprints(df).collect()
    straight = tel.firmware_fingerprints(df, swap_arm64=False).collect()
    assert [(r.arm_art, r.arm_oat, r.arm64_art, r.arm64_oat) for r in crossed] == [(None, None, "y", "x")]
    assert [(r.arm64_art, r.arm64_oat) for r in straight] == [("x", "y")]


def test_rejection_reasons(spark):
    vals = ["a\tb", "a\tb\tnot json", "a\tb\t[1]", "a\tb\t{\"x\":1}", "a\tb\t{\"body\":\"s\"}",
            line(direct([app()]))]
    got = classify_lines(lines_df(spark, vals), keep=("line_no",)).orderBy("line_no")
    assert [r.reason for r in got.collect()] == ["fields", "json", "json", "body", "body", None]


@pytest.mark.parametrize("change", [
    lambda v: v + " junk",
    lambda v: v + v.split("\t")[2],
    lambda v: v + "," + v.split("\t")[2],
    lambda v: v + '],"x":[{}',
    lambda v: v + ']],"all":[[{"body":{"udid":"b"}}',
    lambda v: v + "],[{}",
    lambda v: v + "]]} {}",
    lambda v: v.replace('"', "'"),
    lambda v: v.replace('"ver_code": "1"', '"ver_code": NaN'),
])
def test_text_that_is_not_one_json_object_is_rejected(spark, change):
    # Deliberately corrupted payloads, made up for the test.
    df = lines_df(spark, [change(line(direct([app()])))])
    assert [r.reason for r in classify_lines(df).collect()] == ["json"]
    assert tel.app_lifecycle(df).count() == 0


def test_odd_list_elements_leave_their_neighbours(spark):
    odd = ["x", 3, [1], None]
    mixed = [app(md5="a"), *odd, app(md5="b")]
    sub = {"protol_type": "apkinfo", "apk_flag": "all", "data": mixed}
    batched = {"protol_type": "multi_message", "agent_id": "ag", "udid": "u1"}
    for data in ([*odd, sub], [sub, {"protol_type": "heartbeat", "data": {"x": 1}}]):
        got = tel.app_lifecycle(lines_df(spark, [line({**batched, "data": data})]), times_from="item")
        assert sorted(r.md5 for r in got.collect()) == ["a", "b"]
    df = lines_df(spark, [line(direct(mixed))])
    assert sorted(r.md5 for r in tel.app_lifecycle(df).collect()) == ["a", "b"]
    assert sorted(r.md5 for r in tel.app_inventory(df).collect()) == ["a", "b"]
    rom = {"protol_type": "rom_file", "rom_file": {"/system/framework/arm/boot.art": "x"}}
    start = {"protol_type": "start_info", "agent_id": "ag", "udid": "u1", "data": [*odd, rom]}
    assert [r.arm_art for r in tel.firmware_fingerprints(lines_df(spark, [line(start)])).collect()] == ["x"]


def test_lifecycle_ignores_repeats_and_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/device_log_lines.parquet")
    base = rows_of(tel.app_lifecycle(lines))
    noisy = lines.unionByName(lines.sample(0.5, seed=7)).repartition(5)
    assert base == rows_of(tel.app_lifecycle(noisy))


def test_lifecycle_plan_has_one_scan_and_one_shuffle(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/device_log_lines.parquet")
    plan = tel.app_lifecycle(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query,sql_name,key", [
    ("approx_daily_active_devices", "DAILY_ACTIVE_DEVICES_SQL", "day"),
    ("approx_package_devices", "PACKAGE_DEVICES_EXACT_SQL", "pkg_name"),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_error_bounds(spark, data_dir, query, sql_name, key, scale):
    import duckdb
    from fleetlens.plans import telemetry, telemetry_sql
    d = f"{data_dir}/{scale}"
    est = {r[key]: r["devices_estimate"] for r in getattr(telemetry, query)(spark, d).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW device_log_lines AS SELECT * FROM '{d}/device_log_lines.parquet'")
    exact = dict(con.execute(getattr(telemetry_sql, sql_name)).fetchall())
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - v) / v for k, v in exact.items() if v]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_reports_do_not_depend_on_session_time_zone(spark, data_dir):
    from fleetlens.plans import telemetry
    d = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = rows_of(telemetry.late_upload_counts(spark, d))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert rows_of(telemetry.late_upload_counts(spark, d)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_huge_receive_time_is_not_a_time(spark):
    from fleetlens.plans import telemetry
    import tempfile
    d = tempfile.mkdtemp(prefix="late-")
    body = direct([app()])
    rows = [("message/20260305/f.gz", 0, line(body).replace("1772373088000", "99999999999999999"))]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(
        f"{d}/device_log_lines.parquet")
    got = telemetry.late_upload_counts(spark, d).collect()
    assert [(r.day, r.lines, r.late_lines, r.max_days_late) for r in got] == [("20260305", 1, 0, 0)]


def test_strict_parsing_names_the_first_rejected_line(spark):
    good = line(direct([app()]))
    df = spark.createDataFrame([("f2", 0, "bad"), ("f1", 7, "a\tb\t{"), ("f1", 3, good), ("f1", 5, "a\tb\t{}")],
                               "file_name string, line_no long, value string")
    with pytest.raises(RejectedLine, match="f1, line 5: .*body"):
        require_valid_lines(df)
    require_valid_lines(df.where("line_no = 3"))
    keep = ("file_name", "line_no")
    assert parse_envelopes(df.where("line_no = 3"), keep=keep, on_error="fail").count() == 1
    with pytest.raises(Exception, match="f1, 7, json"):
        parse_envelopes(df.where("line_no = 7"), keep=keep, on_error="fail").collect()
