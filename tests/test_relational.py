import datetime
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import relational as rel
from fleetlens.operators.windows import moving_stats, trailing_sum
from fleetlens.plans import assets
from fleetlens.sources.json import write_json
from tests.conftest import rows_of


def render(v):
    if v is None:
        return "null"
    if isinstance(v, list):
        return "[" + ", ".join(render(x) for x in v) + "]"
    if isinstance(v, datetime.datetime):
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            s += ("." + f"{v.microsecond:06d}").rstrip("0")
        return s
    return str(v)


@pytest.mark.parametrize("needle", ["dor", "null", ",linux", "2026-03-0", "zz-none"])
def test_text_search_matches_python_rendering(spark, data_dir, needle):
    d = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{d}/asset_ips.parquet").collect()
    want = sorted(str(r) for r in rows if needle in "[" + ",".join(render(x) for x in r) + "]")
    got = sorted(str(r) for r in assets.asset_text_search(spark, d, needle).collect())
    assert got == want


def test_upsert_picks_latest_and_prefers_updates(spark):
    t = datetime.datetime(2026, 3, 1)
    schema = "ip string, hostname string, owner string, os string, tags array<string>, updated_at timestamp_ntz"
    base = spark.createDataFrame([("a", "h1", None, None, [], t), ("a", "h2", None, None, None, t),
                                  ("b", "h3", None, None, ["x"], t), (None, "h4", None, None, [], t)], schema)
    upd = spark.createDataFrame([("a", "u1", None, None, [], t), ("b", "u2", None, None, [],
                                  t - datetime.timedelta(days=1)), ("c", "u3", None, None, [], t)], schema)
    got = {r.ip: (r.hostname, r.source) for r in assets.upsert_assets(base, upd).collect()}
    assert got == {"a": ("u1", "update"), "b": ("h3", "base"), "c": ("u3", "update")}


def test_upsert_on_tables_has_one_row_per_ip(spark, data_dir):
    d = f"{data_dir}/odd"
    out = assets.asset_upsert(spark, d)
    assert out.count() == out.select("ip").distinct().count()
    base = spark.read.parquet(f"{d}/asset_ips.parquet")
    upd = spark.read.parquet(f"{d}/asset_ip_updates.parquet")
    ips = base.select("ip").union(upd.select("ip")).where("ip is not null").distinct().count()
    assert out.count() == ips


def test_cogroup_report_example(spark):
    left = spark.createDataFrame([("k", "k"), ("k", "a")], "key string, line string")
    right = spark.createDataFrame([("k", "1"), ("z", "2")], "key string, tel string")
    grouped = rel.cogroup(left, right, "key", "line", "tel", "lines", "tels")
    got = {r.key: r.report for r in rel.render_cogroup(grouped, "lines", "tels").collect()}
    assert got == {"k": "k ---  -A- a -A- k -B- 1", "z": "z ---  -B- 2"}


def test_trailing_sum_is_the_same_for_any_bucket(spark):
    # Made-up events; every bucket length puts the borders elsewhere.
    rows = [("tablet", 40, 5), ("tablet", 41, None), ("tablet", 42, 7), ("tablet", 42, 1), ("tablet", 47, 2),
            ("kiosk", 41, 9), ("kiosk", 44, 3), ("quiet", 6, None)]
    df = spark.createDataFrame(rows, "udid string, time long, count int")
    for bucket in (3, 4, 7, 3600):
        got = {(r.udid, r.time): r.trailing_sum for r in
               trailing_sum(df, "udid", "time", "count", 3, bucket).collect()}
        assert got == {("tablet", 40): 5, ("tablet", 41): 5, ("tablet", 42): 13, ("tablet", 47): 2,
                       ("kiosk", 41): 9, ("kiosk", 44): 3, ("quiet", 6): None}


def test_trailing_sum_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("ab"), rnd.randrange(0, 60), rnd.choice([None, 1, 2, 3])) for _ in range(300)]
    df = spark.createDataFrame(rows, "udid string, time long, count int")
    got = rows_of(trailing_sum(df, "udid", "time", "count", 4, 10).select(
        "udid", "time", "count", "trailing_sum"))
    want = []
    for u, t, c in rows:
        vals = [c2 for u2, t2, c2 in rows if u2 == u and t - 3 <= t2 <= t and c2 is not None]
        want.append((u, t, c, sum(vals) if vals else None))
    from collections import Counter
    assert got == Counter(want)


def test_moving_stats_shrink_at_both_ends(spark):
    # Made-up site figures.
    rows = [("shop", "2026-05-02", 10), ("shop", "2026-05-04", 30), ("shop", "2026-05-05", 80), ("blog", "2026-05-04", 6)]
    df = spark.createDataFrame(rows, "site string, day string, user_cnt int")
    got = {(r.site, r.day): (r.moving_avg, r.moving_count)
           for r in moving_stats(df, ["site"], ["day"], "user_cnt").collect()}
    assert got == {("shop", "2026-05-02"): (20.0, 2), ("shop", "2026-05-04"): (40.0, 3),
                   ("shop", "2026-05-05"): (55.0, 2), ("blog", "2026-05-04"): (6.0, 1)}


def test_lookup_join_falls_back_past_bound(spark):
    fact = spark.createDataFrame([("a",), ("b",)], "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    small = rel.lookup_join(fact, dim, "k", "left", max_broadcast_rows=10)
    large = rel.lookup_join(fact, dim, "k", "left", max_broadcast_rows=1)
    assert rows_of(small) == rows_of(large)
    small.collect()
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sql_where_the_winner_is_unique(spark, data_dir, scale):
    import duckdb
    from tests.conftest import norm
    d = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for t in ("asset_ips", "asset_ip_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    candidates = con.execute("""
        WITH both_rows AS (
            SELECT *, 'base' AS source, 0 AS r FROM asset_ips WHERE ip IS NOT NULL
            UNION ALL SELECT *, 'update', 1 FROM asset_ip_updates WHERE ip IS NOT NULL),
        ranked AS (SELECT *, rank() OVER (PARTITION BY ip ORDER BY updated_at DESC, r DESC) AS rk FROM both_rows)
        SELECT ip, hostname, owner, os, tags, updated_at, source FROM ranked WHERE rk = 1""").fetchall()
    best = {}
    for row in candidates:
        best.setdefault(row[0], set()).add(tuple(norm(x) for x in row))
    got = {r.ip: tuple(norm(x) for x in r) for r in assets.asset_upsert(spark, d).collect()}
    assert got.keys() == best.keys()
    assert all(got[ip] in rows for ip, rows in best.items())
    unique = [ip for ip, rows in best.items() if len(rows) == 1]
    assert len(unique) >= 0.9 * len(best)


def test_latest_event_before_each_row_for_any_span(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("abc"), rnd.randrange(60), i) for i in range(200)] + [("no events", 3, 200)]
    events = [(rnd.choice("ab"), rnd.randrange(10, 60), rnd.choice("xyz")) for _ in range(15)]
    want = []
    for key, time, i in rows:
        before = [(t, v) for k, t, v in events if k == key and t <= time]
        at = max((t for t, _ in before), default=None)
        want.append((key, time, i, at, min((v for t, v in before if t == at), default=None)))
    left = spark.createDataFrame(rows, "key string, time long, i int")
    right = spark.createDataFrame(events, "key string, time long, tel string")
    for span in (1, 7, 1000):
        got = rel.latest_before(left, right, "key", "time", "tel", "login_time", span)
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_typed_records_follow_the_declared_schema(spark):
    lines = spark.createDataFrame([("a|7|x|more",), ("b|-7|",), ("c|1x|y",), ("d||z||",), ("e",)], "line string")
    got = rel.typed_records(lines, "line", "|", "name string, n long, rest string")
    assert [tuple(r) for r in got.collect()] == [("a", 7, "x"), ("c", None, "y"), ("d", None, "z")]


@pytest.mark.parametrize("schema", [None, assets.ASSET_SCHEMA])
def test_asset_changes_read_from_json(spark, scratch, schema):
    t = [datetime.datetime(2026, 4, 1, 0, 0, 0, micro) for micro in range(3)]
    old = [("a", "h", "o", None, ["x", "y"], t[1]), ("a", "older", "o", None, [], t[0]), ("b", "h", None, None, None, t[2]),
           (None, "h", None, None, None, t[0]), ("same", "h", None, None, [], t[0])]
    new = [("a", "h", "O", None, ["y", "x"], t[1]), ("b", "late", None, None, None, t[1]), ("c", None, None, None, [], t[0]),
           (None, "g", None, None, None, t[0]), ("same", "h", None, None, [], t[2])]
    for name, rows in (("old", old), ("new", new)):
        write_json(spark.createDataFrame(rows, assets.ASSET_SCHEMA), f"{scratch}/{name}")
    got = assets.asset_changes(spark, f"{scratch}/old", f"{scratch}/new", schema)
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        ("a", "owner", "o", "O"), ("a", "tags", "[x, y]", "[y, x]"), ("c", "tags", None, "[]")]
