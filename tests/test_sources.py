"""Jobs over raw files: gzip logs in, tab-separated files out."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import telemetry as tel
from fleetlens.plans import names, telemetry
from fleetlens.sources.edge_list import read_edge_list, write_edge_list
from fleetlens.sources.xml import pool_table, write_pool_file
from tests.conftest import rows_of


def write_log_folder(rows, root):
    """Write log-table rows back into the gzip files they came from."""
    files = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        files.setdefault(r.file_name, []).append(r.value)
    for name, values in files.items():
        rel_path = name.split("message/", 1)[1]
        path = os.path.join(root, rel_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(values) + "\n")


def test_lifecycle_job_reads_gzip_and_writes_one_tsv(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/device_log_lines.parquet")
    rows = [r for r in lines.collect() if "\n" not in r.value and "\r" not in r.value]
    logs = f"{scratch}/logs"
    write_log_folder(rows, logs)
    with open(f"{logs}/20260301/broken.gz", "wb") as f:   # deliberately corrupt gzip for the test
        f.write(b"\x1f\x8b\x08\x00not really gzip")
    out = f"{scratch}/out"
    telemetry.run_app_lifecycle(spark, logs, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    # Values may end in a CR, so only an LF ends a line.
    got = spark.read.option("sep", "\t").option("lineSep", "\n").option("emptyValue", "").schema(
        ",".join(f"{c} string" for c in tel.IDENTITY) + ", install_time long, update_time long, uninstall_time long"
    ).csv(out)
    kept = spark.createDataFrame(rows, lines.schema)
    assert rows_of(got) == rows_of(tel.app_lifecycle(kept))
    with pytest.raises(Exception):
        telemetry.run_app_lifecycle(spark, logs, out)


def test_quarantine_writes_rejects_and_counts(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/device_log_lines.parquet")
    counts = telemetry.quarantine_lines(lines, f"{scratch}/q")
    rejected = spark.read.parquet(f"{scratch}/q")
    assert counts["accepted"] + counts["rejected"] == lines.count()
    assert rejected.count() == counts["rejected"] > 0
    assert set(rejected.columns) >= {"file_name", "line_no", "value", "reason"}


def test_yearly_files_from_text(spark, scratch):
    # made-up name files for the test
    os.makedirs(f"{scratch}/names/r1")
    with open(f"{scratch}/names/r1/yob1999.txt", "w", newline="") as f:
        f.write("Ann,F,10\r\nBo,M, 5\r\n\r\nCy,M,n/a\nDi,F,\n")
    rows = names.read_name_files(spark, f"{scratch}/names/*/yob*.txt").collect()
    assert [(r["birth"], r["name"], r["count"]) for r in rows] == [("1999", "Ann", "10\r"), ("1999", "Bo", " 5\r"),
                                                          ("1999", "Cy", "n/a")]


def test_edge_list_round_trip(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 5)], "src long, dst long")
    write_edge_list(edges, f"{scratch}/el")
    g = read_edge_list(spark, f"{scratch}/el")
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == [(1, 2), (3, 2), (5, 5)]
    assert sorted(r.id for r in g.vertices.collect()) == [1, 2, 3, 5]


def test_pool_xml_round_trip(spark, scratch):
    pools = spark.createDataFrame([("a", "FAIR", 2, 1), ("b", "FIFO", None, 0)],
                                  "pool_name string, scheduling_mode string, weight int, min_share int")
    write_pool_file(pools, f"{scratch}/pools")
    got = sorted(tuple(r) for r in pool_table(spark, f"{scratch}/pools").collect())
    assert got == [("a", "FAIR", 2, 1), ("b", "FIFO", None, 0)]
