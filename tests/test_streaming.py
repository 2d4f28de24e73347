"""Streams fed file by file, stopped and restarted, end where batch jobs end."""

import datetime
import os
from collections import Counter

from fleetlens.operators import telemetry as tel
from fleetlens.operators.aggregations import word_count
from fleetlens.plans import lines as line_jobs, streams
from fleetlens.streaming import lifecycle as life
from fleetlens.streaming import word_counts as wc
from tests.conftest import rows_of


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``folder``; returns them in order."""
    out = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=1)):
        path = os.path.join(folder, f"part{i:02d}")
        piece.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def feed(spark, staged, dest, upto):
    """Expose the first ``upto`` staged folders' files in ``dest``."""
    os.makedirs(dest, exist_ok=True)
    for path in staged[:upto]:
        for f in os.listdir(path):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(dest, os.path.basename(path) + f)):
                os.link(os.path.join(path, f), os.path.join(dest, os.path.basename(path) + f))


def run(result, out, ckpt, mode):
    wc.write_batches(result, out, ckpt, mode).awaitTermination()


def test_word_counts_survive_restart(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/feed_lines.parquet")
    staged = split_into_files(lines, f"{scratch}/staged", 4)
    src = f"{scratch}/src"
    want = rows_of(word_count(lines))
    for mode in ("complete", "update"):
        out, ckpt = f"{scratch}/{mode}-out", f"{scratch}/{mode}-ckpt"
        for upto in (2, 2, 4):          # a restart with nothing new, then the rest
            feed(spark, staged, src, upto)
            stream = wc.read_line_stream(spark, src, files_per_batch=1)
            run(wc.running_counts(stream), out, ckpt, mode)
        got = (wc.latest_complete(spark, out) if mode == "complete"
               else wc.last_update_per_key(spark, out, "word", "count"))
        assert rows_of(got.select("word", "count")) == want


def test_windowed_counts_put_a_token_in_four_sliding_windows(spark, scratch):
    t = datetime.datetime(2026, 3, 1, 0, 0, 12)
    src = f"{scratch}/w"
    spark.createDataFrame([(t, "a b"), (None, "c")], wc.FEED_SCHEMA).write.parquet(src)
    out, ckpt = f"{scratch}/o", f"{scratch}/c"
    run(wc.windowed_counts(wc.read_line_stream(spark, src), "received_at", "20 seconds", "5 seconds"),
        out, ckpt, "complete")
    got = wc.latest_complete(spark, out).where("word = 'a'").orderBy("window_start").collect()
    assert [r.window_start.second for r in got] == [55, 0, 5, 10]
    assert all(r["count"] == 1 for r in got)


def test_lifecycle_stream_survives_restart(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/device_log_lines.parquet")
    staged = split_into_files(lines, f"{scratch}/staged", 3)
    src, root, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    for upto in (1, 3, 3):
        feed(spark, staged, src, upto)
        q = life.start_lifecycle_stream(life.read_log_stream(spark, src, files_per_batch=1), root, ckpt)
        q.awaitTermination()
    life.compacted(spark, root, f"{scratch}/compacted")
    for table in (root, f"{scratch}/compacted"):
        assert rows_of(life.lifecycle_table(spark, table)) == rows_of(tel.app_lifecycle(lines))


def test_watermark_drops_late_lines(spark, scratch):
    t0 = datetime.datetime(2026, 3, 1)
    at = lambda s: t0 + datetime.timedelta(seconds=s)   # seconds after t0
    src = f"{scratch}/src"
    batches = [[(at(100), "w")], [(at(300), "x")], [(at(105), "w"), (at(290), "y")]]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, wc.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/b{i}")
        feed(spark, [f"{scratch}/b{i}"], src, 1)
        stream = wc.read_line_stream(spark, src, files_per_batch=1)
        run(wc.windowed_counts(stream, "received_at", "10 seconds", watermark="1 minute"),
            out, ckpt, "append")
    got = {(r.window_start, r.word): r["count"] for r in wc.all_appended(spark, out).collect()}
    assert got == {(at(100), "w"): 1}


def test_arrival_windows_lie_within_the_run_and_add_up(spark, data_dir):
    d = f"{data_dir}/odd"
    begin = datetime.datetime.now() - datetime.timedelta(seconds=10)
    rows = streams.arrival_window_counts(spark, d).collect()
    assert begin <= rows[0].window_start and rows[-1].window_start <= datetime.datetime.now()
    assert [r.window_start for r in rows] == sorted(r.window_start for r in rows)
    counts = Counter()
    for r in rows:
        counts[r.word] += r["count"]
    assert counts == {r.word: r["count"] for r in line_jobs.word_count(spark, d).collect()}
