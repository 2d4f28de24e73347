"""Values that must be read exactly, on small rows made up for the test."""

import pytest
from fleetlens.operators.windows import trailing_sum
from fleetlens.plans import text
from fleetlens.plans.names import count_value
from fleetlens.sources.text import write_tsv


def test_only_decimal_numbers_count(spark):
    rows = [(x,) for x in ("12", " 7\r", "-1.5e2", "NaN", "Infinity", "12d", "0x1p3", "n/a", "")]
    got = [r[0] for r in spark.createDataFrame(rows, "count string").select(count_value()).collect()]
    assert got == [12.0, 7.0, -150.0, None, None, None, None, None, None]


def test_trailing_sum_over_more_than_an_hour(spark):
    df = spark.createDataFrame([("a", t, 1) for t in (0, 3599, 3601, 7300, 9000)], "k string, t long, v int")
    got = {r.t: r.trailing_sum for r in trailing_sum(df, "k", "t", "v", seconds=5000).collect()}
    assert got == {0: 1, 3599: 2, 3601: 3, 7300: 3, 9000: 2}


def test_tsv_keeps_spaces_at_the_ends(spark, scratch):
    write_tsv(spark.createDataFrame([(" a ", "b ")], "x string, y string"), f"{scratch}/out")
    assert [r[0] for r in spark.read.text(f"{scratch}/out").collect()] == [" a \tb "]


def test_every_counted_bucket_has_a_weight(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    keys = [{(r.text_id, r.bucket) for r in f(spark, tables).collect()} for f in (text.text_tfidf, text.hashed_term_counts)]
    assert keys[0] == keys[1]


@pytest.mark.parametrize("name", ["running_word_count", "app_lifecycle_stream"])
def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch, name):
    from fleetlens.plans import streams
    tables = f"{data_dir}/sf0.001"
    for table in ("feed_lines", "device_log_lines"):
        spark.read.parquet(f"{tables}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one, many = (sorted(map(str, getattr(streams, name)(spark, d).collect())) for d in (tables, scratch))
    assert one and one == many
