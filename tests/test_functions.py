import pytest
from pyspark.sql import functions as F
from fleetlens.functions.text import jvm_split, scrub, text_or_null, trim_controls, utf16_length


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,want", [
    ("a\tb\tc", ["a", "b", "c"]),
    ("a\tb\tc\t\t", ["a", "b", "c"]),
    ("\ta\t\tb", ["", "a", "", "b"]),
    ("", [""]),
    ("\t\t", []),
    (None, None),
])
def test_jvm_split_drops_trailing_empty_fields(spark, value, want):
    assert one(spark, lambda c: jvm_split(c, "\t"), value) == want


def test_jvm_split_multichar_separator(spark):
    assert one(spark, lambda c: jvm_split(c, "--"), "a--b----") == ["a", "b"]


@pytest.mark.parametrize("value,want", [
    ("\x00\x01 a b \t\r\n", "a b"), ("   ", ""), (" x ", " x "), (None, None),
])
def test_trim_controls_is_jvm_trim(spark, value, want):
    assert one(spark, trim_controls, value) == want


@pytest.mark.parametrize("value,want", [("abc", 3), ("😀", 2), ("站点", 2), ("", 0)])
def test_utf16_length(spark, value, want):
    assert one(spark, utf16_length, value) == want


def test_scrub_removes_literals_in_order(spark):
    # "\p{\nC}" becomes "\p{C}" once the newline goes, and that text is removed next.
    assert one(spark, scrub, "a\nb\tc\\p{C}d\\p{\nC}e\r") == "abcde\r"
    assert one(spark, scrub, None) is None


def test_scrub_control_chars_option(spark):
    assert one(spark, lambda c: scrub(c, control_chars=True), "a\rb​c") == "abc"


def test_text_or_null(spark):
    assert one(spark, text_or_null, None) == "null"


def test_row_to_map(spark):
    from fleetlens.functions.text import row_to_map
    df = spark.createDataFrame([("Ann", 30)], "name string, age int")
    assert df.select(row_to_map("name", "age").alias("m")).first()["m"] == {"name": "Ann", "age": "30"}


def test_read_delimited_and_sql(spark, tmp_path):
    from fleetlens.operators.relational import run_sql
    from fleetlens.sources.text import read_delimited
    p = tmp_path / "boats.txt"
    p.write_text("Petrel, 8\nHeron, x\nTern, 15 ,spare\nGannet\n")   # made-up boats for the test
    boats = read_delimited(spark, str(p), ["name", "length"], ",", {"length": "long"})
    assert [tuple(r) for r in boats.collect()] == [("Petrel", 8), ("Heron", None), ("Tern", 15), ("Gannet", None)]
    got = run_sql(spark, "SELECT name FROM boats WHERE length BETWEEN 10 AND 20", boats=boats)
    assert [r.name for r in got.collect()] == ["Tern"]
