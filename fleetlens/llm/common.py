"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.session import new_shared_path

#: Letters whose case the operators fold; other alphabets stay as they are.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Bytes of rows that a Python worker gets at a time while a step is stored, and the setting for it.
BATCH_BYTES, BATCH_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers in small batches, unless the session has a limit of its own.

    Spark's usual 64 MB are held several times over, by the executor and by each worker.
    """
    if BATCH_SETTING in spark.conf.getAll:
        yield
        return
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows under the session's shared folder and read them back.

    Later steps read the files instead of computing the rows again, a lost
    executor costs only its running tasks, and Spark knows the table's size
    when it picks a join.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def literal_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A few parameter rows as a table that the JVM builds from the plan itself."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in row.items()]) for row in rows])))


#: All ASCII characters but digits and lower-case letters.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded(text: Column) -> Column:
    """Lower-cased text, empty for null, in which only A-Z give a to z.

    Faster on long texts than `lower_ascii`. Letters of other alphabets are
    folded too, except the two whose small form holds an ASCII letter.
    """
    text = F.coalesce(text, F.lit(""))
    for letter in "\u212a\u0130":
        text = F.replace(text, F.lit(letter), F.lit("\u0138"))
    return F.lower(text)


def words_of(text: Column, between: str = NOT_A_WORD) -> Column:
    """The folded text's words, runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(folded(text), between), "")
