"""Exact deduplication that shuffles only documents that may have a copy.

Two passes over a Bloom filter. The first sets two bits for each text in one
64-bit word of the filter and keeps the bits that at least two documents set.
The second looks every document up: one of its bits missing means that no
other text equals it, so it passes straight through. Only the rest, copies and
a few chance hits, is grouped by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.common import stored

#: Words of 64 bits in the filter. Its table has at most so many rows of 16
#: bytes, which bounds what is broadcast to 16 MB. Beyond some hundred million
#: documents more rows are taken for possible copies and settled by the
#: exact grouping, so the result does not depend on the size.
FILTER_WORDS = 1 << 20


def normalised(text: Column) -> Column:
    """The text without blanks, tabs and line ends; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _cells(key: Column, words: int) -> list[Column]:
    """The key's word in the filter and the mask of its two bits there."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(key, shift), F.lit(64)).cast("int"))
            for shift in (40, 50)]
    return [F.pmod(key, F.lit(words)).alias("word"), bits[0].bitwiseOR(bits[1]).alias("mask")]


def repeated_bits(keys: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """First pass: (word, bits) with the bits that two or more rows of `keys` set.

    keys has one column `key` with a 64-bit hash. Masks are counted, so each
    task sends one row for each distinct mask.
    """
    masks = keys.select(*_cells(F.col("key"), words)).groupBy("word", "mask").agg(F.count("*").alias("n"))
    bit = F.explode(F.expr("filter(sequence(0, 63), b -> getbit(mask, b) = 1)"))
    return (masks.select("word", "n", bit.alias("bit"))
            .groupBy("word", "bit").agg(F.sum("n").alias("n")).filter("n > 1")
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))


def may_repeat(rows: DataFrame, key: Column, repeated: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """Second pass: add `may_repeat`, false only where no other row has the key."""
    word, mask = _cells(key, words)
    return (rows.withColumns({"_word": word, "_mask": mask})
            .join(F.broadcast(repeated.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))), "_word", "left")
            .withColumn("may_repeat", F.coalesce(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False)))
            .drop("_word", "_mask", "_bits"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = FILTER_WORDS) -> DataFrame:
    """One row per document with the document that stays for its text.

    Texts are equal when they are so after `normalised`. Of equal texts the
    one with the most code points stays, then the one with the smallest id; a
    null id comes last. Returns doc_id, keep_id, group_size, kept,
    text_sha256. Other columns of `docs` are not looked at. An empty table
    gives an empty result; rows that repeat an id are kept or dropped together.
    """
    text = normalised(F.col(text_col))
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"),
                                 F.sha2(text, 256).alias("text_sha256"),
                                 F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars")), "digests")
    repeated = stored(repeated_bits(digests.select("key"), words), "repeated-bits")
    flagged = may_repeat(digests, F.col("key"), repeated, words)
    single = flagged.filter("not may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    copies = flagged.filter("may_repeat").select("doc_id", "text_sha256", "chars")
    # A stored table on either side lets Spark split the rows of one very frequent text.
    groups = stored(copies.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id")).getField("doc_id").alias("keep_id")), "copy-groups")
    return single.unionByName(copies.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = FILTER_WORDS) -> DataFrame:
    """The documents that stay, with all their columns.

    A document that has no copy is neither shuffled nor joined with a table
    that grows with the corpus; possible copies are joined by id with those
    that stay. See `copy_groups` for which one stays.
    """
    groups = stored(copy_groups(docs, id_col, text_col, words).select("doc_id", "kept", "group_size"), "copy-decisions")
    dropped = groups.filter("not kept").select(F.xxhash64("doc_id").alias("key"))
    # Each dropped id counts twice, so its bits are in the filter for certain.
    listed = stored(repeated_bits(dropped.union(dropped), words), "dropped-bits")
    flagged = may_repeat(docs, F.xxhash64(F.col(id_col)), listed, words)
    through = flagged.filter("not may_repeat")
    kept = groups.filter("kept").select(F.col("doc_id").alias("_kept_id"))
    settled = flagged.filter("may_repeat").join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id")), "left_semi")
    return through.unionByName(settled).select(*docs.columns)
