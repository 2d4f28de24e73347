"""The corpus queries: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm import (
    decontamination, exact_dedup, language_id, license_scan, near_dedup, packing, piece_encoding,
    resharding, token_files, url_filter,
)
from fleetlens.llm.token_ids import load_definition
from fleetlens.session import new_shared_path, read_table

#: Hosts and paths whose pages are taken or left without asking the model.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return exact_dedup.copy_groups(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _tokenizer() -> str:
    """The byte-level tokenizer of the folder that TOKENIZER_DIR names."""
    return load_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids and list them as the files hold them."""
    path = new_shared_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer())
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of all documents, without their ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer(), with_ids=False)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies by shingles of four words."""
    return near_dedup.near_copies(read_table(spark, tables_dir, "documents"), words=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = language_id.identify(docs, language_id.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the table's files dealt anew to eight shards of equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    now = F.pmod(F.crc32(F.col("_metadata.file_name")), F.lit(8)).cast("int")
    placed = resharding.reshard(docs.select("doc_id", "text", now.alias("shard")), 8)
    return placed.select("doc_id", resharding.text_size(F.col("text")).alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = piece_encoding.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = piece_encoding.encode_texts(read_table(spark, tables_dir, "documents"), model, decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
