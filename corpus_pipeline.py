"""From raw documents to training sequences, in five stages.

Each stage is written as Parquet and read again by the next, so a failed run
can go on from the last table that is complete. A null text counts as empty.
An empty table passes through every stage as an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from fleetlens.llm.common import stored
from fleetlens.llm.token_ids import load_definition
from fleetlens.session import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; learn the languages from all labelled ones.

    Where no document is labelled nothing can be judged, and all stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model)
    rejected = found.filter("lang_pred = 'und'").select("doc_id")
    return docs.join(stored(rejected, "no-language"), "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the fullest document of those with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_dedup.near_copies(docs).filter("not kept").select("doc_id")
    return docs.join(stored(dropped, "dropped-near-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "leaked-documents"), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents that are left into training sequences with their token ids."""
    return packing.pack_documents(docs, load_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language ID", keep_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
