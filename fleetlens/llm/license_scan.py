"""License notices in documents: exact phrases and a set-similarity join.

Documents are read as overlapping blocks of words. A block matches a notice
template when it holds at least `threshold` of the template's distinct words.
The join finds every such block without comparing all blocks with all
templates: a template's words are ordered from the rarest in the corpus to the
most frequent, and a block that misses all words of a short prefix of that
order cannot reach the threshold.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.common import literal_table, stored, words_of

#: A word of a notice.
WORD = "[a-z0-9]+"

#: Phrases that name a license wherever their words stand next to each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as projects print them, by the label they get.
NOTICES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "gpl-notice": "is licensed under the GNU General Public License",
    "gpl-terms": "redistribute it and/or modify it under the terms of the GNU General Public License",
    "mit-notice": "Released under the MIT License",
    "mit-terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

#: Words in a block; each begins half a block after the last, so that a
#: passage of up to half a block lies whole in one of them.
BLOCK = 64


def _places(words: Column, phrase: str, label: str) -> Column:
    """(at, label) where the phrase's words stand next to each other, counted from 0."""
    parts = phrase.split()
    hit = lambda i: reduce(and_, [F.get(words, i + k) == w for k, w in enumerate(parts)])
    found = F.filter(F.sequence(F.lit(0), F.size(words) - F.lit(1)), hit)
    none = F.array().cast("array<int>")
    found = F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]), found).otherwise(none)
    return F.transform(found, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  threshold: float = 0.9, block: int = BLOCK) -> DataFrame:
    """License phrases and notices of every document.

    Returns doc_id, n_words, n_base (places of `phrases`), first_word and
    last_word (smallest and largest of them, else null), base_labels, labels
    (with those of matching notices; distinct, sorted, comma-joined), score
    (the largest share of a notice found in a block; 1 where a phrase stands)
    and notice_blocks, the matching blocks with the number of their first word.
    A null or empty text has no words, labels '' and score 0. Rows that repeat
    an id are each scanned and share the labels found in any of them.
    """
    if not notices or not phrases:
        raise ValueError("give at least one phrase and one notice")
    spark = docs.sparkSession
    sets = {label: sorted(set(re.findall(WORD, text.lower()))) for label, text in notices.items()}
    if max(map(len, sets.values())) > block // 2:
        raise ValueError("a notice is longer than half a block")
    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))

    vocabulary = sorted(set().union(*sets.values()))
    frequency = dict(texts.select(F.explode("words").alias("word")).filter(F.col("word").isin(vocabulary))
                     .groupBy("word").agg(F.count("*")).collect())
    prefixes = []
    for label, words in sets.items():
        least = math.ceil(threshold * len(words) - 1e-9)
        ranked = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        prefixes += [{"token": w, "label": label, "rank": rank, "size": len(words), "least": least, "notice": ranked}
                     for rank, w in enumerate(ranked[:len(words) - least + 1])]

    w, half = F.col("words"), block // 2
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(w) / half).cast("int") - 2, F.lit(0))),
        lambda b: F.array_intersect(F.slice(w, b * half + 1, F.lit(block)), F.lit(vocabulary)))
    places = [_places(w, phrase, label) for phrase, label in phrases.items()]
    scanned = stored(texts.select(
        "doc_id", F.size(w).cast("long").alias("n_words"), F.concat(*places).alias("places"),
        F.when(F.arrays_overlap(w, F.lit(sorted({p["token"] for p in prefixes}))), blocks).alias("blocks")), "license-blocks")

    # A shared prefix word makes a candidate; the length and position filters
    # drop those that cannot hold enough of the notice's words any more.
    candidates = (scanned.select("doc_id", F.posexplode("blocks").alias("block", "tokens"))
                  .select("*", F.explode("tokens").alias("token"))
                  .join(F.broadcast(literal_table(spark, prefixes)), "token")
                  .filter("size(tokens) >= least and size - rank >= least"))
    matches = (candidates.withColumn("found", F.size(F.array_intersect("tokens", "notice")))
               .filter("found >= least")
               .groupBy("doc_id").agg(
                   F.collect_set("label").alias("notice_labels"),
                   F.max(F.col("found") / F.col("size")).alias("share"),
                   F.sort_array(F.collect_set(F.struct((F.col("block") * half).cast("long").alias("first_word"), "label")))
                   .alias("notice_blocks")))
    none = F.array().cast("array<string>")
    base = F.array_distinct(F.col("places.label"))
    return (scanned.drop("blocks").join(matches, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("notice_labels", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        "notice_blocks"))
