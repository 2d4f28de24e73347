import math
import struct
from collections import Counter

from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetlens.operators import text_features
from fleetlens.plans import text as X


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, i * 4)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def py_tokens(text):
    import re
    toks = re.split(r"[ \t\n\r\x0b\x0c]", text.lower())
    while toks and toks[-1] == "":
        toks.pop()
    return toks if text.strip(" \t\n\r\x0b\x0c") or text == "" else []


def brute_force(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/app_texts.parquet").where("text is not null").collect()
    return {r.text_id: py_tokens(r.text) for r in rows}


def test_tokens_match_python(spark, data_dir):
    d = f"{data_dir}/odd"
    got = {r.text_id: list(r.tokens) for r in X.text_tokens(spark, d).collect()}
    assert got == brute_force(spark, d)


def test_hashed_counts_and_tfidf_match_brute_force(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    docs = brute_force(spark, d)
    tf = {}
    for tid, toks in docs.items():
        for b, c in Counter(murmur3_32(t.encode("utf-8")) % 20 for t in toks).items():
            tf[(tid, b)] = float(c)
    got = {(r.text_id, r.bucket): r.tf for r in X.hashed_term_counts(spark, d).collect()}
    assert got == tf
    n = len(docs)
    df = Counter(b for (_, b) in tf)
    want = {k: v * math.log((n + 1) / (df[k[1]] + 1)) for k, v in tf.items()}
    got = {(r.text_id, r.bucket): r.weight for r in X.text_tfidf(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_embeddings_one_vector_per_text(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    rows = X.document_embeddings(spark, d).collect()
    texts = spark.read.parquet(f"{d}/app_texts.parquet").where("text is not null").count()
    assert len(rows) == texts and all(len(r.embedding) == 3 for r in rows)


def test_classifiers_reach_holdout_accuracy(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    scored = X.text_risk_classifier(spark, d)
    assert X.holdout_accuracy(scored, spark, d) >= 0.85
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    model, params = X.classifier_overrides_model(spark, d)
    assert (params["maxIter"], params["regParam"], params["threshold"]) == (30, 0.1, 0.55)
    strict = X.classifier_overrides(spark, d)
    assert X.holdout_accuracy(strict, spark, d) >= 0.8
    assert strict.where((F.col("probability") > 0.55) != (F.col("prediction") == 1.0)).count() == 0


def test_classifier_scores_after_an_observed_metric(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    # Made-up descriptions.
    rows = [(i, "reads every message" if i % 2 else "shows the weather", float(i % 2)) for i in range(40)]
    texts = spark.createDataFrame(rows, "text_id long, text string, label double")
    model = text_features.fit_classifier(text_features.risk_pipeline(), texts, {"regParam": 0.1})
    assert text_features.effective_params(model)["regParam"] == 0.1
    scored = text_features.score(model, texts, "text_id", 0.5).collect()
    assert {r.text_id: r.prediction for r in scored} == {i: label for i, _, label in rows}
