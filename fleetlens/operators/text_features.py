"""Text features and classification with ``pyspark.ml``.

Tokens are lower-cased and split at every single whitespace character
(``ml.feature.Tokenizer``). Hashed term counts use ``HashingTF``, whose
bucket is the non-negative remainder of the 32-bit MurmurHash3 (x86, seed
42) of a term's UTF-8 bytes. Vectors are returned as long rows
``(text_id, bucket|term, value)`` so results join and compare like any table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF, HashingTF, Tokenizer, UnivariateFeatureSelector, Word2Vec,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import new_shared_path


def tokenize(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-cased whitespace tokens; rows with null text are dropped."""
    return Tokenizer(inputCol=text_col, outputCol=out).transform(df.where(F.col(text_col).isNotNull()))


def vector_entries(df: DataFrame, id_col: str, vec_col: str, index_name: str,
                   value_name: str, present: str | None = None) -> DataFrame:
    """Entries of a vector column as ``(id, index, value)`` rows.

    Those that are zero in ``present`` (the column itself unless given) are left out.
    Meant for narrow vectors (a few dozen buckets), which it expands densely.
    """
    entries = F.arrays_zip(vector_to_array(vec_col).alias("value"), vector_to_array(present or vec_col).alias("present"))
    return (df.select(id_col, F.posexplode(entries).alias(index_name, "_entry"))
            .where("_entry.present <> 0")
            .select(id_col, F.col(index_name).cast("int"), F.col("_entry.value").alias(value_name)))


def hashed_tf(tokens: DataFrame, num_features: int = 20, tokens_col: str = "tokens",
              out: str = "tf") -> DataFrame:
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(tokens)


def tf_idf(tokens: DataFrame, num_features: int = 20, tokens_col: str = "tokens") -> DataFrame:
    """Adds ``tfidf``: term count times ``ln((N + 1) / (df + 1))`` per bucket.

    The document frequencies are one distributed aggregate over all rows.
    """
    tf = hashed_tf(tokens, num_features, tokens_col)
    return IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)


def term_occurrences(tokens: DataFrame, id_col: str, tokens_col: str = "tokens") -> DataFrame:
    """``(id, term, count)``: occurrences of each term in each text."""
    return (tokens.select(id_col, F.explode(tokens_col).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).cast("double").alias("count")))


def learned_vocabulary(occurrences: DataFrame, vocab_size: int, min_df: int) -> DataFrame:
    """``(term, term_index)``: the ``vocab_size`` most frequent terms in ``min_df``+ texts.

    Ranked by total occurrences, ties by term; the top-k is taken per task
    and merged, so only ``vocab_size`` rows per task move.
    """
    stats = (occurrences.groupBy("term")
             .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("docs"))
             .where(F.col("docs") >= min_df))
    order = [F.col("total").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(vocab_size)
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1)
                      .cast("int").alias("term_index"))


def given_vocabulary(spark, terms: list[str]) -> DataFrame:
    """``(term, term_index)`` for a list of distinct terms, in list order."""
    if len(set(terms)) != len(terms):
        raise ValueError("vocabulary terms must be distinct")
    return spark.createDataFrame(list(zip(terms, range(len(terms)))),
                                 "term string, term_index int")


def vocabulary_counts(occurrences: DataFrame, vocabulary: DataFrame, id_col: str,
                      max_broadcast_terms: int = 1_000_000) -> DataFrame:
    """Occurrence rows restricted to a vocabulary, with each term's index.

    A vocabulary is bounded by its size parameter, so it is broadcast when
    it fits under ``max_broadcast_terms`` and joined by shuffle otherwise.
    """
    from fleetlens.operators.relational import bounded_broadcast
    small = bounded_broadcast(vocabulary, max_broadcast_terms)
    voc = small if small is not None else vocabulary
    return occurrences.join(voc, "term").select(id_col, "term", "term_index", "count")


def document_embeddings(tokens: DataFrame, size: int = 3, min_count: int = 0, seed: int = 42,
                        tokens_col: str = "tokens", partitions: int | None = None):
    """Train word vectors and average them per text; returns (model, rows with ``embedding``)."""
    parts = partitions or tokens.sparkSession.sparkContext.defaultParallelism
    w2v = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol=tokens_col,
                   outputCol="vec", numPartitions=parts)
    model = w2v.fit(tokens)
    return model, model.transform(tokens).withColumn("embedding", vector_to_array("vec"))


# Classifier -----------------------------------------------------------------

def risk_pipeline(text_col: str = "text", label_col: str = "label", max_iter: int = 10,
                  reg_param: float = 0.01, threshold: float = 0.5,
                  num_features: int = 1 << 16, selection_fpr: float = 0.001) -> Pipeline:
    """Tokens, binary hashed terms, chi-square term selection, logistic regression.

    Term selection keeps terms whose association with the label passes a
    chi-square test at false-positive rate ``selection_fpr``; with few
    labelled texts this removes the noise of thousands of neutral words.
    The regression is binary, L2-penalised, with intercept and standardised
    features (``pyspark.ml`` defaults).
    """
    return Pipeline(stages=[
        Tokenizer(inputCol=text_col, outputCol="_tokens"),
        HashingTF(inputCol="_tokens", outputCol="_terms", numFeatures=num_features, binary=True),
        UnivariateFeatureSelector(featuresCol="_terms", outputCol="features", labelCol=label_col,
                                  selectionMode="fpr")
        .setFeatureType("categorical").setLabelType("categorical")
        .setSelectionThreshold(selection_fpr),
        LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=0.0, fitIntercept=True,
                           standardization=True, threshold=threshold),
    ])


def merged_params(classifier: LogisticRegression, *overrides: dict) -> dict:
    """Merge parameter overrides (by name); a later map wins over an earlier one."""
    merged: dict = {}
    for o in overrides:
        for name, value in o.items():
            merged[classifier.getParam(name)] = value
    return merged


def fit_classifier(pipeline: Pipeline, training: DataFrame, *overrides: dict, path: str | None = None) -> PipelineModel:
    """Fit, applying parameter overrides to the logistic regression stage.

    The model is saved, at ``path`` or else in the shared folder, and read back.
    A newly fitted one holds a summary of its training and with it the
    session, which can't always be sent to tasks: not once it has observed a
    metric. The saved model has only the parameters and coefficients.
    """
    lr = pipeline.getStages()[-1]
    params = merged_params(lr, *overrides)
    model = pipeline.fit(training, params) if params else pipeline.fit(training)
    path = path or new_shared_path(training.sparkSession, "classifier")
    model.write().save(path)
    return PipelineModel.load(path)


def effective_params(model: PipelineModel) -> dict[str, object]:
    """The parameter values the fitted regression actually used."""
    lr_model = model.stages[-1]
    return {p.name: v for p, v in lr_model.extractParamMap().items()}


def score(model: PipelineModel, df: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """``(id, probability, prediction)``: P(label 1), and 1.0 when it exceeds ``threshold``."""
    prob = vector_to_array(model.stages[-1].getOrDefault("probabilityCol"))
    scored = model.transform(df).select(id_col, prob.getItem(1).alias("probability"))
    return scored.select(id_col, "probability",
                         F.when(F.col("probability") > threshold, 1.0).otherwise(0.0)
                         .alias("prediction"))


def accuracy(scored: DataFrame, labels: DataFrame, id_col: str, label_col: str = "label") -> Column:
    return scored.join(labels, id_col).agg(
        F.avg((F.col("prediction") == F.col(label_col)).cast("double")).alias("accuracy"))
