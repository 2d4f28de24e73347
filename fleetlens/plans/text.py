"""Text jobs over ``app_texts`` (text_id, label, text, lang).

``label`` is 1.0 for risky apps, 0.0 for benign ones and null for texts to
score. Texts with ``text_id % 5 = 0`` are held out of training so the
classifier can be checked on labelled texts it has not seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import text_features as tf
from fleetlens.session import new_shared_path, read_table



def holdout() -> F.Column:
    """Texts kept out of training for checking the classifier."""
    return F.col("text_id") % 5 == 0

DEFAULT_VOCABULARY = ["mi", "kalo", "dor"]
OVERRIDES = ({"maxIter": 30}, {"regParam": 0.1, "threshold": 0.55})


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_texts").where(F.col("text").isNotNull())


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf.tokenize(read_table(spark, tables_dir, "app_texts").select("text_id", "text"))


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of each description."""
    return _tokens(spark, tables_dir).select("text_id", "tokens")


def hashed_term_counts(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """Term counts per hash bucket of each description."""
    v = tf.hashed_tf(_tokens(spark, tables_dir), num_features)
    return tf.vector_entries(v, "text_id", "tf", "bucket", "tf")


def text_tfidf(spark: SparkSession, tables_dir: str, num_features: int = 20) -> DataFrame:
    """TF-IDF weight per hash bucket of each description."""
    v = tf.tf_idf(_tokens(spark, tables_dir), num_features)
    return tf.vector_entries(v, "text_id", "tfidf", "bucket", "weight", present="tf")


def learned_vocab_counts(spark: SparkSession, tables_dir: str, vocab_size: int = 3,
                         min_df: int = 2) -> DataFrame:
    """Counts of the most frequent terms that occur in at least ``min_df`` texts."""
    occ = tf.term_occurrences(_tokens(spark, tables_dir), "text_id")
    return tf.vocabulary_counts(occ, tf.learned_vocabulary(occ, vocab_size, min_df), "text_id")


def given_vocab_counts(spark: SparkSession, tables_dir: str,
                       vocabulary: list[str] | None = None) -> DataFrame:
    """Counts of a given list of terms in each description."""
    occ = tf.term_occurrences(_tokens(spark, tables_dir), "text_id")
    voc = tf.given_vocabulary(spark, vocabulary or DEFAULT_VOCABULARY)
    return tf.vocabulary_counts(occ, voc, "text_id")


def document_embeddings(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Three-dimensional word vectors averaged per description."""
    _, out = tf.document_embeddings(_tokens(spark, tables_dir), size=size)
    return out.select("text_id", "embedding")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return texts(spark, tables_dir).where(F.col("label").isNotNull() & ~holdout())


def train_risk_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          *overrides: dict) -> PipelineModel:
    """Fit the risk classifier and save it, at ``model_path`` for later scoring."""
    return tf.fit_classifier(tf.risk_pipeline(), training_rows(spark, tables_dir), *overrides, path=model_path)


def text_risk_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save, reload and score every description for risk (threshold 0.5)."""
    model = train_risk_classifier(spark, tables_dir, new_shared_path(spark, "risk-model"))
    return tf.score(model, texts(spark, tables_dir), "text_id", 0.5)


def classifier_overrides_model(spark: SparkSession, tables_dir: str):
    """Refit with overrides (30 iterations, regularisation 0.1, threshold 0.55).

    Returns the model and the parameter values it used.
    """
    model = train_risk_classifier(spark, tables_dir, None, *OVERRIDES)
    return model, tf.effective_params(model)


def classifier_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the refitted classifier with its stricter 0.55 threshold."""
    model, params = classifier_overrides_model(spark, tables_dir)
    return tf.score(model, texts(spark, tables_dir), "text_id", float(params["threshold"]))


def holdout_accuracy(scored: DataFrame, spark: SparkSession, tables_dir: str) -> float:
    labels = texts(spark, tables_dir).where(F.col("label").isNotNull() & holdout()).select(
        "text_id", "label")
    return float(tf.accuracy(scored, labels, "text_id").first()["accuracy"])


# Tokens in SQL: lower-case, split at single whitespace characters, drop
# trailing empty tokens (a text of only whitespace has none).
_TOKENS = r"""toks AS (
    SELECT text_id,
           CASE WHEN regexp_replace(lower(text), '[ \t\n\r\x0B\x0C]+$', '') = '' AND text <> '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\r\x0B\x0C]+$', ''), '[ \t\n\r\x0B\x0C]')
           END AS tokens
    FROM app_texts WHERE text IS NOT NULL
),
occ AS (
    SELECT text_id, term, count(*)::DOUBLE AS count
    FROM (SELECT text_id, unnest(tokens) AS term FROM toks) GROUP BY ALL
)"""

TEXT_TOKENS_SQL = "WITH " + _TOKENS + "\nSELECT text_id, tokens FROM toks"
LEARNED_VOCAB_COUNTS_SQL = "WITH " + _TOKENS + """,
voc AS (
    SELECT term, (row_number() OVER (ORDER BY total DESC, term) - 1)::INTEGER AS term_index
    FROM (SELECT term, sum(count) AS total FROM occ GROUP BY term HAVING count(*) >= 2)
    ORDER BY total DESC, term LIMIT 3
)
SELECT text_id, occ.term, term_index, count FROM occ JOIN voc USING (term)"""
GIVEN_VOCAB_COUNTS_SQL = "WITH " + _TOKENS + """,
voc AS (SELECT * FROM (VALUES ('mi', 0), ('kalo', 1), ('dor', 2)) t(term, term_index))
SELECT text_id, occ.term, term_index::INTEGER AS term_index, count FROM occ JOIN voc USING (term)"""
