"""Queries and the spam classifier job over mail lines (``mail_lines``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as tx
from tessera.operators.features import hash_split
from tessera.session import ensure_checkpoint_dir, fresh_location, use_utc
from tessera.sources.tables import read_table

SPLIT_SEED = 98765
TEST_SHARE = 0.20


@dataclass
class SpamRun:
    """Predictions for the held-out lines, split sizes and where the model was saved."""
    predictions: DataFrame
    train_rows: int
    test_rows: int
    model_path: str | None
    model: PipelineModel


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "mail_lines")


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return tx.without_stop_words(tx.tokens(tx.corpus(_lines(spark, base))))


def _tokenized_once(spark: SparkSession, base: str) -> DataFrame:
    """Tokens that several statistics are taken from: the lines are read and cut up only once."""
    ensure_checkpoint_dir(spark)
    return _docs(spark, base).select("line_id", "label", "tokens").checkpoint(eager=True)


def labelled_documents(lines: DataFrame) -> DataFrame:
    """``line_id, label, text`` for the classifier (cleaning happens inside the model)."""
    return (lines.where(F.col("text").isNotNull() & F.col("mailbox").isin(*tx.MAILBOX_LABELS))
            .select("line_id", tx.mailbox_label().alias("label"), "text"))


def train_spam_classifier(lines: DataFrame, model_path: str | None = None,
                          seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> SpamRun:
    """Fit every feature stage and the model once on the training part; score the rest."""
    docs = hash_split(labelled_documents(lines), "line_id", test_share, seed)
    train = docs.where(F.col("split") == "train").drop("split").cache()
    test = docs.where(F.col("split") == "test").drop("split")
    try:
        model = tx.fit_spam_model(train)
        train_rows = train.count()
    finally:
        train.unpersist()
    test_rows = test.count()
    if model_path:
        model.write().save(model_path)
    predictions = model.transform(test).select("line_id", "label", "prediction")
    return SpamRun(predictions, train_rows, test_rows, model_path, model)


def mail_text_clean(spark: SparkSession, base: str) -> DataFrame:
    """Each mail line cleaned: non-ASCII-alphanumeric characters deleted, trimmed, lower-cased."""
    return tx.cleaned(_lines(spark, base))


def mail_corpus_labelled(spark: SparkSession, base: str) -> DataFrame:
    """Labelled documents, one per non-null line: 0.0 for the inbox, 1.0 for junk."""
    return tx.corpus(_lines(spark, base))


def mail_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document, split at every white-space character."""
    return tx.tokens(tx.corpus(_lines(spark, base))).select("line_id", "tokens")


def mail_tokens_no_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document without English stop words, order and repeats kept."""
    return _docs(spark, base).select("line_id", "tokens")


def mail_hashed_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """``line_id, label, terms, counts``: term counts in 10,000 hashed buckets (a sparse vector)."""
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=tx.NUM_HASH_FEATURES)
    return hashed.transform(_docs(spark, base)).select(
        "line_id", "label", F.size("tokens").alias("terms"), "counts")


def mail_term_idf(spark: SparkSession, base: str) -> DataFrame:
    """Document frequency and inverse document frequency of every term."""
    return tx.term_idf(_docs(spark, base))


def mail_tfidf_l2(spark: SparkSession, base: str) -> DataFrame:
    """Term count times IDF per line and term, scaled to unit length per line."""
    docs = _tokenized_once(spark, base)
    return tx.tfidf_l2(docs, tx.term_idf(docs).checkpoint(eager=True))


def naive_bayes_term_model(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial naive Bayes log priors and log term probabilities over the term weights."""
    docs = _tokenized_once(spark, base)
    weights = tx.tfidf_l2(docs, tx.term_idf(docs).checkpoint(eager=True)).checkpoint(eager=True)
    return tx.naive_bayes_terms(weights, docs)


def text_spam_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Spam predictions for the held-out lines from a model fitted on the training lines (model saved)."""
    run = train_spam_classifier(_lines(spark, base), fresh_location(spark, "spam-model"))
    return run.predictions


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


_CORPUS = r"""
WITH docs AS (
  SELECT line_id, CASE WHEN mailbox = 'inbox' THEN 0.0 ELSE 1.0 END AS label,
         lower(regexp_replace(regexp_replace(text, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g'),
                              '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS clean_text
  FROM mail_lines WHERE text IS NOT NULL AND mailbox IN ('inbox', 'junk')
), split AS (
  SELECT line_id, label, clean_text, string_split_regex(clean_text, '[ \t\n\x0B\f\r]') AS parts FROM docs
), tok AS (
  SELECT line_id, label,
         CASE WHEN clean_text = '' THEN [''] ELSE
           parts[1:coalesce(list_max(list_transform(range(1, len(parts) + 1),
                                                    lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0)]
         END AS tokens
  FROM split
), nostop AS (
  SELECT line_id, label, list_filter(tokens, lambda t: NOT list_contains(STOP_WORDS, lower(t))) AS tokens
  FROM tok
), idf AS (
  SELECT term, count(*) AS doc_freq,
         ln(((SELECT count(*) FROM nostop) + 1.0) / (count(*) + 1.0)) AS idf
  FROM (SELECT line_id, unnest(list_distinct(tokens)) AS term FROM nostop) GROUP BY term
), tf AS (
  SELECT line_id, term, count(*) AS tf FROM (SELECT line_id, unnest(tokens) AS term FROM nostop) GROUP BY ALL
), w AS (
  SELECT tf.line_id, tf.term, tf.tf, tf.tf * idf.idf AS w FROM tf JOIN idf USING (term)
), weights AS (
  SELECT line_id, term, tf,
         CASE WHEN sqrt(sum(w * w) OVER (PARTITION BY line_id)) > 0
              THEN w / sqrt(sum(w * w) OVER (PARTITION BY line_id)) ELSE 0.0 END AS weight
  FROM w
)
""".replace("STOP_WORDS", _sql_list(tx.ENGLISH_STOP_WORDS))

MAIL_TEXT_CLEAN_SQL = r"""
SELECT line_id, mailbox,
       lower(regexp_replace(regexp_replace(text, '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g'),
                            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS clean_text
FROM mail_lines
"""
MAIL_CORPUS_LABELLED_SQL = _CORPUS + "SELECT line_id, label, clean_text FROM docs"
MAIL_TOKENS_SQL = _CORPUS + "SELECT line_id, tokens FROM tok"
MAIL_TOKENS_NO_STOP_WORDS_SQL = _CORPUS + "SELECT line_id, tokens FROM nostop"
MAIL_TERM_IDF_SQL = _CORPUS + "SELECT term, doc_freq, idf FROM idf"
MAIL_TFIDF_L2_SQL = _CORPUS + "SELECT line_id, term, tf, weight FROM weights"
NAIVE_BAYES_TERM_MODEL_SQL = _CORPUS + """
, sums AS (
  SELECT d.label, w.term, sum(w.weight) AS s FROM weights w JOIN nostop d USING (line_id) GROUP BY ALL
), vocab AS (SELECT DISTINCT term FROM weights),
labels AS (SELECT * FROM (VALUES (0.0), (1.0)) t(label))
SELECT CAST(l.label AS DOUBLE) AS label, v.term,
       ln(((SELECT count(*) FROM nostop d WHERE d.label = l.label) + 1.0) / ((SELECT count(*) FROM nostop) + 2.0)) AS log_prior,
       ln((coalesce(s.s, 0.0) + 1.0) / (coalesce((SELECT sum(s2.s) FROM sums s2 WHERE s2.label = l.label), 0.0)
                                         + (SELECT count(*) FROM vocab))) AS log_theta
FROM labels l CROSS JOIN vocab v LEFT JOIN sums s ON s.label = l.label AND s.term = v.term
"""
