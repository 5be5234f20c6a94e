import pytest
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.operators import text as tx
from tessera.plans import mail as q
from tests.compare import assert_same_rows

CASES = [
    ("mail_text_clean", q.MAIL_TEXT_CLEAN_SQL),
    ("mail_corpus_labelled", q.MAIL_CORPUS_LABELLED_SQL),
    ("mail_tokens", q.MAIL_TOKENS_SQL),
    ("mail_tokens_no_stop_words", q.MAIL_TOKENS_NO_STOP_WORDS_SQL),
    ("mail_term_idf", q.MAIL_TERM_IDF_SQL),
    ("mail_tfidf_l2", q.MAIL_TFIDF_L2_SQL),
    ("naive_bayes_term_model", q.NAIVE_BAYES_TERM_MODEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(q, name)(spark, odd_dir), duck_odd, sql, digits=9)


def test_cleaning_is_idempotent_and_matches_the_model_stage(spark):
    # Made-up mail lines for the test.
    rows = [(1, "  Grüße, “Hello” — £5!\tWorld  "), (2, "\t \n"), (3, None), (4, "A  B\x0bC é")]
    df = spark.createDataFrame(rows, "line_id bigint, text string")
    once = df.select("line_id", clean_text(F.col("text")).alias("c"))
    twice = once.select("line_id", clean_text(F.col("c")).alias("c"))
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.line_id: r.c for r in once.collect()}
    assert got == {1: "gre hello  5\tworld", 2: "", 3: None, 4: "a  b\x0bc"}
    stage = tx.spam_pipeline().getStages()[0]
    via_stage = {r.line_id: r.clean_text for r in stage.transform(df).collect()}
    assert via_stage == got


def test_tokenizer_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, ""), (3, "x y")], "line_id bigint, clean_text string")
    got = {r.line_id: r.tokens for r in tx.tokens(df).collect()}
    assert got == {1: ["a", "", "b"], 2: [""], 3: ["x", "y"]}


def test_spam_classifier_beats_majority_class(spark):
    import os
    lines = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "mail_lines.parquet"))
    run = q.train_spam_classifier(lines)
    rows = run.predictions.collect()
    assert run.test_rows == len(rows) and run.train_rows > run.test_rows
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.label == 0.0 for r in rows), sum(r.label == 1.0 for r in rows)) / len(rows)
    assert accuracy >= 0.85 and accuracy > majority


def test_naive_bayes_parameters_equal_mllib_on_a_fixed_vocabulary(spark, odd_dir):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors
    docs = q._docs(spark, odd_dir)
    weights = tx.tfidf_l2(docs, tx.term_idf(docs))
    params = {(r.label, r.term): (r.log_prior, r.log_theta)
              for r in tx.naive_bayes_terms(weights, docs).collect()}
    vocab = sorted({t for (_, t) in params})
    index = {t: i for i, t in enumerate(vocab)}
    per_doc = {}
    for r in weights.collect():
        per_doc.setdefault(r.line_id, {})[index[r.term]] = r.weight
    labels = {r.line_id: r.label for r in docs.select("line_id", "label").collect()}
    rows = [(labels[d], Vectors.sparse(len(vocab), per_doc.get(d, {}))) for d in labels]
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(
        spark.createDataFrame(rows, ["label", "features"]))
    theta = model.theta.toArray()
    pi = model.pi.toArray()
    for c, label in enumerate([0.0, 1.0]):
        assert params[(label, vocab[0])][0] == pytest.approx(pi[c], rel=1e-9)
        for t in vocab[:50]:
            assert params[(label, t)][1] == pytest.approx(theta[c][index[t]], rel=1e-9)
