"""Mail text features: labelled corpus, tokens, stop words, IDF, TF-IDF and
naive Bayes parameters, plus the spam classifier pipeline.

Tokens come from MLlib's Tokenizer, which splits at each single white-space
character: two separators give an empty token, trailing empty tokens are
dropped and an empty text gives one empty token. All term statistics are
aggregations keyed by term or by line, so they partition by those keys.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Normalizer, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import NOT_KEPT, clean_text
from tessera.operators.joins import join_small

# Labels of the two mailboxes.
MAILBOX_LABELS = {"inbox": 0.0, "junk": 1.0}
NUM_HASH_FEATURES = 10_000

# The common 181-word English stop-word list, in its usual order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if
or because as until while of at by for with about against between into through during before after
above below to from up down in out on off over under again further then once here there when where
why how all any both each few more most other some such no nor not only own same so than too very s
t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
would
""".split())


def mailbox_label() -> F.Column:
    expr = None
    for box, label in MAILBOX_LABELS.items():
        expr = (F.when(F.col("mailbox") == box, F.lit(label)) if expr is None
                else expr.when(F.col("mailbox") == box, F.lit(label)))
    return expr


def cleaned(lines: DataFrame) -> DataFrame:
    """``line_id, mailbox, clean_text`` for every line (null text stays null)."""
    return lines.select("line_id", "mailbox", clean_text(F.col("text")).alias("clean_text"))


def corpus(lines: DataFrame) -> DataFrame:
    """Labelled documents: one per line with non-null text from the two mailboxes."""
    return (lines.where(F.col("text").isNotNull() & F.col("mailbox").isin(*MAILBOX_LABELS))
            .select("line_id", mailbox_label().alias("label"),
                    clean_text(F.col("text")).alias("clean_text")))


def tokens(docs: DataFrame, text_col: str = "clean_text") -> DataFrame:
    return Tokenizer(inputCol=text_col, outputCol="tokens").transform(docs)


def without_stop_words(docs: DataFrame, words=ENGLISH_STOP_WORDS) -> DataFrame:
    remover = StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=list(words),
                               caseSensitive=False)
    return remover.transform(docs).drop("tokens").withColumnRenamed("filtered", "tokens")


def term_idf(docs: DataFrame) -> DataFrame:
    """``term, doc_freq, idf`` with idf = ln((N + 1) / (doc_freq + 1))."""
    n = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    freq = (docs.select("line_id", F.explode(F.array_distinct("tokens")).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq")))
    # ``n`` is a single row (the document count).
    return (freq.crossJoin(F.broadcast(n))
            .select("term", "doc_freq",
                    F.log((F.col("n_docs") + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf")))


def tfidf_l2(docs: DataFrame, idf: DataFrame) -> DataFrame:
    """``line_id, term, tf, weight``: tf * idf scaled to unit L2 length per line."""
    tf = (docs.select("line_id", F.explode("tokens").alias("term"))
          .groupBy("line_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    w = join_small(tf, idf.select("term", "idf"), "term").withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("line_id")))
    return w.select("line_id", "term", "tf",
                    F.when(norm > 0, F.col("w") / norm).otherwise(F.lit(0.0)).alias("weight"))


def naive_bayes_terms(weights: DataFrame, docs: DataFrame, labels=(0.0, 1.0)) -> DataFrame:
    """Multinomial naive Bayes log priors and log term probabilities (smoothing 1).

    One row per (label, vocabulary term) for every label in ``labels``.
    """
    k = len(labels)
    labelled = weights.join(docs.select("line_id", "label"), "line_id")
    sums = labelled.groupBy("label", "term").agg(F.sum("weight").alias("s"))
    vocab = weights.select("term").distinct()
    per_class = (docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
                 .join(sums.groupBy("label").agg(F.sum("s").alias("total")), "label", "left"))
    # Single row: document count and vocabulary size.
    scalars = (docs.agg(F.count(F.lit(1)).alias("n"))
               .crossJoin(vocab.agg(F.count(F.lit(1)).alias("v"))))
    grid = vocab.select("term", F.explode(F.array(*[F.lit(float(x)) for x in labels])).alias("label"))
    full = (grid.join(F.broadcast(per_class), "label", "left")
            .crossJoin(F.broadcast(scalars))
            .join(sums, ["label", "term"], "left"))
    return full.select(
        "label", "term",
        F.log((F.coalesce(F.col("n_c"), F.lit(0)) + 1.0) / (F.col("n") + F.lit(float(k)))).alias("log_prior"),
        F.log((F.coalesce(F.col("s"), F.lit(0.0)) + 1.0)
              / (F.coalesce(F.col("total"), F.lit(0.0)) + F.col("v"))).alias("log_theta"))


def spam_pipeline(smoothing: float = 1.0, num_features: int = NUM_HASH_FEATURES,
                  pattern: str = NOT_KEPT) -> Pipeline:
    """clean -> tokenize -> stop words -> hashed counts -> IDF -> L2 -> naive Bayes."""
    escaped = pattern.replace("\\", "\\\\")
    clean = SQLTransformer(statement=(
        "SELECT *, lower(regexp_replace(regexp_replace(text, '" + escaped + "', ''), "
        "'^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')) AS clean_text FROM __THIS__"))
    return Pipeline(stages=[
        clean,
        Tokenizer(inputCol="clean_text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=list(ENGLISH_STOP_WORDS),
                         caseSensitive=False),
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=num_features),
        IDF(inputCol="counts", outputCol="tfidf", minDocFreq=0),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def fit_spam_model(train: DataFrame) -> PipelineModel:
    return spam_pipeline().fit(train)
