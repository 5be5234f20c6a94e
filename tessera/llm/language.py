"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in a bounded, hash-chosen sample of labelled documents. The matrix of log
probabilities has ``BUCKETS`` rows and a column per language, so its size does not depend on the
corpus, and it is broadcast. Scoring sums matrix rows over whole texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.working import free_prefix
from tessera.sources.tables import read_table

BUCKETS = 1 << 16
GRAM_CHARACTERS = 3
#: Bound on the labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 20_000
#: Label of texts without any letter.
UNDETERMINED = "und"
_CHUNK_CHARACTERS = 1 << 20


def _gram_chunks(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: place of the first, bucket of every n-gram, and each text's first n-gram.

    A text is lower-cased and set between blanks, so every text has an n-gram for each character."""
    i = 0
    while i < len(texts):
        held, total, first = [], 0, i
        while i < len(texts) and (not held or total < _CHUNK_CHARACTERS):
            held.append(texts[i].lower())
            total += len(held[-1]) + 2
            i += 1
        pad = " " * GRAM_CHARACTERS
        points = np.frombuffer((" " + "  ".join(held) + " " + pad).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter((len(t) + 2 for t in held), np.int64, len(held))
        code = np.zeros(int(lengths.sum()), np.uint32)
        for j in range(GRAM_CHARACTERS):
            code = code * np.uint32(0x01000193) + points[j:j + len(code)]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
        yield first, code, np.cumsum(lengths) - lengths


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        sample_key: str = "doc_id", max_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages in order and the matrix of log probabilities, from at most about ``max_documents``
    documents with a text and a language. Every language counts alike beforehand."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    share = min(1.0, max_documents / max(1, usable.count()))
    draw = F.pmod(F.xxhash64(F.col(sample_key), F.lit("language")), F.lit(1_000_000))
    sample = usable.where(draw < int(share * 1_000_000)).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, part in batch.groupby("lang"):
                held = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, code, _ in _gram_chunks(part["text"].tolist()):
                    held += np.bincount(code, minlength=BUCKETS)
        for name, held in totals.items():
            at = np.flatnonzero(held)
            yield pd.DataFrame({"lang": name, "bucket": at, "n": held[at]})

    counts = (sample.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    grams = np.ones((BUCKETS, len(names)))
    grams[counts["bucket"], np.searchsorted(names, counts["lang"])] += counts["n"]
    return names, np.log(grams / grams.sum(axis=0)) if names else grams


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Texts that are null or hold no letter get ``und`` and 0, as do all texts if the model knows no
    language. Equal probabilities go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, matrix = shared.value
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            best, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            lettered = np.fromiter((any(map(str.isalpha, t)) for t in texts), bool, len(texts))
            for first, code, starts in _gram_chunks(texts) if names else ():
                sums = np.column_stack([np.add.reduceat(matrix[:, j][code], starts) for j in range(len(names))])
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                at = slice(first, first + len(starts))
                best[at] = np.array(names, object)[odds.argmax(axis=1)]
                score[at] = odds.max(axis=1) / odds.sum(axis=1)
            best[~lettered], score[~lettered] = UNDETERMINED, 0.0
            yield pd.DataFrame({"lang_pred": best, "score": score})

    found = free_prefix(docs) + "found"
    return docs.withColumn(found, classify(F.col(text))).select(
        *[F.col(c) for c in docs.columns if c not in ("lang_pred", "score")], f"{found}.lang_pred", f"{found}.score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter, chosen by id, is held out from training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    docs = read_table(spark, base, "documents").withColumn("held_out", fold == 2)
    model = fit(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
