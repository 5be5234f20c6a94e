"""Quality classifier: ordinal cumulative-link regression on graded ratings.

A document's score is the sum of the weights of the hashed tokens that it holds; ordered
thresholds shared by all documents cut the score into grades (proportional odds). The model gives
an expected grade and the probability of the top grade, by which documents are selected.

The weights are fitted on a bounded sample of rated documents; every document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import Words, chunks, split_tokens
from tessera.llm.working import free_prefix
from tessera.sources.tables import read_table

BUCKET_BITS = 18
#: Bound on the rated documents that the model is fitted on.
TRAINING_DOCUMENTS = 12_000
#: A document is selected if it has the top grade with at least this probability.
LEAST_PROBABILITY = 0.5
#: A token gets a weight if it is found in so many training documents, and if their grades differ
#: from the sample's mean by so many standard errors.
LEAST_DOCUMENTS, LEAST_DEVIATION = 4, 3.0
#: Longer tokens also count by a stem of so many bytes.
STEM_BYTES = 5
#: Grades of a document: harmful, poor, good.
GRADES = 3
_PENALTY, _STEPS, _RATE = 1e-3, 100, 0.05


@dataclass
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, above 1, ... for each score."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def token_sets(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: place of the first, number of texts, and (text, bucket) pairs without
    repeats. Long tokens also count by their first bytes, which inflected forms share. A token that
    stands three times in a row counts as one more, common to all texts."""
    for first, held in chunks(texts):
        words = split_tokens(held)
        code = _buckets(words)
        doc = np.repeat(np.arange(len(held)), np.diff(words.bounds))
        again = np.zeros(len(code), bool)
        again[2:] = (code[2:] == code[1:-1]) & (code[2:] == code[:-2]) & (doc[2:] == doc[:-2])
        long = words.ends - words.starts > STEM_BYTES
        stems = Words(words.data, words.starts[long], words.starts[long] + STEM_BYTES, words.bounds)
        pairs = np.unique(np.concatenate((doc << BUCKET_BITS | code, doc[long] << BUCKET_BITS | _buckets(stems) ^ 1,
                                          np.unique(doc[again]) << BUCKET_BITS)))
        yield first, len(held), pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def fit(codes: list[np.ndarray], grades: np.ndarray) -> Grader:
    """Fit weights and thresholds to documents given as token buckets, by Adam on all at once."""
    held, shift = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for code, grade in zip(codes, grades - (grades.mean() if len(grades) else 0)):
        held[code] += 1
        shift[code] += grade
    deviation = grades.std() if len(grades) else 0
    telling = (held >= LEAST_DOCUMENTS) & (np.abs(shift) > LEAST_DEVIATION * deviation * np.sqrt(held))
    codes = [code[telling[code]] for code in codes]
    row = np.repeat(np.arange(len(codes)), np.fromiter(map(len, codes), np.int64, len(codes)))
    code = np.concatenate([np.empty(0, np.int32), *codes])
    n, top = max(1, len(grades)), GRADES - 1
    free = np.zeros((1 << BUCKET_BITS) + top)
    free[-top:] = [-2.0, *[0.0] * (top - 1)]
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, _STEPS + 1):
        w, first, gaps = free[:-top], free[-top], np.exp(free[len(free) - top + 1:])
        cuts = np.concatenate(([-np.inf, first], first + np.cumsum(gaps), [np.inf]))
        score = np.bincount(row, w[code], len(grades))
        high, low = _sigmoid(cuts[grades + 1] - score), _sigmoid(cuts[grades] - score)
        chance = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / chance, -low * (1 - low) / chance
        by_cut = np.bincount(grades + 1, up, GRADES + 1) + np.bincount(grades, down, GRADES + 1)
        slope = np.concatenate((np.bincount(code, (high + low - 1)[row], 1 << BUCKET_BITS), [by_cut[1:-1].sum()],
                                [by_cut[k + 2:-1].sum() * g for k, g in enumerate(gaps)])) / -n
        slope[:-top] += _PENALTY * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        free -= _RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Grader(free[:-top], free[-top] + np.concatenate(([0.0], np.cumsum(np.exp(free[len(free) - top + 1:])))))


def sample_and_fit(rated: DataFrame, text: str = "text", grade: str = "grade", key: str = "doc_id",
                   max_documents: int = TRAINING_DOCUMENTS) -> Grader:
    """Fit on a hash-chosen sample of about ``max_documents`` rated documents; only their token
    buckets come to the driver. Rows without a grade or text are left out. Without any rated
    document every text gets the same probabilities. A document rated several times counts as often."""
    usable = rated.where(F.col(grade).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, max_documents / max(1, usable.select(key).count()))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("quality")), F.lit(1_000_000))
    sample = usable.where(draw < int(share * 1_000_000)).select(
        F.col(key).alias("key"), F.col(grade).cast("int").alias("grade"), F.col(text).alias("text"))

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes: list[bytes] = []
            for _, n, doc, code in token_sets(batch["text"].tolist()):
                codes += [c.tobytes() for c in np.split(code.astype("<i4"), np.searchsorted(doc, np.arange(1, n)))]
            yield pd.DataFrame({"key": batch["key"], "grade": batch["grade"], "codes": codes})

    found = sample.mapInPandas(tokens, "key long, grade int, codes binary").toPandas()
    found = found.sort_values("key", ignore_index=True)
    return fit([np.frombuffer(c, "<i4") for c in found["codes"]], found["grade"].to_numpy(np.int64))


def score(docs: DataFrame, model: Grader, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` (0 to 2) and ``top_probability``; a null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.zeros(len(batch))
            for first, n, doc, code in token_sets(batch.tolist()):
                sums[first:first + n] = np.bincount(doc, shared.value.weights[code], n)
            above = shared.value.above(sums)
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "top_probability": above[:, -1]})

    graded = free_prefix(docs) + "graded"
    return docs.withColumn(graded, grade(F.col(text))).select(
        *[F.col(c) for c in docs.columns if c not in ("expected_grade", "top_probability")], f"{graded}.*")


def label_grade() -> Column:
    """Grade from the labels: 0 toxic, 1 of low quality, 2 good; null if a label is missing."""
    return (F.when(F.col("toxic").isNull() | F.col("quality").isNull(), F.lit(None))
            .when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Grader:
    """Fit on the documents that ``labels`` rates; the rated sample is drawn before texts are read."""
    rated = labels.select("doc_id", label_grade().alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, rated.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("rated")), F.lit(1_000_000))
    drawn = rated.where(draw < int(share * 1_000_000))
    return sample_and_fit(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def select_documents(docs: DataFrame, model: Grader, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The documents of the top grade, with their own columns only."""
    kept = score(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", F.col("text").alias("text")), model)
    return kept.where(F.col("top_probability") >= least_probability).select("_row.*")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    docs = read_table(spark, base, "documents")
    model = fit_on_labels(docs, read_table(spark, base, "labels"))
    return score(docs.select("doc_id", "text"), model).drop("text") \
        .withColumn("selected", F.col("top_probability") >= LEAST_PROBABILITY)
