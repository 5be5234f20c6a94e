"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents whose fingerprints differ in at most ``MAX_BITS`` of them
are linked. Of two linked fingerprints one 32-bit half differs in at most two bits, so there is a
value within one bit of both halves. Every fingerprint is therefore filed under the values of
the Hamming ball of radius one around each half; linked fingerprints meet in a table entry,
where the complete distance is verified.

Only distinct fingerprints are compared: copies share one. An entry with very many fingerprints
is not compared pair by pair. There each fingerprint is filed again under every full value within
two bits of it, and hung on the smallest fingerprint found there. Two fingerprints that share such
a value differ in at most four bits, and two that differ in at most four bits share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.working import free_prefix, saved
from tessera.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Table entries with more fingerprints than this are linked through shared values.
CROWDED = 2_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number; 0 for a text without words.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if it is set in over
    half of the XXH64 hashes of the word shingles, repeats included.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (long)."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(F.col(text)))


def _ball(value: Column, low_bit: int, bits: int, radius: int) -> Column:
    """Every value within ``radius`` bits of ``value``, changed in ``bits`` bits from ``low_bit`` on."""
    masks = [sum(1 << (low_bit + i) for i in flips) for n in range(radius + 1) for flips in combinations(range(bits), n)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return F.transform(F.array(*map(F.lit, signed)), lambda m: value.bitwiseXOR(m.cast("long")))


def links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those within ``MAX_BITS`` bits."""
    fp = F.col("fingerprint")
    low, high = fp.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fp, 32)
    entries = prints.select("fingerprint", F.explode(F.concat(
        F.transform(_ball(low, 0, 32, 1), lambda x: F.struct(F.lit(0).alias("half"), x.alias("value"))),
        F.transform(_ball(high, 0, 32, 1), lambda x: F.struct(F.lit(1).alias("half"), x.alias("value"))))).alias("at"))
    held = Window.partitionBy("half", "value")
    met = saved(entries.select("fingerprint", "at.half", "at.value")
                .withColumn("held", F.count("*").over(held)).where("held > 1"), "table-entries")
    sparse = met.where(F.col("held") <= crowded)
    a, b = sparse.alias("a"), sparse.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    low_part = differing.bitwiseAND(F.lit(0xFFFFFFFF))
    part = F.when(F.col("a.half") == 0, low_part).otherwise(F.shiftrightunsigned(differing, 32))
    own = F.when(F.col("a.half") == 0, F.col("a.fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))) \
        .otherwise(F.shiftrightunsigned("a.fingerprint", 32))
    # A pair shares up to 66 values. It is taken at one: a's half with all but one differing bit changed.
    once = (F.col("a.value") == own.bitwiseXOR(part.bitwiseAND(part - 1))) \
        & ((F.col("a.half") == 0) | (F.bit_count(low_part) > MAX_BITS // 2))
    pairs = a.join(b, (F.col("a.half") == F.col("b.half")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differing) <= MAX_BITS) & once)
    packed = met.where(F.col("held") > crowded).select("fingerprint").distinct() \
        .select("fingerprint", F.explode(_ball(fp, 0, 64, MAX_BITS // 2)).alias("value"))
    hubs = packed.groupBy("value").agg(F.min("fingerprint").alias("hub"))
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).union(
        packed.join(hubs, "value").select("hub", "fingerprint").where("hub < fingerprint")).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached over links.

    A null or blank text has fingerprint zero and is linked like any other. A document without an
    id gets its component's smallest id, null if no member has one. Repeated rows stay repeated.
    """
    prints = saved(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                    shingle_words=shingle_words).drop("text"), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(links(classes.select("fingerprint")))
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Of repeated rows with that id one stays. Documents without an id are kept, since no other
    document of their group can be told from them.
    """
    found = near_duplicates(docs, doc_id, text, shingle_words)
    p = free_prefix(docs)
    first, rows = f"{p}first", f"{p}rows"
    firsts = saved(found.where(F.col(doc_id) == F.col("component_id"))
                   .groupBy(F.col(doc_id).alias(first)).agg(F.count("*").alias(rows)), "kept-documents")
    kept = docs.join(firsts, F.col(doc_id) == F.col(first))
    once = kept.where(F.col(rows) == 1).union(kept.where(F.col(rows) > 1).dropDuplicates([doc_id]))
    return once.select(*docs.columns).union(docs.where(F.col(doc_id).isNull()))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base, "documents"))
