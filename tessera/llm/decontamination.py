"""Find benchmark items in documents: SimHash windows, multi-index Hamming blocks, exact similarity.

Texts are lower-cased words of letters and digits, hashed in shingles of five. A window has as many
shingles as an item. A window that is similar to an item shares shingles with it, and moving it on to its
first shared shingle loses none of them. So only windows that begin with a shingle of an item are made, or
end with the document, and each is compared with the items that hold this shingle.

Windows and items get a 64-bit SimHash. They meet if their fingerprints agree up to two bits in one of eight
blocks; that finds every item within ``RADIUS`` bits. What meets is verified by the weighted Jaccard
similarity of the shingles, repeats counted. All work is done by DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.working import saved
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: At a similarity of 0.8 fingerprints differ in about 10 bits; more than 22 are one case in 200,000.
RADIUS = 22
BLOCKS, BLOCK_BITS = 8, 8
#: Item shingles are broadcast up to this number (16 bytes each); more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000


def _shingles(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``shingles``, the hashes of all runs of five words in order, instead of ``text``; null
    for shorter texts.

    Filters on ``shingles`` would be pushed below this and compute it again: explode it as outer."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)])
    places = F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS)
    return rows.withColumn("_words", words).withColumn(
        "shingles", F.when(F.size("_words") >= SHINGLE_WORDS, F.transform(places, run))).drop("_words", text)


def _fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``fingerprint`` of ``shingles``: a bit is set if over half of the hashes have it.

    Each sum counts two bits, 32 apart."""
    counts = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(0x0000000100000001))).alias(f"_{k}") for k in range(32)]
    summed = windows.select(*keys, F.explode("shingles").alias("h")).groupBy(*keys).agg(F.count("*").alias("_n"), *counts)
    bits = []
    for k in range(64):
        held = F.shiftrightunsigned(f"_{k % 32}", 32) if k >= 32 else F.col(f"_{k}").bitwiseAND(F.lit(0xFFFFFFFF))
        bits.append(F.when(held * 2 > F.col("_n"), F.lit((1 << k) - (1 << 64 if k == 63 else 0))).otherwise(F.lit(0)))
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return summed.select(*keys, bits[0].cast("long").alias("fingerprint"))


def _blocks(fingerprint: str, radius: int) -> Column:
    """(block, value) for each block and each value within ``radius`` bits of the fingerprint's."""
    masks = F.array(*[F.lit(sum(1 << i for i in flips)) for n in range(radius + 1)
                      for flips in combinations(range(BLOCK_BITS), n)])

    def entries(block: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(F.lit(255)).cast("int")
        return F.transform(masks, lambda m: F.struct(F.lit(block).alias("block"), value.bitwiseXOR(m).alias("value")))

    return F.flatten(F.array(*map(entries, range(BLOCKS))))


def _meetings(contents: DataFrame, known: DataFrame, starts: DataFrame) -> DataFrame:
    """Pairs (window, n, item) within ``RADIUS`` bits, of windows and the items that hold a shingle for which
    the window was made."""
    filed = known.join(_fingerprints(known, ["item"]), "item") \
        .select("item", F.col("fingerprint").alias("_fingerprint"), F.inline(_blocks("fingerprint", RADIUS // BLOCKS)))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_fingerprint"))) <= RADIUS
    candidates = contents.select("window", "n", F.explode("made_for").alias("_h")).join(starts, ["_h", "n"]) \
        .select("window", "n", "item").distinct()
    return _fingerprints(contents, ["window", "n"]).join(candidates, ["window", "n"]) \
        .select("window", "n", "item", "fingerprint", F.inline(_blocks("fingerprint", 0))) \
        .join(filed, ["item", "block", "value"]).where(near).select("window", "n", "item").distinct()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in documents (doc_id, text): rows (doc_id, item_id,
    similarity), the latter that of the most similar window, at least 0.8.

    A document shorter than an item is compared as a whole. Texts of fewer than five words, null ones
    included, are neither found nor searched. Repeated items or documents give one row per pair of ids."""
    known = saved(_shingles(items.select("item_id", "text"), "text").distinct().withColumn("n", F.size("shingles"))
                  .withColumn("item", F.xxhash64("item_id", "shingles")), "benchmark-items")
    known = known.where("n > 0")
    starts = saved(known.select(F.explode("shingles").alias("_h"), "n", "item").distinct(), "benchmark-shingles")
    lengths = starts.select("_h", "n").distinct()
    if starts.count() <= BROADCAST_SHINGLES:
        starts, lengths = F.broadcast(starts), F.broadcast(lengths)
    longer = F.greatest(F.size("shingles") - F.col("n"), F.lit(0))
    windows = saved(_shingles(docs.select("doc_id", "text"), "text")
                    .select("doc_id", "shingles", F.posexplode_outer("shingles").alias("at", "h"))
                    .join(lengths, F.col("h") == F.col("_h"))
                    .select("doc_id", "n", "h", F.slice("shingles", F.least("at", longer) + 1, F.col("n")).alias("shingles"))
                    .withColumn("window", F.xxhash64("shingles")), "windows")
    contents = saved(windows.groupBy("window", "n").agg(F.first("shingles").alias("shingles"), F.collect_set("h").alias("made_for")),
                     "window-contents")
    met = _meetings(contents, known, starts)
    counted = lambda rows, *keys: rows.select(*keys, F.explode("shingles").alias("h")).groupBy(*keys, "h").count()
    shared = (counted(met.join(contents, ["window", "n"]), "window", "n", "item")
              .join(counted(known, "item").withColumnRenamed("count", "_count"), ["item", "h"])
              .groupBy("window", "n", "item").agg(F.sum(F.least("count", "_count")).alias("shared")))
    sizes = contents.select("window", "n", F.size("shingles").alias("length"))
    similar = shared.join(sizes, ["window", "n"]) \
        .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("length") - F.col("shared"))) \
        .where(F.col("similarity") >= LEAST_SIMILARITY)
    return windows.select("doc_id", "window", "n").distinct().join(similar, ["window", "n"]) \
        .join(known.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item is found. A document without an id can't be named, and stays."""
    return docs.join(find_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
