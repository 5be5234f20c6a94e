"""Remove passages that repeat anywhere in the corpus, by suffix automata of reference shards.

A window of ``SPAN_WORDS`` words is repeated if its word sequence also starts at another place. One
automaton of the whole corpus would fit nowhere, and matching every document with every shard would
grow with the square of the corpus. So windows are routed: each goes to the shard of the smallest hash
among its runs of ``ANCHOR_WORDS`` words, and equal windows have the same smallest hash.

1. Consecutive windows with one route form a segment. Routes met once can't hold a repeat and end here.
2. The distinct segments of the other routes are the reference, each with its number of occurrences.
3. Each task builds the suffix automata of its reference shards and streams the segments through them;
   the matching statistics tell which windows occur twice, compared word by word.
4. The spans found go back to the documents, where the words under them are removed.

A route with very many different segments, as around a passage found in a large part of the corpus,
is divided: there each window is routed by all of its words. Equal windows are added up before they are
matched, so a shard gets each of them once, and those found are joined back to their segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.automaton import SuffixAutomaton
from tessera.llm.words import chunks, split_words, window_hashes
from tessera.llm.working import saved
from tessera.sources.tables import read_table

SPAN_WORDS = 35
ANCHOR_WORDS = 8
#: Words of a reference shard; a route is never divided between shards.
SHARD_WORDS = 40_000
#: A route with more different segments or more windows is divided by whole windows.
CROWDED_SEGMENTS, CROWDED_WINDOWS = 2_000, 100_000
#: Windows of one segment; a longer run with one route, as in a text that repeats itself, makes several.
SEGMENT_WINDOWS = 2_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size, out = 1, values
    while size * 2 <= width:
        out, size = np.minimum(out[:-size], out[size:]), size * 2
    return np.minimum(out[:len(values) - width + 1], out[width - size:])


def _segments(keys: pd.DataFrame, texts: list[str | None], span: int) -> Iterator[pd.DataFrame]:
    """Segments of texts: route, hash of the content, first word, number of windows, and whether one of
    these is met twice in the texts at hand, as in a segment that repeats itself."""
    anchor = min(ANCHOR_WORDS, span)
    for first, held in chunks(texts):
        words = split_words(held)
        if len(words.starts) < span:
            continue
        hashes = words.hashes()
        doc = np.repeat(np.arange(len(held)), np.diff(words.bounds))
        whole = window_hashes(hashes, span)
        route = _least(window_hashes(hashes, anchor), span - anchor + 1)
        inside = doc[:len(whole)] == doc[span - 1:]
        new = np.ones(len(whole), bool)
        new[1:] = (route[1:] != route[:-1]) | ~inside[:-1]
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        runs = np.flatnonzero(new[at])
        start, windows = at[runs], np.diff(np.append(runs, len(at)))
        place = (np.arange(len(at)) - np.repeat(runs, windows)) % SEGMENT_WINDOWS
        runs = np.flatnonzero(place == 0)
        start, windows = at[runs], np.diff(np.append(runs, len(at)))
        powers = np.multiply.accumulate(np.full(int(windows.max()), 0xC2B2AE3D27D4EB4F, np.uint64))
        rows = keys.iloc[first + doc[start]].reset_index(drop=True)
        rows["route"], rows["content"] = route[start].view(np.int64), np.add.reduceat(whole[at] * powers[place], runs).view(np.int64)
        rows["at"], rows["windows"] = (start - words.bounds[doc[start]]).astype(np.int32), windows.astype(np.int32)
        _, which, times = np.unique(whole[at], return_inverse=True, return_counts=True)
        rows["twice"] = np.logical_or.reduceat(times[which] > 1, runs)
        yield rows


def _repeats(segments: Iterator[tuple], span: int) -> Iterator[tuple[int, int, int, int]]:
    """Repeated windows (shard, content, from, to) of the segments of reference shards."""
    automaton, held = SuffixAutomaton(), []
    for shard, content, times, words in segments:
        tokens = words.split(b" ")
        automaton.add(tokens, times)
        held.append((shard, content, tokens))
    automaton.finish()
    for shard, content, tokens in held:
        first = last = None
        for at in automaton.repeated(tokens, span):
            if last is not None and at == last + 1:
                last = at
                continue
            if last is not None:
                yield shard, content, first, last
            first = last = at
        if last is not None:
            yield shard, content, first, last


def repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Spans of words that repeat in ``docs`` (k, t, text): rows (k, t, spans), the spans as an array of
    (first word, word after the last), for documents that have any. k and t identify a row's text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _segments(batch[["k", "t"]], batch["text"].tolist(), span)

    segments = docs.mapInPandas(cut, "k long, t long, route long, content long, at int, windows int, twice boolean")
    again = segments.groupBy("route").agg(F.count("*").alias("_met"), F.max("twice").alias("_twice")) \
        .where("_met > 1 OR _twice").select("route")
    met = saved(segments.drop("twice").join(again, "route"), "segments")
    reference = saved(met.groupBy("route", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("k", "t", "at", "windows")).alias("seen")), "reference-segments")
    crowded = reference.groupBy("route").agg(F.count("*").alias("segments"), F.sum("seen.windows").alias("windows")) \
        .where((F.col("segments") > CROWDED_SEGMENTS) | (F.col("windows") > CROWDED_WINDOWS)).select("route", F.lit(True).alias("crowded"))
    wanted = reference.join(crowded, "route", "left").groupBy("seen.k", "seen.t").agg(F.collect_list(F.struct(
        "route", "content", "times", "seen.at", "seen.windows", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, segs in zip(batch["text"], batch["wanted"]):
                words = text.encode().split()
                for s in segs:
                    at, windows = s["at"], s["windows"]
                    if not s["crowded"]:
                        rows.append((s["route"], s["route"], s["content"], None, s["times"], b" ".join(words[at:at + windows + span - 1])))
                        continue
                    hashes = window_hashes(split_words([b" ".join(words[at:at + windows + span - 1])]).hashes(), span)
                    rows += [(int(h), s["route"], s["content"], i, s["times"], b" ".join(words[at + i:at + i + span]))
                             for i, h in enumerate(hashes.view(np.int64))]
            yield pd.DataFrame(rows, columns=["shard", "home", "content", "offset", "times", "words"]).astype({"offset": "Int32"})

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, held, size, last = ["shard", "content", "first", "last"], [], 0, None
        for batch in batches:
            for segment in batch.itertuples(index=False, name=None):
                shard = segment[0]
                if size > SHARD_WORDS and shard != last:
                    yield pd.DataFrame(_repeats(iter(held), span), columns=names)
                    held, size = [], 0
                held.append(segment)
                size += segment[-1].count(b" ") + 1
                last = shard
        yield pd.DataFrame(_repeats(iter(held), span), columns=names)

    texts = saved(docs.join(wanted, ["k", "t"]).select("text", "wanted").mapInPandas(
        fetch, "shard long, home long, content long, offset int, times long, words binary"), "segment-texts")
    window = F.xxhash64("words")
    distinct = texts.where("offset IS NOT NULL").groupBy("shard", "words").agg(F.sum("times").alias("times"))
    matched = saved(texts.where("offset IS NULL").select("shard", "content", "times", "words")
                    .union(distinct.select("shard", window, "times", "words"))
                    .repartition("shard").sortWithinPartitions("shard")
                    .mapInPandas(match, "shard long, content long, first int, last int"), "repeated-windows")
    divided = texts.where("offset IS NOT NULL").select("shard", window.alias("window"), "home", "content", "offset") \
        .join(matched.select("shard", F.col("content").alias("window")), ["shard", "window"])
    nth = F.row_number().over(Window.partitionBy("home", "content").orderBy("offset"))
    runs = divided.withColumn("run", F.col("offset") - nth).groupBy("home", "content", "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")).drop("run")
    found = matched.withColumnRenamed("shard", "home").union(runs).groupBy("home", "content").agg(
        F.collect_list(F.struct("first", "last")).alias("found"))
    at = F.transform("found", lambda x: F.struct((F.col("at") + x["first"]).alias("first"), (F.col("at") + x["last"] + span).alias("end")))
    return met.join(found, (F.col("home") == F.col("route")) & (met.content == found.content)).groupBy("k", "t").agg(
        F.flatten(F.collect_set(at)).alias("spans"))


def remove_repeats(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the words of repeated windows, with ``n_words`` and ``n_removed``.

    Words are runs without ASCII white space, compared as they stand. Every copy of a passage is removed,
    the first one too; windows are judged on the texts as given. What is left of a changed text is joined by
    single spaces; other texts keep their white space. A null text has no words and stays null. Repeated
    rows are repeats of each other. Other columns stay as they are."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    keyed = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0)).alias("row"),
                        F.xxhash64("doc_id", "text").alias("k"), F.xxhash64("text").alias("t"))
    spans = repeated_spans(keyed.select("k", "t", "text"), span)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, cuts in zip(texts, found):
                words = text.encode().split() if text else []
                total = len(words)
                if cuts is not None and len(cuts):
                    left = np.ones(total, bool)
                    for c in cuts:
                        left[c["first"]:c["end"]] = False
                    words = [words[i] for i in np.flatnonzero(left)]
                    text = b" ".join(words).decode()
                rows.append((text, total, total - len(words)))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    kept = keyed.join(spans, ["k", "t"], "left").select("doc_id", "row", keep("text", "spans").alias("kept"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("kept.text")}
    return kept.select(*[own.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")],
                       "kept.n_words", "kept.n_removed")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words, removed words and SHA-256 of the words left, joined by single spaces, of every document."""
    left = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
