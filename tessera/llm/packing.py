"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so the packing is planned on their histogram: a few
thousand counts, however many documents there are. Pieces above a third of the capacity fit at most
twice into a sequence and are matched greedily, the longest with the longest that fits. Smaller
pieces, longest first, go where they leave the least room. The plan says which ranks among
the pieces of a length go to which sequences; the pieces are then ranked and placed by Spark.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import word_ids
from tessera.llm.working import free_prefix, running_place, saved
from tessera.sources.tables import read_table

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
#: Id that ends every document.
END_OF_DOCUMENT = 0
PLAN_SCHEMA = "length long, rank_from long, rank_to long, first_sequence long, per_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``: rows (doc_id, piece, start, length,
    ids_crc32). Every document ends with one more id, so a null or empty text has one piece of length 1."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_ids(tokenizer_json), END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (encoder.of_text(text) if text else b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"], dtype=object)
            yield pieces
        encoder.forget()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")) \
        .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Plan:
    """Sequences by the room that is left in them, in runs of consecutive numbers."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.placed: dict[int, int] = {}
        self.steps: list[tuple[int, int, int, int, int, int]] = []

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.runs.get(room):
                insort(self.rooms, room)
            self.runs.setdefault(room, []).append((first, count))

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The run with the least room for ``length``."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return None
        room = self.rooms[at]
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            self.rooms.pop(at)
        return room, first, count

    def put(self, length: int, first: int, count: int, each: int, room: int) -> None:
        """``each`` pieces of ``length`` into every sequence of a run that has ``room``."""
        rank = self.placed.get(length, 0)
        self.placed[length] = rank + count * each
        self.steps.append((length, rank, rank + count * each, first, each, self.capacity - room))


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Steps (length, rank_from, rank_to, first_sequence, per_sequence, first_offset) that place every
    piece of a histogram of lengths."""
    plan, left = _Plan(capacity), {n: c for n, c in histogram.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[at - 1] if at else None
        if partner is None:
            count = left[longest]
            first, _ = plan.open(count)
            plan.put(longest, first, count, 1, capacity)
        elif partner == longest:
            count = left[longest] // 2
            first, _ = plan.open(count)
            plan.put(longest, first, count, 2, capacity)
            left[longest] -= count
        else:
            count = min(left[longest], left[partner])
            first, _ = plan.open(count)
            plan.put(longest, first, count, 1, capacity)
            plan.put(partner, first, count, 1, capacity - longest)
            left[partner] -= count
        plan.leave(capacity - longest - (partner or 0), first, count)
        left[longest] -= count
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[length]
        while count:
            room, first, held = plan.take(length) or (capacity, *plan.open(-(-count // (capacity // length))))
            each = room // length
            full = min(held, count // each)
            if full:
                plan.put(length, first, full, each, room)
                plan.leave(room - each * length, first, full)
                first, held, count = first + full, held - full, count - full * each
            if held and count:
                plan.put(length, first, 1, count, room)
                plan.leave(room - count * length, first, 1)
                first, held, count = first + 1, held - 1, 0
            plan.leave(room, first, held)
    return plan.steps


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Only the histogram of lengths comes to the driver. The plan's size is bounded by the capacity,
    not by the number of pieces, and it is broadcast. Which of equally long pieces goes where
    follows from their ids, so repeated rows are each placed."""
    pieces = saved(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(histogram, capacity), PLAN_SCHEMA)
    p = free_prefix(pieces)
    step = lambda name: F.col(p + name)
    ranked = running_place(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], f"{p}rank")
    steps = F.broadcast(plan.toDF(*[p + name for name in plan.columns]))
    nth = step("rank") - step("rank_from")
    return ranked.join(steps, (F.col("length") == step("length")) & (step("rank") >= step("rank_from"))
                       & (step("rank") < step("rank_to"))).select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")],
        (step("first_sequence") + F.floor(nth / step("per_sequence"))).alias("sequence_id"),
        (step("first_offset") + nth % step("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces. Without a tokenizer given, that in the folder
    ``TOKENIZER_DIR`` is used."""
    if tokenizer_json is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
            tokenizer_json = file.read()
    return pack(token_pieces(docs, tokenizer_json, capacity), capacity)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"))
