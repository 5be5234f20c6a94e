"""Encode and decode texts with a SentencePiece byte-pair model, by a table of prefixes.

Every prefix of a text has exactly one last token in its encoding. A piece that ends at a place is that
token if the encoding of what comes before ends with a token that it can follow: merging the two texts
together leaves both whole. So an automaton finds the pieces that end at each place, pairs are tested,
and the table keeps the length of the one that passes. The ids are then read from the end backwards. The
time is linear in the text, also where no white space divides it.

Texts are cut where no piece of the model can go on, as before spaces, and a task encodes each distinct
part once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tessera.llm.words import Held
from tessera.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LATIN = "0-9A-Za-zÀ-ɏ"
#: Characters of text that are answered in one Arrow batch, if they are several texts.
BATCH_CHARS = 1 << 20
#: Tested pairs held by one task before it starts afresh; bounds memory, never results.
HELD_PAIRS = 400_000


class PieceEncoder:
    """Encodes texts as the model's own library does: no sampling, no begin or end ids."""

    def __init__(self, model: bytes) -> None:
        spec = ModelProto()
        spec.ParseFromString(model)
        kinds = ModelProto.SentencePiece
        shape, trained = spec.normalizer_spec, spec.trainer_spec
        if (trained.model_type != TrainerSpec.BPE or shape.precompiled_charsmap or shape.remove_extra_whitespaces
                or not shape.escape_whitespaces or trained.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces) or spec.pieces[0].type == kinds.NORMAL):
            raise ValueError("only byte-pair models that leave texts as they are can be encoded")
        self._prefix = SPACE if shape.add_dummy_prefix else ""
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self._scores = {p: spec.pieces[i].score for p, i in self._ids.items()}
        self._texts = [p.piece for p in spec.pieces]
        self._unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self._bytes = [i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE] if trained.byte_fallback else []
        self._inside = {p[i:i + 2] for p in self._ids for i in range(len(p) - 1)}
        self._words = re.compile(self._cuts()).findall
        self._found = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            self._found.add_word(piece, (len(piece), i))
        self._found.make_automaton()
        self._merges: dict[str, tuple | None] = {}
        self._pairs: dict[int, bool] = {}
        self._held = Held(self._encode)

    def _cuts(self) -> str:
        """Pattern of the parts that no piece crosses: where the vocabulary allows it, texts are cut before
        spaces, and after Latin letters and digits."""
        latin = re.compile(f"[{LATIN}]").match
        if any(pair[1] == SPACE != pair[0] for pair in self._inside):
            return "(?s:.+)"
        if any(latin(pair[0]) and not latin(pair[1]) for pair in self._inside):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*[^{SPACE}{LATIN}]*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+"

    def _steps(self, piece: str) -> tuple | None:
        """How a piece is merged from its characters: the score of each merge and the outer parts before it,
        and after the last. None if the merges lead to other tokens."""
        if piece in self._merges:
            return self._merges[piece]
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            steps.append((best, parts[0], parts[-1]))
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        steps.append((-np.inf, parts[0], parts[-1]))
        self._merges[piece] = tuple(steps) if len(parts) == 1 else None
        return self._merges[piece]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether both stay whole when ``piece`` comes after ``before``.

        Each is merged on its own, always the best pair of the two first, the left one on ties. They stay
        whole unless a merge over their border is at some time the best."""
        left, right = self._steps(before), self._steps(piece)
        if left is None or right is None:
            return False
        i = j = 0
        while True:
            over = self._scores.get(left[i][2] + right[j][1])
            if over is not None and over > left[i][0] and over >= right[j][0]:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if j == len(right) - 1 or (i < len(left) - 1 and left[i][0] >= right[j][0]):
                i += 1
            else:
                j += 1

    def _fits(self, before: int, text: str, start: int, piece: int) -> bool:
        """Whether ``piece`` can be the next token at ``start``, after the token ``before``; this is 0 where
        there is none yet, and for a character without a piece."""
        if not start:
            return self._steps(self._texts[piece]) is not None
        return self._follows(self._texts[before] if before else text[start - 1], self._texts[piece])

    def _encode(self, text: str) -> bytes:
        last, pairs = array("i", bytes(4 * len(text) + 4)), self._pairs
        for end, (length, piece) in self._found.iter(text):
            end += 1
            if last[end]:
                continue
            start = end - length
            before = last[start]
            if before:
                pair = before << 32 | piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._fits(before, text, start, piece)
            else:
                fits = self._fits(0, text, start, piece)
            if fits:
                last[end] = piece
        if len(pairs) > HELD_PAIRS:
            pairs.clear()
        ids, end = array("i"), len(text)
        while end:
            piece = last[end]
            if piece:
                ids.append(piece)
                end -= len(self._texts[piece])
            else:
                end -= 1
                ids.extend([self._bytes[b] for b in reversed(text[end].encode())] if self._bytes else [self._unknown])
        ids.reverse()
        return ids.tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for an empty or null one."""
        if not text:
            return np.empty(0, np.int32)
        words = self._words(self._prefix + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([self._held[w] for w in words]), np.int32)


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[PieceEncoder, SentencePieceProcessor]:
    return PieceEncoder(model), SentencePieceProcessor(model_proto=model)


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """A model file that only the driver needs to see. Without a path, that in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _texts_of(batch: pa.RecordBatch, place: int) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows that hold about ``BATCH_CHARS`` of text, which stands at ``place`` in each row."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(0).field(place)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // BATCH_CHARS
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    for first, end in zip(edges, edges[1:]):
        if end > first:
            yield batch.slice(first, end - first)


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, and ``decoded``, the text that they stand for.

    A null or empty text has no ids and decodes to an empty one. Columns named ``ids`` or ``decoded`` are
    replaced; all others, and repeated rows, stay as they are."""
    rows = docs.select(F.struct("*").alias("row"))
    place = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _loaded(shared.value)
        for whole in batches:
            for batch in _texts_of(whole, place):
                ids = [encoder.ids(t) for t in batch.column(0).field(place).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
                decoded = pa.array([decoder.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), found, decoded], ["row", "ids", "decoded"])

    schema = StructType([*rows.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("ids", "decoded")]
    return rows.mapInArrow(run, schema).select(*own, "ids", "decoded")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document, and SHA-256 of its ids and of the text decoded from them."""
    found = encode(read_table(spark, base, "documents").select("doc_id", "text"), read_model(spark))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
