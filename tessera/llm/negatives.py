"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are rotated at random and kept as one bit a component, beside their alignment with that code
and the length of what the code leaves over. An anchor's inner product with a code comes from popcounts of
the anchor's bit planes. By the Cauchy-Schwarz inequality the left-over part can change the estimate by its
length times that of the anchor's part across the code, at most. So each score lies in a known interval, and
only rows whose interval reaches into the places still open are scored, as whole numbers.

Anchors are compared with all rows, in blocks: a bounded number of anchors is sent to all tasks, each of
which reads its rows once and returns its best few for every anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.working import saved

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of its positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Components become whole numbers after this factor.
SCALE = 256
#: Bytes of anchors that one reading of the rows answers, and the sides of the blocks compared at once.
ANCHOR_BYTES = 16 << 20
ANCHOR_BLOCK, ROW_BLOCK = 256, 4096
_PLANES = 6
_NONE, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for a size."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    short = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, short)])).view(np.uint64)


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors, or equally long binary values, as a matrix."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch, vector: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch whose vectors are equally long, in turn."""
    sizes = batch.column(vector).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))


def encode(vectors: DataFrame, row_id: str, label: str, vector: str) -> DataFrame:
    """Rows (id, label, vector, code, alignment, left_over) of the usable rows of ``vectors``: those with an
    id, a label and a vector of at least one component, all finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                            F.col(vector).alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _by_length(whole, 2):
                found = _whole(_matrix(batch.column(2)))
                turned = found @ _rotation(found.shape[1])
                along = np.abs(turned).sum(axis=1) / np.sqrt(found.shape[1])
                left = np.sqrt(np.maximum((found ** 2).sum(axis=1) - along ** 2, 0))
                code = pa.array([w.tobytes() for w in _words(turned > 0)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, code, pa.array(along), pa.array(left)],
                                                 ["id", "label", "vector", "code", "alignment", "left_over"])

    kind = dict(usable.dtypes)["vector"]
    return saved(usable.mapInArrow(codes, f"id long, label long, vector {kind}, code binary, alignment double, left_over double"),
                 "vector-codes")


@dataclass
class Anchors:
    """Anchors of one vector length, and the bounds of scores that are wanted for each: ``least`` and ``most``
    have a column for every list of ``keep`` rows that an anchor collects."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    keep: int

    def prepare(self) -> None:
        size = self.vectors.shape[1]
        turned = self.vectors @ _rotation(size)
        self.reach = np.maximum(np.abs(turned).max(axis=1), 1.0)
        self.step = 2 * self.reach / ((1 << _PLANES) - 1)
        levels = np.rint((turned + self.reach[:, None]) / self.step[:, None]).astype(np.uint8)
        self.total = levels.sum(axis=1, dtype=np.int64)
        self.planes = np.stack([_words(levels >> b & 1) for b in range(_PLANES)], axis=1)
        self.square = (self.vectors ** 2).sum(axis=1)
        lists = (len(self.ids), self.least.shape[1], self.keep)
        self.scores, self.rows = np.full(lists, _NONE), np.full(lists, _MOST)

    def interval(self, some: slice, code: np.ndarray, along: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the scores of ``some`` anchors with the rows of a block."""
        size = self.vectors.shape[1]
        held = np.zeros((len(self.ids[some]), len(code)), np.int64)
        for word in range(code.shape[1]):
            for bit in range(_PLANES):
                held += np.bitwise_count(self.planes[some, bit, word, None] & code[:, word]).astype(np.int64) << bit
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        column = lambda x: x[some, None]
        toward = (column(self.step) * (2 * held - column(self.total)) - column(self.reach) * (2 * ones - size)) / np.sqrt(size)
        unsure = column(self.step) * np.sqrt(size) / 2
        across = np.sqrt(np.maximum(column(self.square) - np.maximum(np.abs(toward) - unsure, 0) ** 2, 0))
        width = along * unsure + left * across
        width += 1e-9 * (np.abs(along * toward) + width) + 1e-3  # rounding
        return along * toward - width, along * toward + width

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, code: np.ndarray,
                along: np.ndarray, left: np.ndarray) -> None:
        """Take the rows of a block, in order of their ids, into the lists of all anchors."""
        exact = np.abs(vectors).max() * np.abs(self.vectors).max() * vectors.shape[1] < 1 << 53
        for at in range(0, len(self.ids), ANCHOR_BLOCK):
            some = slice(at, at + ANCHOR_BLOCK)
            low, high = self.interval(some, code, along, left)
            open_from = np.maximum(self.least[some], self.scores[some, :, -1]).min(axis=1)
            wanted = ((self.labels[some, None] == labels) == self.same_label) & (self.ids[some, None] != ids) \
                & (high >= open_from[:, None]) & (low <= self.most[some].max(axis=1)[:, None])
            a, r = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
            if not len(a):
                continue
            one, other = self.vectors[at + a], vectors[r].T
            score = (one @ other if exact else one.astype(np.int64) @ other.astype(np.int64)).astype(np.int64)
            wanted = wanted[np.ix_(a, r)]
            for n in range(self.least.shape[1]):
                fits = wanted & (score >= self.least[at + a, n, None]) & (score <= self.most[at + a, n, None])
                self._merge(at + a, n, np.where(fits, score, _NONE), ids[r])

    def _merge(self, anchors: np.ndarray, n: int, score: np.ndarray, ids: np.ndarray) -> None:
        """Keep the highest scores of each anchor; of equal ones, those of the smallest ids."""
        if score.shape[1] > 4 * self.keep:
            # The keep-th highest score decides; what is above it and the first rows that equal it stay.
            bar = np.partition(score, -self.keep, axis=1)[:, -self.keep, None]
            above, level = score > bar, score == bar
            stays = above | (level & (np.cumsum(level, axis=1) <= self.keep - above.sum(axis=1)[:, None]))
            at = np.nonzero(stays)[1].reshape(len(score), self.keep)
            score, ids = np.take_along_axis(score, at, axis=1), ids[at]
        else:
            ids = np.broadcast_to(ids, score.shape)
        score = np.concatenate((self.scores[anchors, n], score), axis=1)
        ids = np.concatenate((self.rows[anchors, n], ids), axis=1)
        first = np.lexsort((ids, -np.maximum(score, _NONE + 1)), axis=1)[:, :self.keep]
        self.scores[anchors, n] = np.take_along_axis(score, first, axis=1)
        self.rows[anchors, n] = np.take_along_axis(ids, first, axis=1)

    def found(self) -> pa.RecordBatch:
        a, n, k = np.nonzero(self.scores > _NONE)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[a], n, self.rows[a, n, k], self.scores[a, n, k])],
                                          ["anchor_id", "list", "row_id", "score"])


def _best(codes: DataFrame, anchors: list[Anchors], keep: int) -> DataFrame:
    """Rows (anchor_id, list, row_id, score, place) of the best ``keep`` rows for every list of every anchor."""
    shared = codes.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {a.vectors.shape[1]: a for a in shared.value}
        for group in sizes.values():
            group.prepare()
        for whole in batches:
            for batch in _by_length(whole, 2):
                group = sizes.get(len(batch.column(2)[0]))
                for at in range(0, len(batch) if group else 0, ROW_BLOCK):
                    block = batch.slice(at, ROW_BLOCK)
                    block = block.take(pa.compute.sort_indices(block.column(0)))
                    plain = [block.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 4, 5)]
                    group.compare(plain[0], plain[1], _whole(_matrix(block.column(2))), _matrix(block.column(3)), *plain[2:])
        for group in sizes.values():
            yield group.found()

    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "row_id")
    return codes.mapInArrow(scan, "anchor_id long, list long, row_id long, score long") \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def _grouped(rows: list, same_label: bool, keep: int, bounds: Callable) -> list[Anchors]:
    """Anchors by the length of their vectors. ``bounds`` tells the wanted scores of an id."""
    sizes: dict[int, list] = {}
    for row in rows:
        sizes.setdefault(len(row["vector"]), []).append(row)
    return [Anchors(np.array([r["id"] for r in held]), np.array([r["label"] for r in held]),
                    _whole(np.array([r["vector"] for r in held])),
                    *np.moveaxis(np.array([bounds(r["id"]) for r in held], np.int64), 2, 0), same_label, keep)
            for held in sizes.values()]


def hard_negatives(vectors: DataFrame, is_anchor: Column, row_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, of components times 256 rounded down; higher scores come
    first, then smaller ids. An anchor's positives are its first rows of the same label; for each the first
    rows of other labels are returned that score between 50 and 95 percent of it, ranked from 1.

    ``is_anchor`` is a condition on the columns of ``vectors``. Rows without an id or label, or with a
    missing or non-finite component, take no part. Vectors of different lengths never meet. A row with the
    anchor's id is not its neighbour; other repeated rows each take a place, and a repeated anchor is
    answered once. Scores must fit into 64 bits."""
    marked = vectors.where(is_anchor).select(F.col(row_id).cast("long").alias("id")).distinct()
    codes = encode(vectors, row_id, label, vector)
    anchors = saved(codes.select("id", "label", "vector").join(marked, "id").groupBy("id")
                    .agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.*"), "anchors")
    held = anchors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    blocks = -(-held["n"] * (8 * (held["size"] or 0) + 200) // ANCHOR_BYTES)
    everything = (_NONE + 1, _MOST)
    found = []
    for block in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").collect()
        if not rows:
            continue
        near = saved(_best(codes, _grouped(rows, True, positives, lambda _: [everything]), positives), "positives")
        bands: dict[int, list] = {}
        for r in near.select("anchor_id", "place", "score").collect():
            band = (-(-r["score"] * LEAST_PERCENT // 100), r["score"] * MOST_PERCENT // 100)
            bands.setdefault(r["anchor_id"], [(_MOST, _NONE + 1)] * positives)[r["place"] - 1] = band
        far = _best(codes, _grouped([r for r in rows if r["id"] in bands], False, negatives, bands.__getitem__), negatives)
        found.append(saved(near.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                       (F.col("place") - 1).cast("long").alias("list"))
                           .join(far.select("anchor_id", "list", F.col("place").alias("rank"), F.col("row_id").alias("negative_id"),
                                            F.col("score").alias("negative_score")), ["anchor_id", "list"])
                           .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives"))
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found)
