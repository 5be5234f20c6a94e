"""Words of whole texts as numpy arrays: boundaries, hashes and windows of hashes.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``. Texts are
handled in chunks of half a megabyte, so memory does not follow the size of an Arrow batch.
All hashes are 64 bits wide and depend on the words alone, never on their place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 19
#: Memory for the words that a task holds with their results, and what an entry takes beside its bytes.
HELD_BYTES, HELD_OVERHEAD = 64 << 20, 170
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass
class Words:
    """The words of a chunk of documents; ``bounds[d]:bounds[d+1]`` are those of document d."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash a word, from its bytes and their places in it."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        powers = np.multiply.accumulate(np.full(int(lengths.max()), _MULTIPLIER, np.uint64))
        raw = np.frombuffer(self.data, np.uint8)
        inside = raw[np.repeat(self.starts, lengths) + place].astype(np.uint64)
        return mix(np.add.reduceat((inside + np.uint64(1)) * powers[place], first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: Sequence[bytes]) -> Words:
    """Word boundaries of ``texts`` within their concatenation."""
    data = b"\n".join(texts) + b"\n"
    space = _SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of about ``size`` bytes, with the place of the first; null is empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"")
        total += len(held[-1])
        if total >= size:
            yield first, held
            first, held, total = i + 1, [], 0
    if held:
        yield first, held


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes (runs may cross documents)."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out, done = np.zeros(len(words) - length + 1, np.uint64), 0
    block, size = words, 1
    while size <= length:
        if length & size:
            scale = np.uint64(pow(_WINDOW_MULTIPLIER, done, 1 << 64))
            out += scale * block[done:done + len(out)]
            done += size
        if size * 2 <= length:
            block = block[:len(block) - size] + np.uint64(pow(_WINDOW_MULTIPLIER, size, 1 << 64)) * block[size:]
        size *= 2
    return mix(out)


_KIND = np.full(256, 2, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def split_tokens(texts: Sequence[bytes]) -> Words:
    """Like ``split_words``, after lower-casing A-Z and with each run of ASCII punctuation or
    symbols as a token of its own."""
    data = b"\n".join(texts).lower() + b"\n"
    kind = _KIND[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(kind, prepend=np.uint8(0), append=np.uint8(0)))
    starts, ends = edges, np.append(edges[1:], len(data))
    inside = kind[np.minimum(starts, len(data) - 1)] > 0
    starts, ends = starts[inside], ends[inside]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


class Held(dict):
    """Results by word. One asked for the first time is worked out; when words and results fill
    ``HELD_BYTES`` all are dropped, which bounds memory and never changes a result."""

    def __init__(self, work: Callable) -> None:
        super().__init__()
        self._work, self._bytes = work, 0

    def __missing__(self, word):
        found = self._work(word)
        size = len(word) + len(found) + HELD_OVERHEAD
        if size > HELD_BYTES // 64:
            return found
        if self._bytes + size > HELD_BYTES:
            self.forget()
        self._bytes += size
        self[word] = found
        return found

    def forget(self) -> None:
        """Free the memory, as at the end of a task: workers live on and do other work."""
        self.clear()
        self._bytes = 0
