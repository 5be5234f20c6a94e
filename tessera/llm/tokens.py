"""Token ids of whole texts by a byte-pair tokenizer that drops case and white space.

The distinct words of natural text are few beside its words, so each task encodes a word once and
looks it up afterwards. A word's ids are kept as little-endian unsigned 32-bit numbers, ready to be
joined to the ids of a text.
"""

from __future__ import annotations

from functools import lru_cache

from tokenizers import Tokenizer

from tessera.llm.words import Held


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _stays_letter(character: str) -> bool:
    """Whether a character is a Latin letter, and still one letter in lower case. Others may be taken apart
    into a letter and a mark, which then counts as punctuation."""
    return character.isalpha() and character < "ɐ" and len(character.lower()) == 1


class WordIds:
    """Ids by word; a word asked for the first time is encoded."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._pieces = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._held = Held(self._ids)
        self.forget = self._held.forget

    def _ids(self, word: bytes) -> bytes:
        if word[-1] in b".," and len(word) > 1 and (word[-2:-1].isalpha() or _stays_letter(word[:-1].decode()[-1])):
            return self._held[word[:-1]] + self._held[word[-1:]]  # no token holds letters and punctuation
        return b"".join([self._bytes[i] for i in self._encode(word)])

    def _encode(self, word: bytes) -> list[int]:
        if word.isalpha():
            return [t.id for t in self._pieces(word.decode().lower())]
        lower = word.decode().lower()
        if lower.isalpha() and max(lower) < "ɐ":  # Latin letters alone: one piece, already composed
            return [t.id for t in self._pieces(lower.encode().decode("latin-1").translate(self._letters))]
        return self._tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def of_text(self, text: str) -> bytes:
        """The ids of ``text`` as bytes, four for each id."""
        data = text.encode()
        if b"<" not in data:  # else it may spell a special token, which is matched as it stands
            data = data.lower()
        return b"".join([self._held[w] for w in data.split()])


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The lookup that all tasks of one Python worker share."""
    return WordIds(tokenizer_json)
