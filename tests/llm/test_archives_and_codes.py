"""Round trip of web archives, tokens of whole texts, and exact search of binary codes."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import hamming, warc
from tessera.llm.tokens import WordIds


def test_archives_give_back_every_payload(spark, tmp_path):
    """Made-up pages: shared payloads, record separators inside a payload, null and short ones."""
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(1, "http://a.example/\r\nx", big), (2, None, big), (5, "http://b.example/", "short"), (6, "u", "short"),
             (7, "u", None), (0, "u", big + "."), (9, "u", big)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in warc.assemble_captures(warc.read_archives(spark, path)).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        row, data = got[f"<urn:response:{page}>"], (html or "").encode()
        again = page in (2, 9)
        assert row.response.record_type == ("revisit" if again else "response")
        assert bytes(row.response.payload) == (b"" if again else data)
        assert (row.response.payload_bytes, row.response.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.response.refers_to == ("<urn:response:1>" if again else None)
        assert row.request.record_type == "request" and bytes(row.metadata.payload) == f"page: {page}\r\n".encode()


def test_archives_are_read_whatever_their_names(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "crawl-1.warc.gz").write_bytes(gzip.compress(record % b"a") + gzip.compress(record % b"b"))
    (tmp_path / "crawl-2.warc").write_bytes(record % b"c")
    assert sorted(r.record_id for r in warc.read_archives(spark, str(tmp_path)).collect()) == ["<a>", "<b>", "<c>"]
    assert warc.read_archives(spark, str(tmp_path), "*.gz").count() == 2


def test_damaged_archives_are_reported(spark, tmp_path, monkeypatch):
    """Made-up records: one without a length, one cut off, and a damaged gzip file."""
    monkeypatch.setattr(warc, "BATCH_BYTES", 10)
    record = lambda name, length: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: %s\r\nContent-Length: %s\r\n\r\nhi\r\n\r\n" % (name, length)
    (tmp_path / "a.warc").write_bytes(record(b"1", b"2") + record(b"2", b"two") + record(b"3", b"2") + record(b"4", b"900"))
    whole = gzip.compress(b"".join(record(b"%d" % i, b"2") for i in range(5, 2_000)))
    (tmp_path / "b.warc.gz").write_bytes(whole[:len(whole) // 2])
    (tmp_path / "c.warc").write_bytes(b"")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert {r.record_id: r.record_type for r in rows if r.record_id in "1 2 3 4 5".split()} == {
        "1": "resource", "2": "damaged", "3": "resource", "4": "damaged", "5": "resource"}
    assert [r.fields["error"][:10] for r in rows if r.record_type == "damaged"] in (
        [["no usable ", "cut off", "unreadable"], ["unreadable", "no usable ", "cut off"]])
    assert len(rows) > 500


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "none"))).isEmpty()


def test_word_ids_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        plain = file.read()
    whole, ids = Tokenizer.from_str(plain), WordIds(plain)
    for text in ["It's done. 'S x'. É. é, ”. a”. A12. ΑΣ. İI, ...", "<|endoftext|>. <|ENDOFTEXT|>", "a.b,c\x1cd\x85e f. ﬁ ª.", " \n"]:
        assert ids.of_text(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_of_random_words_equal_the_tokenizer():
    """Letters that change in lower case or are taken apart, before punctuation."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        plain = file.read()
    whole, ids, draw = Tokenizer.from_str(plain), WordIds(plain), random.Random(3)
    letters = "abcé" + "İ\u09dfßŉǰΣσǅﬁªºЀҐ가각한字עאَा" + "\u0301\u0307\u09bc" + ".,'!1²<"
    texts = ["BİLGİ.", "\u09df.", "\u09df,"] + ["".join(draw.choices(letters, k=draw.randint(1, 6))) + draw.choice(".,") for _ in range(8_000)]
    for text, encoded in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert ids.of_text(text) == np.array(encoded.ids, "<u4").tobytes(), text


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, draw.getrandbits(63) if i % 3 else 5) for i in range(60)] + [(None, 1), (99, None)]
    codes = spark.createDataFrame(rows, "id long, code long")
    got = {}
    for r in hamming.nearest_codes(codes, codes.where("id % 20 = 0"), 4).collect():
        got.setdefault(r.id, []).append((r.place, r.distance, r.neighbour))
    known = {i: c for i, c in rows if i is not None and c is not None}
    assert set(got) == {0, 20, 40}
    for i, found in got.items():
        best = sorted(((known[i] ^ c).bit_count(), j) for j, c in known.items() if j != i)[:4]
        assert sorted(found) == [(n + 1, *b) for n, b in enumerate(best)]


def test_repeated_rows_take_no_place_of_other_neighbours(spark):
    rows = [(1, 0)] * 9 + [(2, 0)] * 9 + [(3, 0), (4, 1), (5, 3), (5, 3), (6, 7), (7, 1 << 40), (1, 15)]
    codes = spark.createDataFrame(rows, "id long, code long")
    got = hamming.nearest_codes(codes, codes.where("id = 1 AND code = 0"), 6).orderBy("place").collect()
    assert [(r.neighbour, r.distance) for r in got] == [(2, 0), (3, 0), (4, 1), (7, 1), (5, 2), (6, 3)]
