"""Document operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import decontamination, language, licenses, packing, quality, sharding, simhash, substrings
from tessera.llm.automaton import SuffixAutomaton

DOCS = "doc_id long, text string, k string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, periodic, very long, blank and null texts."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    say = lambda n: [draw.choice(vocabulary) for _ in range(n)]
    passage, base = say(50), say(300)
    found = [" ".join(say(draw.randint(1, 120))) for _ in range(40)]
    found += [" ".join(base)] * 3
    for i in range(6):
        near = base.copy()
        near[20 * i] = "changed"
        found.append(" ".join(near))
    found += [" ".join(say(20) + passage + say(10 * i)) for i in range(5)]
    found += ["x " * 60, "a b " * 40, "\n\t ", "", None, " ".join(say(6000)), "Word, word.\nÉtat \u0085 d'un"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS).repartition(3)


def test_fingerprints_and_components_equal_brute_force(docs, texts):
    def reference(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [reference(t) for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    kept = simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


@pytest.mark.parametrize("crowded", [0, 10_000])
def test_links_connect_the_same_fingerprints_however_crowded(spark, crowded):
    draw = random.Random(3)
    start = draw.getrandbits(62)
    prints = sorted({start ^ sum(1 << b for b in draw.sample(range(62), draw.randint(0, 5))) for _ in range(60)})
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), crowded)
    root = {p: p for p in prints}
    for _ in prints:
        root = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 4) for p in prints}
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == root


@pytest.mark.parametrize("crowded", [0, 10_000])
def test_repeated_windows_equal_brute_force(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED_SEGMENTS", crowded)
    words = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    for i, w in enumerate(words):
        cut = {j for s in range(len(w) - 34) if windows[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        left = b" ".join(x for j, x in enumerate(w) if j not in cut).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].k) == (len(w), len(cut), "other")
        assert got[i].text == (left if cut else texts[i])


def test_a_passage_in_very_many_documents_reaches_its_shards_once(spark, monkeypatch):
    """Made-up documents that share 50 words, each among words of its own."""
    monkeypatch.setattr(substrings, "CROWDED_SEGMENTS", 5)
    say = lambda name, n: " ".join(f"{name}x{j}" for j in range(n))
    docs = spark.createDataFrame([(i, f"{say(i, 20)} {say('all', 50)} {say(-i - 1, 20)}", "") for i in range(60)], DOCS)
    dealt, repartition = [], type(docs).repartition
    monkeypatch.setattr(type(docs), "repartition", lambda self, *by: dealt.append(self) or repartition(self, *by))
    assert {(r.n_words, r.n_removed) for r in substrings.remove_repeats(docs).collect()} == {(90, 50)}
    assert max(r["count"] for r in dealt[-1].groupBy("shard").count().collect()) <= 5


def test_automaton_counts_every_run():
    texts = ["abcabcab", "bcabx", "zz"]
    automaton = SuffixAutomaton()
    for text in texts:
        automaton.add(text)
    automaton.finish()
    runs = Counter(t[i:i + 3] for t in texts for i in range(len(t) - 2))
    for text in texts + ["xxabcabq"]:
        assert list(automaton.repeated(text, 3)) == [i for i in range(len(text) - 2) if runs[text[i:i + 3]] > 1]


def test_benchmark_items_equal_brute_force(spark):
    draw = random.Random(5)
    say = lambda n: [f"w{draw.randint(0, 300)}" for _ in range(n)]
    items = [say(n) for n in (5, 12, 25, 40)] + [["one", "two"]]
    held = [say(9) + items[2] + say(9), items[1], say(80), items[3][:20] + ["new"] + items[3][20:] + say(5),
            items[3][:37], ["One", "two"]]
    shingles = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    want = {}
    for d, words in enumerate(held):
        for i, item in enumerate(items):
            known = shingles(item)
            n = known.total()
            for at in range(max(1, len(words) - 4 - n + 1) if n else 0):
                window = shingles(words[at:at + n + 4])
                both = (window & known).total()
                similarity = both / max(1, n + window.total() - both)
                if similarity >= 0.8:
                    want[d, i] = max(similarity, want.get((d, i), 0))
    docs = spark.createDataFrame([(i, ", ".join(w).upper()) for i, w in enumerate(held)] + [(None, None)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(docs, table).collect()}
    assert got == pytest.approx(want) and len(want) >= 3
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()} == \
        {None, *range(len(held))} - {d for d, _ in want}


def test_windows_meet_only_items_that_share_a_shingle(spark, monkeypatch):
    """Made-up items of equal length, of which the documents hold two."""
    draw, pairs, meet = random.Random(6), [], decontamination._meetings
    item = lambda i: " ".join([f"i{i}w{j}" for j in range(20)])
    items = spark.createDataFrame([(i, item(i)) for i in range(300)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{draw.random()} {item(i % 2)} and {draw.random()}") for i in range(50)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "_meetings", lambda *tables: pairs.append(meet(*tables)) or pairs[0])
    assert decontamination.find_items(docs, items).count() == 50
    assert max(r["count"] for r in pairs[0].groupBy("window").count().collect()) == 1


def test_shards_are_even_and_keep_groups_together(docs, texts):
    hot = docs.union(docs.sparkSession.range(100, 160).selectExpr("id", "'hot'", "'other'"))
    rows = sharding.shard_documents(hot, shards=7).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) + 60 and len(counts) == 7 and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert len({r.shard for r in rows if r.doc_id in (40, 41, 42)}) == 1
    assert len({r.shard for r in rows if r.doc_id >= 100}) <= 5  # 60 copies need four shards of 17


@pytest.mark.parametrize("hot", [0, 400])
def test_no_group_is_divided_where_all_documents_have_copies(spark, hot):
    """Pairs only, and pairs beside one text that a third of the documents share."""
    pairs = spark.range(800).selectExpr("id AS doc_id", "string(id div 2) AS text")
    rows = sharding.shard_documents(pairs.union(spark.range(hot).selectExpr("id + 800", "'hot'")), shards=8).collect()
    found, sizes = {}, Counter(r.shard for r in rows)
    for r in rows:
        found.setdefault(r.text_key if r.doc_id < 800 else "hot", set()).add(r.shard)
    assert len(rows) == 800 + hot and set(sizes.values()) == {(800 + hot) // 8}
    assert len(found.pop("hot", "123")) == 3  # 400 copies need three shards of 150
    assert {len(shards) for shards in found.values()} == {1}


def test_cut_links_against_the_best_division(spark):
    """Three triangles joined by single links, beside nine documents without a link, against all divisions that
    the quotas allow. Propagation finds good divisions, not always the best."""
    corners = [(0, 5, 7), (1, 3, 8), (2, 4, 6)]
    pairs = [pair for corner in corners for pair in combinations(corner, 2)] + [(0, 1), (3, 2), (4, 5)]
    cut = lambda shard: sum(shard[a] != shard[b] for a, b in pairs)
    least = min(cut(shard) for shard in product(range(3), repeat=9) if max(Counter(shard).values()) <= 6)
    docs = spark.range(18).selectExpr("id AS doc_id", "string(id) AS text")
    links = spark.createDataFrame([*pairs, (None, 1), (5, 99)], "a long, b long")
    shard = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 3, links).collect()}
    assert sorted(Counter(shard.values()).values()) == [6, 6, 6]
    assert least <= cut(shard) <= least + 1


def test_linked_and_equal_documents_gather_under_quotas(spark):
    """Made-up circles of ten documents, some of them copies: few of their links cross shards."""
    ids = random.Random(3).sample(range(400), 400)
    pairs = [pair for i in range(0, 400, 10) for pair in combinations(ids[i:i + 10], 2)]
    docs = spark.createDataFrame([(d, f"text {ids[i - i % 10] if i % 10 < 3 else d}") for i, d in enumerate(ids)],
                                 "doc_id long, text string")
    rows = sharding.shard_documents(docs, 8, spark.createDataFrame(pairs, "a long, b long")).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert set(Counter(shard.values()).values()) == {50}
    assert sum(shard[a] != shard[b] for a, b in pairs) < len(pairs) / 8  # seven of eight when dealt at random
    assert all(len({shard[d] for d in ids[i:i + 3]}) == 1 for i in range(0, 400, 10))


def test_packing_places_every_piece_once(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 3_000).tolist()
    pieces = spark.createDataFrame([(i, 0, n, 0) for i, n in enumerate(lengths)] + [(None, 0, 1, 0)] * 2,
                                   "doc_id long, piece int, length long, ids_crc32 long")
    rows = sorted((r.sequence_id, r.offset, r.length) for r in packing.pack(pieces, 100).collect())
    assert len(rows) == 3_002
    end = {}
    for sequence, offset, length in rows:
        assert offset == end.get(sequence, 0) and offset + length <= 100
        end[sequence] = offset + length
    assert len(end) <= 1.02 * sum(lengths) / 100 + 1


def test_licences_follow_rules(spark):
    text = ("Intro.\nRedistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:\nThe rest. Released under the MIT License.\nAll rights reserved.")
    rows = licenses.scan(spark.createDataFrame([(text,), (None,), ("No licence here.",)], "text string")).collect()
    assert [r.licenses for r in rows] == [["MIT", "all-rights-reserved"], [], []]
    assert rows[0].license_sentences == ["bsd-redistribution", "mit-released", "all-rights"]


def test_wrapped_licence_texts_are_recognised(spark):
    mit = """Copyright (c) 2020 A. Body\r
\r
Permission is hereby granted, free of charge, to any person obtaining a copy\r
of this software and associated documentation files (the "Software"), to deal\r
in the Software without restriction, including without limitation the rights\r
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\r
copies of the Software, and to permit persons to whom the Software is\r
furnished to do so, subject to the following conditions:\r
\r
The above copyright notice and this permission notice shall be included in all\r
copies or substantial portions of the Software.\r
"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 */"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, see below."""
    lines = "Notes\nLicensed under the MIT License\nAll rights\n\nreserved"
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    free = "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."
    texts = [mit, bsd, gpl, " ".join(gpl.replace("#", "").split()), mpl, lines, gpl.replace("version 3", "version 2"), isc, free]
    rows = licenses.scan(spark.createDataFrame([*enumerate(texts)], "i int, text string")).orderBy("i").collect()
    assert [r.licenses for r in rows] == [["MIT"], ["BSD-2-Clause"], ["GPL-3.0-or-later"], ["GPL-3.0-or-later"], ["MPL-2.0"], ["MIT"],
                                          ["GPL-2.0-or-later"], ["ISC"], ["Unlicense"]]


def test_licence_rules_may_be_given(spark):
    """Made-up terms, with a sentence that holds none of the usual words."""
    docs = spark.createDataFrame([(0, "Use it freely.\n\nKeep our name!"), (1, "Keep our name. Use it freely."), (2, "MIT License")],
                                 "i int, text string")
    found = licenses.scan(docs, sentences={"use": ["use it freely"], "name": ["keep our name"]}, rules=[("House", ["use", "name"])])
    assert [r.licenses for r in found.orderBy("i").collect()] == [["House"], [], []]


def test_languages_and_quality_on_held_out_texts(spark):
    """Made-up syllable languages; harmful and poor texts hold invented marker words."""
    draw = random.Random(2)
    word = lambda parts: "".join(draw.choices(parts, k=3))
    tongues = {"aa": ["ka", "ri", "mo"], "bb": ["sch", "ung", "er"]}
    rows = [(i, " ".join(word(tongues[lang]) for _ in range(40)), lang) for i in range(400) for lang in [draw.choice(["aa", "bb"])]]
    frame = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !", None), (902, "", "bb")], "doc_id long, text string, lang string")
    found = language.predict(frame, language.fit(frame.where("doc_id < 100"))).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if 100 <= r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert {r.lang_pred for r in language.predict(frame, language.fit(frame.where("false"))).collect()} == {"und"}
    marked = [(i, t + " " + ["badword", "|| || ||", ""][min(i % 10, 2)], min(i % 10, 2)) for i, t, _ in rows]
    rated = spark.createDataFrame(marked, "doc_id long, text string, grade int")
    model = quality.sample_and_fit(rated.where("doc_id < 300"))
    top = {r.doc_id: r.top_probability >= 0.5 for r in quality.score(rated.where("doc_id >= 300"), model).collect()}
    assert np.mean([top[i] == (min(i % 10, 2) == 2) for i in range(300, 400)]) > 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(none).isEmpty() and substrings.remove_repeats(none).isEmpty()
    assert packing.pack(spark.createDataFrame([], "doc_id long, piece int, length long, ids_crc32 long")).isEmpty()
    assert sharding.shard_documents(none).isEmpty()
    assert decontamination.find_items(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert quality.score(none, quality.sample_and_fit(none.selectExpr("doc_id", "text", "1 AS grade"))).isEmpty()


def test_other_columns_pass_through_whatever_their_names(spark):
    names = ["_rows", "_first", "_row", "spans", "_found", "_bucket", "_graded", "rank_from", "k", "t", "a.b", "n_words"]
    plain = spark.createDataFrame([(i, f"text {i}") for i in range(5)], "doc_id long, text string")
    docs = plain.select("*", *[F.lit(n).alias(n) for n in names])
    same = lambda rows: all(r[n] == n for r in rows for n in names if n != "n_words") and len(rows) == 5
    assert same(substrings.remove_repeats(docs).collect())
    docs = docs.drop("a.b")
    names.remove("a.b")
    assert same(simhash.drop_near_duplicates(docs).collect())
    assert same(language.predict(docs, language.fit(docs.withColumn("lang", F.lit("x")))).collect())
    assert same(quality.select_documents(docs, quality.sample_and_fit(docs.withColumn("grade", F.lit(2))), 0.0).collect())
    pieces = docs.selectExpr("*", "0 AS piece", "1L AS length", "0L AS ids_crc32")
    assert same(packing.pack(pieces).collect())


def test_a_very_long_text_that_repeats_itself_is_matched_in_short_segments(spark):
    keys = pd.DataFrame({"k": [1], "t": [2]})
    segments = pd.concat(substrings._segments(keys, ["x " * 200_000], 35))
    assert segments["windows"].max() <= substrings.SEGMENT_WINDOWS and segments["windows"].sum() == 200_000 - 34
    assert segments["content"].nunique() <= 2
    left = substrings.remove_repeats(spark.createDataFrame([(1, "a " + "x " * 200_000 + "b")], "doc_id long, text string")).first()
    assert (left.text, left.n_removed) == ("a b", 200_000)


def test_pieces_of_a_long_document(spark):
    """Every column of the pieces against the tokenizer's ids of the whole text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        plain = file.read()
    text = " ".join(f"word{i} B\u0130L." for i in range(900))
    ids = [*Tokenizer.from_str(plain).encode(text, add_special_tokens=False).ids, 0]
    want = {(n, at, len(ids[at:at + 2048]), zlib.crc32(np.array(ids[at:at + 2048], "<u4").tobytes()))
            for n, at in enumerate(range(0, len(ids), 2048))}
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = packing.pack_documents(docs, plain).collect()
    assert {(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 1} == want and len(want) > 2
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id > 1} == {
        (i, 0, 0, 1, zlib.crc32(bytes(4))) for i in (2, 3)}
