"""Licence scans by sentence rules.

A text is cut into paragraphs, which are normalised to lower-case words. Known licence sentences have
an identifier. They begin and end at a line break or after punctuation, and may be wrapped over several
lines, also within comment marks; lines without letters or digits end a paragraph. The identifiers that a text holds, in order, are matched against licence rules, each
an ordered sequence of identifiers. Everything is evaluated within a row, so no data is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Known licence sentences, as normalised, by identifier.
SENTENCES = {
    "mit-released": ["released under the mit license", "licensed under the mit license",
                     "this project is licensed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not "
              "limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "apache-2-licensed": ["licensed under the apache license version 2 0",
                          "licensed under the apache license version 2 0 the license"],
    "apache-not-except": ["you may not use this file except in compliance with the license"],
    "gpl-2-licensed": ["this work is licensed under the gnu general public license version 2"],
    "gpl-3-licensed": ["this work is licensed under the gnu general public license version 3",
                       "licensed under the gnu general public license version 3"],
    "gpl-free-software": ["this program is free software you can redistribute it and or modify it under the terms of "
                          "the gnu general public license as published by the free software foundation either version "
                          "3 of the license or at your option any later version"],
    "gpl-2-free-software": ["this program is free software you can redistribute it and or modify it under the terms "
                            "of the gnu general public license as published by the free software foundation either "
                            "version 2 of the license or at your option any later version"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted provided that the above copyright notice and this permission notice appear in all "
                  "copies"],
    "unlicense-released": ["this is free and unencumbered software released into the public domain"],
    "lgpl-3-licensed": ["licensed under the gnu lesser general public license version 3"],
    "mpl-2-subject": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "bsd-redistribution": ["redistribution and use in source and binary forms with or without modification are "
                           "permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written permission"],
    "cc-by-4": ["licensed under cc by 4 0",
                "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-sa-4": ["licensed under cc by sa 4 0"],
    "cc-by-nc-4": ["licensed under cc by nc 4 0"],
    "cc0": ["licensed under cc0 1 0", "this work is dedicated to the public domain"],
    "all-rights": ["all rights reserved"],
}
#: Licence rules: SPDX identifier (or a name for what has none) and the sentences that state it, in order.
RULES = [
    ("MIT", ["mit-released"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-licensed"]),
    ("GPL-2.0-only", ["gpl-2-licensed"]), ("GPL-3.0-only", ["gpl-3-licensed"]), ("GPL-3.0-or-later", ["gpl-free-software"]),
    ("GPL-2.0-or-later", ["gpl-2-free-software"]), ("ISC", ["isc-grant"]), ("Unlicense", ["unlicense-released"]),
    ("LGPL-3.0-only", ["lgpl-3-licensed"]), ("MPL-2.0", ["mpl-2-subject"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
    ("CC-BY-4.0", ["cc-by-4"]), ("CC-BY-SA-4.0", ["cc-by-sa-4"]), ("CC-BY-NC-4.0", ["cc-by-nc-4"]), ("CC0-1.0", ["cc0"]),
    ("all-rights-reserved", ["all-rights"]),
]
#: Where every known sentence holds one of these words, other paragraphs need not be normalised.
MARKS = ["licen", "permi", "copyright", "warrant", "redistribut", "domain", "reserved"]
_PARAGRAPH_END = r"(?>\r\n|\r|\n)[^\p{L}\p{N}\r\n]*+[\r\n]"
_SENTENCE_END = r"[\r\n]+|(?<=[.:;!?])[ \t]+"


def sentence_ids(text: Column, sentences: Mapping[str, Sequence[str]] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences of a text, in order, repeats included.

    Punctuation within a known sentence, as in "free software: you can", does not matter."""
    names = {form: name for name, forms in sentences.items() for form in forms}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    wrapped = "|".join(form.replace(" ", "[ \n]") for form in sorted(names, key=len, reverse=True))
    marks = "|".join(MARKS) if all(any(m in form for m in MARKS) for form in names) else ""
    marked = F.filter(F.split(F.lower(text), _PARAGRAPH_END), lambda p: p.rlike(marks))

    def found(paragraph: Column) -> Column:
        """Known sentences of a paragraph, after each possible end of a sentence became a line break."""
        words = F.regexp_replace(F.regexp_replace(paragraph, _SENTENCE_END, "\n"), r"[^\p{L}\p{N}\n]+", " ")
        lines = F.trim(F.regexp_replace(words, r" ?\n[ \n]*", "\n"))
        return F.regexp_extract_all(lines, F.lit(f"(?md)^(?:{wrapped})$"), F.lit(0))

    return F.transform(F.flatten(F.transform(marked, found)), lambda s: F.element_at(known, F.translate(s, "\n", " ")))


def scan(docs: DataFrame, text: str = "text", sentences: Mapping[str, Sequence[str]] = SENTENCES,
         rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``, both arrays, empty where nothing is found
    or the text is null.

    A rule holds if its sentences follow each other among the known sentences of the text. A rule
    that is the beginning of a longer one that also holds is not reported.

    Other ``sentences`` (lower-case words with single spaces, by identifier) and ``rules`` may be given."""
    found = docs.withColumn("license_sentences", F.coalesce(sentence_ids(F.col(text), sentences), F.array().cast("array<string>")))
    sequence = F.concat(F.lit(" "), F.array_join("license_sentences", " "), F.lit(" "))
    held = []
    for name, ids in rules:
        longer = [other for _, other in rules if len(other) > len(ids) and other[:len(ids)] == ids]
        left = sequence
        for other in longer:
            left = F.replace(left, F.lit(f" {' '.join(other)} "), F.lit(" | "))
        held.append(F.when(left.contains(f" {' '.join(ids)} "), F.lit(name)))
    return found.withColumn("licenses", F.when(F.size("license_sentences") == 0, F.array().cast("array<string>"))
                            .otherwise(F.array_distinct(F.array_compact(F.array(*held)))))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences stated in every document, and the sentences that state them."""
    return scan(read_table(spark, base, "documents")).select("doc_id", "licenses", "license_sentences")
