"""Recognising licences by their sentences.

A text is cut into sentences, each is normalised, and known licence sentences
become identifiers. A licence is found where the identifiers of its rule follow
one another; other sentences may stand between them. Everything is a column
expression over one row, so documents are neither shuffled nor sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import documents, texts

#: Licence rules: the sentences of each notice, in order. Several rules may name one licence.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    ("Apache-2.0", [
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "you may not use this file except in compliance with the License.",
    ]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ]),
    ("GPL-2.0-or-later", [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("BSD-2-Clause", [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ]),
    ("BSD-3-Clause", [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ]),
    ("ISC", [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("GPL-2.0-only", [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    ]),
    ("LGPL-2.1-or-later", [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ]),
    ("LGPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ]),
    ("AGPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ]),
    ("Zlib", [
        "This software is provided 'as-is', without any express or implied warranty.",
        "In no event will the authors be held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ]),
    ("BSL-1.0", ["Distributed under the Boost Software License, Version 1.0."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("CC0-1.0", [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    ]),
]

#: Licences that a line "SPDX-License-Identifier: ..." may name.
SPDX_IDENTIFIERS = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
RULES += [(name, [f"SPDX-License-Identifier: {name}"]) for name in SPDX_IDENTIFIERS]

# A sentence ends at a mark before white space or at an empty line. Notices are often wrapped, so a single
# line break may stand within a sentence; or it may follow a line without a mark, so both readings are tried.
_WRAPPED = r"(?<=[.!?;:])\s+|\n\s*\n"
_BY_LINE = r"(?<=[.!?;:])\s+|\n"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _known_sentences(spark: SparkSession, rules: list[tuple[str, list[str]]]) -> tuple[dict[str, int], list[tuple[str, str]]]:
    """The identifier of each normalised sentence, and each rule as its identifiers.

    Rule sentences go through the same splitting as texts: a mark within one makes two.
    """
    rows = spark.createDataFrame([(i, k, s) for i, (_, sentences) in enumerate(rules) for k, s in enumerate(sentences)], "rule int, place int, sentence string")
    parts = rows.select("rule", "place", F.transform(F.split("sentence", _WRAPPED), normalised).alias("parts"))
    ids: dict[str, int] = {}
    sequences: dict[int, list[int]] = {}
    for row in parts.orderBy("rule", "place").collect():  # as many rows as the rules have sentences
        sequences.setdefault(row.rule, []).extend(ids.setdefault(p, len(ids)) for p in row.parts if p)
    return ids, [(rules[i][0], "," + "".join(f"{s}," for s in sequence)) for i, sequence in sorted(sequences.items())]


def scan_licenses(
    docs: DataFrame, rules: list[tuple[str, list[str]]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` and ``n_license_sentences``.

    ``licenses`` names each licence found once, in alphabetical order, and is
    empty where there is none. ``n_license_sentences`` counts the known sentences of
    texts in which some rule begins.
    """
    ids, sequences = _known_sentences(docs.sparkSession, rules or RULES)
    if not sequences:
        return texts(docs, id_col, text_col).select("doc_id", F.array().cast("array<string>").alias("licenses"), F.lit(0).alias("n_license_sentences"))
    known = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])

    def identifiers(pattern: str) -> Column:
        sentences = F.filter(F.transform(F.split("text", pattern), normalised), lambda s: s.isin(*ids))
        return F.transform(sentences, lambda s: known[s])

    # A licence needs the first three words of its rule's first sentence.
    names = {i: s for s, i in ids.items()}
    first = {names[int(sequence.split(",")[1])] for _, sequence in sequences}
    openings = sorted({r"[^\p{L}\p{N}]+".join(s.split(" ")[:3]) for s in first})
    candidate = F.col("text").rlike(r"(?iu)" + "|".join(openings))
    found = texts(docs, id_col, text_col).select(
        "doc_id",
        F.when(candidate, F.array(identifiers(_WRAPPED), identifiers(_BY_LINE))).otherwise(F.array().cast("array<array<int>>")).alias("readings"),
    )
    # Identifiers in a row as text, such as ",3,4,", so that a rule is a part of it.
    lines = F.transform("readings", lambda r: F.concat(F.lit(","), F.array_join(r.cast("array<string>"), ","), F.lit(",")))

    def holds(sequence: str) -> Column:
        return F.exists("lines", lambda line: line.contains(sequence))

    matches = [F.when(holds(sequence), F.lit(name)) for name, sequence in sequences]
    return found.select("doc_id", "readings", lines.alias("lines")).select(
        "doc_id",
        F.array_sort(F.array_distinct(F.array_compact(F.array(*matches)))).alias("licenses"),
        F.coalesce(F.array_max(F.transform("readings", F.size)), F.lit(0)).alias("n_license_sentences"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each stored document names."""
    return scan_licenses(documents(spark, tables_dir))
