"""License scan: passages of a text compared with known license notices.

Passages (lines, paragraphs and the whole text) and notices are normalised to lower-case words.
They match if the Dice coefficient of their sets of word pairs, twice the common pairs over all
pairs, reaches a limit. A notice also matches inside a longer passage, behind a copyright line or
in the middle of prose: there it is compared with the stretch of its own length.

The limit bounds how many pairs of a notice a match can lack. So each match has at least one of a
few pairs of the notice, its anchors, for which the rarest are chosen. Only texts with an anchor are
looked at closely, and the notice is laid over the passage so that the anchor's places agree.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.quality_rules import STOP_WORDS
from roadwatch.llm.words import bind

LEAST_DICE = 0.8

#: License identifiers and the names that notices call them by.
NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPL 3.0"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL 2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL 3.0"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the LGPL 2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPL 3.0"),
    "MIT": ("the MIT License", "the MIT license terms"),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the terms of the Mozilla Public License, v. 2.0"),
}

#: How notices begin; each is combined with each name.
OPENINGS = ("Released under", "Licensed under", "Distributed under", "Available under", "This work is licensed under",
            "This software is released under", "This project is licensed under")

def _gnu_header(program: str, name: str, version: str) -> str:
    return (f"{program} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


def _gnu_title(name: str, version: str, date: str, years: str) -> str:
    return (f"GNU {name} Version {version}, {date} Copyright (C) {years} Free Software Foundation, Inc. Everyone is permitted to copy "
            "and distribute verbatim copies of this license document, but changing it is not allowed.")


#: The notices that licenses recommend for the head of a file, or that are the license itself.
HEADERS = {
    "AGPL-3.0": _gnu_header("This program", "Affero General Public License", "3"),
    "GPL-2.0": _gnu_header("This program", "General Public License", "2"),
    "GPL-3.0": _gnu_header("This program", "General Public License", "3"),
    "LGPL-2.1": _gnu_header("This library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_header("This library", "Lesser General Public License", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
               "rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
               "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction, including without '
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
           "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
           "conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
            "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
            "DISCLAIMED.")

#: License texts; of the long ones their beginning, which tells them apart.
TEXTS = {
    "AGPL-3.0": _gnu_title("Affero General Public License", "3", "19 November 2007", "2007"),
    "BSD-2-Clause": _BSD + _BSD_END,
    "BSD-3-Clause": _BSD + _BSD_NAMES + _BSD_END,
    "GPL-2.0": _gnu_title("General Public License", "2", "June 1991", "1989, 1991"),
    "GPL-3.0": _gnu_title("General Public License", "3", "29 June 2007", "2007"),
    "LGPL-2.1": _gnu_title("Lesser General Public License", "2.1", "February 1999", "1991, 1999"),
    "LGPL-3.0": _gnu_title("Lesser General Public License", "3", "29 June 2007", "2007"),
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                  "REPRODUCTION, AND DISTRIBUTION",
    "CC0-1.0": "The person who associated a work with this deed has dedicated the work to the public domain by waiving all "
               "of his or her rights to the work worldwide under copyright law, including all related and neighboring "
               "rights, to the extent allowed by law.",
    "EPL-2.0": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
               "LICENSE (\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S "
               "ACCEPTANCE OF THIS AGREEMENT.",
    "MPL-2.0": 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity '
               "that creates, contributes to the creation of, or owns Covered Software.",
} | {
    f"CC-{short}-4.0": f"Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), "
                       f"You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 "
                       "International Public License (\"Public License\")."
    for short, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"))
}


def word_pairs(text: Column) -> Column:
    """The pairs of neighbouring words of a text in order, in lower case and without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return bind(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1))))


def notices() -> list[tuple[str, list[str]]]:
    """Each license with the word pairs of each of its notices, in order."""
    texts = [(name, f"{opening} {wording}") for name, wordings in NAMES.items() for wording in wordings for opening in OPENINGS]
    words = [(name, re.findall(r"[^\W_]+", text.lower())) for name, text in [*texts, *HEADERS.items(), *TEXTS.items()]]
    return [(name, [f"{x} {y}" for x, y in zip(w, w[1:])]) for name, w in words]


def anchors(notice: list[str], least_dice: float) -> list[str]:
    """Pairs of which every match has at least one: those with the fewest frequent words, then the longest."""
    pairs = sorted(set(notice), key=lambda p: (sum(w in STOP_WORDS for w in p.split()), -len(p), p))
    return pairs[:len(pairs) - ceil(len(pairs) * least_dice / (2 - least_dice) - 1e-9) + 1]


def dice(pairs: Column, notice: Column) -> Column:
    return 2 * F.size(F.array_intersect(pairs, notice)) / (F.size(F.array_distinct(pairs)) + F.size(F.array_distinct(notice)))


def scan(docs: DataFrame, least_dice: float = LEAST_DICE) -> DataFrame:
    """``doc_id``, ``license`` and ``score`` for every license that a passage of a document states.

    Where notices match overlapping words, the best match counts, the first by name among equals.
    The score is that of the whole passage if it reaches the limit, else that of the stretch.
    Null and empty texts state none. A license stated several times, or by several rows of one
    ``doc_id``, is reported once with its best score.
    """
    known = notices()
    rows = [(a, name, pairs, pairs.index(a)) for name, pairs in known for a in anchors(pairs, least_dice)]
    by_anchor = docs.sparkSession.createDataFrame(rows, "anchor string, license string, notice array<string>, place int")
    rare = sorted({r[0] for r in rows})
    # A whole passage that matches, and every stretch around an anchor, lies within so many pairs of it.
    reach = ceil(max(len(pairs) for _, pairs in known) * (2 - least_dice) / least_dice) + 1

    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.exists(word_pairs(F.col("text")), lambda p: p.isin(*rare)))
    passages = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"), F.array("text")))
    found = F.filter(F.transform("pairs", lambda p, i: F.when(p.isin(*rare), F.struct(
        p.alias("anchor"), i.alias("at"), F.greatest(i - reach, F.lit(0)).alias("low"),
        F.slice("pairs", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near")))), F.isnotnull)
    hits = (texts.select("doc_id", F.explode(passages).alias("passage"))
            .select("doc_id", F.sha2("passage", 256).alias("passage"), word_pairs(F.col("passage")).alias("pairs"))
            .select("doc_id", "passage", F.size("pairs").alias("size"), F.explode(found).alias("hit"))
            .select("doc_id", "passage", "size", "hit.*"))
    # The notice laid over the passage, as far as the passage goes.
    begin = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    end = F.least(F.col("at") - F.col("place") + F.size("notice"), F.col("size"))
    matches = (hits.join(F.broadcast(by_anchor), "anchor").withColumns({"begin": begin, "end": end})
               .withColumn("part", dice(F.slice("near", F.col("begin") - F.col("low") + 1, F.col("end") - F.col("begin")), F.col("notice")))
               .withColumn("whole", F.when(F.col("size") <= reach, dice(F.col("near"), F.col("notice"))).otherwise(0.0))
               .withColumn("best", F.greatest("part", "whole")).where(F.col("best") >= least_dice)
               .withColumn("score", F.when(F.col("whole") >= least_dice, F.col("whole")).otherwise(F.col("part"))))
    match = F.struct((-F.col("best")).alias("order"), "license", "begin", "end", "score")
    ranked = matches.groupBy("doc_id", "passage").agg(F.array_sort(F.collect_set(match)).alias("ranked"))
    stated = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["begin"] < m["end"]) & (m["begin"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))))
    return (ranked.select("doc_id", F.explode(stated).alias("match"))
            .groupBy("doc_id", "match.license").agg(F.max("match.score").alias("score")))
