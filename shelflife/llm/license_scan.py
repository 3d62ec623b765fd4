"""Find licence texts and notices by the Dice coefficient over word bigrams.

A text is normalised (lower case, words of letters and digits) and read as one
run of words, so a notice is found on its own line, over several lines or within
a sentence.  With threshold t, a passage can only match a template of m bigrams
if it holds at least t*m/(2-t) of them.  So each template has a few rare bigrams
of which a match must hold one; texts with none of them are done after a single
search.  In the others, every run of words that starts and ends with a bigram of
the template is compared with it, within the sizes that can match.  Of passages
that overlap, the one with most common bigrams less the differing ones counts, so a
longer text wins over its own first part and a version over its neighbours.
All of it is built-in column work inside one scan: nothing is shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: 1. Redistributions of source code must retain "
    "the above copyright notice, this list of conditions and the following disclaimer. 2. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_GNU = [("GPL", "General", ["2.0", "3.0"]), ("LGPL", "Lesser General", ["2.1", "3.0"]),
        ("AGPL", "Affero General", ["3.0"])]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

#: Licence notices and the operative paragraphs of short licences, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
             "or without fee is hereby granted."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later "
                "version."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
                "2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of "
                "the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no "
             "event will the authors be held liable for any damages arising from the use of this "
             "software."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    *[(f"{name}-{version}", text.format(kind=kind, version=version.removesuffix(".0")))
      for name, kind, versions in _GNU for version in versions for text in (
          "Licensed under the GNU {kind} Public License, version {version}.",
          "This work is licensed under the GNU {kind} Public License, version {version}.",
          "is free software: you can redistribute it and/or modify it under the terms of the GNU "
          "{kind} Public License as published by the Free Software Foundation, either version "
          "{version} of the License, or (at your option) any later version.")],
    *[(f"CC-{code}-{version}", text)
      for code, kind in _CREATIVE_COMMONS for version, scope in (("3.0", "Unported"),
                                                                 ("4.0", "International"))
      for text in (f"Licensed under CC {code} {version}.",
                   f"This work is licensed under a Creative Commons {kind} {version} {scope} "
                   "License.")],
]


_COMMON = set("a all and any are at be by following for from in is it may not of on or that the this "
              "to under with without you".split())


def _template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _least_common(size: int, min_dice: float) -> int:
    """How many bigrams of a template of ``size`` bigrams any match holds at least."""
    return math.ceil(min_dice * size / (2 - min_dice) - 1e-9)


def _any_anchor(templates: list[list[str]], min_dice: float) -> str:
    """A pattern that every text with a match fits: so many rare bigrams that none can lack all."""
    seconds: dict[str, set[str]] = {}
    for grams in templates:
        rare = sorted(grams, key=lambda g: (sum(w in _COMMON for w in g.split()), -len(g), g))
        for gram in rare[: len(grams) - _least_common(len(grams), min_dice) + 1]:
            first, second = gram.split()
            seconds.setdefault(first, set()).add(second)
    letters: dict[str, list[str]] = {}
    for first, found in sorted(seconds.items()):
        letters.setdefault(first[0], []).append(f"{first[1:]} (?:{'|'.join(sorted(found))})")
    return " (?:" + "|".join(f"{c}(?:{'|'.join(rest)})" for c, rest in letters.items()) + ") "


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """Per document: ``doc_id, license, dice, n_passages, licenses``.

    ``license`` is the best match over all passages, by Dice coefficient and
    then by name; ``licenses`` are all that were matched.  NULL or empty texts
    and texts without a licence have NULL, 0, 0 and an empty list.  Repeated
    rows are reported each; other columns of ``docs`` are ignored.
    """
    known = [(name, grams) for name, text in templates if (grams := _template_bigrams(text))]
    library = F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(grams).alias("grams"),
                 F.lit(len(grams)).alias("size"),
                 F.lit(_least_common(len(grams), min_dice)).alias("least"))
        for name, grams in known
    ])
    ratio = (2 - min_dice) / min_dice

    def matches(template: Column) -> Column:
        """The passages that match a template, from the ``grams`` of a text and their places."""
        places = F.filter("places", lambda k: F.array_contains(
            template["grams"], F.element_at("grams", k)))

        def from_start(start: Column, ends: Column) -> Column:
            near = F.filter(ends, lambda end: (end - start + 1 >= template["least"])
                            & (end - start + 1 <= template["size"] * ratio))

            def compared(end: Column) -> Column:
                passage = F.array_distinct(F.slice("grams", start, end - start + 1))
                common = F.size(F.array_intersect(passage, template["grams"]))
                return F.struct(
                    (3 * common - F.size(passage) - template["size"]).alias("lead"),
                    (2.0 * common / (F.size(passage) + template["size"])).alias("dice"),
                    template["license"].alias("license"), start.alias("start"), end.alias("end"),
                )

            return F.filter(F.transform(near, compared), lambda m: m["dice"] >= min_dice)

        return F.flatten(F.transform(
            F.array(places), lambda ends: F.flatten(F.transform(
                ends, lambda start: F.array_compact(F.array(F.array_max(from_start(start, ends))))
            ))
        ))

    kind = "array<struct<lead:int,dice:double,license:string,start:int,end:int>>"
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    anchor = _any_anchor([grams for _, grams in known], min_dice)
    words = F.split(F.btrim("plain"), " +")
    matched = (
        docs.select("doc_id", plain.alias("plain"))
        .select("doc_id", F.when(F.col("plain").rlike(anchor), words).alias("words"))
        .select("doc_id", F.zip_with(
            F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")),
            lambda a, b: F.concat(a, F.lit(" "), b)).alias("grams"))
        .select("doc_id", "grams", F.when(F.col("grams").isNotNull(), F.sequence(
            F.lit(1), F.size("grams"))).alias("places"),
            F.when(F.col("grams").isNotNull(), F.filter(library, lambda t: F.size(
                F.array_intersect("grams", t["grams"])) >= t["least"])).alias("near"))
        .select("doc_id", F.flatten(F.transform("near", matches)).cast(kind).alias("found"))
        .select("doc_id", F.aggregate(
            F.reverse(F.array_sort("found")), F.array().cast(kind),
            lambda kept, m: F.when(
                F.exists(kept, lambda k: (k["start"] <= m["end"]) & (m["start"] <= k["end"])), kept
            ).otherwise(F.concat(kept, F.array(m)))).alias("found"))
        .select("doc_id", F.coalesce(
            F.transform("found", lambda m: F.struct(m["dice"].alias("dice"),
                                                    m["license"].alias("license"))),
            F.array().cast("array<struct<dice:double,license:string>>")).alias("found"))
    )
    best = F.array_max("found")
    return matched.select(
        "doc_id",
        best["license"].alias("license"),
        F.coalesce(best["dice"], F.lit(0.0)).alias("dice"),
        F.size("found").alias("n_passages"),
        F.array_sort(F.array_distinct(F.col("found.license"))).alias("licenses"),
    )
