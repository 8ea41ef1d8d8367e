"""Licence notices in documents, by similarity to licence templates.

Stretches of words, across line breaks and inside long lines, are compared with the
templates by the Dice coefficient of their word pairs. A stretch that is similar to a
template has one of its rarer pairs, so only the places around those are compared.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import itertools
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokodata.llm.quality_rules import bound

#: What the BSD licences of two and three clauses have in common.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
#: The licences of one family differ in a word or two, so all of them are here.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices by which texts name their licence, and opening paragraphs of licences.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the License, "
                 "or (at your option) any later version."),
    *[(licence, f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU "
       f"Lesser General Public License as published by the Free Software Foundation; either version {version} of the License, "
       "or (at your option) any later version.")
      for licence, version in (("LGPL-2.1", "2.1"), ("LGPL-3.0", "3")) for thing in ("library", "program")],
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior written "
                     "permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[
        (f"CC-{code}-4.0", notice)
        for code, name in CREATIVE_COMMONS.items()
        for notice in (
            f"Licensed under CC {code.replace('-', ' ', 1)} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
            f"Creative Commons {name} 4.0 International Public License",
        )
    ],
]


def pairs(text: str) -> list[str]:
    """The pairs of neighbouring words of a template in order, normalised as in `_normal`."""
    words = re.sub(r"[^\w]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def rarer(notice: list[str], least: float) -> set[str]:
    """So many of a template's pairs that no set without them reaches `least`. Long
    pairs are taken, as they are rare in other texts."""
    different = sorted(set(notice), key=lambda p: (-len(p), p))
    needed = math.ceil(least * len(different) / (2 - least) - 1e-9)
    return set(different[: len(different) - needed + 1])


def _normal(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)[^\w]+", " "))


def _any_of(found: set[str]) -> str:
    """A pattern for normalised texts that hold one of these pairs, branching by first letter."""
    letters = itertools.groupby(sorted(found), key=lambda p: p[0])
    return r"(?:^| )(?:" + "|".join(f"{a}(?:{'|'.join(p[1:] for p in same)})" for a, same in letters) + ")(?: |$)"


def _notices(text: Column, least: float) -> Column:
    """The notices of one text in order, as an array of structs."""
    templates = [(name, pairs(notice)) for name, notice in TEMPLATES]
    # As SQL text, since thousands of single literals take seconds to build.
    known = F.expr("array(" + ", ".join(
        f"struct('{name}' AS licence, array({', '.join(map(repr, sorted(set(p))))}) AS pairs, {len(set(p))} AS n, {len(p)} AS length)"
        for name, p in templates
    ) + ")")
    marks = [(pair, at, k) for k, (_, p) in enumerate(templates) for at, pair in enumerate(p) if pair in rarer(p, least)]
    places = F.expr("array(" + ", ".join(f"struct('{m}' AS pair, {at} AS at, {k} AS k)" for m, at, k in marks) + ")")
    # Dice >= least needs sizes within this factor of each other.
    factor = (2 - least) / least

    def compared(found: Column, t: Column, start: Column, length: Column) -> Column:
        """The stretch of `found` from `start`, cut to where it agrees with the template."""
        stretch = F.slice(found, start + 1, length)

        def scored(common: Column) -> Column:
            dice = 2 * common / (t["n"] + F.size(F.array_distinct(stretch)))
            agreeing = F.filter(F.transform(stretch, lambda p, i: F.when(F.array_contains(t["pairs"], p), start + i)), F.isnotnull)
            return F.when(dice >= least, bound(agreeing, lambda at: F.struct(
                F.array_min(at).alias("start"), F.array_max(at).alias("end"), common.alias("common"), dice.alias("dice"),
                t["licence"].alias("licence"),
            )))

        return bound(F.size(F.array_intersect(stretch, t["pairs"])), scored)

    def around(found: Column, line_of: Column, i: Column, place: Column) -> Column:
        """What the stretches around pair `i` have in common with the template that has it at `place`."""

        def stretches(t: Column) -> Column:
            most = F.floor(t["length"] * factor).cast("int")
            start = F.greatest(i - place["at"], F.lit(0))
            line = F.get(line_of, i)
            first = F.array_position(line_of, line).cast("int") - 1
            in_line = F.size(F.filter(F.slice(line_of, first + 1, most + 2), lambda x: x == line)) - 1
            # A stretch is as long as the template at least, so that another version at its
            # end counts; only lines and texts that end before may be shorter.
            lengths = F.when(
                F.size(F.array_intersect(F.slice(found, start + 1, most), t["pairs"])) * factor >= t["n"],
                F.sequence(t["length"], most),
            ).otherwise(F.array().cast("array<int>"))
            tried = F.concat(
                F.transform(lengths, lambda n: compared(found, t, start, n)),
                F.array(F.when(in_line.between(1, most), compared(found, t, first, in_line)),
                        F.when(F.size(found) <= most, compared(found, t, F.lit(0), F.size(found)))),
            )
            return F.filter(tried, F.isnotnull)

        return bound(F.get(known, place["k"]), stretches)

    def better(a: Column, b: Column) -> Column:
        """Whether `a` agrees with its template in more pairs than `b`, or as many and closer."""
        return (a["common"] > b["common"]) | ((a["common"] == b["common"]) & (
            (a["dice"] > b["dice"]) | ((a["dice"] == b["dice"]) & (a["licence"] < b["licence"]))
        ))

    def apart(spans: Column) -> Column:
        """The best of the stretches that overlap."""
        def add(kept: Column, x: Column) -> Column:
            last = F.get(kept, F.size(kept) - 1)
            return F.when((F.size(kept) == 0) | (last["end"] < x["start"]), F.concat(kept, F.array(x))).when(
                better(x, last), F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(x))
            ).otherwise(kept)

        return F.aggregate(F.array_sort(F.array_distinct(spans)), F.slice(spans, 1, 0), add)

    def search(lines: Column) -> Column:
        line_of = F.flatten(F.transform(lines, lambda words, i: F.array_repeat(i, F.size(words))))
        neighbours = bound(F.flatten(lines), lambda words: F.transform(
            F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))
        ))
        return bound(F.struct(neighbours.alias("pairs"), line_of.alias("line_of")), located)

    def located(text: Column) -> Column:
        hits = F.filter(
            F.transform(text["pairs"], lambda p, i: F.when(p.isin(sorted({m for m, _, _ in marks})), i)), F.isnotnull
        )
        spans = F.flatten(F.transform(hits, lambda i: F.flatten(F.transform(
            F.filter(places, lambda m: m["pair"] == F.get(text["pairs"], i)),
            lambda m: around(text["pairs"], text["line_of"], i, m),
        ))))
        return F.transform(bound(spans, apart), lambda x: F.struct(
            F.get(text["line_of"], x["start"]).alias("line"), x["licence"].alias("licence"), x["dice"].alias("dice"),
        ))

    return bound(F.transform(F.split(text, "\n"), lambda line: F.filter(F.split(_normal(line), " "), lambda w: w != "")), search)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row for each notice found: `doc_id`, `line` (from 0) where it starts,
    `licence` and `dice`, the coefficient of the closest template.

    Case, punctuation and line breaks do not count. A stretch of words must reach
    `least`. Of stretches that overlap, the one that agrees with its template in most
    word pairs is taken, then the closest, then the first by name. NULL and empty
    texts have no notices.
    """
    rare = set().union(*[rarer(pairs(notice), least) for _, notice in TEMPLATES])
    likely = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")).where(_normal(F.col("_text")).rlike(_any_of(rare)))
    return likely.select("doc_id", F.inline(_notices(F.col("_text"), least)))
