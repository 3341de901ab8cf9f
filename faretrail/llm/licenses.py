"""Licence notices in text, by Dice coefficient over word bigrams.

Every line and every paragraph is compared with licence templates after removing
case and punctuation. Two texts can only be as similar as their sizes allow, so
the bounds on word count prune most pairs before any bigram is built. A text's size
counts repeated bigrams, their overlap does not.

What no line or paragraph accounts for is searched for notices amid other text: in
windows of a template's length, placed where one of its rarest bigrams occurs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.columns import let


def _gnu_notices() -> list[tuple[str, str]]:
    out = []
    for name, kind, versions in (("GPL", "", ("3", "2")), ("LGPL", "Lesser ", ("3", "2.1", "2")), ("AGPL", "Affero ", ("3",))):
        for v in versions:
            spdx = f"{name}-{v if '.' in v else v + '.0'}"
            short = f"This work is licensed under the GNU {kind}General Public License, version {v}"
            long = f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation"
            out += [(spdx, f"{short}."), (spdx, f"This program is free software: {long}, version {v} of the License.")]
            later = ("or later", "or any later version", "or (at your option) any later version")
            out += [(f"{spdx}-or-later", f"{short}, {x}.") for x in later]
            out.append((f"{spdx}-or-later", f"This program is free software: {long}, either version {v} of the License, {later[2]}."))
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    out = []
    for v, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            full = "-".join(words[x] for x in terms.split("-"))
            out.append((f"CC-{terms}-{v}", f"Licensed under CC {terms} {v}."))
            out.append((f"CC-{terms}-{v}", f"This work is licensed under a Creative Commons {full} {v} {scope} License."))
    return out


# Notices by which works name their licence, with SPDX identifiers. Wording of the licences and their authors' instructions.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EUPL-1.1", "Licensed under the EUPL, Version 1.1."),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    *_gnu_notices(),
    *_creative_commons_notices(),
)
# Source files name their licence by its identifier alone.
TEMPLATES = (*NOTICES, *[(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES)])
MIN_DICE = 0.8
# Words that tell the licences of a family apart, by a word that every notice of the family holds.
TELLING = {
    "gnu": ("affero", "lesser", "later"),
    "cc": ("nc", "sa", "nd"),
    "creative": ("noncommercial", "sharealike", "noderivatives"),
}
# Other spellings of those words.
SPELLINGS = (
    ("non commercial", "noncommercial"),
    ("share alike", "sharealike"),
    ("no derivatives", "noderivatives"),
    ("noderivs", "noderivatives"),
    ("no derivs", "noderivatives"),
    ("gnu library general", "gnu lesser general"),
)
# The BSD licences begin alike. A text with the first phrase and without the second has the licence named.
BSD_CLAUSES = (
    ("BSD-4-Clause", "all advertising materials mentioning", None),
    ("BSD-2-Clause", "in binary form must reproduce", "endorse or promote"),
)


def _words(template: str) -> list[str]:
    return re.sub("[^a-z0-9]+", " ", template.lower()).split()


def _bigrams(words: list[str]) -> list[str]:
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def signal_bigrams(template: str, min_dice: float) -> list[str]:
    """Bigrams of which every text similar enough to ``template`` holds one.

    A text with a Dice coefficient of at least ``min_dice`` shares at least
    ``min_dice / (2 - min_dice)`` of the template's bigrams, so any larger set than the
    rest of the bigrams meets it. The bigrams with the longest words are the rarest.
    """
    pairs = sorted(_bigrams(_words(template)), key=lambda b: (-max(map(len, b.split())), b))
    spare = int(len(pairs) * (1 - min_dice / (2 - min_dice)) + 1e-9)
    return pairs[: spare + 1]


def license_notices(text: Column | str, templates=TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """Notices in each text: an array of (license, dice, notice), each different notice once.

    ``templates`` are (licence, notice) pairs of two or more words. A line or a paragraph
    counts if its best template reaches ``min_dice``; equal scores go to the first template.
    Only templates that agree with it on version and ``TELLING`` words are compared.
    After these come notices amid other text, in text order. Null and empty texts have none.
    """
    body = F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
    plain = F.regexp_replace(body, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, word in SPELLINGS:
        plain = F.replace(plain, F.lit(spelling), F.lit(word))
    usable = [(name, t) for name, t in templates if len(_words(t)) >= 2]
    known = F.array(*[_template(i, name, t, min_dice) for i, (name, t) in enumerate(usable)])
    sizes = [len(_bigrams(_words(t))) for _, t in usable]
    reach = (2 - min_dice) / min_dice + 1e-9  # how many times larger one of two texts this similar can be
    fewest, most = min(sizes) / reach, max(sizes) * reach
    rare = sorted({b for _, t in usable for b in signal_bigrams(t, min_dice)})
    signals = sorted({max(b.split(), key=lambda w: (len(w), w)) for b in rare})

    def candidates(units: Column) -> Column:
        split = F.transform(units, lambda u: F.split(F.trim(u), " +"))
        sized = F.filter(split, lambda words: (F.size(words) - 1).between(fewest, most))
        return F.filter(sized, lambda words: F.exists(words, lambda w: w.isin(signals)))

    def units(clean: Column) -> Column:
        paragraphs = F.transform(F.split(clean, r"\n *\n"), lambda p: F.regexp_replace(p, "\n", " "))
        return F.array_distinct(F.concat(candidates(F.split(clean, "\n")), candidates(paragraphs)))

    def whole(clean: Column) -> Column:
        scored = F.transform(units(clean), lambda words: let(_pairs(words), lambda p: _best(p, known, reach, words)))
        return F.filter(scored, lambda s: s["dice"] >= min_dice)

    def both(clean: Column, words: Column) -> Column:
        return let(whole(clean), lambda found: F.concat(found, let(_rest(words, found), lambda w: _amid(w, known, rare, min_dice))))

    def notices(clean: Column) -> Column:
        words = F.split(clean, "[ \n]+")
        return let(words, lambda w: F.when(F.arrays_overlap(w, F.lit(signals)), let(both(clean, w), lambda found: _bsd(found, w))))

    none = F.array().cast("array<struct<license:string,dice:double,notice:string>>")
    return F.coalesce(let(plain, notices), none)


def _template(place: int, name: str, template: str, min_dice: float) -> Column:
    words = _words(template)
    telling = {w for family, ws in TELLING.items() if family in words for w in ws}
    parts = {
        "license": name,
        "first": -place,
        "pairs": _bigrams(words),
        "size": len(_bigrams(words)),
        "in_order": [f"{a} {b}" for a, b in zip(words, words[1:])],
        "rare": signal_bigrams(template, min_dice),
        "holds": sorted(telling.intersection(words) | {w for w in words if w.isdigit() and w != "0"}),
        "lacks": sorted(telling.difference(words)),
    }
    return F.struct(*[(F.lit(v) if v != [] else F.array().cast("array<string>")).alias(k) for k, v in parts.items()])


def _agrees(words: Column, template: Column) -> Column:
    """Whether ``words`` name the template's version and kind of licence, and no other kind."""
    return (F.size(F.array_except(template["holds"], words)) == 0) & ~F.arrays_overlap(template["lacks"], words)


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _dice(pairs: Column, n: Column, template: Column) -> Column:
    return F.lit(2.0) * F.size(F.array_intersect(pairs, template["pairs"])) / (n + template["size"])


def _best(pairs: Column, known: Column, reach: float, words: Column) -> Column:
    """The most similar template, looking only at those whose size allows it. ``pairs`` ends in a null."""
    n = F.size(pairs) - 1
    near = F.filter(known, lambda t: n.between(t["size"] / reach, t["size"] * reach) & _agrees(words, t))
    scores = F.transform(near, lambda t: F.struct(_dice(pairs, n, t).alias("dice"), t["first"].alias("first"), t["license"].alias("license")))
    return let(
        F.array_max(scores),
        lambda best: F.struct(best["license"].alias("license"), best["dice"].alias("dice"), F.array_join(words, " ").alias("notice")),
    )


def _bsd(found: Column, words: Column) -> Column:
    """``found`` with BSD licences named by the clauses that the whole text holds."""

    def rename(text: Column) -> Column:
        name = F.lit("BSD-3-Clause")
        for other, holds, lacks in reversed(BSD_CLAUSES):
            name = F.when(text.contains(holds) & (~text.contains(lacks) if lacks else F.lit(True)), other).otherwise(name)
        return let(name, lambda n: F.transform(found, lambda s: F.struct(
            F.when(s["license"] == "BSD-3-Clause", n).otherwise(s["license"]).alias("license"), s["dice"].alias("dice"), s["notice"].alias("notice")
        )))

    return F.when(F.exists(found, lambda s: s["license"] == "BSD-3-Clause"), let(F.array_join(words, " "), rename)).otherwise(found)


def _rest(words: Column, found: Column) -> Column:
    """``words`` with a bar in place of each notice in ``found``, paragraphs before their lines."""
    space = F.lit(" ")
    text = F.concat(space, F.array_join(words, " "), space)
    cut = F.aggregate(F.reverse(found), text, lambda t, s: F.replace(t, F.concat(space, s["notice"], space), F.lit(" | ")))
    return F.split(F.trim(cut), " +")


def _amid(words: Column, known: Column, rare: list[str], min_dice: float) -> Column:
    """Notices anywhere in ``words``. Of overlapping ones the most similar counts, then the longest."""

    def score(pairs: Column, template: Column, start: Column, n: Column) -> Column:
        start, end = F.greatest(start, F.lit(0)), F.least(start + n, F.size(pairs) - 1)
        dice = _dice(F.slice(pairs, start + 1, end - start), end - start, template)
        dice = F.when(_agrees(F.slice(words, start + 1, end - start + 1), template), dice).otherwise(0.0)
        parts = {"dice": dice, "n": end - start, "first": template["first"], "start": start, "license": template["license"]}
        return F.struct(*[v.alias(k) for k, v in parts.items()])

    def windows(pairs: Column, at: Column, template: Column) -> Column:
        """As long as the template, and from its first to its last bigram nearby, which allows for added words."""
        n = F.size(template["in_order"])
        start = at - (F.array_position(template["in_order"], F.get(pairs, at)) - 1).cast("int")
        spare = F.floor(n / 4).cast("int") + 1
        low = F.greatest(start - spare, F.lit(0))
        near = F.slice(pairs, low + 1, n + 2 * spare)
        hits = F.array_compact(F.transform(near, lambda p, i: F.when(F.array_contains(template["pairs"], p), i)))
        loose = let(hits, lambda h: score(pairs, template, low + F.array_min(h), F.array_max(h) - F.array_min(h) + 1))
        return F.array(score(pairs, template, start, n), loose)

    def spans(pairs: Column) -> Column:
        places = F.array_compact(F.transform(pairs, lambda p, i: F.when(p.isin(rare), i)))
        of_place = lambda at: F.transform(
            F.filter(known, lambda t: F.array_contains(t["rare"], F.get(pairs, at))), lambda t: windows(pairs, at, t)
        )
        return F.array_distinct(F.filter(F.flatten(F.flatten(F.transform(places, of_place))), lambda s: s["dice"] >= min_dice))

    def apart(found: Column) -> Column:
        def add(kept: Column, s: Column) -> Column:
            meets = F.exists(kept, lambda k: (k["start"] <= s["start"] + s["n"]) & (s["start"] <= k["start"] + k["n"]))
            return F.when(meets, kept).otherwise(F.concat(kept, F.array(s)))

        return F.aggregate(F.reverse(F.array_sort(found)), F.slice(found, 1, 0), add)

    def notice(s: Column) -> Column:
        text = F.array_join(F.slice(words, s["start"] + 1, s["n"] + 1), " ")
        return F.struct(s["license"].alias("license"), s["dice"].alias("dice"), text.alias("notice"))

    in_order = F.array_sort(let(let(_pairs(words), spans), apart), lambda a, b: a["start"] - b["start"])
    return F.array_distinct(F.transform(in_order, notice))


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``licenses`` (distinct, sorted), ``max_dice`` (0 without a notice) and ``notices``."""
    found = docs.select(F.col(doc_id).alias("doc_id"), license_notices(text).alias("notices"))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
        F.coalesce(F.array_max("notices.dice"), F.lit(0.0)).alias("max_dice"),
        "notices",
    )
