"""Licence notices in texts, recognised by their sentences.

Each sentence of a text is brought to a plain form and looked up in a table of
known licence sentences. A licence is reported when its sentences occur in the
order its rule gives, with other sentences allowed between them. A sentence may
be wrapped over lines, and a line may lack its final stop.

One projection of built-in functions: no shuffle, no Python.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
]


def _gnu(name: str, kind: str, version: str) -> list[tuple[str, list[str]]]:
    """The usual grants of a GNU licence, for one version only or later ones too."""
    grant = f"you can redistribute it and/or modify it under the terms of the GNU {kind}Public License"
    by = "as published by the Free Software Foundation"
    later = f"either version {version} of the License, or (at your option) any later version."
    only = [f"version {version} of the License.", f"version {version}."]
    return [
        (f"{name}-or-later", [f"{grant} {by}, {later}"]),
        (f"{name}-or-later", [f"{grant} {by};", later]),
        (f"{name}-only", [f"{grant} version {version} {by}."]),
        (f"{name}-only", [f"{grant} version {version} only, {by}."]),
        *((f"{name}-only", [f"{grant} {by}, {end}"]) for end in only),
        *((f"{name}-only", [f"{grant} {by};", end]) for end in only),
    ]


#: Ordered rules: a licence, and the sentences that announce or grant it.
RULES = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", ["This project is licensed under the MIT License."]),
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
    *_gnu("GPL-3.0", "General ", "3"),
    *_gnu("GPL-2.0", "General ", "2"),
    *_gnu("LGPL-3.0", "Lesser General ", "3"),
    *_gnu("LGPL-2.1", "Lesser General ", "2.1"),
    *_gnu("LGPL-2.0", "Library General ", "2"),
    *_gnu("AGPL-3.0", "Affero General ", "3"),
    ("LGPL-3.0", ["This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."]),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", [*_BSD, "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."]),
    ("BSD-3-Clause", [*_BSD, "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission."]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-4.0", ["This work is licensed under a Creative Commons Attribution 4.0 International License."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
]

#: Each known sentence holds one of these; others are not looked up.
HINTS = ("licen", "permission", "permitted", "copyright", "redistribut", "public domain", "version")

#: A stop before white space or the end ends a sentence, and so does a line without letters and digits: an empty one, or a bare comment mark.
STOP = r"[.!?;:]+(?=\s|$)"
SENTENCE_END = STOP + r"|(?:\r\n?+|\n)[^\p{L}\p{N}\r\n]*+[\r\n]"


#: A holder's name, which differs from text to text, is left out of a sentence.
HOLDER = "^neither the names? of .* (?=nor the names? of )"


def sentence_key(sentence: str) -> str:
    """The plain form of a known sentence: what ``_plain`` and the splitting below leave of it."""
    parts = [re.sub(r"[^a-z0-9.]+", " ", p.lower()).strip() for p in re.split(STOP, sentence)]
    return re.sub(HOLDER, "", max(parts, key=len))


def _plain(sentence: Column) -> Column:
    return F.regexp_replace(F.trim(F.regexp_replace(sentence, "[^a-z0-9.]+", " ")), HOLDER, "")


def licence_ids(text: Column, rules=RULES) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    known = sorted({sentence_key(s) for _, sentences in rules for s in sentences})
    table = F.array(*map(F.lit, known))
    place = lambda s: F.array_position(table, _plain(s)).cast("int")
    if missed := [k for k in known if not any(h in k for h in HINTS)]:
        raise ValueError(f"known sentences without a hint word: {missed}")
    hinted = lambda s: reduce(or_, [F.contains(s, F.lit(h)) for h in HINTS])

    def of_sentence(s: Column) -> Column:
        lines = F.transform(F.split(s, "[\r\n]+"), place)
        return F.when(place(s) > 0, F.array(place(s))).otherwise(lines)

    sentences = F.filter(F.split(F.lower(text), SENTENCE_END), hinted)
    found = F.filter(F.flatten(F.transform(sentences, of_sentence)), lambda i: i > 0)
    return F.when(hinted(F.lower(text)), found).otherwise(F.expr("cast(array() as array<int>)"))


def _extends(longer: list[int], shorter: list[int]) -> bool:
    """Whether a rule has all sentences of another in their order, and more."""
    rest = iter(longer)
    return len(longer) > len(shorter) and all(i in rest for i in shorter)


def _span(order: list[int]) -> str:
    """A pattern for the sentences of a rule in a list, from the last possible place of the first one."""
    return f"(?:(?!,{order[0]},).)*?".join(f",{i}," for i in order)


def find_licences(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``licence_sentences`` (identifiers in order) and ``licences`` (sorted names).

    Where a rule has all sentences of another and more, its sentences do not count
    for the shorter one. Null and empty texts have neither. Columns of these names are replaced; all
    other columns and all rows, repeated ones too, stay.
    """
    known = sorted({sentence_key(s) for _, sentences in rules for s in sentences})
    named = docs.withColumn("licence_sentences", licence_ids(F.coalesce(F.col(text), F.lit("")), rules))
    line = F.concat(F.lit(","), F.array_join("licence_sentences", ",,"), F.lit(","))
    numbered = [(name, [known.index(sentence_key(s)) + 1 for s in sentences]) for name, sentences in rules]
    tests = []
    for name, order in numbered:
        rest = line
        for longer in (o for n, o in numbered if n != name and _extends(o, order)):
            rest = F.regexp_replace(rest, _span(longer), "")
        tests.append(F.when(rest.like("%" + "%".join(f",{i}," for i in order) + "%"), F.lit(name)))
    return named.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(F.array(*tests)))))
