"""Licences are found in full texts however their lines end or are marked."""

import textwrap

from sheetlake.llm import license_scan
from tests.llm.samples import documents


def sentences(name):
    return max((s for n, s in license_scan.RULES if n == name), key=lambda s: sum(map(len, s)))


def full_text(*paragraphs):
    return "\n\n".join(textwrap.fill(p, 70) for p in ("Copyright (c) 2020 Some Body", *paragraphs)) + "\n"


def block(text, mark, first="", last=""):
    return first + "".join(f"{mark} {line}".rstrip() + "\n" for line in text.splitlines()) + last


def licences(spark, texts):
    rows = license_scan.find_licences(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    return [r.licences for r in rows]


def test_line_ends_and_comment_marks_do_not_hide_a_licence(spark):
    for name in ("MIT", "ISC"):
        text = full_text(*sentences(name))
        forms = [text, block(text, "//"), block(text, " *", "/*\n", " */\n"), block(text, "#")]
        forms += [f.replace("\n", "\r\n") for f in forms] + [text.replace("\n", "\r")]
        assert licences(spark, forms) == [[name]] * len(forms)


def test_longer_licences_replace_those_they_contain(spark):
    two = full_text(*sentences("BSD-2-Clause"))
    three = full_text(*sentences("BSD-3-Clause"))
    named = full_text(*(s.replace("the copyright holder", "Some Body Inc.") for s in sentences("BSD-3-Clause")))
    assert licences(spark, [two, three, named, three + two, two + three]) == [["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause"]] + [["BSD-2-Clause", "BSD-3-Clause"]] * 2


def test_gnu_licences_are_told_apart(spark):
    start = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    by = " as published by the Free Software Foundation"
    later = " either version {} of the License, or (at your option) any later version."
    texts = {
        start.format("General") + by + ";" + later.format(2): "GPL-2.0-or-later",
        start.format("General") + by + ";" + later.format(3): "GPL-3.0-or-later",
        start.format("General") + " version 2" + by + ".": "GPL-2.0-only",
        start.format("General") + by + "; version 2.": "GPL-2.0-only",
        start.format("Lesser General") + by + ";" + later.format(2.1): "LGPL-2.1-or-later",
        start.format("Affero General").replace(";", ":") + by + "," + later.format(3): "AGPL-3.0-or-later",
    }
    assert licences(spark, [full_text(t) for t in texts]) == [[name] for name in texts.values()]
