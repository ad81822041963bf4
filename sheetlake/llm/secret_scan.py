"""Secrets in texts, found through an inverted index of trigrams.

Most texts hold no secret, and most patterns contain fixed letters. From each
rule's pattern follow the trigrams that a match must hold, as alternatives of
sets ("pas and ass and ... or tok and oke and ..."). The index lists, for each
such trigram, the texts that have it. Intersecting the lists gives the few
texts on which a pattern must run at all. A rule without fixed letters runs on
every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.llm import spans


@dataclass(frozen=True)
class Rule:
    """A secret's pattern; ``least`` characters are needed in ``group`` of a match."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{23,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Beyond so many forms, the part of a pattern that would add more counts as free text.
MOST_FORMS = 24


def _literals(tree) -> list[list[str]]:
    """The forms a pattern can take, each as its runs of fixed text in order."""
    forms: list[list[str]] = [[""]]
    for kind, value in tree:
        if kind is op.LITERAL:
            forms = [[*f[:-1], f[-1] + chr(value).lower()] for f in forms]
            continue
        if kind is op.SUBPATTERN:
            parts = _literals(value[-1])
        elif kind is op.BRANCH:
            parts = [p for branch in value[1] for p in _literals(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            parts = [[""], *_literals(value[2])]
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            parts = [[chr(v).lower()] for _, v in value]
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            parts = [[""]]
        else:
            parts = [["", ""]]
        if len(forms) * len(parts) > MOST_FORMS:
            parts = [["", ""]]
        forms = [[*f[:-1], f[-1] + p[0], *p[1:]] for f, p in product(forms, parts)]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigram sets, one of which every match holds (in lower case).

    An empty list means that the pattern promises nothing, so every text must
    be searched.
    """
    sets = {frozenset(run[i : i + 3] for run in form for i in range(len(run) - 2)) for form in _literals(parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def text_key(text: Column) -> Column:
    """Equal texts share a key and are indexed alike. Texts that share one by chance are only searched needlessly."""
    return F.xxhash64(text)


def trigram_index(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """Postings (trigram, text_key) of the trigrams that the rules ask for."""
    asked = sorted({g for rule in rules for s in trigram_query(rule.pattern) for g in s})
    held = lambda low: F.array_compact(F.array(*[F.when(F.contains(low, F.lit(g)), F.lit(g)) for g in asked]))
    grams = F.flatten(F.transform(F.array(F.lower(F.col(text))), held))  # the lambda's argument is lower-cased once
    return docs.where(F.col(text).isNotNull()).select(text_key(F.col(text)).alias("text_key"), F.explode(grams).alias("trigram"))


def candidates(index: DataFrame, rules=RULES) -> DataFrame:
    """(text_key, kinds): the rules that may match each text, by intersecting postings."""
    wanted = [(rule.kind, f"{rule.kind}-{i}", len(s), g) for rule in rules for i, s in enumerate(trigram_query(rule.pattern)) for g in s]
    terms = index.sparkSession.createDataFrame(wanted, "kind string, form string, needed int, trigram string")
    return (
        index.join(F.broadcast(terms), "trigram")
        .groupBy("text_key", "kind", "form", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = needed")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _verified(text: Column, rule: Rule) -> Column:
    found = spans.find(text, rule.pattern, rule.kind)
    return F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least) if rule.group else F.filter(found, lambda s: F.length(s["value"]) >= rule.least)


def find_secrets(docs: DataFrame, rules=RULES, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets in each text, as {kind, start, end, value}.

    Ordered by start, then by the rules' order. Every row stays, repeated ones
    too; null and empty texts have no secrets; a column already named ``into``
    is replaced. Only candidates are searched, but for rules that promise no
    trigram.
    """
    found = candidates(trigram_index(docs, rules, text), rules).withColumnsRenamed({"text_key": "__key", "kinds": "__kinds"})
    joined = docs.withColumn("__own", text_key(F.col(text))).join(found, F.col("__own") == F.col("__key"), "left")
    body = F.coalesce(F.col(text), F.lit(""))
    parts = []
    for rank, rule in enumerate(rules):
        hits = _verified(body, rule)
        if trigram_query(rule.pattern):
            hits = F.when(F.array_contains("__kinds", rule.kind), hits).otherwise(F.expr(spans.NO_SPANS))
        parts.append(F.transform(hits, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))
    ordered = F.transform(F.array_sort(F.concat(*parts)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return joined.withColumn(into, ordered).drop("__own", "__key", "__kinds")
