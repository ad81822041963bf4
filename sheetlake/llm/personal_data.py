"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Email addresses, IP addresses, payment cards and phone numbers are reported
whenever their pattern and their check hold. Account numbers (IBAN) must have
their country's length, so that a word after them is not taken for a part, and
pass the mod-97 check. Social security numbers have no checksum, so they count only
when a word such as "ssn" stands near them, or near a number that others close
to each other link to them, as in a list.

Everything is one projection of built-in functions: no shuffle, no Python.
A pattern tests one character first, then looks back, so that it goes on only
where a run of its characters starts. That keeps the scan linear on long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlake.llm import spans

BASE = ("email", "ip", "card", "phone")
#: Length of an account number (IBAN), and the countries that use it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?<=(?:{codes.replace(' ', '|')})..)(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-](?:(?<![A-Za-z0-9._%+-]{2})|(?<=\G.))[A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?:" + _ACCOUNT + r")(?![A-Za-z0-9])",
    "ssn": r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A cheap test that any match must pass, so that most texts skip the pattern.
NEEDS = {"email": "@", "phone": "+"}
#: Words whose presence shortly before or after a span raises its score.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|mastercard|credit|debit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "ssn": r"\bssn\b|social security",
}
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2
LEAST_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    back = F.reverse(digits)

    def part(i: Column) -> Column:
        d = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 when divided by 97, letters counting from A = 10."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        c = F.substring(turned, i, F.lit(1))
        return F.when(c.rlike("[0-9]"), (rest * 10 + c.cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _holds(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return mod97(F.replace(value, F.lit(" "), F.lit("")))
    return F.lit(True)


def _scored(text: Column, found: Column, kind: str) -> Column:
    def add(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, first + 1, s["start"] - first)
        after = F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(before, F.lit("\n"), after)).rlike(CONTEXT[kind])
        score = F.lit(SCORES[kind]) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), score.alias("score"))

    return F.transform(found, add)


def _confirmed(scored: Column) -> Column:
    """The spans with a sufficient score, and those that a chain of close spans links to one; these get the least score.

    Each span is written as 1 or 0, with a bar before it where a chain starts.
    One 1 in a chain then turns all its places to 1.
    """

    def confirm(s: Column) -> Column:
        previous = F.concat(F.slice(s, 1, 1), F.slice(s, F.lit(1), F.size(s) - 1))
        sign = lambda a, b: F.concat(F.when(a["start"] - b["end"] > CONTEXT_CHARS, "|").otherwise(""), F.when(a["score"] >= LEAST_SCORE, "1").otherwise("0"))
        chains = F.split(F.array_join(F.zip_with(s, previous, sign), ""), r"\|")
        signs = F.array_join(F.transform(chains, lambda c: F.when(F.contains(c, F.lit("1")), F.translate(c, "0", "1")).otherwise(c)), "")
        raised = lambda a, sign: F.when(sign == "1", a.withField("score", F.greatest(a["score"], F.lit(LEAST_SCORE))))
        return F.array_compact(F.zip_with(s, F.regexp_extract_all(signs, F.lit("[01]"), F.lit(0)), raised))

    return F.flatten(F.transform(F.array(scored), lambda s: F.when(F.size(s) > 0, confirm(s)).otherwise(s)))


def personal_spans(text: Column) -> Column:
    """All personal data of a text as {kind, start, end, value, score}, by kind, then start.

    Null and empty texts have none. Spans of different kinds may overlap.
    """
    found = []
    for kind, pattern in PATTERNS.items():
        hits = F.filter(spans.find(text, pattern, kind), lambda s: _holds(kind, s["value"]))
        if kind in NEEDS:
            hits = F.when(F.contains(text, F.lit(NEEDS[kind])), hits).otherwise(F.expr(spans.NO_SPANS))
        scored = _scored(text, hits, kind)
        found.append(scored if kind in BASE else _confirmed(scored))
    return F.concat(*found)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with a column of the personal data in each text.

    All other columns and rows stay as they are; a column already named
    ``into`` is replaced.
    """
    return docs.withColumn(into, personal_spans(F.coalesce(F.col(text), F.lit(""))))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind, as in ``[EMAIL]``; null texts stay null."""
    return docs.withColumn(text, F.when(F.col(text).isNotNull(), spans.masked(F.col(text), personal_spans(F.col(text)))))
