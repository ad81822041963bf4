"""Small made-up texts for the tests, odd ones included."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, id int, score double, tokens string"


def prose(seed: int, n_words: int) -> str:
    """Invented words, the same for the same seed."""
    rnd = random.Random(seed)
    parts = ["an", "der", "tion", "ou", "é", "the", "ing", "sh", "re", "ß"]
    return " ".join("".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(n_words))


def documents(spark, texts: list[tuple[int | None, str | None]]):
    """A document table with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "made-up", len(t or ""), "x", 1, 0.5, "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "a"), (904, "a"), (904, "a"), (None, "no number"), (905, "日本語 😀 é́"), (906, "x" * 30_000)]
