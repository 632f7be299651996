"""Small document tables for the tests.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ["the", "ing", "and", "er", "sh", "wh"], "es": ["ción", "que", "los", "ñ", "ado", "ll"], "de": ["sch", "ung", "ein", "ü", "der", "keit"]}


def prose(lang: str, words: int, seed: int, line: int = 12) -> str:
    """Invented words of a language's syllables, a few per line."""
    draw = random.Random(f"{lang}{seed}")
    out = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + line]) for i in range(0, words, line))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Documents from texts, or from (text, lang, source) tuples, numbered from 0."""
    full = [(r, None, None) if r is None or isinstance(r, str) else r for r in rows]
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(full)], DOCUMENTS)


ODD_TEXTS = [None, "", "   \n\t ", "one", "###", "One one ONE one one one", "été Été x", "long " * 30_000, "same text here", "same text here"]
