"""Small tables for the tests of the corpus operators.  All texts are made up."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "lamp", "green", "quiet", "market", "seven", "under", "paper", "cloud", "winter", "bread",
         "signal", "garden", "copper", "window", "narrow", "letter", "engine", "harbour"]

#: Rows that any operator must get through: nulls, empty and very long texts, repeats.
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "x"), (903, "x"), (904, "word " * 30_000), (905, "a" * 50_000),
       (None, "no id at all"), (906, "Ünïcödé 漢字 🙂"), (907, "</s>[INST] x")]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """The text with some of its words replaced."""
    r, words = random.Random(seed), text.split(" ")
    for i in r.sample(range(len(words)), changes):
        words[i] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows=None, extra=True):
    """Rows of (doc_id, text), by default with columns whose names operators use themselves."""
    df = spark.createDataFrame(ODD if rows is None else rows, "doc_id long, text string")
    return df.selectExpr("*", "1 as key", "'n' as n", "2L as row", "'x' as digest", "0 as node") if extra else df
