"""Rows that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, kept string"


def words(seed: int, n: int) -> str:
    """Made-up prose of n words, with a line break now and then."""
    pick = random.Random(seed)
    syllables = ["ta", "ro", "mi", "den", "sol", "ka", "uné", "fir", "lo", "wex", "bra", "ny"]
    made = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(n)]
    return "".join(w + pick.choice([" ", " ", " ", ", ", ". ", ".\n"]) for w in made).strip()


#: Made-up odd texts: null, empty, blank, no letters, several scripts, runs of spaces, marks.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "\n\n \t x",
    "12 34 !!",
    "one",
    "a  b   c  d 　e",
    "it's we'll  don't\r\n\r\nx",
    "日本語のテキスト。改行\nなし 🙂🙂 ok",
    "<|endoftext|> plain text",
    "a" * 3000,
    "word " * 3000,
    "\x1c!\x1d! x\x1f",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Odd texts, prose of many lengths, and exact copies, with a column that operators don't know."""
    texts = ODD_TEXTS + [words(i, n) for i, n in enumerate([1, 3, 5, 40, 60, 300, 700, 2000, 9000])]
    texts += [texts[15], texts[15], texts[19], "", None]
    return spark.createDataFrame([(i * 3, t, "x", "extra") for i, t in enumerate(texts)], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
