"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, hash string, `row` int, score string"


def make_words(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdeéß", k=rnd.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, long unsplit text, null and empty texts by id."""
    base, passage = make_words(300, 1), " ".join(make_words(60, 2))
    near = base[:150] + ["changed"] + base[151:]
    return {
        1: " ".join(base), 2: " ".join(base).upper().replace("É", "é").replace("SS", "ß"), 3: " ".join(near),
        4: " ".join(make_words(80, 3)) + " " + passage + " tail one",
        5: "head two " + passage + "\n" + " ".join(make_words(80, 4)),
        6: None, 7: "", 8: " ", 9: "one", 10: "One", 11: "x" * 3000 + "ab" * 2000, 12: "a  b\n\n c <|endoftext|>",
        13: "the " * 500, 14: " ".join(base),
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "h", 1, "s") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

