"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts():
    """``doc_id, text`` rows: invented words with copies, near copies, shared lines, NULL, empty and very long texts."""
    pick = random.Random(3)
    words = ["".join(pick.choices("aeinorst", k=pick.randint(2, 7))) for _ in range(400)]
    line = "This line, made up for the test, is on many pages."

    def text(n):
        return " ".join(pick.choices(words, k=n))

    rows = [text(pick.randint(30, 120)) for _ in range(40)]
    rows += [rows[3], rows[3], rows[4] + " changed end", "start " + rows[5]]
    rows += [f"{text(40)}\n{line}\n{text(10)}" for _ in range(5)]
    rows += [text(15) + " " + " ".join(rows[0].split()[:25]) + " " + text(15)]
    rows += [None, "", " \n ", "one", "la " * 60, text(20_000)]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with further columns whose names operators also use."""
    rows = [(i, t, "x", None, 7) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, items string, n long")
