"""Documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def made_up_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]
    return "".join(w + (".\n" if k % 12 == 11 else " ") for k, w in enumerate(out)).strip()


@pytest.fixture(scope="session")
def texts():
    """Ids with texts: plain ones, copies, near copies, null, empty, blank, short and very long."""
    rows = [(k, made_up_text(k, 60 + 7 * k)) for k in range(24)]
    changed = made_up_text(3, 81).split(" ")
    changed[40] = "changed"
    rows += [(30, rows[5][1]), (31, rows[5][1].upper()), (32, " ".join(changed)), (40, None), (41, ""), (42, " \t\n "), (43, "one two"), (44, "One  two"), (45, made_up_text(99, 60_000))]
    return rows + [rows[7], (None, rows[8][1])]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with columns whose names the operators use themselves."""
    rows = [(i, t, [None, "en", "de"][k % 3], "hot" if k % 2 else None, 1, "x", 5) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, kept int")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")
