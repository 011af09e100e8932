"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, part int"


def documents(spark, texts):
    """Documents 0, 1, ... with ``texts``, and two columns whose names the
    operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, "src", None if t is None else len(t), "mine", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def texts():
    """Copies, near copies, shared passages, repeated words, short, empty and
    missing texts, and a very long one."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    write = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, made = write(50), []
    for _ in range(12):
        base = write(rng.choice([12, 40, 120])).split(" ")
        made.append(" ".join(base))
        for _ in range(3):
            changed = list(base)
            changed[rng.randrange(len(base))] = "Changed"
            made.append("\t".join(changed) if rng.random() < 0.3 else " ".join(changed))
    made += [f"{write(20)} {shared} {write(9)}" for _ in range(4)]
    return [*made, *made[:5], "go " * 90, write(30_000), "one", "one", "two words", "", "", " \n ", None, None, "é 漢字 ñ"]
