import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, length string"


@pytest.fixture(scope="session")
def prose():
    """Sentences of invented words, made up for these tests; the same ones in every run."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "tu", "ren", "sol"]) for _ in range(rng.randint(1, 4))) for _ in range(800)]

    def write(n, seed):
        own = random.Random(seed)
        return " ".join(own.choice(words) + ("." if k % 9 == 8 else "") for k in range(n)) + "."

    return write


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Nulls in every column, blank, repeated, tied and very long texts, and columns whose
    names clash with results."""
    long_text = prose(60_000, 1)
    texts = [None, "", " \n\t ", "one", long_text, long_text, "a\x00b   ~ <|endoftext|> é", *(prose(60, k) for k in (2, 2, 3))]
    rows = [(k, t, "xx" if k % 2 else None, "s" if k % 3 else None, None, "x", "x", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
