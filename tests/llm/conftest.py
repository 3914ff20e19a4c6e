"""Small shared corpora for the corpus operator tests."""

import random

import pytest
from pyspark.sql import functions as F

# Column names that operators use internally. Inputs containing them must be handled correctly.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "salt",
    "copies",
    "block",
    "score",
    "fingerprint",
    "new",
)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    syllables = ["ka", "lo", "mi", "ne", "sté", "ur", "vi", "zo"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(table, rows):
    """Build a multi-partition `(doc_id, text, source)` DataFrame and add `CONFLICTING_COLUMNS`."""
    df = table(rows, "doc_id long, text string, source string").repartition(5)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


@pytest.fixture
def corpus(table):
    """Return a factory that builds documents from texts, with ids starting at 0."""
    return lambda texts: make_documents(
        table, [(i, text, "web") for i, text in enumerate(texts)]
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge cases: nulls in each column, empty or long texts, duplicate texts, rows and ids."""
    rng = random.Random(7)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(60)]
    long_text = random_text(rng, 70_000)
    texts += [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One two",
        long_text,
        f"{long_text} more",
        "x" * 30_000,
    ]
    texts += [
        texts[0],
        texts[0].upper(),
        "Éa",
        "éA",
        "éa",
        "a\xa0b\x1cc 🌍 日本語 İǰ é",
    ]
    rows = [
        (i - 3, text, rng.choice(["a", "a", "b", "Z", "é", None]))
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[1],
        (rows[2][0], "the same id", "b"),
        (None, "no id at all", None),
    ]


@pytest.fixture
def odd_documents(table, odd_rows):
    return make_documents(table, odd_rows)
