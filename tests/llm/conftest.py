"""Made-up documents with odd rows, and the folder of the tokenizer files."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [a + b + c for a in ("ba", "ko", "ti", "shu", "Re") for b in ("l", "nd", "r") for c in ("a", "en", "is", "u")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, key string, length long, doc string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(rng: random.Random, text: str, edits: int) -> str:
    """The text with some of its words replaced by new ones."""
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, very long and repeated texts, near copies of all degrees, and other scripts."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "one two", "one\ttwo", None, ""]
    long = prose(rng, 40_000)
    texts += [long, long, long[:-1] + "x", long + " end", "Grüße 世界 🙂 it's\r\n", "Grüße 世界 🙂 it's\n"]
    for _ in range(25):
        base = prose(rng, rng.randrange(30, 150))
        texts += [base, base.upper()] + [changed(rng, base, rng.randrange(1, 8)) for _ in range(5)]
    hot = prose(rng, 90)
    return texts + [hot] * 120 + [changed(rng, hot, 1) for _ in range(120)]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A folder with ``documents``; its further columns have names that the operators use themselves."""
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = [(i, t, None, "s", len(t or ""), "k", 1, "d") for i, t in enumerate(odd_texts())]
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


@pytest.fixture(scope="session")
def no_documents(spark, odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
