"""Small tables for the training-data operators; all texts and numbers are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, features int, shard string"


@pytest.fixture(scope="session")
def prose():
    """Makes sentences of made-up words, the same for the same seed."""

    def write(seed: int, words: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "pa"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]

    return write


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names the operators use themselves."""

    def make(texts, ids=None, sources=None):
        ids = list(range(len(texts))) if ids is None else ids
        sources = sources or ["a"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t), "x", 1, None) for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(rows, DOCS)

    return make
