"""Text rules against a plain computation, the best labels against all labels, and held-out documents."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np

from tenderlake.llm.line_labels import Field, fit_field, judge_lines
from tenderlake.llm.queries import document_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int"


def _counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_a_plain_computation(spark, make_docs, prose):
    line = " ".join(prose(1, 12))
    texts = [None, "", " \n\t\n", "one", "\n\nüber <b>\n", f"{line}\n{line}\r\n {line}\n{line}", "a b " * 40, "x" * 70_000, "é ß x y # 日本 | " * 9]
    texts += [" ".join(prose(i, 400)) + "\n" + line + "\n" + " ".join(prose(i + i % 2, 30)) for i in range(12)]
    rows = judge_lines(make_docs([*texts, texts[-1]], ids=[*range(len(texts) - 1), None, None]), spark.createDataFrame([], LABELS)).collect()
    found = Counter((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
    assert found == Counter(map(_counts, [*texts, texts[-1]]))
    assert all(r.kept == (not r.base_failed) for r in rows)  # without labels, all lines are content
    assert judge_lines(make_docs([]), spark.createDataFrame([], LABELS)).count() == 0


def test_labels_have_the_greatest_score_of_all():
    rng = np.random.default_rng(3)
    for _ in range(30):
        field = Field(rng.normal(size=2), rng.normal(size=(2, 2)))
        features = rng.normal(size=(6, 2))
        gains = features @ field.weights
        score = lambda y: sum(g for g, on in zip(gains, y, strict=True) if on) + sum(field.steps[a, b] for a, b in itertools.pairwise(y))
        assert tuple(field.labels(features)) == max(itertools.product((0, 1), repeat=6), key=score)
    assert field.labels(features[:0]) == []


def test_a_trained_field_tells_runs_of_lines_apart():
    rng = np.random.default_rng(4)
    truth = np.repeat(rng.integers(0, 2, 400), 6)
    features = np.stack([truth + rng.normal(scale=0.6, size=len(truth)), np.ones(len(truth))], axis=1)
    field = fit_field(features[:1200], truth[:1200])
    alone = (features[1200:, 0] > 0.5) == truth[1200:]
    assert np.mean(np.array(field.labels(features[1200:])) == truth[1200:]) > alone.mean() + 0.04


def test_documents_of_known_quality_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = document_rules(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    good, poor = (judged.where(f"quality = {q}") for q in (1, 0))
    assert good.where("kept").count() >= 0.98 * good.count()
    assert poor.where("not kept").count() >= 0.8 * poor.count()
