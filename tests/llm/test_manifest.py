"""The manifest against trees that are built in plain Python, with rows changed after the build."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tenderlake.llm.manifest import in_lower_case, manifest, row_hash


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _climb(levels, at, folded):
    beside = ""
    for nodes in levels[:-1]:
        run, place = nodes[at // 16 * 16 : at // 16 * 16 + 16], at % 16
        beside += "".join(run[:place] + run[place + 1 :])
        folded = _hash("".join([*run[:place], folded, *run[place + 1 :]]))
        at //= 16
    return beside, folded


def _expected(rows):
    """``rows``: (doc_id, source, text, text now)."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda *values: _hash("".join(map(field, values)))
    sources = {}
    for doc_id, source, text, now in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id, leaf(doc_id, source, text), leaf(doc_id, source, now)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([x[2] for x in sorted(sources[s])]) for s in names}
    top = _levels([trees[s][-1][0] for s in names])
    for i, name in enumerate(names):
        for at, (_, doc_id, first, now) in enumerate(sorted(sources[name])):
            below, folded = _climb(trees[name], at, now)
            above, folded = _climb(top, i, folded)
            yield doc_id, first, trees[name][-1][0], top[-1][0], _hash(below + above), folded, folded == top[-1][0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 1}, {"a": 300, "B": 17, "é": 1, "": 2, None: 18}, {f"site{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_matches_plain_trees(spark, make_docs, sizes):
    rows = [(i, source, None if i % 7 == 1 else f"Text É {i}") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "a", ""), (3, "a", None), (3, "a", "Text"), (3, "a", "Text")] if len(rows) > 100 else []
    docs = make_docs([t for *_, t in rows], ids=[i for i, *_ in rows], sources=[s for _, s, _ in rows])
    changed = F.when(F.col("doc_id") % 4 == 0, in_lower_case("text")).otherwise(F.col("text"))
    found = manifest(docs, ("doc_id", "source", "text"), row_hash(F.col("doc_id"), F.col("source"), changed)).collect()
    lower = lambda i, t: "".join(c.lower() if c.isascii() else c for c in t) if t and i is not None and i % 4 == 0 else t
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected([(i, s, t, lower(i, t)) for i, s, t in rows])))


def test_an_empty_table_has_no_proofs(make_docs):
    assert manifest(make_docs([])).count() == 0
