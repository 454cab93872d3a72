"""Text operators against brute force, exact round trips and held-out labels on small tables."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, keep_one_of_similar
from tenderlake.llm import pii, secret_scan
from tenderlake.llm.jaccard_join import jaccard_groups
from tenderlake.llm.mixing import mix_sources, mixed_documents
from tenderlake.llm.packing import pack_by_length
from tenderlake.llm.quality import judge_quality
from tenderlake.llm.spans import mask_spans
from tenderlake.llm.tables import BATCH_ROWS, TEXT_ROWS, Workspace
from tenderlake.llm.token_rollup import TokenLedger
from tenderlake.llm.tokens import VOCABULARY
from tenderlake.session import fresh_path

ODD = [None, "", "   ", "one", "one two", "ONE two", "x " * 30_000, "x " * 30_000]


def _sets(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} if words else set()


def _groups(texts, k, least):
    group = list(range(len(texts)))
    sets = [_sets(t, k) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group)), [len(s) for s in sets]


def test_similar_documents_match_brute_force(make_docs, prose):
    rng = random.Random(1)
    texts = list(ODD)
    for family in range(6):
        base = prose(family, 120)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    want, sizes = _groups(texts, 5, 80)
    rows = jaccard_groups(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert [r.n_shingles for r in sorted(rows)] == sizes
    assert jaccard_groups(make_docs([])).count() == 0


def test_whole_sets_are_built_only_for_documents_that_may_be_similar(make_docs, prose, monkeypatch):
    texts = []
    for family in range(12):
        base = [f"{w}{family}" for w in prose(family, 1500)]
        changed = [f"new{i}" if i % 16 == 0 else w for i, w in enumerate(base)]
        near = [f"new{i}" if i % 200 == 0 else w for i, w in enumerate(base)]
        texts += [" ".join(base), " ".join(near if family == 0 else changed)]
    stored = {}
    store = Workspace.store

    def kept(work, rows, name):
        out = store(work, rows, name)
        stored[name] = stored.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(Workspace, "store", kept)
    groups = {r.doc_id: r.component_id for r in jaccard_groups(make_docs(texts), frequent=0).collect()}
    assert groups == {i: 0 if i == 1 else i for i in range(24)}
    assert stored["compared"] > 6 and stored["sets"] == 2


@pytest.mark.parametrize("name", ["secret scan", "packing"])
def test_stages_hand_few_texts_to_python_at_once(make_docs, spark, name):
    before = spark.conf.get(BATCH_ROWS)
    try:
        spark.conf.set(BATCH_ROWS, "10000")
        assert dict(STAGES)[name](spark, make_docs(["some text"] * 3), "").count() >= 3
        assert int(spark.conf.get(BATCH_ROWS)) == TEXT_ROWS
    finally:
        spark.conf.set(BATCH_ROWS, before)


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(make_docs, spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = make_docs([one, one, two, three, three, None, None], ids=[1, 2, 2, 3, 3, None, None])
    kept = keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == {one: 1, two: 1, three: 1, None: 2}


def test_quality_on_held_out_labels(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge_quality(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1").select("doc_id", F.col("quality").alias("label")), "doc_id")
    right, rows = judged.agg(F.count_if(F.col("keep") == (F.col("label") == 1)), F.count("*")).first()
    assert rows and right >= 0.95 * rows


def test_quality_of_odd_rows(make_docs, spark):
    docs = make_docs(ODD, ids=[None, 1, 1, 2, 3, 4, 5, 6], sources=[None, *"aabbccd"[:7]])
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = judge_quality(docs, none, whole=True)
    assert judged.count() == len(ODD) and judged.select("document.*").columns == docs.columns
    assert judge_quality(make_docs([]), none).count() == 0


DISGUISED = [
    ("email", "bob.smith (at) example [dot] com"),
    ("email", "jоhn@exаmple.com"),
    ("ip", "one nine two dot one six eight dot one dot one five"),
    ("phone", "plus four nine one five one two three four five six seven eight"),
    ("phone", "plus 44 20 7946 0958"),
    ("ip", "192.168.one.20"),
]


@pytest.mark.parametrize(("kind", "text"), DISGUISED)
def test_disguised_personal_data_maps_back_to_the_source(kind, text):
    whole = f"¡so! {text} — then"
    assert [(s.kind, whole[s.start : s.end], s.plain) for s in pii.personal_data(whole)] == [(kind, text, False)]


def test_plain_personal_data_matches_its_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(2)
    for _ in range(5_000):
        text = "".join(rng.choice("a@.+-129(%") for _ in range(rng.randint(0, 40)))
        found = pii.plain_spans(text)
        assert found["email"] == [m.span() for m in re.finditer(patterns["email"], text)]
        assert found["ip"] == [m.span() for m in re.finditer(patterns["ip"], text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_secrets_by_guess_cost_and_masking(make_docs):
    # the credentials are made up
    text = "pwd: xK9$mq2L!x and password: changeme, the password is important; token = abcdefgh12"
    assert [(s.kind, text[s.start : s.end]) for s in secret_scan.secrets(text)] == [("password", "xK9$mq2L!x"), ("assign", "password: changeme"), ("assign", "token = abcdefgh12")]
    assert secret_scan.guess_cost("qwertyuiop2019") < secret_scan.HARD < secret_scan.guess_cost("vT4#pz81Qw")
    masked = mask_spans(make_docs([text, *ODD]), secret_scan.secrets)
    assert masked.columns == make_docs([]).columns
    assert [r.text for r in masked.collect()] == ["pwd: [password] and [assign], the password is important; [assign]", *ODD]


def test_long_quoted_and_aligned_secrets(make_docs):
    # the key and the password are made up
    rng = random.Random(3)
    key = "-----BEGIN PRIVATE KEY-----\\n" + "".join(rng.choices("ghijkLMNOPQRSTUVWXYZ+/", k=2_000))
    for before, value, after in (('{"private_key": "', key, '"}'), ("pwd" + " " * 12 + "=" + " " * 12, "xK9$mq2L!x", "\n")):
        assert [(s.kind, s.start, s.end) for s in secret_scan.secrets(before + value + after)] == [("password", len(before), len(before + value))]


def test_letters_are_a_secret_unless_they_are_words():
    # the passwords are made up
    for value in ("xKqZvTnBwRjM", "xkqzvtnbwrjm", "iMpOrTaNtThInGs"):
        assert [s[:3] for s in secret_scan.secrets(f"pwd: {value}")] == [(5, 5 + len(value), "password")]
    for value in ("important", "Required", "LoginComponent", "UNAVAILABLE"):
        assert not secret_scan.secrets(f"pwd: {value}")


def test_mix_meets_its_targets_and_draws_each_word_as_often(make_docs, prose):
    texts = [" ".join(prose(i, 5 + 13 * (i % 9))) for i in range(90)] + ODD[:5]
    sources = [None if i % 7 == 6 else "hot" if i % 3 == 0 else f"s{i % 5}" for i in range(len(texts))]
    docs = make_docs(texts, ids=[i // 2 for i in range(len(texts))], sources=sources)
    sized, mix = mix_sources(docs, block_words=40, shard_blocks=8)
    taken = mix.groupBy("doc_id", "copy").agg(F.sum("words").alias("taken"))
    rows = sized.join(taken, ["doc_id", "copy"], "left").fillna(0, "taken").collect()
    assert len(rows) == len(texts) and all(r.taken <= 2 * r.size for r in rows)
    by_target = defaultdict(int)
    for r in rows:
        by_target[r.source_size, r.target] += r.taken
    total = sum(r.size for r in rows)
    assert all(abs(t - target) <= max(1, sum(k[1] == target for k in by_target)) for (_, target), t in by_target.items())
    assert abs(sum(by_target.values()) - 1.5 * total) < 10
    assert mix.select("shard").distinct().count() > 5
    drawn = mixed_documents(docs, block_words=40, shard_blocks=8)
    assert drawn.columns == docs.columns
    words, source = Counter(), Counter(w for t in texts for w in (t or "").split())
    for r in drawn.collect():
        words.update(r.text.split())
        assert r.n_chars == len(r.text)
    assert sum(words.values()) == sum(by_target.values()) and set(words) <= set(source)
    assert mixed_documents(make_docs([])).count() == 0


def test_packed_pieces_give_back_the_tokens(make_docs, prose):
    texts = [*ODD, "a   b\n\n c ", "l'été   x", " ".join(prose(5, 3000)), "<|endoftext|>", "one  <|endoftext|>two <|endoftext|> \n"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = defaultdict(list)
    rows = pack_by_length(make_docs(texts)).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = struct.unpack(f"<{r.length}I", r.ids)
        assert r.length & (r.length - 1) == 0 and r.length <= 1024 and r.start == len(pieces[r.doc_id])
        pieces[r.doc_id] += ids
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert pieces == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_ledger_counts_revisions_once(spark):
    counts = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    ledger = TokenLedger(spark, fresh_path(spark, "ledger"))
    first = counts([(1, "a", "en", 10), (2, "a", None, 5), (3, None, "en", 7), (3, None, "en", 1)])
    assert ledger.commit("first", first, "v1") and not ledger.commit("first", first, "v1")
    assert ledger.commit("second", counts([(1, "b", "en", 4)]), "v1", deleted=spark.createDataFrame([(2,)], "doc_id long"))
    assert ledger.commit("third", counts([(1, "b", "en", 6)]), "v2")
    totals = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in ledger.totals().collect()}
    assert totals == {("b", "en", "v1"): (1, 4), (None, "en", "v1"): (2, 8), ("b", "en", "v2"): (1, 6)}
