"""Whitening against plain integer arithmetic, token counts against the tokenizers, tries against brute force."""

import hashlib
import os
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cohortlens.llm import conversation_trie, token_counts, whitening

VECTORS = "vec_id long, vector array<double>, whitened string"


def _whitened(spark, vectors, **options):
    rows = [(i, v, "a column with the name of a result") for i, v in vectors]
    return {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, VECTORS), **options).collect()}


def test_products_from_bit_planes():
    values = np.random.default_rng(2).integers(0, 2**21, (200, 11))
    total = whitening.product_sums(whitening.bit_planes(values, 21))
    assert (sum(part << whitening.LIMB * k for k, part in enumerate(total)) == values.T @ values).all()


def test_whitening_equals_plain_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6)) + 1e6
    vectors[:, 5] = 7.5  # no variance
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = _whitened(spark, [*rows, (900, None), (901, [None] * 6), (902, [float("inf")] * 6)])
    x = np.floor(64 * vectors).astype(np.int64)
    n, total = len(x), x.sum(0)
    assert sorted(found) == list(range(n))
    assert [found[i].deviation for i in range(n)] == [sum(int(d) ** 2 for d in n * x[i] - total) for i in range(n)]
    exact = [[float(Fraction(n * int(x[:, i] @ x[:, j]) - int(total[i]) * int(total[j]), n * n)) for j in range(6)] for i in range(6)]
    variance = np.linalg.eigvalsh(exact)[::-1]
    assert found[0].explained == pytest.approx(variance[:5] / variance.sum(), rel=1e-9)
    white = np.array([found[i].whitened for i in range(n)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-6 and found[0].identity_error < 1e-6


def test_whitening_of_odd_vectors(spark):
    assert _whitened(spark, []) == {} and _whitened(spark, [(1, None)]) == {}
    same = _whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert same[1].whitened == [] and same[1].deviation == 0 and same[1].n == 2
    short = _whitened(spark, [(1, [1.0]), (2, [1.0, 3.0]), (3, []), (4, [5.0, 1e12])])
    filled = _whitened(spark, [(1, [1.0, 0.0]), (2, [1.0, 3.0]), (3, [0.0, 0.0]), (4, [5.0, 1e12])])
    assert {i: r.deviation for i, r in short.items()} == {i: r.deviation for i, r in filled.items()}
    assert short[4].deviation > 2**80


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_tokens_of_split_texts(spark, name, monkeypatch):
    """Texts of odd pieces, made up for the test, have as many tokens as if encoded whole."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(4)
    bits = [" ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "\x1c", "a", "don't", "'s", "12", "!?", "<|endoftext|>", "é", "Σ", "漢字。", "🙂", "▁", "word"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(400)] + [None, "", "x" * 5000, "many words " * 3000]
    monkeypatch.setattr(token_counts, "WINDOW_CHARS", 50)
    with open(path, "rb") as file:
        model, kind = file.read(), os.path.splitext(name)[1]
    whole = token_counts._load(model, kind)[0]([t or "" for t in texts])
    assert token_counts.TokenCounter(model, kind).count([t or "" for t in texts]) == whole
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in token_counts.count_tokens(frame, path, limit=100).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == whole
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 100) for r in found.values())


def _brute_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("task_turns", [200_000, 40])
def test_trie_equals_brute_force(spark, monkeypatch, task_turns):
    """Made-up chat turns: many share a beginning, some are equal, one is long, some have none."""
    monkeypatch.setattr(conversation_trie, "TASK_TURNS", task_turns)
    monkeypatch.setattr(conversation_trie, "CHUNK_BYTES", 20)
    rng = random.Random(5)
    chats = {c: tuple((rng.choice(["user", ""]), rng.choice(["hi", "naïve 🙂", ""])) for _ in range(rng.randrange(1, 7))) for c in range(-5, 120)}
    chats |= {c: (("user", "the same"),) * 3 for c in range(200, 260)} | {300: tuple(("user", str(i)) for i in range(150))}
    rows = [(c, i - 1 if i else None, role or None, text or None, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    chats |= {400: (), 401: ()}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    named = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = conversation_trie.conversation_trie(turns, named)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _brute_trie(chats)
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0
