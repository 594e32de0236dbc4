"""Vector search, filter interactions and token alignment, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fonda.llm import alignment, vector_search
from fonda.llm.filter_audit import audit_filters, bit_counts


def brute_top(rows: dict, asked: set, k: int) -> list[tuple]:
    out = []
    for q in asked & set(rows):
        score = {i: sum(int(a) * int(b) for a, b in zip(v, rows[q])) for i, v in rows.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:k]
        out += [(q, r + 1, i, score[i]) for r, i in enumerate(best)]
    return sorted(out)


@pytest.fixture()
def small_cells(monkeypatch):
    monkeypatch.setattr(vector_search, "PER_NODE", 20)
    monkeypatch.setattr(vector_search, "BLOCK", 16)


def test_search_equals_all_pairs(spark, small_cells):
    rng = np.random.default_rng(5)
    middles = rng.integers(-900, 900, (12, 6))
    vectors = [middles[i % 12] + rng.integers(-40, 40, 6) for i in range(500)]
    vectors[100:280] = [vectors[100]] * 180  # one vector with many copies
    rows = {i: [int(x) for x in v] for i, v in enumerate(vectors)}
    asked = {i for i in rows if i % 7 == 0}
    table = [(i, v, 0) for i, v in rows.items()] + [(3, rows[3], 1), (None, rows[1], 0), (901, None, 0), (902, [1, None], 0)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<long>, score int")
    found = vector_search.top_inner_products(frame, F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, found.collect())) == brute_top(rows, asked, 10)


def test_search_of_few_short_and_huge_vectors(spark):
    rows = {0: [2**28, 2**28], 1: [2**28, 2**28 - 1], 2: [5], 3: [], 4: [0, 7]}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<long>")
    found = vector_search.top_inner_products(frame, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == brute_top(rows, set(rows), 10)
    assert vector_search.top_inner_products(frame.where("false"), F.lit(True)).count() == 0


def test_tree_leaves_out_only_what_cannot_score():
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(40, 8)) * 100
    vectors = np.concatenate([m + rng.normal(size=(50, 8)) for m in middles])
    tree = vector_search.CoverTree.of(middles)
    cell, distance = tree.nearest(vectors)
    tree.fill({c: distance[cell == c].max() for c in set(cell.tolist())})
    pruned = 0
    for c in range(40):
        found = vectors[cell == c] @ vectors.T
        worst = np.sort(found)[:, -10].min()
        reached = tree.within_reach(c, distance[cell == c].max(), worst)
        assert set(cell[(found >= worst).any(0)].tolist()) <= set(reached.tolist())
        pruned += 40 - len(reached)
    assert pruned > 1000


def test_bit_counts():
    words = np.random.default_rng(7).integers(0, 2**32, 1000, np.uint32)
    for n in (0, 1, 2, 3, 4, 1000):
        bits = words[:n, None] >> np.arange(32, dtype=np.uint32) & 1
        assert bit_counts(words[:n]).tolist() == bits.sum(0).tolist()


def brute_audit(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    def fails(i, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        yield "A", len(words) < 200
        yield "B", 100 * len(set(words)) < 50 * len(words)
        yield "C", 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)
        yield "D", any(c in "#$%&*|" for c in text)
        yield "E", i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs)

    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    parts = defaultdict(list)
    for i, text, source, *_ in docs:
        parts[source or ""].append((i, {f for f, failed in fails(i, text or "") if failed}))
    out = []
    for part, rows in parts.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                steps.append((part, order, step, f, len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                              sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)))
        out += [(*s[:3], *s[4:], shapley[s[3]]) for s in steps]
    return sorted(out)


def test_filter_audit_equals_applying_the_filters(spark):
    rng = random.Random(8)
    texts = [None, "", " \t", "ÄÖ éé", "Ab 1", " ".join(["word"] * 250)]
    for _ in range(30):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.choice([5, 199, 200, 300]))]
        if rng.random() < 0.4:
            words[0] = rng.choice("#$%&*|")
        if rng.random() < 0.4:
            words = [w.title() for w in words]
        texts.append(rng.choice([" ", "\n", "\x0b "]).join(words))
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", "", None]), "x") for i in range(150)]
    docs += [docs[0], docs[1], (None, texts[-1], "web", "x")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 160, 2)] + [(4, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(table, marks).collect())) == brute_audit(docs, labels)
    assert audit_filters(table.where("false"), marks).count() == 0


def brute_alignment(texts: list, paths: list[str]) -> list[tuple]:
    """Plain loops over token lists from the tokenizers themselves."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte = alignment.byte_of_letter()
    rows, pairs = [], Counter()
    for text in texts:
        whole = " " + (text or "")
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(whole, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(p for _, p in t) != whole.encode() for t in (a, b)):
            a = b = []
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(p) for _, p in tokens]).tolist()
            spans.append([(i, e - len(p), e) for (i, p), e in zip(tokens, ends)])
        linked = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        pairs.update(linked)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), linked, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = defaultdict(int)
    for (_, j), n in pairs.items():
        highest[j] = max(highest[j], n)
    return [(na, nb, g, len(li), sum(pairs[p] == highest[p[1]] for p in li), sum(pairs[p] for p in li), d) for na, nb, g, li, d in rows]


@pytest.mark.parametrize("frequent", [0, 50, 10**6])
def test_alignment_equals_loops(spark, monkeypatch, frequent):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(9)
    texts = [None, "", " ", "  two  spaces ", "a", "<|endoftext|> </s> <unk> <0x41>", "don't\n\nstop\t1234567", "İstanbul क़लम éa 🙂 ﬁ ① \x00\x1c", "日本語のテキスト", "▁  x"]
    letters = "aeinorst ABC  .,'\"0123éßжя漢字🙂\n"
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["the cat sat on the mat and never came back " * 5] * 3 + ["z" * 2_000]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    got = [tuple(r)[1:] for r in alignment.align_tokens(table, *paths).orderBy("doc_id").collect()]
    assert got == brute_alignment(texts, paths)
    assert alignment.align_tokens(table.where("false"), *paths).count() == 0


def test_alignment_of_very_long_texts(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    table = spark.createDataFrame([(1, " " * 600_000 + "x"), (2, "z" * 600_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in alignment.align_tokens(table, *paths).collect()}
    assert got[1].n_a == 600_001 and got[2].n_a > 0 and got[2].n_groups > 0
