"""Similarity join, decontamination, line runs and embeddings against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fonda.llm import neighbours, similarity_join
from fonda.llm.contamination import find_leaks
from fonda.llm.neighbours import far_apart, near_duplicates, nearest, overlap, recall
from fonda.llm.repeated_lines import remove_repeated_runs
from fonda.llm.similarity_join import similar_documents

DOCUMENT = "doc_id long, text string, n string"


def made_up_texts(n: int, seed: int = 3) -> list[str]:
    """Invented texts with copies, near copies and common passages."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(900)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(5, 90))
        if texts and i % 3 == 0:
            own = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own) + (f"\n{passage}" if i % 5 == 1 else ""))
    return texts


def components(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


@pytest.mark.parametrize("width,least", [(3, (9, 10)), (5, (4, 5))])
def test_similar_documents_equal_all_pairs(spark, width, least):
    texts = [*made_up_texts(150), None, "", " \n", "one two", "ONE  two", "one"]
    rows = [(i, t, "other column") for i, t in enumerate(texts)]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} - {()})

    def linked(i, j):
        return bool(sets[i]) and len(sets[i] & sets[j]) * least[1] >= least[0] * len(sets[i] | sets[j])

    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(spark.createDataFrame(rows, DOCUMENT), width=width, least=least).collect()}
    label = components(len(texts), linked)
    links = [sum(linked(i, j) for j in range(len(texts)) if i != j) for i in range(len(texts))]
    assert got == {i: (len(sets[i]), label[i], links[i]) for i in range(len(texts))}


def test_large_group_of_near_copies_is_whole(spark):
    # More members than a block: every text has the same 200 words but one of its own.
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:100], f"own{i}", *words[101:]]), None) for i in range(1300)]
    got = similar_documents(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.component_id for r in got} == {0} and {r.n_links for r in got} == {1299}


def test_documents_without_id_link_like_others(spark):
    # The plain text is near both changed ones, which are not near each other.
    words = [f"w{i}" for i in range(100)]
    plain, left, right = " ".join(words), " ".join([*"abcde", *words[5:]]), " ".join([*words[:95], *"abcde"])
    rows = [(None, plain), (None, plain), (5, left), (6, left), (None, left), (3, right), (8, "on its own"), (None, "alone"), (None, None)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 3, 5), (None, 3, 5), (5, 3, 4), (6, 3, 4), (None, 3, 4), (3, 3, 2), (8, 8, 0), (None, None, 0), (None, None, 0)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.component_id, r.n_links)) for r in got)


def test_no_rows(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    assert similar_documents(empty).count() == 0
    assert remove_repeated_runs(empty).count() == 0
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(empty, items).count() == 0 and find_leaks(spark.createDataFrame([(1, "a b c d e f", "")], DOCUMENT), items.where("false")).count() == 0


@pytest.mark.parametrize("most_sent", [2_000_000, 0])
def test_leaks_equal_containment(spark, monkeypatch, most_sent):
    monkeypatch.setattr("fonda.llm.contamination.MOST_SENT", most_sent)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    items = [rng.choices(words, k=rng.randint(6, 50) if i % 6 else rng.randint(2, 5)) for i in range(25)]
    texts = []
    for i in range(120):
        part = list(items[i % 25])
        for _ in range(i % 4):
            part[rng.randrange(len(part))] = "changed"
        texts.append(" ".join([*rng.choices(words, k=rng.randint(0, 800)), *part, *rng.choices(words, k=30)]).upper() + ".")

    def shingles(w, width=5):
        return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}

    want = {
        (d, i)
        for d, t in enumerate(texts)
        for i, item in enumerate(items)
        if len(shingles(item, min(5, len(item))) & shingles(re.findall(r"\w+", t.lower()), min(5, len(item)))) >= 0.8 * len(shingles(item, min(5, len(item))))
    }
    documents = spark.createDataFrame([*((i, t, None) for i, t in enumerate(texts)), (900, None, None), (901, "", None)], DOCUMENT)
    table = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (90, None), (91, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, table).collect()} == want and len(want) > 40


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(7)
    lines = [" ".join(f"{chr(97 + i % 26)}{i}" for _ in range(rng.randint(1, 5))) for i in range(40)]
    texts = ["\n".join(["" if rng.random() < 0.1 else rng.choice(lines) for _ in range(rng.randint(0, 30))]) for _ in range(60)]
    texts += [texts[3], "\n".join(lines[:12]), "\n".join(["x", *lines[:12], "y"]), None]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        split = (text or "").split("\n")
        filled, cut = [j for j, line in enumerate(split) if line.split()], set()
        for a in range(len(filled)):
            for b in range(a + 1, len(filled) + 1):
                run = tuple(split[j] for j in filled[a:b])
                if sum(len(line.split()) for line in run) >= 12:
                    if run in seen:
                        cut |= set(range(filled[a], filled[b - 1] + 1))
                    seen.add(run)
        want[i] = None if text is None else "\n".join(line for j, line in enumerate(split) if j not in cut)
    rows = spark.createDataFrame([(i, t, "kept", "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang string, removed_lines string")
    got = remove_repeated_runs(rows, min_words=12)
    assert got.columns == ["doc_id", "text", "lang", "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert want[60] != texts[60] and want[61] == texts[61] and want[62] == "x\ny"


def test_embeddings_are_grouped(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 16))
    vectors = np.concatenate([centres, centres[:40] + rng.normal(scale=0.05, size=(40, 16)), centres[0] + rng.normal(scale=0.02, size=(60, 16))])
    odd = [None, [0.0] * 16, [float("nan"), *[1.0] * 15], [None, *[1.0] * 15]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_duplicates(frame)
    got = {r.vec_id: r for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = components(len(vectors), lambda i, j: near[i, j])
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(rows)))
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(len(vectors)))
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.95 * (near.sum() - len(vectors))
    assert np.mean([got[i].component_id == label[i] for i in range(len(vectors))]) > 0.98
    assert recall(frame, found, frame.where("vec_id % 5 = 0")) >= 0.9
    assert near_duplicates(frame.where("false")).count() == 0


def test_equal_embeddings_all_link(spark):
    # Two groups of equal vectors that are near each other, and one vector apart from them.
    one, other, apart = [1.0, 0.0, 0.0, 0.0], [0.95, 0.3, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]
    rows = [*((i, one) for i in range(600)), *((i, [2 * x for x in other]) for i in range(600, 1000)), (1000, apart)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {**{i: (999, 0, i == 0) for i in range(1000)}, 1000: (0, 1000, True)}


@pytest.mark.parametrize("number", [100, 5000])
def test_near_embeddings_share_one_of_many_centres(number):
    rng = np.random.default_rng(4)
    one, aside = rng.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(1, keepdims=True) * one
    other = 0.9 * one + np.sqrt(1 - 0.9**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    centres = rng.normal(size=(number, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    a, b = (nearest(v @ centres.T, overlap(number)) for v in (one, other))
    assert (a[:, :, None] == b[:, None, :]).any((1, 2)).mean() > 0.98


def test_sketches_never_hide_a_match():
    random = np.random.default_rng(5)
    sets = [np.unique(random.integers(0, 1 << 58, n)) for n in (1, 40, 900, 1000, 1100)]
    sets.append(np.union1d(sets[3][50:], sets[0]))
    sketches = [np.frombuffer(similarity_join._sketch(s), np.uint8) for s in sets]
    i, j = np.triu_indices(len(sets), 1)
    apart = similarity_join.least_apart(sketches, i, j)
    assert (apart <= [len(np.setxor1d(sets[a], sets[b])) for a, b in zip(i, j)]).all()
    assert apart[(i == 3) & (j == 4)] > 200


def test_centres_and_nearest():
    centres = np.array([[1.0, 0.0], [0.0, 1.0], [0.99, np.sqrt(1 - 0.99**2)], [0.0, 1.0]])
    kept = far_apart(centres, 0.9)
    assert kept.tolist() == centres[:2].tolist()
    assert nearest(np.array([[0.1, 0.9, 0.5], [0.7, 0.2, 0.3]]), 2).tolist() == [[1, 2], [0, 2]]
    assert nearest(np.array([[0.1], [0.4]]), 4).tolist() == [[0], [0]]


def test_parallel_vectors_of_any_length_all_link(spark):
    rng = np.random.default_rng(13)
    one = rng.normal(size=16)
    rows = [(i, [float(x) for x in one * rng.uniform(1e-3, 1e3)]) for i in range(600)]
    rows += [(i, [float(x) for x in rng.normal(size=16)]) for i in range(600, 1000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = np.array([v for _, v in rows])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = ((unit @ unit.T) >= 0.9).sum(1) - 1
    got = {r.vec_id: r for r in near_duplicates(table).collect()}
    assert all(got[i].n_links == want[i] and got[i].component_id == 0 for i in range(600))


def test_length_is_worked_out_once_a_vector(spark):
    rows = [(1, [3.0, 4.0]), (2, [0.0, -2.0]), (3, []), (4, [0.0, 0.0]), (5, None), (6, [1.0, float("inf")]), (None, [1.0, 1.0])]
    units = neighbours._unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert {r.id: r.v for r in units.collect()} == {1: pytest.approx([0.6, 0.8]), 2: [0.0, -1.0]}
    # Inside a lambda function they would be summed again for every component.
    plan = units._jdf.queryExecution().optimizedPlan().toString()
    assert "/ SQRT(" not in plan and "/ array_max(" not in plan


@pytest.mark.parametrize("ids", [[30, 10, 20, 40], ["c", "a", "b", "d"]])
def test_adjacency_lists_become_places(ids):
    # Neighbours from elsewhere, an empty list and none at all leave only the row's own place.
    graph = pa.chunked_array([[[ids[2], ids[1]], None], [[], [ids[0], None, ids[0] * 9, ids[3]]]])
    got = neighbours._padded(graph, pa.chunked_array([ids[:1], ids[1:]]))
    assert got.tolist() == [[2, 1], [1, 1], [2, 2], [0, 3]]
    assert neighbours._padded(graph.slice(1, 1), pa.chunked_array([ids[1:2]])).tolist() == [[0]]


def test_walks_end_one_by_one():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T
    graph = np.column_stack([nearest(near, 6), np.argmin(near, axis=1)])
    looked_up = []

    class Graph(np.ndarray):
        def __getitem__(self, key):
            looked_up.extend(np.ravel(key))
            return np.asarray(self)[key]

    found, steps = neighbours.greedy_walks(near, graph.view(Graph), 7), 0
    for cosines, got in zip(near, found):
        view, seen, done = [7], {7}, set()
        while left := [x for x in view if x not in done]:
            best = max(left, key=lambda x: cosines[x])
            done.add(best)
            new = set(graph[best].tolist()) - seen
            seen |= new
            view = sorted([*view, *new], key=lambda x: -cosines[x])[: neighbours.BEAM]
            steps += 1
        assert set(got) == set(view)
    assert len(looked_up) == steps
