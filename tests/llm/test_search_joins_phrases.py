"""Ranked search, near-duplicate embeddings and collocations against brute force over small rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimlake.llm import collocations, grid_join, ranked_search

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n, seed, words=40):
    """Invented texts with few words, so that they share many, and odd ones among them."""
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("Ba", "né", "k0", "漢", "İ") for b in ("l", "Or", "7", "ß")]
    texts = [" ".join(draw.choices(vocabulary, range(1, 21), k=draw.randint(0, words))) for _ in range(n)]
    return [*texts, texts[0], texts[0], None, "", " .,\t\n", "Ba.Or,né-l " * 500]


def best_by_brute_force(docs, items, k):
    find = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counted = [(i, Counter(find((text or "").translate(A_TO_Z)))) for i, text in docs]
    total, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * total // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in find((text or "").translate(A_TO_Z)) if c[t]
            )
            scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield item, rank, i, -score


def test_ranked_search_finds_what_brute_force_finds(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 50)
    monkeypatch.setattr(ranked_search, "GROUP", 4)
    docs, items = list(enumerate(made_up_texts(200, 1))), list(enumerate(made_up_texts(12, 2, words=8)))
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n long, weight long")
    found = ranked_search.ranked_search(table, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(best_by_brute_force(docs, items, 7))
    assert ranked_search.ranked_search(table.limit(0), table.selectExpr("doc_id item_id", "text"), k=7).count() == 0


def test_search_stops_before_the_end_of_the_lists():
    # One document leads both lists by far; the rest can't reach it.
    document, term = np.tile(np.arange(1000), 2), np.repeat([0, 1], 1000)
    lists = ranked_search.ImpactLists(document, term, np.where(document == 500, 10**6, document + 1))
    read = []
    inner = ranked_search.ranges
    ranked_search.ranges = lambda a, b: read.append((b - a).sum()) or inner(a, b)
    try:
        found, scores = lists.nearest(np.array([1, 1]), 1)
    finally:
        ranked_search.ranges = inner
    assert (found.tolist(), scores.tolist()) == ([500], [2 * 10**6])
    assert sum(read[1:]) < 200


def test_grid_join_finds_all_links(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "INTERVAL", 16)
    monkeypatch.setattr(grid_join, "FAN", 2)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(25, 6))
    vectors = [centres[draw.integers(25)] + draw.normal(size=6) * draw.choice([0.0, 0.15, 0.4]) for _ in range(300)]
    rows = [(i, [float(x) for x in v], int(draw.integers(3)), "extra") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    rows += [(1000 + i, v, 1, "odd") for i, v in enumerate(odd)] + [(2000, rows[0][1], None, "no label"), rows[0], (None, rows[0][1], 1, "no id")]
    got = grid_join.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component string"), 0.93)

    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:300]])
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(300, dtype=bool)
    reached = np.arange(300)
    for _ in range(300):
        reached = np.minimum(reached, np.where(close, reached, 300).min(axis=1))
    expected = {i: (int(close[i].sum()), int(reached[i])) for i in range(300)}
    expected |= {i: (0, i) for i in [*range(1000, 1006), 2000]}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.collect())
    assert grid_join.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"), 0.93).count() == 0


def test_recursive_join_of_two_intervals(monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF", 4)
    draw = np.random.default_rng(5)
    unit = draw.normal(size=(150, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit = unit[np.lexsort(np.floor(unit.T / 0.2))]
    sides = [(x, np.ones(len(x)), np.zeros(len(x)), grid_join.project(x, np.eye(3)[:, :2])) for x in (unit[:90], unit[90:])]
    for a, b in ((sides[0], sides[1]), (sides[0], sides[0])):
        close = a[0] @ b[0].T >= 0.98
        expected = np.argwhere(np.triu(close, 1) if a is b else close).tolist()
        assert sorted(map(list, zip(*grid_join.similar_pairs(a, b, 0.98, 0.04 + 1e-6)))) == expected


def test_tiles_count_all_pairs(monkeypatch):
    monkeypatch.setattr(collocations, "SIDE", 4)
    monkeypatch.setattr(collocations, "DENSE", 20)
    draw = np.random.default_rng(6)
    hashed = np.uint64(1 << 63)
    a, b = (np.where(draw.random(3000) < 0.2, hashed + x, x) for x in draw.geometric(0.1, (2, 3000)).astype(np.uint64))
    counted = {(int(x), int(y)): int(n) for x, y, n in zip(*collocations.count_pairs(a, b))}
    assert counted == Counter(zip(a.view(np.int64).tolist(), b.view(np.int64).tolist()))


def collocations_by_brute_force(docs, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(run[i : i + size]) for i in range(len(run) - size + 1))
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * c[q] >= 80 * c[q[i : i + k]]}
        rows = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("ranks", [1 << 16, 1 << 3])
def test_collocations_equal_brute_force(spark, monkeypatch, ranks):
    monkeypatch.setattr(collocations, "RANKS", ranks)  # with few ranks, most words are told by their hash
    docs = [(t, lang) for lang in ("en", None, "fr") for t in made_up_texts(150, lang or "und")] + [("Ba l: ba l\nBa l", "und")]
    table = spark.createDataFrame([(t, lang, 1) for t, lang in docs], "text string, lang string, n int")
    got = collocations.collocations(table, least=8, top=60)
    assert sorted(map(tuple, got.collect())) == sorted(collocations_by_brute_force(docs, 8, 60))
    assert collocations.collocations(table.limit(0)).count() == 0
