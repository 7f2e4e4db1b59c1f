"""Periodic runs against a plain scan of every lag."""

from __future__ import annotations

import random

import numpy as np

from coopsense.llm.periodic_runs import find_runs, runs_in


def scanned(words):
    """All runs, by comparing each word with the one ``q`` words on, for every ``q``."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q) and i > start:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_up_text(rng):
    """Passages repeated a few times, from few or many words."""
    words = []
    for _ in range(rng.randint(0, 7)):
        passage = [f"w{rng.randrange(rng.choice([1, 2, 4, 60]))}" for _ in range(rng.randint(1, 9))]
        words += passage * rng.randint(1, 8) + passage[:rng.randrange(len(passage))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def test_equal_to_a_scan_of_every_lag(spark):
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(1500)] + [None, "", " \n", "one", "a b " * 9, "x " * 5, "x " * 6]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = scanned(words)
        assert [tuple(r) for r in found[i].runs] == sorted(runs, key=lambda r: (r[0], r[2])), text
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].n_words == len(words)
    assert sum(len(r.runs) for r in found.values()) > 1000


def test_long_segments():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 2**60, 30_001).astype(np.uint64)
    assert runs_in(np.tile(passage, 5)[:-7]) == [(0, 5 * 30_001 - 7, 30_001)]
    assert runs_in(np.zeros(200_000, np.uint64)) == [(0, 200_000, 1)]


def test_empty_table_and_repeated_rows(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = find_runs(spark.createDataFrame([(None, "b " * 8)] * 2, "doc_id long, text string")).collect()
    assert [[tuple(r) for r in x.runs] for x in twice] == [[(0, 8, 1)]] * 2
