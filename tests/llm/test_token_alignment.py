"""Token alignment against a plain walk over the tokens of whole texts."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from coopsense.llm import token_alignment as ta

#: Made up for the test: blanks of all kinds, characters that only one tokenizer gives back, text like a special token.
TEXTS = ["the library is open", "the library is open", None, "", " ", "  two  blanks \n\n and\tlines\r\nend. \n Next", "▁low line", "ﬀ é 漢字 🙂🙂", "<|endoftext|> </s> <s>",
         "a\x1cb \x1c c\x1f d", "x" * 3000, "= " * 500, "don't we'll 12345 1,5", "　wide blank ", "\nfirst line\n"]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return ta.load(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def walked(aligner, text):
    """Ids of both, the groups, and all links as pairs of ids, from one encoding of the whole text."""
    a, b = aligner.encoders
    ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
    parts = [[aligner.tokens[k][i] for i in ids[k]] for k in (0, 1)]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], [], []
    ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
    links = [(ids[0][i], ids[1][j]) for i, x in enumerate(ends[0]) for j, y in enumerate(ends[1])
             if max(x - len(parts[0][i]), y - len(parts[1][j])) < min(x, y)]
    groups, at = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, end in zip(ids[k], ends[k], strict=True) if at < end <= cut] for k in (0, 1)))
        at = cut
    return *ids, groups, links


@pytest.mark.parametrize("frequent", [0, 20, ta.FREQUENT])
def test_equal_to_a_walk_over_whole_texts(spark, aligner, frequent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "id").selectExpr("id doc_id", "text", "'x' pairs", "'y' groups")
    found = {r.doc_id: r for r in ta.with_link_counts(ta.align(docs, aligner), aligner, frequent).collect()}
    expected = [walked(aligner, text) for text in TEXTS]
    counts = Counter(link for *_, links in expected for link in links)
    highest = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    assert len(found) == len(TEXTS) and found[6].n_a == 0 < found[7].n_links
    for i, (a, b, groups, links) in enumerate(expected):
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), TEXTS[i]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert row.n_group_links == sum(len(x) * len(y) for x, y in groups)
        assert (row.n_best, row.count_sum) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))


def test_product_equals_dense_product():
    rng = np.random.default_rng(3)
    dense = [rng.random(shape) < 0.3 for shape in ((7, 9), (9, 5))]
    left, right = ((np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in dense)
    rows, columns, values = ta.product(left, right, 5)
    got = np.zeros((7, 5), int)
    got[rows, columns] = values
    assert (got == dense[0].astype(int) @ dense[1].astype(int)).all()
    assert all((x == y).all() for x, y in zip(ta.transposed(ta.transposed(left, 9), 7), left, strict=True))


def test_new_parts_are_encoded_many_at_a_time(aligner, monkeypatch):
    """Only parts that run on into the next one, or that a tokenizer changes, are encoded alone."""
    seen = []
    monkeypatch.setattr(aligner, "encode", lambda texts: seen.extend(texts) or type(aligner).encode(aligner, texts))
    aligner.forget()
    row = aligner.align([" ".join(f"word{i}" for i in range(10 * ta.JOINED)) + " ", "▁ is changed"]).to_pylist()
    assert row[0]["n_a"] > 0 == row[1]["n_a"]
    assert len(seen) <= 11 + 1 + ta.JOINED


def test_empty_table(spark, aligner):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.with_link_counts(ta.align(docs, aligner), aligner).count() == 0
