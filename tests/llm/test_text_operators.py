"""The text operators against plain calculations on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coopsense.llm import (language_id, line_dedup, near_duplicates, nearest_neighbours, personal_data, piece_tokenizer, preference_format,
                           quality_rules, source_mix, toxicity, words)
from coopsense.llm.links import components, linked_groups

DOCS = "doc_id long, text string, source string"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def plain_groups(texts: dict[int, str | None], width: int) -> dict[int, int]:
    """The smallest id of each document's group, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(7, 7), (140, 100)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([7, *range(200, 230)], 7)}


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts, n = random.Random(5), {}, 0
    for seed in range(6):  # families whose members lie on both sides of the threshold
        words = prose(seed, 120)
        for edits in (0, 0, 1, 2, 3, 3, 4, 5, 6, 8):
            copy = list(words)
            for at in rng.sample(range(120), edits):
                copy[at] = f"new{n}x{at}"
            texts[n], n = " ".join(copy), n + 1
    texts |= {900: None, 901: "", 902: " \n", 903: "two words", 904: "TWO  words", 905: "É", 906: "é", 907: "two words more"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == plain_groups(texts, 4)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert [found[i]["n_shingles"] for i in (0, 900, 902, 903)] == [117, 0, 0, 1]


def test_pairs_unlike_the_ends_of_their_block_are_linked(spark):
    """Items are numbers in one block; two are the same up to a difference of 1."""
    values = {0: 500, 1: 10, 2: 11, 3: 30, 4: 31, 5: 32, 6: 70, 7: 900}
    table = spark.createDataFrame(list(values.items()), "id long, mark long")
    alike = lambda a, b: F.abs(F.col(a) - F.col(b)) <= 5
    details = lambda ids: table.join(ids, "id").select("id", F.struct(F.col("mark").alias("v")).alias("item"))
    same = lambda a, b: F.abs(F.col(f"{a}.v") - F.col(f"{b}.v")) <= 1
    found = linked_groups(table.select("id", F.lit(1).alias("key")), table, alike, details, same)
    assert dict(found.collect()) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}


def test_near_duplicates_that_share_a_passage_with_others(spark):
    passage, texts = " ".join(prose(99, 300)), {}
    for i in range(40):  # unlike the others but for the passage, in pairs of near copies
        own = prose(1000 + i % 20, 180)
        texts[i if i < 20 else 59 - i + 20] = f"{passage} {' '.join(own[:-1] + [f'end{i}'])}"
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, width=4).collect()} == plain_groups(texts, 4)


def test_near_duplicates_of_an_empty_table_and_without_ids(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).isEmpty()
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b", "x"), (3, "a b", "x"), (3, "a b", "x")], DOCS)).collect()
    assert sorted((r["component_id"] or 0, r["kept"]) for r in rows) == [(0, True), (3, True), (3, True)]


def test_lines_are_kept_once(spark):
    long_line = " ".join(prose(1, 200))
    rows = [(1, f"Page 1 of 9\n\n{long_line}", "a"), (2, f"page 2 of 9!\nown line\n{long_line}s", "a"), (3, None, "a"), (4, "", None), (5, "own line\nown line\nlast", "b")]
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i]["text"] for i in range(1, 6)] == [rows[0][1], "own line", None, "", "last"]
    assert [found[i]["lines_removed"] for i in range(1, 6)] == [0, 2, 0, 0, 2]
    assert line_dedup.dedup_lines(spark.createDataFrame([], DOCS)).isEmpty()


def test_columns_of_any_name_pass_line_deduplication(spark):
    docs = spark.createDataFrame([(1, "same line", "v1", 7), (2, "same line\nother", "v2", 8)], "doc_id long, text string, version string, removed int")
    found = line_dedup.dedup_lines(docs).orderBy("doc_id")
    assert found.columns == ["doc_id", "text", "version", "removed", "lines_removed"]
    assert [tuple(r) for r in found.collect()] == [(1, "same line", "v1", 7, 0), (2, "other", "v2", 8, 1)]


def test_edited_lines_of_any_length_are_found(spark):
    """Every second line replaces words of the one before, up to a tenth of its characters."""
    rng, rows = random.Random(8), []
    for n in [5, 8, 12, 20, 35, 50, 100, 200] * 12:
        line = [w + "x" for w in prose(len(rows), n)]
        left, copy = len(" ".join(line)) // 10 - 1, list(line)
        for at in rng.sample(range(n), n):
            change = min(left, len(line[at]), 5)
            copy[at], left = "z" * change + line[at][change:], left - change
        rows += [(len(rows), " ".join(line), "a"), (len(rows) + 1, " ".join(copy), "a")]
    found = {r["doc_id"]: r["lines_removed"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(found[i] for i in range(0, len(rows), 2)) == 0
    assert sum(found[i] for i in range(1, len(rows), 2)) >= 0.95 * len(rows) / 2


def test_lines_at_exactly_the_least_similarity_are_found(spark):
    line = "".join(prose(3, 60))[:100]
    rows = [(1, line, "a"), (2, "z" * 10 + line[10:], "a"), (3, "y" * 11 + line[11:], "a")]
    assert [r["lines_removed"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()] == [0, 1, 0]


def test_languages_are_learned_and_texts_without_letters_have_none(spark):
    rows = [(i, " ".join(prose(i, 60, "abcde" if i % 2 else "vwxyz")), "one" if i % 2 else "two") for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit(labelled)
    tests = [(1, " ".join(prose(999, 5000, "abcde"))), (2, "vwxyz zyx"), (3, None), (4, "12 !"), (5, "")]
    found = language_id.identify(spark.createDataFrame(tests, "doc_id long, text string"), network).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["one", "two", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language_id.fit(labelled.limit(0)) is None


def test_neighbours_match_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=16) for i in range(600)}
    vectors |= {i: vectors[50] for i in range(600, 640)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] + [1.0] * 15), (1150, [None] + [1.0] * 15), (0, vectors[0].tolist())]
    found = nearest_neighbours.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    ids, x = np.array(list(vectors)), np.stack(list(vectors.values()))
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        near = [i for i in np.lexsort((ids, -np.round(x @ x[ids == q][0], 12))) if ids[i] != q][:5]
        got = found[found["query_id"] == q].sort_values("rank")
        hits, total = hits + len(set(ids[near]) & set(got["vec_id"])), total + 5
        assert list(got["rank"]) == [1, 2, 3, 4, 5]
    assert hits / total >= 0.9 and found["query_id"].nunique() == 13
    assert list(found[found["query_id"] == 50].sort_values("rank")["vec_id"]) == [600, 601, 602, 603, 604]
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 3.0])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in nearest_neighbours.neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [2, 1]


def test_ties_of_scaled_copies_go_to_the_smaller_ids(spark):
    """Forty copies of one vector, each a power of two times as long, so that all cosines are equal."""
    v = np.random.default_rng(5).normal(size=8)
    rows = spark.createDataFrame([(i, (v * 2.0 ** (i % 9)).tolist()) for i in range(41)], "vec_id long, embedding array<double>")
    found = nearest_neighbours.neighbours(rows, F.col("vec_id").isin(0, 40)).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]


def test_neighbours_are_found_with_second_axes(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BUCKET_ROWS", 4)
    x = np.random.default_rng(4).normal(size=(3000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours.neighbours(rows, F.col("vec_id") % 30 == 0, tables=3).toPandas().groupby("query_id")["vec_id"].agg(set)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = [len(found[q] & set(np.argsort(-(x @ x[q]))[1:6])) for q in range(0, 3000, 30)]
    assert np.mean(hits) / 5 >= 0.9


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(prose(i, 5 + i % 40)), ["big", "small", None, "none"][0 if i < 200 else 1 if i < 210 else 2]) for i in range(260)] + [(999, None, "none"), (0, "w", "big")]
    docs = spark.createDataFrame(rows, DOCS)
    weights = source_mix.ranked_weights(docs)
    plan = source_mix.mixed(docs, weights).toPandas()
    assert plan["target"].groupby(plan["source"].fillna("~")).first().sum() == pytest.approx(plan["size"].sum())
    for _, part in plan.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 0.5 and part["target"].iloc[0] <= 3 * part["size"].sum()
    assert (plan["taken"] <= 3 * plan["size"]).all()
    used = source_mix.mixed_documents(docs, weights)
    assert used.columns == docs.columns
    assert abs(used.select(F.sum(F.regexp_count("text", F.lit(source_mix.WORD)))).first()[0] - plan["taken"].sum()) <= 1


def test_severity_grows_with_hostile_words(spark):
    rows = [(i, " ".join(prose(i, 30) + (["grumblefoo", "sneerbar"][:1 + i % 2] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    tests = [(1, " ".join(prose(7000, 50))), (2, "grumblefoos, " + " ".join(prose(7001, 50))), (3, "Grumblefoo sneerbar"), (4, None)]
    found = toxicity.severity(spark.createDataFrame(tests, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r["toxic"] for r in found] == [False, True, True, False]
    assert found[2]["severity"] > found[0]["severity"] and (np.diff(model.thresholds) >= 0).all()


def test_quality_ledger_and_ablation(spark):
    assert quality_rules.measure("a b c d e a b c d e\nx\nx\n\n")[:6] == (12, 12, 0, 1, 10, 3)
    assert quality_rules.measure("# é é")[:3] == (2, 4, 1)
    assert quality_rules.measure(None) == quality_rules.measure("") == (0,) * 7
    docs = spark.createDataFrame([(1, " ".join(prose(1, 50)), ""), (2, "a b", ""), (3, "one two three four five " * 9, ""), (4, None, "")], DOCS)
    rows = quality_rules.ledger(docs)
    assert {r["doc_id"]: r["ok"] for r in rows.select("doc_id", quality_rules.passes("base").alias("ok")).collect()} == {1: True, 2: False, 3: False, 4: False}
    assert {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality_rules.ablation(rows, "base").collect()} == {"too_few_words": (2, 2), "repeated_passages": (1, 1)}


def test_pieces_give_back_every_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = piece_tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  two  blanks ", "▁ ▁", "línea\r\n\tñ 語 😀\x00", "x" * 5000, " ".join(prose(2, 400))]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    encoded = piece_tokenizer.encode(docs, tokenizer)
    assert [r["round_trip"] for r in encoded.orderBy("doc_id").collect()] == [None] + [True] * 7
    assert [r["text"] for r in piece_tokenizer.decode(encoded, tokenizer).orderBy("doc_id").collect()] == texts


def best_sum(tokenizer, text):
    """The highest total score of any segmentation, piece by piece from each place."""
    pieces = {p: s for p, s in zip(tokenizer.pieces, tokenizer.scores, strict=True) if isinstance(p, str) and p}
    best = [0.0] + [-np.inf] * len(text)
    for start in range(len(text)):
        for end in range(start + 1, min(len(text), start + 20) + 1):
            if text[start:end] in pieces:
                best[end] = max(best[end], best[start] + pieces[text[start:end]])
    return best[-1]


def test_pieces_have_the_best_sum_and_are_as_few_as_the_models_own(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer, own = piece_tokenizer.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["The library is open to everyone who reads books, and the children learned quickly.", "Der Hund lief über die Straße.",
             "El niño compró pan en la tienda de la esquina.", "unbelievably counterproductive re-evaluations of 1234 things"]
    ids = [tokenizer.encode(t).tolist() for t in texts]
    for text, found in zip(texts, ids, strict=True):
        assert sum(tokenizer.scores[i] for i in found) == pytest.approx(best_sum(tokenizer, " " + text))
    assert sum(map(len, ids)) == pytest.approx(sum(len(own.encode(t)) for t in texts), rel=0.03)


def test_preferences_share_their_prompt(spark):
    u, a, b = ("user", "hi <|end|>"), ("assistant", "yes"), ("assistant", "no")
    rows = [(1, [u, a], [u, b]), (2, [u, a], [u, a]), (3, [u], [u, a]), (4, None, [a]), (5, [(None, None), a], [(None, None), b])]
    turns = "array<struct<role:string,text:string>>"
    found = preference_format.format_preferences(spark.createDataFrame(rows, f"id long, chosen {turns}, rejected {turns}")).orderBy("id").collect()
    assert [r["shared_turns"] for r in found] == [1, 2, 1, 0, 1]
    assert found[0]["prompt"] == "<|user|>\nhi < |end|><|end|>\n"
    assert [tuple(s) for s in found[0]["rejected_segments"]] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert [len(r["chosen_segments"]) for r in found] == [2, 0, 0, 0, 2]


def test_personal_data_matches_plain_patterns(spark):
    """Addresses and numbers here are invented."""
    luhn = lambda d: sum(v * 2 - 9 * (v > 4) if i % 2 else v for i, v in enumerate(map(int, reversed(d)))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    rng = random.Random(3)
    bits = ["a", "b@", "@", ".", "..", "1", "0", "255", "4111 1111 1111 1111", "+", "-", " ", "(", "_", "é", "😀", "x.y", "\n", "+1 (741) 555-3069", "me@x.co.", "1.2.3.4"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(1500)] + [None, "", "1" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        text = texts[row["doc_id"]] or ""
        assert [tuple(s) for s in row["checked"]] == [(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])]
    hidden = docs.limit(0).unionByName(spark.createDataFrame([(1, "to me@x.co now")], docs.schema))
    assert hidden.select(personal_data.redact(F.col("text"), personal_data.checked_spans(F.col("text")))).first()[0] == "to [email] now"


def test_phone_numbers_in_national_form_are_selected(spark):
    """Numbers and tokens here are invented."""
    rng = random.Random(6)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"{' '.join(prose(i, 6))} +1 {number()} {' '.join(prose(i + 500, 4))} token ab{rng.randint(10**8, 10**9)}cd end" for i in range(300)]
    texts += ["please ring (741) 555-3069 today", "token ab123456789cd end", "on 2024-05-17 we met"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id >= 300").orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["selected"]] for r in found] == [[("other", 12, 26)], [], []]


def test_selection_learns_from_all_proposals(spark):
    """Numbers and tokens here are invented. Phone numbers come late in hash order, so the first 20,000 proposals hold none."""
    number = F.format_string("%09d", F.col("id"))
    value = lambda phone: F.concat(F.lit("+1 "), number) if phone else number
    part = lambda phone: spark.range(50_000).select(value(phone).alias("value"), F.lit("ring " if phone else "token ab").alias("before"), F.lit(" now" if phone else "cd").alias("after"), F.lit(phone).alias("phone"))
    late = F.xxhash64("value", "before", "after") > 0
    span = [F.lit(0).alias("start"), F.length("value").alias("end"), "value"]
    checked = F.array(F.struct(F.lit("phone").alias("kind"), *span))
    found = part(True).union(part(False)).where(late == F.col("phone")).select(
        F.when(F.col("phone"), checked).otherwise(F.filter(checked, lambda s: F.lit(False))).alias("checked"), F.array(F.struct(*span, "before", "after")).alias("proposed"))
    condition = personal_data.fit_selection(found)
    assert condition is not None
    assert found.select(F.explode("proposed").alias("c"), F.size("checked").alias("n")).where(F.expr(condition) != (F.col("n") > 0)).isEmpty()


def test_lines_of_a_crowded_key_are_all_compared(spark):
    """Many variants of one line share a key; each pair of them has a near copy only in the other."""
    common, rows = " ".join(prose(7, 12)), []
    for i in range(30):
        own = " ".join(prose(500 + i, 12))
        rows += [(i, f"{common} {own}", "a"), (59 - i, f"{common} {own[:-2]}zz", "a")]
    found = {r["doc_id"]: r["lines_removed"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: int(i >= 30) for i in range(60)}


def test_word_tables_stay_small(monkeypatch):
    """Each worker keeps these tables for good, also beside the next operator."""
    monkeypatch.setattr(words.powers, "held", (np.zeros(0, np.uint64),) * 2)
    words.powers(100)
    assert sum(table.nbytes for table in words.powers.held) < 32 << 20


def test_lines_of_one_group_are_not_compared_again(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (3, 7), (5, 6)], "a long, b long")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)], "id long, component long")
    assert {tuple(r) for r in line_dedup.between_groups(pairs, groups).collect()} == {(3, 4), (3, 7), (5, 6)}
