"""Operators on documents against brute-force versions, round trips and held-out gains."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpusflow.llm import decontamination, near_duplicates
from corpusflow.llm import packing as P
from corpusflow.llm.decontamination import benchmark_leaks, without_leaks
from corpusflow.llm.hidden_markov import Model, SYMBOLS, forward_scores, text_likelihoods
from corpusflow.llm.line_frequency import cleaned_documents, judged_documents
from corpusflow.llm.mixing import leaf_budgets, mixed_documents, mixed_selection
from corpusflow.llm.near_duplicates import _signatures, near_duplicate_groups, without_near_duplicates

from .conftest import made_up_text


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    sets = {}
    for i, t in texts:
        w = words(lower(t))
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if len({group[i] for i in (5, 30, 31)}) == 1:
            break
    got = near_duplicate_groups(documents).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got if r["doc_id"] is not None} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert {30, 31, 32, 44}.isdisjoint(r["doc_id"] for r in without_near_duplicates(documents).collect())
    assert near_duplicate_groups(nothing).count() == 0


def test_near_copies_are_found_in_a_crowd(spark, monkeypatch):
    """All texts share a passage; with few orders, a small crowd parts near copies as a large one does."""
    monkeypatch.setattr(near_duplicates, "ORDERS", 6)
    monkeypatch.setattr(near_duplicates, "REACH", 2)
    passage, rows = made_up_text(1, 163).split(), []
    for k in range(600):
        own = [f"own{k}x{j}" for j in range(25)]
        rows.append((k, " ".join(passage + own)))
        if k < 40:
            rows.append((10_000 + k, " ".join(passage + own[:11] + [f"new{k}x{j}" for j in range(14)])))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(10_000 + k, k) for k in range(40)}


def test_signatures_of_very_long_texts_differ():
    texts = pa.array([" ".join(f"{name}{k}" for k in range(600_000)) for name in "ab"])
    one, two = (np.frombuffer(b.column(4)[0].as_py(), np.uint8) for b in _signatures([pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], ["doc_id", "text"])]))
    assert (one == two).mean() < 0.1


def test_quality_measures_and_frequent_lines(spark, documents, texts, nothing):
    got = {r["doc_id"]: r for r in judged_documents(documents).collect()}
    for i, t in texts:
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        seen, inside = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7)), set()
        for k in range(len(w) - 7):
            if seen[tuple(w[k : k + 8])] > 1:
                inside.update(range(k, k + 8))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert r["base_failed"] == (len(w) < 20 or 100 * len(inside) > 30 * len(w)) and r["kept"] == (not r["base_failed"])
    notice = "this notice stands below every page of the site"
    own = [(k, f"{texts[k][1]}\n{notice.upper()}", "a") for k in range(12)]
    only = [(50 + k, "\n".join([notice] * 1 + [f"{notice} again {j}" for j in range(12)] + [f"word{k}"]), "a") for k in range(12)]
    rows = spark.createDataFrame([*own, *only, (90, f"{texts[3][1]}\n{notice}", "b")], "doc_id long, text string, source string")
    cleaned = {r["doc_id"]: r["text"] for r in cleaned_documents(rows).collect()}
    assert cleaned == {k: texts[k][1] for k in range(12)} | {90: f"{texts[3][1]}\n{notice}"}
    assert judged_documents(nothing).count() == 0


def test_short_lines_of_most_documents_are_removed(spark, texts):
    """Menu lines go; a heading that only some documents of the host share stays."""
    rows = [(k, "\n".join(["Home", *(["Summary"] if k % 9 == 0 else []), made_up_text(500 + k, 60), "All rights reserved"])) for k in range(100)]
    menus = [(200 + k, "\n".join(["Home", "All rights reserved"] * 12 + [f"page {k}"])) for k in range(3)]
    table = spark.createDataFrame(rows + menus, "doc_id long, text string").selectExpr("*", "'a' as source")
    got = {r["doc_id"]: r["text"] for r in cleaned_documents(table).collect()}
    assert got == {k: "\n".join([*(["Summary"] if k % 9 == 0 else []), made_up_text(500 + k, 60)]) for k in range(100)}


def test_leaks_are_found_reworded_and_exact(spark, documents, texts, nothing):
    item = " ".join(words(texts[20][1])[60:90])
    other = words(texts[21][1])[30:70]
    changed = " ".join("other" if k % 9 == 4 else w for k, w in enumerate(other))
    bench = spark.createDataFrame([(1, item), (2, changed), (3, None), (4, "too short"), (5, " ".join(f"never{k}" for k in range(20)))], "item_id long, text string")
    got = {r["doc_id"]: r["item_ids"] for r in benchmark_leaks(documents, bench).collect()}
    assert got[20] == [1] and got[21] == [2] and [i for i, found in got.items() if found] == [20, 21]
    assert without_leaks(documents, bench).count() == len(texts) - 2
    assert benchmark_leaks(nothing, bench).count() == 0
    assert benchmark_leaks(documents, bench.where("false")).where("kept").count() == len(texts)


def test_likelihoods(documents, texts, nothing):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*words(lower(t)), None]
    c = Counter(w for i, t in texts if not held(i) for w in tokens(t))
    n, v = sum(c.values()), len(c)
    for r, t in zip(sorted(text_likelihoods(documents, rounds=2).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"])), [t for i, t in sorted(texts, key=lambda x: (x[0] is None, x[0]))]):
        base = sum(math.log10((c[w] + 1) / (n + v + 1)) for w in tokens(t))
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held(r["doc_id"]), len(tokens(t)), sum(c[w] > 0 for w in tokens(t)), n)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and math.isfinite(r["score"])
    assert text_likelihoods(nothing, rounds=1).count() == 0


def test_forward_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(1)
    moves, emits, start = draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(SYMBOLS), 3).T, draw.dirichlet(np.ones(3))
    seen = np.array([4, 9, 4, 7, 7], np.uint16)

    def paths(symbols, weights):
        step = weights * emits[symbols[0]]
        return step.sum() if len(symbols) == 1 else sum(paths(symbols[1:], moves[s] * step[s]) for s in range(3))

    got = forward_scores(Model(start, moves, emits), seen, np.array([3, 2]))
    assert np.allclose(got, [math.log10(paths(seen[:3], start)), math.log10(paths(seen[3:], start))])


def test_packing_round_trip(documents, texts, nothing):
    ranks = P.read_ranks()
    encoder, pieces = P.Encoder(ranks), {}
    for row in P.packed_sequences(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks, 256).collect():
        ids, ends = np.frombuffer(row["ids"], "<u2"), row["cumulative_lengths"]
        assert len(ids) == 256 and ends[-1] <= 256
        for doc, start, a, b in zip(row["doc_ids"], row["starts"], ends, ends[1:]):
            pieces.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert np.frombuffer(row["positions"], "<u2")[a:b].tolist() == list(range(b - a))
    for i, t in texts:
        if i is not None:
            assert sum((pieces[i][k] for k in sorted(pieces[i])), []) == [*encoder.codec.encode_ordinary(t or ""), encoder.end]
    assert P.packed_sequences(nothing, ranks).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    sizes = [int(x) for x in np.random.default_rng(2).integers(1, 101, 400)]
    rooms, expected = [], []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - size)
    for members in P.best_fit(sizes, 100):
        expected.append(100 - sum(sizes[m] for m in members))
    assert sorted(expected) == sorted(rooms)


def test_budgets_go_to_siblings_before_other_branches(spark, documents, texts, nothing):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 10, 1), ("a", "en", "s2", 100, 1), ("a", "de", "s1", 100, 1), ("b", "en", "s1", 210, 1)],
        "domain string, lang string, source string, words long, texts long",
    )
    got = {(r["domain"], r["lang"], r["source"]): r["budget"] for r in leaf_budgets(leaves, {}, 0.5, 1).collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {("a", "en", "s1"): 10, ("a", "en", "s2"): 42.5, ("a", "de", "s1"): 52.5, ("b", "en", "s1"): 105}
    taken = mixed_selection(documents, most_epochs=3)
    assert taken.agg(F.min("copies") >= 1, F.max("copies") <= 3).first()[:] == (True, True)
    assert taken.agg(F.sum(F.col("n_words") * F.col("copies"))).first()[0] <= sum(len(words(t)) for _, t in texts)
    assert mixed_documents(documents).columns == documents.columns
    assert mixed_selection(nothing).count() == 0


def test_long_white_space_keeps_its_tokens():
    encoder = P.Encoder(P.read_ranks())
    texts = [f"one{space * n}{end}" for space in (" ", "\n", "\t \xa0", "\r\n") for n in (9_999, 10_000, 10_001) for end in ("", "two", " two", ".\n")]
    ids = [encoder.encode(t) for t in texts]
    assert [np.frombuffer(i, encoder.kind)[:-1].tolist() for i in ids] == [encoder.codec.encode_ordinary(t) for t in texts]
    for text in (" " * 2_000_000 + "x", "x" + "\n" * 2_000_000):
        assert encoder.codec.decode(np.frombuffer(encoder.encode(text), encoder.kind)[:-1].tolist()) == text


def test_a_group_of_near_copies_adds_pairs_in_proportion(spark, monkeypatch):
    """Copies of one text with a few words of their own; the pairs to confirm are those of both searches."""
    found, write = {}, near_duplicates.materialize

    def counted(df, name):
        out = write(df, name)
        if name in ("nearest-pairs", "candidate-pairs"):
            found[name] = out.where("a < b").count()
        return out

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    pairs, base = [], made_up_text(1, 200).split()
    for size in (200, 400):
        rows = [(k, " ".join([*base[: k % 190], f"own{k}", *base[k % 190 + 1 :]])) for k in range(size)]
        got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count()
        assert got == 1
        pairs.append(sum(found.values()))
    assert pairs[1] <= 2.2 * pairs[0] <= 2.2 * 30 * 200


def test_latent_space_is_fitted_on_every_text(spark, monkeypatch):
    fitted, fit = [], decontamination.latent_space
    monkeypatch.setattr(decontamination, "latent_space", lambda texts, weights: fitted.append(texts.count()) or fit(texts, weights))
    documents = spark.range(4100).selectExpr("id as doc_id", "concat('some words of document ', id) as text")
    items = spark.range(2100).selectExpr("id as item_id", "concat('a benchmark item of number ', id) as text")
    next(decontamination.find_leaks(documents, items))
    assert fitted == [4100 + 2100]
