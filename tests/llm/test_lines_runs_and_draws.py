"""Line quality, importance resampling and periodic runs against brute-force versions and held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from corpusflow.llm import target_resampling as R
from corpusflow.llm.line_quality import document_quality, is_held_out, marginals
from corpusflow.llm.periodic_runs import find_runs, periodic_runs, run_report

from .conftest import made_up_text


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# ---------------------------------------------------------------- line quality


def test_marginals_equal_a_sum_over_all_labellings():
    draw = np.random.default_rng(3)
    counts, stay = np.array([4, 0, 1, 6, 2]), np.array([0.7, -0.4])
    odds = draw.normal(size=counts.sum())
    good, steps = marginals(odds, counts, stay)
    want, moves, at = [], np.zeros(2), 0
    for n in counts[counts > 0]:
        total, each, pairs = 0.0, np.zeros(n), np.zeros(2)
        for labels in itertools.product((0, 1), repeat=int(n)):
            kept = [sum(a == b == k for a, b in zip(labels, labels[1:])) for k in (0, 1)]
            weight = math.exp(np.dot(labels, odds[at : at + n]) + np.dot(kept, stay))
            total, each, pairs = total + weight, each + weight * np.array(labels), pairs + weight * np.array(kept)
        want.extend(each / total)
        moves += pairs / total
        at += n
    assert np.allclose(good, want) and np.allclose(steps, moves)


def test_held_out_documents_are_told_apart(spark, documents, nothing):
    """Prose against made-up menus, shouting and repetition; some documents mix lines of both kinds."""
    rows, marks, draw = [], [], random.Random(1)
    for k in range(240):
        prose = made_up_text(k, draw.randint(15, 90))
        junk = [" | ".join(prose.split()), prose.upper().replace(" ", "!! "), " ".join(w for w in prose.split() for _ in range(6))][k % 3]
        good = k % 4 > 0
        rows.append((k, f"{prose}\n{prose[:40]}" if good else f"{prose[:30]}\n{junk}"))
        marks.append((k, int(good), "en"))
    labels = spark.createDataFrame([*marks, (None, 1, "en"), (7, None, "de")], "doc_id long, quality int, text string")
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = document_quality(made, labels).collect()
    wrong = [r.doc_id for r in got if r.predicted != dict(m[:2] for m in marks)[r.doc_id]]
    assert len(got) == 240 and len(wrong) <= 5
    assert sum(r.held_out for r in got) == made.where(is_held_out(made.doc_id)).count() > 20
    odd = document_quality(documents, labels).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if r.doc_id in (40, 41, 42)} == {0.0}
    assert document_quality(nothing, labels).count() == 0
    assert {r.score for r in document_quality(made, labels.where("false")).collect()} == {0.5}


# ---------------------------------------------------------------- importance resampling


def test_crcs_equal_those_of_single_values():
    draw = random.Random(2)
    values = [bytes(draw.choices(range(256), k=draw.choice([0, 1, 2, 3, 7, 200, 256, 257, 3000]))) for _ in range(300)]
    assert R.feature_crcs(pa.array(values)).tolist() == [zlib.crc32(v) for v in values]


def test_draw_equals_brute_force(spark, documents, texts, nothing):
    target = spark.createDataFrame([(made_up_text(3, 50), 1), (None, 2), ("", 3)], "text string, doc_id int")

    def features(text):
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(w), [zlib.crc32(f.encode()) % 10_000 for f in [*w, *map(" ".join, zip(w, w[1:]))]]

    s = Counter(b for _, t in texts for b in features(t)[1])
    t = Counter(features(made_up_text(3, 50))[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for i, text in texts:
        n, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    want = [(*r[:4], k + 1 if k < 25 * len(able) // 100 else None) for k, r in enumerate(able)] + [(*r[:4], None) for r in rows if not r[4]]
    got = R.resampling_ranks(documents, target)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    drawn = R.resampled_documents(documents, target)
    assert drawn.columns == documents.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in want if r[4] and r[0] is not None}
    assert R.resampling_ranks(nothing, target).count() == 0


# ---------------------------------------------------------------- periodic runs


def runs_by_trying_all_periods(w, shortest=12):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        start = None
        for i in range(len(w) - q + 1):
            if i + q < len(w) and w[i] == w[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(shortest, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_all_periods():
    draw = random.Random(4)
    for _ in range(400):
        rows = []
        for _ in range(3):
            n, kinds, period = draw.randint(0, 130), draw.randint(1, 4), draw.randint(1, 20)
            block = [draw.randrange(kinds) for _ in range(period)]
            row = [block[k % period] for k in range(n)]
            for k in draw.sample(range(n), min(n, draw.randint(0, 3))):
                row[k] = draw.randrange(kinds)
            rows.append(row)
        want, before = [], 0
        for row in rows:
            want += [(s + before, n, q) for s, n, q in runs_by_trying_all_periods(row, 4)]
            before += len(row)
        got = find_runs(np.array(sum(rows, []), np.int64), np.array([len(r) for r in rows]), 4)
        assert [tuple(r) for r in got.tolist()] == want


def test_runs_of_texts(spark, documents, texts, nothing):
    block = made_up_text(5, 9)
    more = [(50, " ".join([block] * 5) + " end"), (51, "la " * 40_000), (52, "one " + "two  two\n" * 7 + "Two"), (53, "a b c d e f " * 2)]
    table = documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = periodic_runs(table).collect()
    assert len(got) == len(texts) + 4
    for i, text in [t for t in texts if t[0] != 45] + [more[0], more[2], more[3]]:
        w = words(text)
        runs = runs_by_trying_all_periods(w)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want = (len(w), runs, " ".join(x for k, x in enumerate(w) if k not in gone))
        assert all((r.n_words, [tuple(x) for x in r.runs], r.collapsed) == want for r in got if r.doc_id == i)
    report = {r.doc_id: r for r in run_report(table).collect()}
    assert tuple(report[51])[1:6] == (1, 0, 40_000, 1, 40_000_000)
    assert tuple(report[40])[1:6] == (0, None, None, None, None)
    assert report[53].runs_sha256 == hashlib.sha256(b"0,12,6\n").hexdigest()
    assert report[41].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(nothing).count() == 0
