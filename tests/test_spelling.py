"""Spelling suggestions against a comparison of all words with each other."""

from __future__ import annotations

import random

from corpusflow.plans import spelling as S

from conftest import rows


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_comparing_all(words: dict[str, int], most: int = 5) -> list[tuple]:
    out, letters = [], {w: sum({1 << ord(c) % 999 for c in w}) for w in words}
    for w, n in words.items():
        own = letters[w]
        # an edit changes at most two of the letters that a word has
        near = [v for v, m in words.items() if m > n and (letters[v] ^ own).bit_count() <= 4 and abs(len(v) - len(w)) <= 2]
        near = [(distance(w, v), -words[v], v.encode(), v) for v in near]
        out += [(w, k + 1, v, d) for k, (d, _, _, v) in enumerate(sorted(x for x in near if x[0] <= 2)[:most])]
    return out


def test_made_up_words_of_all_lengths(spark):
    draw, words = random.Random(2), {}
    for _ in range(60):
        word = "".join(draw.choices("abcdeñ", k=draw.choice([1, 1, 2, 2, 3, 5, 15, 16, 17, 18, 19, 40, 300])))
        for _ in range(5):
            words[word] = draw.randint(1, 30)
            at = draw.randrange(len(word) + 1)
            word = (word[:at] + draw.choice(["", "a", "ж"]) + word[at + draw.randint(0, 1) :]) or "a"
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert rows(S.suggestions(table)) == rows(by_comparing_all(words))
    assert S.suggestions(table.where("false")).count() == 0


def test_words_of_the_corpus(spark, sf0001):
    from corpusflow.plans.corpus import corpus_lines

    words = {r.word: r.n for r in S.word_frequencies(corpus_lines(spark, sf0001, "file_id")).collect()}
    assert rows(S.spelling_suggestions(spark, sf0001)) == rows(by_comparing_all(words))
