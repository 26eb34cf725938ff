"""Periodic runs: stretches of words that repeat with a fixed period, two times or more.

The method is a dictionary of basic factors.  Every stretch of 1, 2, 4, 8, ... words gets a number,
equal for equal stretches of the same text.  A run of period q repeats its stretches of L words, L
the largest power of two up to q, at a distance of q, which is below 2 L.  The occurrences of such a
stretch within that reach form arithmetic progressions, and it is enough to look from the first of
each: their distances propose periods.  A proposal is extended both ways by comparing stretch
numbers, from long ones to single words, and each run counts once, with its smallest period.

Work runs on slices of texts, whole texts only.  Stretches that occur once in their text are left out
of the longer levels, so ordinary prose is done after a few levels, and a text that is one long
repetition takes as many levels as its length has binary digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm import words as W

SHORTEST = 12  # words
RUNS = "array<struct<start:long,length:long,period:long>>"

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts as one array, and the number of words per text (null: none)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = _IN_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate([[False], inside[:-1]])))
    place = np.concatenate([[0], np.cumsum(inside)])
    offsets = np.append(place[starts], place[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.diff(np.searchsorted(starts, bounds))


def _number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each key, -1 for keys that occur once, and the positions of the others by key and place."""
    order = np.argsort(keys, kind="stable")
    fresh = np.diff(keys[order], prepend=-1) != 0
    group = np.cumsum(fresh) - 1
    repeated = np.bincount(group, minlength=1)[group] > 1
    numbers = np.full(len(keys), -1, np.int64)
    numbers[order[repeated]] = group[repeated]
    return numbers, order[repeated]


def _basic_factors(codes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ...: the number of the stretch at each position, and the repeated ones in order."""
    numbers, order = _number(rows * (codes.max(initial=0) + 1) + codes)
    length = 1
    while len(order):
        yield numbers, order
        second = np.full(len(numbers), -1, np.int64)
        second[: max(0, len(numbers) - length)] = numbers[length:]
        both = np.flatnonzero((numbers >= 0) & (second >= 0) & (rows == np.append(rows[length:], np.full(min(length, len(rows)), -1))))
        found, places = _number(numbers[both] * len(numbers) + second[both])
        numbers = np.full(len(numbers), -1, np.int64)
        numbers[both], order, length = found, both[places], 2 * length


def _proposals(numbers: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``length`` to below twice that, of equal stretches of ``length`` words.

    One of the two starts a progression: the one before it is over half a length away.
    """
    size = len(numbers) + 4 * length
    keys = numbers[order] * size + order
    heads = np.diff(keys, prepend=-size) > length // 2
    ahead = np.searchsorted(keys, keys[heads, None] + [length, 2 * length])
    back = np.searchsorted(keys, keys[heads, None] - [2 * length - 1, length - 1])
    found = []
    for reach in (ahead, back):
        many = reach[:, 1] - reach[:, 0]
        total = np.cumsum(many)
        other = np.arange(total[-1] if len(total) else 0) + np.repeat(reach[:, 0] - total + many, many)
        found.append((np.repeat(order[heads], many), order[other]))
    one, two = (np.concatenate(x) for x in zip(*found))
    return np.minimum(one, two), np.abs(one - two)


def _extend(levels: list[np.ndarray], one: np.ndarray, two: np.ndarray, step: int) -> np.ndarray:
    """Number of equal words from ``one`` and ``two`` on (step 1), or before them (step -1)."""
    far = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = ((x + far if step > 0 else x - far - (1 << k)) for x in (one, two))
        inside = (a >= 0) & (b < len(levels[k]))
        same = levels[k][np.where(inside, a, 0)]
        far += np.where(inside & (same >= 0) & (same == levels[k][np.where(inside, b, 0)]), 1 << k, 0)
    return far


def find_runs(codes: np.ndarray, counts: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Runs of all rows as ``(start, length, period)``, by start and period; places count over all rows.

    ``codes`` are the word numbers of the rows, end to end, and ``counts`` the words per row.
    """
    levels, places, periods = [], [], []
    for numbers, order in _basic_factors(codes, np.repeat(np.arange(len(counts)), counts)):
        place, period = _proposals(numbers, order, 1 << len(levels))
        levels.append(numbers)
        places.append(place)
        periods.append(period)
    if not levels:
        return np.zeros((0, 3), np.int64)
    place, period = np.concatenate(places), np.concatenate(periods)
    start = place - _extend(levels, place, place + period, -1)
    end = place + period + _extend(levels, place, place + period, 1)
    long = end - start >= np.maximum(shortest, 2 * period)
    runs = np.stack([start, end - start, period], axis=1)[long]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)  # multiples of a period have the same borders
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_runs(shortest: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in W.slices(batch.column(1)):
                words, counts = split_words(batch.column(1).slice(first, last - first))
                runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), counts, shortest)
                firsts = np.cumsum(counts) - counts
                row = np.searchsorted(np.cumsum(counts), runs[:, 0], side="right")
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
                np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
                keep = np.cumsum(cover)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[np.append(firsts, len(words))].astype(np.int32)
                kept = pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(keep)))
                found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - firsts[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
                per_row = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(counts), pa.ListArray.from_arrays(pa.array(per_row), found), pc.binary_join(kept, " ")],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return search


def periodic_runs(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Runs of every text, and the text with each run cut to its first period.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A run has at least
    ``shortest`` words and two periods and can't be extended by a neighbouring word; words are equal
    if all their characters are.  Returns one row per input row: ``doc_id``, ``n_words``, ``runs``
    (word number from 0, length and smallest period in words; by start, then period) and
    ``collapsed``, the words that stay, joined by single spaces.  A null, empty or blank text has no
    runs and an empty ``collapsed``.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_text_runs(shortest), f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """One line per text: number of runs, the longest one and digests of all runs and of the collapsed text.

    Of runs of the greatest length the first counts, then the one of the smaller period;
    ``exponent_milli`` is its length in thousandths of its period.  All four are null without a run.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rows = periodic_runs(documents).withColumn("n_runs", F.size("runs").cast("long")).withColumn("top", F.when(F.col("n_runs") > 0, longest))
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("top.s").alias("start"),
        (-F.col("top.l")).alias("length"),
        F.col("top.p").alias("period"),
        F.floor(-1000 * F.col("top.l") / F.col("top.p")).alias("exponent_milli"),
        F.sha2(F.when(F.col("n_runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
