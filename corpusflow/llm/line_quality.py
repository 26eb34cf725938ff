"""Document quality from its lines: a linear-chain conditional random field.

Every line with a word has a few measures: its length, its shares of capitals, digits, symbols and
punctuation, words that repeat the word before, and whether it repeats an earlier line.  The field
sees these for the line and for both its neighbours, and learns besides how good and bad lines
follow each other.  Forward and backward sums give the probability that each line is good, with all
other lines considered, and a document's score is their mean, weighted by length.

The field is fitted on a bounded sample of labelled documents, in which every line takes its
document's label.  Scoring reads each text once, in tasks that hold one slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import words as W
from corpusflow.sources.tables import read_table

FIT_DOCUMENTS = 4000  # labelled documents to fit on, the first by hash of their id
FIT_LINES = 1000  # longer documents are left out of the fit
MEASURES = 8

_CLASSES = np.zeros((4, 256), np.int64)
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!#$%&*+/<=>@[\\]^_`{|}~", b".,;:?'\"()-")):
    _CLASSES[_row, list(_bytes)] = 1


@dataclass
class LineModel:
    """Scaling of the measures, weight of each feature, and log weight of staying bad or good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures and length in bytes of every line that holds a word, and the number of such lines per text."""
    split = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    lines = split.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    hashes, words = W.word_hashes(lines)
    bounds = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    size = np.diff(bounds)
    shares = [np.diff(np.concatenate([[0], np.cumsum(table[data])])[bounds]) / np.maximum(size, 1) for table in _CLASSES]
    line = np.repeat(np.arange(len(words)), words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(words) - words, words)
    content = W.per_row(np.add, W.mix(hashes + place.astype(np.uint64)), words) + W.mix(row.astype(np.uint64) + np.uint64(1))
    seen = np.ones(len(words), bool)
    seen[np.unique(content, return_index=True)[1]] = False
    measures = np.stack([np.log1p(words), np.log1p(size / np.maximum(words, 1)), *shares, np.bincount(line, again, len(words)) / np.maximum(words, 1), seen], axis=1)
    full = words > 0
    return measures[full].astype(np.float32), size[full], np.bincount(row[full], minlength=len(texts))


def _features(measures: np.ndarray, counts: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scaled measures of each line, the one before and the one after (zeros at the ends), and a constant."""
    own = (measures - mean) / scale
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)[counts > 0]
    before[ends - counts[counts > 0]] = 0
    after[ends - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), own.dtype)], axis=1)


def marginals(odds: np.ndarray, counts: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of steps from bad to bad and good to good.

    ``odds`` are the lines' own log odds, end to end, and ``counts`` the lines per text.  Texts
    advance together, longest first, and values are scaled to sum to one at every step.
    """
    order = np.argsort(-counts, kind="stable")
    firsts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes.max(initial=0) + 1))
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own = np.stack([1 - good, good], axis=1)
    turn = np.ones((2, 2))
    np.fill_diagonal(turn, np.exp(stay))
    ahead = own.copy()
    for t in range(1, len(active)):
        at = firsts[: active[t]] + t
        now = (ahead[at - 1] @ turn) * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    back, steps = np.ones_like(own), np.zeros(2)
    for t in range(len(active) - 1, 0, -1):
        at = firsts[: active[t]] + t
        later = own[at] * back[at]
        pairs = ahead[at - 1, :, None] * turn * later[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        steps += pairs.sum(axis=0).diagonal()
        now = later @ turn.T
        back[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(axis=1), steps


def fit(measures: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """The field with the greatest likelihood, by gradient steps of adapted size (Adam).

    ``labels`` holds a 0 or 1 per text.  Without lines all weights are 0.
    """
    mean, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-3
    x, y = _features(measures, counts, mean, scale), np.repeat(labels, counts).astype(float)
    steps = np.array([(np.maximum(counts - 1, 0) * (labels == k)).sum() for k in (0, 1)], float)
    values = np.zeros(x.shape[1] + 2)
    slope, spread = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, rounds + 1):
        good, expected = marginals(x @ values[:-2], counts, values[-2:])
        gradient = np.concatenate([(y - good) @ x, steps - expected]) / len(y) - decay * values
        slope, spread = 0.9 * slope + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        values = values + rate * (slope / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return LineModel(mean, scale, values[:-2], values[-2:])


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in W.slices(batch.column(0)):
            measures, _, counts = line_measures(batch.column(0).slice(first, last - first))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), pa.array(counts), W.binary_rows(measures.ravel(), counts * MEASURES)], ["label", "lines", "measures"])


def learn_lines(documents: DataFrame, labels: DataFrame, label: str = "quality") -> LineModel:
    """Fits the field on at most FIT_DOCUMENTS labelled documents of at most FIT_LINES lines."""
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(FIT_DOCUMENTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.select("text", "label").mapInArrow(_measured, "label int, lines long, measures binary").where(F.col("lines").between(1, FIT_LINES)).toArrow()
    if not len(rows):
        return LineModel(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(3 * MEASURES + 1), np.zeros(2))
    measures = np.frombuffer(b"".join(rows.column("measures").to_pylist()), np.float32).reshape(-1, MEASURES)
    return fit(measures, rows.column("lines").to_numpy(), rows.column("label").to_numpy())


def _scored(model: LineModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in W.slices(batch.column(1)):
                measures, size, counts = line_measures(batch.column(1).slice(first, last - first))
                good, _ = marginals(_features(measures, counts, model.mean, model.scale) @ model.weights, counts, model.stay)
                row = np.repeat(np.arange(len(counts)), counts)
                total = np.bincount(row, good * size, len(counts)) / np.maximum(np.bincount(row, size, len(counts)), 1)
                bad = np.flatnonzero(good < 0.5)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row[bad], minlength=len(counts)))]).astype(np.int32)
                numbers = bad - (np.cumsum(counts) - counts)[row[bad]] + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers)), pa.array(np.clip(total, 0, 1))],
                    ["doc_id", "n_lines", "bad_lines", "score"],
                )

    return score


def scored_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """Lines and score of every document under a fitted field.

    Returns one row per input row: ``doc_id``, ``n_lines`` (lines with a word), ``bad_lines`` (their
    numbers among those, from 1, where bad is likelier) and ``score`` from 0 to 1.  A null, empty or
    blank text has no lines and scores 0.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_scored(model), f"doc_id {kind}, n_lines long, bad_lines array<long>, score double")


def document_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1 good,
    0 bad); other columns are ignored.  ``predicted`` is 1 from a score of ``threshold`` on.
    Repeated rows get equal results.  Without labels every text with a word scores 0.5.
    """
    model = learn_lines(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return scored_documents(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "n_lines", F.size("bad_lines").cast("long").alias("n_bad_lines")
    )


def corpus_line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the ``documents`` table by its ``labels``."""
    return document_quality(read_table(spark, tables, "documents", "doc_id", "text"), read_table(spark, tables, "labels", "doc_id", "quality"))
