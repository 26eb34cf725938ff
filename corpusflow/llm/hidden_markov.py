"""Hidden Markov language model: exact sequence likelihoods of whole texts.

The model's hidden states emit symbols: a frequent word is a symbol of its own, every other
word belongs to the symbol of its last two bytes, and a text ends with the end symbol.  Given
its symbol, a word has its share of the symbol's unigram probability.  So

    log P(text) = unigram score + sum over tokens of log P(symbol | symbols before) / P(symbol)

and only the second part needs the states.  Baum-Welch counts come from every training text:
each task adds up its expected transitions and emissions, and a grouping adds up the tasks'.
The scaled forward recursion then sums over all state paths.

Memory is bounded: tasks hold the ``FREQUENT`` commonest words and a states-by-symbols table,
whatever the corpus size.  Counts of all other words, which grow with the corpus, meet the
texts that use them in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import words as W
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

FREQUENT = 1 << 17
OWN_SYMBOL = 4000
ENDINGS = 1024
SYMBOLS = OWN_SYMBOL + ENDINGS + 1
END = SYMBOLS - 1
STATES = 8
SEGMENT = 128


@dataclass
class Vocabulary:
    """The commonest words, ordered by hash, and totals over all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    tokens: int
    distinct: int
    texts: int
    shares: np.ndarray  # unigram probability of each symbol

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word among the commonest, and whether it is one of them."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def symbols(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, found = self.find(hashes)
        rank = np.where(found, self.ranks[at] if len(self.ranks) else 0, OWN_SYMBOL)
        return np.where(rank < OWN_SYMBOL, rank, OWN_SYMBOL + endings).astype(np.uint16)


@dataclass
class Model:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbols x states


def is_held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that training leaves out; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in W.slices(batch.column(0)):
            hashes, endings, _ = W.word_hashes_and_endings(batch.column(0).slice(first, last - first))
            found, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(counts)], ["word", "ending", "n"])


def learn_vocabulary(training: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary's bounded part, and the table ``(word, ending, n)`` of all word counts."""
    counts = training.select("text").mapInArrow(_count_words, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word-counts")
    texts = training.count()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    hashes, n, ending = (top.column(c).to_numpy() for c in ("word", "n", "ending"))
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow().to_pylist()
    tokens, distinct = sum(r["n"] for r in by_ending) + texts, sum(r["v"] for r in by_ending) + (texts > 0)
    mass = np.full(SYMBOLS, 0.0)
    mass[OWN_SYMBOL:END] = 1 / ENDINGS  # words never seen
    for r in by_ending:
        mass[OWN_SYMBOL + r["ending"]] += r["n"] + r["v"]
    own = slice(0, OWN_SYMBOL)
    np.subtract.at(mass, OWN_SYMBOL + ending[own], n[own] + 1)
    mass[: len(n[own])] = n[own] + 1
    mass[END] = texts + 1
    order = np.argsort(hashes.view(np.uint64))
    shares = np.maximum(mass, 1e-3) / (tokens + distinct + 1)
    return Vocabulary(hashes.view(np.uint64)[order], n[order], order, tokens, distinct, texts, shares), counts


def _encode(vocabulary: Vocabulary):
    """One row per batch: the symbols of its texts, end to end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in W.slices(batch.column(0)):
                hashes, endings, counts = W.word_hashes_and_endings(batch.column(0).slice(first, last - first))
                symbols = np.insert(vocabulary.symbols(hashes, endings), np.cumsum(counts), END)
                yield pa.RecordBatch.from_arrays([pa.array([symbols.tobytes()], pa.binary())], ["symbols"])

    return encode


def _segments(symbols: np.ndarray) -> np.ndarray:
    """Symbols in rows of SEGMENT, texts one after the other, filled up with end symbols."""
    return np.concatenate([symbols, np.full(-len(symbols) % SEGMENT, END, symbols.dtype)]).reshape(-1, SEGMENT)


def _expect(model: Model):
    """Expected starts, transitions and emissions of a task's texts, as (cell, amount) rows."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.start)
        starts, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((SYMBOLS, k))
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen = _segments(np.frombuffer(value, np.uint16))
                rows, steps = seen.shape
                b = model.emits.astype(np.float32)[seen]
                a = np.empty_like(b)
                now = np.broadcast_to(model.start, (rows, k)) * b[:, 0]
                turn = model.moves.astype(np.float32)
                for t in range(steps):
                    if t:
                        now = (a[:, t - 1] @ turn) * b[:, t]
                    a[:, t] = now / now.sum(axis=1, keepdims=True)
                back = np.ones((rows, k), np.float32)
                for t in range(steps - 1, -1, -1):
                    state = a[:, t] * back
                    state /= state.sum(axis=1, keepdims=True)
                    ahead = b[:, t] * back
                    if t:
                        next_back = ahead @ turn.T
                        scale = (a[:, t - 1] * next_back).sum(axis=1, keepdims=True)
                        moves += model.moves * ((a[:, t - 1] / scale).T @ ahead)
                        back = next_back / next_back.max(axis=1, keepdims=True)
                    b[:, t] = state
                starts += b[:, 0].sum(axis=0)
                for s in range(k):
                    emits[:, s] += np.bincount(seen.ravel(), b[:, :, s].ravel(), SYMBOLS)
        cells = np.concatenate([starts, moves.ravel(), emits.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)], ["cell", "amount"])

    return expect


def learn_states(symbols: DataFrame, shares: np.ndarray, rounds: int, seed: int = 7) -> Model:
    """Baum-Welch over all rows of ``symbols``, from slightly disturbed unigram emissions."""
    k, chance = STATES, np.random.default_rng(seed)
    emits = shares[:, None] * chance.uniform(0.5, 1.5, (SYMBOLS, k))
    moves = np.full((k, k), 0.1 / (k - 1))
    np.fill_diagonal(moves, 0.9)
    model = Model(np.full(k, 1 / k), moves, emits / emits.sum(axis=0))
    for _ in range(rounds):
        rows = symbols.mapInArrow(_expect(model), "cell int, amount double").groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
        cells = np.zeros(k + k * k + SYMBOLS * k)
        cells[rows.column("cell").to_numpy()] = rows.column("amount").to_numpy()
        start, moves, emits = cells[:k] + 1, cells[k : k + k * k].reshape(k, k) + 1, cells[k + k * k :].reshape(SYMBOLS, k)
        emits = emits + 100 * shares[:, None]
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def forward_scores(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of each symbol sequence, summed over all state paths.

    Sequences advance together, longest first; probabilities are scaled to sum to one at
    every step, and the logarithms of the scales add up to the result.
    """
    order = np.argsort(-lengths, kind="stable")
    firsts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1)) if len(sizes) else []
    total, now = np.zeros(len(sizes)), None
    for t, n in enumerate(active):
        b = model.emits[symbols[firsts[:n] + t]]
        now = model.start * b if now is None else (now[:n] @ model.moves) * b
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


def _score(vocabulary: Vocabulary, model: Model):
    """Per text: token count, the score of its common words, the states' gain, and its other words."""
    smooth = np.log10(vocabulary.tokens + vocabulary.distinct + 1)
    logs = np.log10(vocabulary.counts + 1.0)
    base = np.log10(vocabulary.shares)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, symbols, found = [], [], []
            for first, last in W.slices(batch.column(1)):
                hashes, endings, counts = W.word_hashes_and_endings(batch.column(1).slice(first, last - first))
                symbols.append(np.insert(vocabulary.symbols(hashes, endings), np.cumsum(counts), END))
                at, common = vocabulary.find(hashes)
                row = np.repeat(np.arange(len(counts)), counts)
                known = np.bincount(row[common], minlength=len(counts)) + (vocabulary.texts > 0)
                total = np.bincount(row[common], logs[at[common]] if len(logs) else None, len(counts)) + np.log10(vocabulary.texts + 1) - (counts + 1) * smooth
                rare = W.binary_rows(hashes[~common], np.bincount(row[~common], minlength=len(counts)))
                offsets = np.frombuffer(rare.buffers()[1], np.int64) // 8
                found.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes[~common].view(np.int64))))
                held.append((counts + 1, known, total))
            if not held:
                continue
            tokens, known, total = (np.concatenate(x) for x in zip(*held))
            stream = np.concatenate(symbols)
            gain = forward_scores(model, stream, tokens) - np.add.reduceat(base[stream], np.cumsum(tokens) - tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens), pa.array(known.astype(np.int64)), pa.array(total), pa.array(gain), pa.concat_arrays(found)],
                ["doc_id", "n_tokens", "known", "common_score", "gain", "others"],
            )

    return score


def text_likelihoods(documents: DataFrame, rounds: int = 6) -> DataFrame:
    """Log10 probability of every text under the model learned from the texts not held out.

    ``documents`` needs ``doc_id`` and ``text``; a null or blank text is just an end token.
    Repeated rows get equal results; without any training text all words are unknown.  Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram) and ``score``.
    """
    texts = documents.select("doc_id", "text")
    training = texts.where(~is_held_out(F.col("doc_id")))
    vocabulary, counts = learn_vocabulary(training)
    symbols = materialize(training.select("text").mapInArrow(_encode(vocabulary), "symbols binary"), "symbols")
    model = learn_states(symbols, vocabulary.shares, rounds)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, common_score double, gain double, others array<long>"
    scored = texts.mapInArrow(_score(vocabulary, model), schema).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "partial-scores")
    others = scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    more = others.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_score")
    )
    base = F.col("common_score") + F.coalesce("more_score", F.lit(0.0))
    return scored.drop("others").join(more, "row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )


def corpus_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihoods of all texts of the ``documents`` table."""
    return text_likelihoods(read_table(spark, tables, "documents", "doc_id", "text"))
