"""Benchmark decontamination by latent semantic retrieval.

Passages are bags of hashed words weighted by TF-IDF.  A randomised SVD, whose products are
summed over the cluster, gives a small latent space in which a reworded passage stays close to
its source; a random sketch of equal size stands beside it for passages of rare words, which the
few leading dimensions blur.  Every stretch of every document is compared with the benchmark items of about its
length; close ones are then confirmed by the longest common subsequence of words, and by the
item's answer where the wording was changed more.

Document frequencies cover all documents.  The latent space is fitted on all documents and on
the benchmark; all documents are searched.
Documents never leave their task; a task holds the latent space and ``ITEM_BLOCK`` items, and
a larger benchmark takes several passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import words as W
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

TERMS = 1 << 14
LATENT = 32
FIT_WORDS = 32
ITEM_BLOCK = 1000
STEP = 4
LEAST_ITEM_WORDS = 5
LEAST_COSINE = 0.45
COMMON = 1.5


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(TERMS, np.int64)
    for batch in batches:
        for first, last in W.slices(batch.column(0)):
            hashes, counts = W.word_hashes(batch.column(0).slice(first, last - first))
            found += np.bincount(np.unique(np.repeat(np.arange(len(counts)) * TERMS, counts) + _terms(hashes)) % TERMS, minlength=TERMS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS, dtype=np.int32)), pa.array(found)], ["term", "texts"])


def term_weights(texts: DataFrame) -> np.ndarray:
    """Weight of every hashed term: its inverse document frequency over all texts, less ``COMMON``.

    Terms of over a fifth of all texts get next to nothing: they say little about a passage.
    """
    rows = texts.mapInArrow(_document_frequency, "term int, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    found = np.zeros(TERMS)
    found[rows.column("term").to_numpy()] = rows.column("texts").to_numpy()
    return np.maximum(np.log((texts.count() + 1) / (found + 1)) - COMMON, 0.01)


def _grid(terms: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's terms in rows of ``width``, filled up with the empty term, and rows per text."""
    rows = -(-counts // width)
    shift = (np.cumsum(rows) - rows) * width - (np.cumsum(counts) - counts)
    grid = np.full(int(rows.sum()) * width, TERMS, np.int64)
    grid[np.arange(len(terms)) + np.repeat(shift, counts)] = terms
    return grid.reshape(-1, width), rows


def _with_empty(table: np.ndarray) -> np.ndarray:
    return np.concatenate([table, np.zeros_like(table[:1])])


def _passages(column: pa.Array, vectors: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Passages of FIT_WORDS terms, the terms' normed weights, and their projections on ``vectors``."""
    vectors, weights = _with_empty(vectors), _with_empty(weights)
    for first, last in W.slices(column):
        hashes, counts = W.word_hashes(column.slice(first, last - first))
        if len(hashes):
            terms, _ = _grid(_terms(hashes), counts, FIT_WORDS)
            scaled = weights[terms] / np.sqrt((weights[terms] ** 2).sum(axis=1, keepdims=True))
            yield terms, scaled, sum(vectors[terms[:, k]] * scaled[:, k, None] for k in range(FIT_WORDS))


def _row_block(rows: np.ndarray) -> pa.RecordBatch:
    blocks = rows.reshape(64, -1)
    return pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "sums"])


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.float64) for x in table.column("sums").to_pylist())
    return pa.table({"block": table.column("block").slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})


def _add_up(texts: DataFrame, partial) -> np.ndarray:
    """Element-wise sum of the arrays that ``partial`` makes of each task's texts."""
    schema = "block int, sums binary"
    rows = texts.mapInArrow(partial, schema).groupBy("block").applyInArrow(_summed, schema).toArrow().sort_by("block")
    return np.concatenate([np.frombuffer(x, np.float64) for x in rows.column("sums").to_pylist()])


def latent_space(texts: DataFrame, weights: np.ndarray, seed: int = 11) -> np.ndarray:
    """Projection of weighted terms on the latent space and on a random sketch, terms x 2 LATENT.

    The first columns are the leading right singular vectors of the passages' TF-IDF matrix, each divided
    by its singular value, so that no single topic or language decides what is close.
    """
    width = LATENT + 16
    probe = np.random.default_rng(seed).standard_normal((TERMS, width))

    def reach(vectors: np.ndarray):
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((TERMS, width))
            for batch in batches:
                for terms, scaled, projected in _passages(batch.column(0), vectors, weights):
                    for k in range(width):
                        total[:, k] += np.bincount(terms.ravel(), (scaled * projected[:, k, None]).ravel(), TERMS + 1)[:TERMS]
            yield _row_block(total)

        return partial

    def square(vectors: np.ndarray):
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for batch in batches:
                for *_, projected in _passages(batch.column(0), vectors, weights):
                    total += projected.T @ projected
            yield _row_block(total)

        return partial

    probe = np.linalg.qr(_add_up(texts, reach(probe)).reshape(TERMS, width))[0]
    values, turn = np.linalg.eigh(_add_up(texts, square(probe)).reshape(width, width))
    values, turn = values[::-1][:LATENT], turn[:, ::-1][:, :LATENT]
    latent = (probe @ turn) / np.sqrt(np.maximum(values, 1e-3 * max(values[0], 1e-9)))
    sketch = np.random.default_rng(seed + 1).choice([-1.0, 1.0], (TERMS, LATENT))
    return weights[:, None] * np.concatenate([latent, sketch], axis=1)


def _directions(sums: np.ndarray) -> np.ndarray:
    """Both halves of every row at length 1/sqrt(2), so that products are mean cosines."""
    halves = sums.reshape(len(sums), 2, LATENT)
    norms = np.sqrt(2 * np.einsum("ijk,ijk->ij", halves, halves))
    return (halves / np.maximum(norms, 1e-9)[:, :, None]).reshape(len(sums), -1)


@dataclass
class Item:
    """A benchmark item's words, as bit masks for the subsequence check, and its answer's length."""

    item_id: int
    masks: dict[int, int]
    size: int
    answer: int


def common_subsequence(item: Item, words: list[int]) -> int:
    """Bit ``k`` is set if word ``k`` of the item is in a longest common subsequence with ``words``."""
    full = (1 << item.size) - 1
    row = full
    for word in words:
        hit = row & item.masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return full & ~row


def is_leak(item: Item, words: list[int]) -> bool:
    """Whether ``words`` hold three quarters of the item in order, or half of it and its answer."""
    matched = common_subsequence(item, words)
    if 4 * matched.bit_count() >= 3 * item.size:
        return True
    answer = matched >> (item.size - item.answer)
    return 2 * matched.bit_count() >= item.size and 10 * answer.bit_count() >= 9 * item.answer


@dataclass
class Searched:
    """Items of one window length: their latent directions and which telling words each has."""

    length: int
    items: list[Item]
    directions: np.ndarray
    telling: np.ndarray  # items x words of the vocabulary, the last column being any other word


def _window(size: int) -> int:
    """The window length nearest to ``size``: 2 or 3 times a power of two, 16 or more."""
    return min((k * 2**e for e in range(3, 40) for k in (2, 3)), key=lambda length: abs(np.log(length / size)))


def _prepared(rows: list, space: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[Searched]]:
    """The items' telling words, and the items grouped by the length of window that suits them."""
    groups: dict[int, list[tuple[Item, np.ndarray]]] = {}
    hashes, counts = W.word_hashes(pa.array([r["text"] for r in rows], pa.string()))
    ends = np.cumsum(counts)
    for row, first, last in zip(rows, ends - counts, ends):
        size = int(last - first)
        if size < LEAST_ITEM_WORDS:
            continue
        own, masks = hashes[first:last], {}
        for k, word in enumerate(own.tolist()):
            masks[word] = masks.get(word, 0) | 1 << k
        answer = row["answer"] or re.split(r"[.?!]", row["text"].rstrip(" .?!\n"))[-1]
        item = Item(row["item_id"], masks, size, min(size, max(1, len(answer.split()))))
        groups.setdefault(_window(size), []).append((item, own))
    words = np.unique(hashes)
    words, out = words[weights[_terms(words)] > 0.01], []
    for length, members in groups.items():
        directions = _directions(np.array([space[_terms(own)].sum(axis=0) for _, own in members]))
        telling = np.array([np.append(np.isin(words, own), False) for _, own in members])
        out.append(Searched(length, [item for item, _ in members], directions.astype(np.float32), telling))
    return words, out


def _close(blocks: np.ndarray, searched: Searched) -> tuple[np.ndarray, np.ndarray]:
    """First block and item number of every window that points in about an item's direction."""

    def ahead(rows: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([rows[by:], np.zeros_like(rows[:by])])

    wide, windows, power, span = searched.length // STEP, np.zeros_like(blocks), blocks, 1
    while span <= wide:
        if wide & span:
            windows = power + ahead(windows, span)
        power, span = power + ahead(power, span), 2 * span
    stride = wide // 4
    found = np.flatnonzero(_directions(windows[::stride]) @ searched.directions.T >= LEAST_COSINE)
    return found // len(searched.items) * stride, found % len(searched.items)


def _leaks(column: pa.Array, vocabulary: np.ndarray, groups: list[Searched], space: np.ndarray) -> list[set]:
    """Ids of the items that each text holds."""
    hashes, counts = W.word_hashes(column)
    leaks: list[set] = [set() for _ in counts]
    if not len(hashes):
        return leaks
    grid, rows = _grid(_terms(hashes), counts, STEP)
    blocks = sum(space[grid[:, k]] for k in range(STEP))
    starts, text_of = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), rows)
    first_row = np.cumsum(rows) - rows
    known = np.searchsorted(vocabulary, hashes)
    known[np.append(vocabulary, np.uint64(0))[known] != hashes] = len(vocabulary)
    for group in groups:
        block, item = _close(blocks, group)
        text = text_of[block]
        word = starts[text] + (block - first_row[text]) * STEP
        low = np.maximum(word - group.length // 2, starts[text])
        high = np.minimum(word + group.length + group.length // 2, starts[text] + counts[text])
        for k in range(0, len(item), 1 << 14):
            part = slice(k, k + (1 << 14))
            region = low[part, None] + np.arange(2 * group.length)
            inside = region < high[part, None]
            told = (group.telling[item[part, None], known[np.minimum(region, len(hashes) - 1)]] & inside).sum(axis=1)
            for at in (np.flatnonzero(2 * told >= group.telling[item[part]].sum(axis=1)) + k).tolist():
                member, found = group.items[item[at]], leaks[text[at]]
                if member.item_id not in found and is_leak(member, hashes[low[at] : high[at]].tolist()):
                    found.add(member.item_id)
    return leaks


def _search(vocabulary: np.ndarray, groups: list[Searched], space: np.ndarray):
    space = _with_empty(space).astype(np.float32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in W.slices(batch.column(1), W.SLICE_BYTES // 4):
                leaks = _leaks(batch.column(1).slice(first, last - first), vocabulary, groups, space)
                ids = pa.array([sorted(x) for x in leaks], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), ids], ["doc_id", "item_ids"])

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> Iterator[DataFrame]:
    """For every block of benchmark items, ``(doc_id, item_ids)`` of all documents.

    ``benchmark`` needs ``item_id`` and ``text``, and may have ``answer``; without it an item's last
    sentence is its answer.  Items of fewer than five words, or null, are not searched for.
    """
    documents = documents.select("doc_id", F.lower("text").alias("text"))
    texts = documents.select("text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text"), answer.cast("string").alias("answer"))
    weights = term_weights(texts)
    space = latent_space(texts.union(items.select("text")), weights)
    rows = items.toLocalIterator()
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_ids array<long>"
    while True:
        block = list(islice(rows, ITEM_BLOCK))
        yield documents.mapInArrow(_search(*_prepared(block, space, weights), space), schema)
        if len(block) < ITEM_BLOCK:
            return


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``kept`` (false if it holds an item) and the ``item_ids`` it holds.

    A null or empty text holds nothing; an empty benchmark leaves all documents.
    """
    blocks = list(find_leaks(documents, benchmark))
    found = blocks[0]
    if len(blocks) > 1:
        for block in blocks[1:]:
            found = found.union(block)
        found = found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"))
    return found.select("doc_id", (F.size("item_ids") == 0).alias("kept"), "item_ids")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; same columns."""
    leaks = materialize(benchmark_leaks(documents, benchmark).where(~F.col("kept")).select("doc_id"), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)


def corpus_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of the ``documents`` table that hold items of the ``benchmark`` table."""
    return benchmark_leaks(read_table(spark, tables, "documents", "doc_id", "text"), read_table(spark, tables, "benchmark"))
