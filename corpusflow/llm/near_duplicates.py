"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set holds its distinct five-word shingles.  Documents with equal sets form a
class at once; only class representatives go further.  Their signatures are sorted in
several component orders.  Rows near each other in an order share the longest prefixes, so
each row proposes the rows that follow it as candidates.  The depth adapts by itself: in a
sparse region a neighbour may share three components, in a crowd of loosely similar texts
only close ones, sharing many, end up side by side.  Every proposal is confirmed on the full
sets, and confirmed links are closed into components.

Only documents with company in some short prefix are searched closely, and twice: first each
row proposes the next one, which joins most groups, then rows further on that are still in other
components.  So a group of copies adds a few rows for each of its members, not one for each pair.
A range partition holds rows of one or more orders and is as large as any other, however common a
prefix is.

Where many texts share a long passage, others can stand between two near copies in every order.
Rows whose company goes on beyond their reach or their partition are therefore compared once
more, exactly: two sets that overlap enough share one of their rarest shingles.  Only pairs that
the first search left in different components are of interest there, so a crowd of mutual
copies adds none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import words as W
from corpusflow.operators.graph_iterative import connected_components
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

SHINGLE = 5
COMPONENTS = 64  # of 16 bits each, used for sorting
SKETCH = 640  # of 4 bits each, used only to estimate similarity
ORDERS = 24
PREFIX = 10
REACH = 24
LEAST_PREFIX = 3
BUCKETS = 1 << 18  # of shingles, to tell rare ones from common ones
HOLDERS = 1000  # rows of one shingle that a task compares with all others

_FACTORS = W.mix(np.arange(1, COMPONENTS + SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last in W.slices(texts):
        words, counts = W.word_hashes(texts.slice(first, last - first))
        values, sizes = W.distinct_per_row(*W.shingle_hashes(words, counts, SHINGLE))
        yield first, last, values, sizes


def _smallest(values: np.ndarray, sizes: np.ndarray, factors: np.ndarray, bits: int) -> np.ndarray:
    """A row per set, with ``bits`` bits of its smallest shingle under each of the shuffles ``factors``."""
    out = np.empty((len(sizes), len(factors)), np.uint16)
    for k, factor in enumerate(factors):
        # mixed first, since the minimum of a long text has only zeros in its upper bits
        out[:, k] = W.mix(W.per_row(np.minimum, values * factor, sizes)) >> np.uint64(64 - bits)
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, values, sizes in _sets(batch.column(1)):
            signature = _octets(_smallest(values, sizes, _FACTORS[:COMPONENTS], 16))
            prints = [W.per_row(np.add, W.mix(values + np.uint64(k)), sizes).view(np.int64) for k in (1, 2)]
            width = np.full(last - first, signature.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(sizes.astype(np.int64)), pa.array(prints[0]), pa.array(prints[1]), W.binary_rows(signature.ravel(), width)],
                ["doc_id", "n_shingles", "print1", "print2", "signature"],
            )


def _octets(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian 16-bit numbers as bytes, which sort alike."""
    return np.ascontiguousarray(rows, ">u2").view(np.uint8)


def _orders(depth: int):
    """Every signature once per component order: the order's number, ``depth`` components, then the sketch if there is one."""

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            signature = _matrix(batch.column(2)).view(">u2")
            sketch = [_matrix(x) for x in batch.columns[3:]]
            for order in range(ORDERS):
                picked = (order * 5 + np.arange(depth) * (2 * order + 1)) % COMPONENTS
                key = np.concatenate([_octets(np.full((n, 1), order)), _octets(signature[:, picked]), *sketch], axis=1)
                yield pa.RecordBatch.from_arrays([W.binary_rows(key.ravel(), np.full(n, key.shape[1])), *batch.columns[:2]], ["key", "id", "component"])

    return permute


def _matrix(column: pa.Array) -> np.ndarray:
    """Binary values of equal width as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _similarity(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated similarity of the sets behind pairs of whole keys, by their sketches."""
    differ = one[:, -SKETCH // 2 :] ^ two[:, -SKETCH // 2 :]
    equal = ((differ & 15) == 0).sum(axis=1) + (differ < 16).sum(axis=1)
    return (16 * equal / SKETCH - 1) / 15  # one in sixteen is equal by chance


def _neighbours(reach: int, least: float):
    """Pairs of sorted rows at most ``reach`` apart that share LEAST_PREFIX components in front, are
    in different components of the graph, and are about as similar as ``least`` or more.

    A row that may share as many with rows beyond its reach or its partition is paired with itself.
    """
    front = slice(0, 2 * LEAST_PREFIX + 2)

    def pairs(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, groups, top, seen = None, np.zeros(0, np.int64), np.zeros(0, np.int64), None, 0
        for batch in batches:
            if not len(batch):
                continue
            fresh, matrix = len(ids), _matrix(batch.column(0))
            top = matrix[0, front].copy() if top is None else top
            keys = matrix if keys is None else np.concatenate([keys, matrix])
            ids, groups = (np.concatenate([x, batch.column(k).to_numpy()]) for k, x in ((1, ids), (2, groups)))
            if seen <= reach:
                first = slice(fresh, fresh + reach + 1 - seen)
                cut = ids[first][(keys[first, front] == top).all(axis=1)]
                yield pairs(cut, cut)
            seen += len(matrix)
            for gap in range(1, reach + 2):
                start = max(0, fresh - gap)
                a, b = np.arange(start, len(ids) - gap), np.arange(start + gap, len(ids))
                near = (keys[a, front] == keys[b, front]).all(axis=1)
                a, b = a[near], b[near]
                if gap > reach:
                    cut = np.unique(ids[np.concatenate([a, b])])
                    yield pairs(cut, cut)
                    break
                apart = groups[a] != groups[b]
                a, b = a[apart], b[apart]
                if least:
                    good = _similarity(keys[a], keys[b]) >= least
                    a, b = a[good], b[good]
                yield pairs(ids[a], ids[b])
            keys, ids, groups = keys[-reach - 1 :], ids[-reach - 1 :], groups[-reach - 1 :]
        if keys is not None:
            cut = ids[(keys[:, front] == keys[-1, front]).all(axis=1)]
            yield pairs(cut, cut)

    return pair


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, values, sizes in _sets(batch.column(1)):
            sketch = _smallest(values, sizes, _FACTORS[COMPONENTS:], 4).astype(np.uint8)
            sketch = (sketch[:, ::2] << 4) | sketch[:, 1::2]
            width = np.full(last - first, sketch.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), W.binary_rows(values, sizes), W.binary_rows(sketch.ravel(), width)], ["id", "shingles", "sketch"])


def _linked(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = len(np.intersect1d(one, two, assume_unique=True))
                good.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return keep


def _sorted_neighbours(rows: DataFrame, depth: int, reach: int, least: float) -> DataFrame:
    """Pairs ``(a, b)``, a <= b, of ``rows(id, component, signature[, sketch])``, as ``_neighbours`` finds them."""
    ordered = rows.mapInArrow(_orders(depth), "key binary, id long, component long")
    return ordered.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_neighbours(reach, least), "a long, b long").distinct()


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        found += np.bincount(_bucket(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)), minlength=BUCKETS)
    used = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(BUCKETS)).astype(np.int64)


def _rarest(percent: int, counts: np.ndarray):
    """The shingles of each set, rarest first, of which any set that overlaps by ``percent`` holds
    one; ``rest`` is the number of shingles from there to the most common one."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, sizes = [np.zeros(0, np.uint64)], []
            for row in batch.column(2):
                values = np.frombuffer(row.as_buffer(), np.uint64)
                sizes.append(len(values))
                picked.append(values[np.lexsort((values, counts[_bucket(values)]))][: len(values) * (100 - percent) // 100 + 1])
            made = np.array([len(x) for x in picked[1:]], np.int64)
            place = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
            n = np.repeat(np.array(sizes, np.int64), made)
            ids, components = (np.repeat(batch.column(k).to_numpy(), made) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.concatenate(picked).view(np.int64), ids, components, n, n - place)], ["shingle", "id", "component", "n", "rest"])

    return pick


def _pairs_by_rare_shingles(crowd: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of ``crowd(id, component, shingles)`` in different components that may
    overlap by ``percent``.

    The smaller set of a pair has a shared shingle even further in front, so the passage of a crowd
    that overlaps less than wanted brings no pairs together.  Rows of a shingle with many holders are
    dealt over several tasks.
    """
    found = crowd.select("shingles").mapInArrow(_shingle_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    rare = materialize(crowd.select("id", "component", "shingles").mapInArrow(_rarest(percent, counts), "shingle long, id long, component long, n long, rest long"), "rare-shingles")
    holders = rare.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = holders.where("low < high").select("shingle", F.ceil(F.col("holders") / HOLDERS).cast("int").alias("parts"))
    rare = materialize(rare.join(shared, "shingle"), "shared-shingles")
    side = lambda name, part: rare.select("shingle", part.alias("part"), F.struct("id", "component", "n", "rest").alias(name))
    one = side("one", F.pmod(F.hash("id"), F.col("parts"))).where((100 + percent) * F.col("one.rest") >= 2 * percent * F.col("one.n"))
    two = side("two", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    enough = (100 + percent) * F.least("one.rest", "two.rest") >= percent * (F.col("one.n") + F.col("two.n"))
    met = one.join(two, ["shingle", "part"]).where((F.struct("one.n", "one.id") < F.struct("two.n", "two.id")) & (F.col("one.component") != F.col("two.component")) & enough)
    return met.select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).distinct()


def _both_ways(links: DataFrame, one: str, two: str) -> DataFrame:
    """Links ``(a, b)`` in both directions, with the ends named ``one`` and ``two``."""
    ways = [F.struct(F.col(x).alias(one), F.col(y).alias(two)) for x, y in (("a", "b"), ("b", "a"))]
    return links.select(F.explode(F.array(*ways)).alias("way")).select("way.*")


def _components(links: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id reachable from every linked document.

    Each document first moves to the smallest id among itself and its neighbours.  Links between
    documents that moved to the same place are done with, so a crowd of mutual copies leaves few
    links for the rounds that follow.
    """
    moved = _both_ways(links, "id", "other").groupBy("id").agg(F.min("other").alias("low")).select("id", F.least("id", "low").alias("low"))
    moved = materialize(moved, "smallest-neighbours")
    ends = links.join(moved.select(F.col("id").alias("a"), F.col("low").alias("one")), "a").join(moved.select(F.col("id").alias("b"), F.col("low").alias("two")), "b")
    left = ends.where("one != two").select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct()
    edges = materialize(_both_ways(left, "src", "dst"), "links-left")
    found = connected_components(edges, edges.select(F.col("src").alias("user_id")).distinct())
    return moved.join(found.withColumnRenamed("user_id", "low"), "low", "left").select("id", F.coalesce("component", "low").alias("component"))


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union or more.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` (0 for a null, empty or blank text), the smallest
    ``doc_id`` reachable over links as ``component_id`` and ``kept``, true where that is the
    document itself.  A text of fewer than five words has its whole sequence as its one shingle;
    texts without words link with nothing.  Repeated rows of a ``doc_id`` get equal results; a
    row without ``doc_id`` is kept and has no component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, print1 long, print2 long, signature binary"), "signatures"
    )
    full = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["print1", "print2", "n_shingles"]
    classes = materialize(full.groupBy(same).agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "equal-sets")
    company = _sorted_neighbours(classes.select("id", F.col("id").alias("component"), "signature"), PREFIX, 1, 0.0)
    company = materialize(company.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "with-company")
    sets = texts.withColumnRenamed("doc_id", "id").join(company, "id", "left_semi").mapInArrow(_full_sets, "id long, shingles binary, sketch binary")
    sets = materialize(sets.dropDuplicates(["id"]), "shingle-sets")
    crowd = materialize(classes.join(sets.select("id", "sketch"), "id").select("id", "signature", "sketch"), "crowd")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("two")), "b")
        return materialize(both.select("a", "b", "one", "two").mapInArrow(_linked(percent), "a long, b long"), name)

    # the estimate falls four standard deviations short of the similarity less than once in 10,000 pairs
    equal = (15 * percent / 100 + 1) / 16
    least = percent / 100 - 4 * 16 / 15 * (equal * (1 - equal) / SKETCH) ** 0.5
    nearest = _sorted_neighbours(crowd.select("id", F.col("id").alias("component"), "signature", "sketch"), COMPONENTS, 1, least)
    links = confirmed(materialize(nearest.where("a < b"), "nearest-pairs"), "nearest-links")
    known = materialize(_components(links), "known-components")
    grouped = crowd.join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "signature", "sketch")
    pairs = materialize(_sorted_neighbours(grouped, COMPONENTS, REACH, least), "candidate-pairs")
    links = links.union(confirmed(pairs.where("a < b"), "links"))
    components = materialize(_components(links), "components")
    crowd = pairs.where("a = b").select(F.col("a").alias("id")).join(components, "id", "left").join(sets, "id")
    crowd = materialize(crowd.select("id", F.coalesce("component", "id").alias("component"), "shingles"), "crowd-sets")
    missed = confirmed(_pairs_by_rare_shingles(crowd, percent), "links-in-crowds")
    if missed.limit(1).count():
        components = _components(links.union(missed))
    labels = materialize(
        classes.join(components, "id", "left").select(*same, F.coalesce("component", "id").alias("component")), "class-labels"
    )
    return signed.select("doc_id", *same).join(labels, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One document of every group: the one with the smallest ``doc_id``; same columns."""
    dropped = materialize(near_duplicate_groups(documents, percent).where(~F.col("kept")).select("doc_id"), "dropped-copies")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def corpus_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables, "documents", "doc_id", "text"))
