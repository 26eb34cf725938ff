"""Importance resampling: draw the documents that look most like a target collection.

Every text is a bag of hashed features: its words and its pairs of neighbouring words, each put
into a bucket by the CRC-32 of its bytes.  A bucket that is more common in the target texts than
in the documents has a positive gain.  A document's weight is the mean gain of its features, and
seeded Gumbel noise on top of it turns the highest scores into a weighted draw without
replacement.

The CRCs of a slice of texts are computed together: its distinct features are grouped by equal
length into matrices of bytes, and each column of a matrix takes all CRCs of the group one byte
further.  Tasks hold one slice of texts and one number per bucket.  The draw sorts only ids and
scores, over all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm import words as W
from corpusflow.session import materialize
from corpusflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST_ROW = 256  # features with more bytes are too rare to fill a matrix

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))


def _crc_table() -> np.ndarray:
    """What one byte adds to a CRC-32 (the reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def feature_crcs(features: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a binary array."""
    offsets = np.frombuffer(features.buffers()[1], np.int32)[features.offset : features.offset + len(features) + 1].astype(np.int64)
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    borders = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    out = np.zeros(len(features), np.uint32)
    for first, last in zip(borders[:-1], borders[1:]):
        group = order[first:last]
        length = int(lengths[group[0]])
        if length > LONGEST_ROW:
            out[group] = [zlib.crc32(data[offsets[k] : offsets[k + 1]]) for k in group]
            continue
        matrix = data[offsets[group] + np.arange(length)[:, None]]  # one row per byte position
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = _CRC[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
        out[group] = ~crc
    return out


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts as one binary array, and the number of words per text."""
    texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = _IN_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(inside & (border[:-1] | ~np.concatenate([[False], inside[:-1]])))
    place = np.concatenate([[0], np.cumsum(inside)])
    offsets = np.append(place[starts], place[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.diff(np.searchsorted(starts, bounds))


def _feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature in row order, and the number of words per row.

    A row of ``n`` words has ``2 n - 1`` features.
    """
    words, counts = _words(texts)
    if not len(words):
        return np.zeros(0, np.uint16), counts
    coded = words.dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    known = len(coded.dictionary)
    pairs = pa.array(code * known + np.append(code[1:], 0)).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), known)
    joined = pc.binary_join_element_wise(coded.dictionary.take(pa.array(first)), coded.dictionary.take(pa.array(second)), pa.scalar(b" "))
    bucket = (feature_crcs(pa.concat_arrays([coded.dictionary, joined])) % BUCKETS).astype(np.uint16)
    features = np.stack([bucket[code], bucket[known + pairs.indices.to_numpy()]], axis=1).ravel()
    keep = np.ones(len(features), bool)
    keep[2 * np.cumsum(counts)[counts > 0] - 1] = False  # the last word of a text has no next one
    return features[keep], counts


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for first, last in W.slices(texts):
            buckets, counts = _feature_buckets(texts.slice(first, last - first))
            sizes = np.maximum(2 * counts - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(counts), pa.array(sizes), W.binary_rows(buckets, sizes)], ["doc_id", "n_words", "n_features", "buckets"]
            )


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features per bucket of one task."""
    found = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for value in batch.column(0):
            found += np.bincount(np.frombuffer(value.as_buffer(), np.uint16), minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(found)], ["bucket", "n"])


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """Number of features in each bucket over all rows of ``hashed(buckets)``."""
    rows = hashed.select("buckets").mapInArrow(_totals, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target, in thousandths of a natural logarithm."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gains[np.frombuffer(value.as_buffer(), np.uint16)].sum()) for value in batch.column(3)]
            weight = np.array(sums, np.int64) // np.maximum(batch.column(2).to_numpy(), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Seeded Gumbel noise in thousandths, the same for a ``doc_id`` on every machine."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(chance)))


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows with their place by falling score and rising ``doc_id`` as ``rank``.

    The sorted rows are written with their part and place in it, so only the parts' sizes are added up.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(ordered.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "ranked")
    sizes = ordered.groupBy("part").agg(F.count("*").alias("size"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", (before + 1 - F.col("first")).alias("shift"))
    return ordered.join(F.broadcast(starts), "part").withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def resampling_ranks(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20) -> DataFrame:
    """Weight, score and place in the draw of every document.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are
    ignored.  Of the documents with at least ``least_words`` words the ``percent`` with the highest
    scores are drawn.  Returns one row per input row: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1, null if not drawn).  A null or wordless text has no features and
    weight 0.  Repeated rows are drawn one by one and so have ranks of their own.  A missing
    ``doc_id`` counts as an empty one and comes last among equal scores.  Without target texts all
    gains come from smoothing alone.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_features long, buckets binary"
    hashed = materialize(documents.select("doc_id", "text").mapInArrow(_hashed, schema), "feature-buckets")
    wanted = target.select(F.lit(None).cast(kind).alias("doc_id"), "text").mapInArrow(_hashed, schema)
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(wanted))
    weighed = hashed.mapInArrow(_weigh(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling-scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = _ranked(eligible).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(documents: DataFrame, target: DataFrame, percent: int = 25, **options) -> DataFrame:
    """The drawn documents with all their columns; rows that repeat a drawn ``doc_id`` come along."""
    drawn = resampling_ranks(documents, target, percent, **options).where("rank is not null").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)


def corpus_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """Draws the quarter of ``documents`` that is most like the ``benchmark`` texts."""
    return resampling_ranks(read_table(spark, tables, "documents", "doc_id", "text"), read_table(spark, tables, "benchmark", "text"))
