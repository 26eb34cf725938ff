"""Token ids in fixed-length training sequences, packed best fit decreasing.

Each task tokenizes its documents and packs them in chunks of ``CHUNK_TOKENS``: pieces go from
longest to shortest into the open sequence with the least room that still takes them, found by a
segment tree over the amounts of room.  A text longer than a sequence is cut into pieces, each of
which says where in the text it starts, so nothing is lost.  No data is shuffled, and a task's
memory depends on the chunk size alone.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from corpusflow.sources.tables import read_table

# How the byte-pair vocabulary expects text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitting pattern fails on white space that goes on for about a million characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CHUNK_TOKENS = 1 << 22
KNOWN_PIECES = 1 << 19


class Encoder(dict):
    """Text to little-endian token ids; remembers the ids of short pieces between spaces."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.end = max(merges.values()) + 1
        self.kind = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self.codec = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def _ids(self, text: str) -> bytes:
        """Ids of a text.  Long white space is merged on its own, but for a last character that goes with the next word."""
        if len(text) < 10_000:
            return np.array(self.codec.encode_ordinary(text), self.kind).tobytes()
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.codec.encode_ordinary(text[start : run.start()])
            ids += self.codec._encode_single_piece(text[run.start() : end])
            start = end
        return np.array(ids + self.codec.encode_ordinary(text[start:]), self.kind).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self._ids(piece)
        if len(piece) <= 32 and len(self) < KNOWN_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` and the end token.

        A token never spans the place before a single space, so the parts are encoded alone;
        texts with runs of spaces are encoded in one piece.
        """
        end = np.array([self.end], self.kind).tobytes()
        if "  " in text or "\0" in text:
            return self._ids(text) + end
        return b"".join([self[piece] for piece in text.replace(" ", "\0 ").split("\0")]) + end


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


class OpenSequences:
    """Open sequences by free room, with a segment tree to find the tightest one that fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Room and number of the sequence with the least room of at least ``size``, removed."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            while node and not (node < self.leaves and (self.filled[2 * node] or self.filled[2 * node + 1])):
                self.filled[node] = 0
                node >>= 1
        return room, sequence


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Sequences of at most ``length`` as lists of piece numbers."""
    rooms, out = OpenSequences(length), []
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        found = rooms.take(sizes[piece])
        if found is None:
            found = length, len(out)
            out.append([])
        out[found[1]].append(piece)
        if found[0] > sizes[piece]:
            rooms.put(found[0] - sizes[piece], found[1])
    return out


def _pack(pieces: list[tuple], length: int, encoder: Encoder) -> Iterator[pa.RecordBatch]:
    width = encoder.kind.itemsize
    packed = best_fit([len(ids) // width for _, _, ids in pieces], length)
    fill, count = np.array([encoder.end], encoder.kind).tobytes(), np.arange(length, dtype=encoder.kind).tobytes()
    for k in range(0, len(packed), 1024):
        rows = []
        for members in packed[k : k + 1024]:
            own = [pieces[m] for m in members]
            sizes = [len(ids) for *_, ids in own]
            free = length * width - sum(sizes)
            rows.append((
                b"".join([ids for *_, ids in own]) + fill * (free // width),
                b"".join([count[:size] for size in sizes]) + count[:free],
                [0, *(np.cumsum(sizes) // width).tolist()],
                [doc for doc, *_ in own],
                [start for _, start, _ in own],
            ))
        kinds = pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["ids", "positions", "cumulative_lengths", "doc_ids", "starts"])


def packed_sequences(documents: DataFrame, ranks: bytes, length: int = 2048) -> DataFrame:
    """Sequences of ``length`` token ids that together hold every document once.

    ``ranks`` is the content of a byte-pair rank file.  A document is its text's tokens and an end
    token; a null or empty text is the end token alone, repeated rows are packed each.  Per sequence:
    ``ids`` and ``positions`` (both ``length`` little-endian numbers of 16 bits, or 32 for
    vocabularies over 65,535), where positions restart at 0 with every piece; ``cumulative_lengths``,
    from 0 to the number of tokens before the filling with end tokens; and for every piece its
    document in ``doc_ids`` and its first token's place in that document in ``starts``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, held = _encoder(ranks), [], 0
        width = encoder.kind.itemsize
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "")
                for start in range(0, len(ids), length * width):
                    pieces.append((doc, start // width, ids[start : start + length * width]))
                held += len(ids) // width
                if held >= CHUNK_TOKENS:
                    yield from _pack(pieces, length, encoder)
                    pieces, held = [], 0
        yield from _pack(pieces, length, encoder)

    schema = "ids binary, positions binary, cumulative_lengths array<int>, doc_ids array<long>, starts array<long>"
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(pack, schema)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def corpus_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table as packed sequences of 2,048 tokens."""
    return packed_sequences(read_table(spark, tables, "documents", "doc_id", "text"), read_ranks())
