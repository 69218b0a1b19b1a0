"""Packs tokenised documents into training sequences of a fixed length.

Whole windows of a document become sequences of their own.  What remains of each
document waits in a small pool, from which sequences are filled by minimum bin
slack: the longest piece goes first, and a subset-sum search over the pool's
lengths, kept as the bits of one number, picks the pieces that come closest to
the free space.  Pieces are cut only where nothing fits exactly: at the end of a
partition, whose last tokens go to sequences of power-of-two lengths, which need
no padding either.

Every partition is packed on its own, so nothing is shuffled and a lost task is
simply repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_table, small_batches
from churnlens.llm.tokenizer import byte_bpe, tokenizer_folder

WINDOW = 2048
END_ID = 1
#: Sequences' worth of tokens that stay in the pool as a choice for the search.
POOL_WINDOWS = 64

PACKED = ("doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near to ``room`` as it can be.

    Bit s of ``reach`` says that some choice sums to s.  Each step adds a batch of
    equal lengths; going back through the steps tells which batches were used.
    """
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, batch = min(counts[length], room // length), 1
        while left and not reach >> room:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= reach << length * batch & mask
            left -= batch
            batch *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, batch, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += batch
            total -= length * batch
    return dict(taken)


class Pool:
    """Pieces shorter than a window, by length."""

    def __init__(self, window: int) -> None:
        self.window, self.tokens = window, 0
        self.pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        self.pieces[len(piece.ids)].append(piece)
        self.tokens += len(piece.ids)

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def sequence(self) -> list[Piece]:
        """The next full sequence; the pool must hold a window's worth of tokens."""
        first = self.take(max(self.pieces))
        room = self.window - len(first.ids)
        chosen = [first]
        for length, n in best_fill({k: len(v) for k, v in self.pieces.items()}, room).items():
            chosen += [self.take(length) for _ in range(n)]
            room -= length * n
        if room:
            head, rest = self.take(max(self.pieces)).cut(room)
            chosen.append(head)
            self.add(rest)
        return chosen

    def rest(self) -> Iterator[list[Piece]]:
        """What is left, less than a window, as sequences of power-of-two lengths."""
        while self.tokens:
            room, chosen = 1 << self.tokens.bit_length() - 1, []
            while room:
                piece = self.take(max(self.pieces))
                if len(piece.ids) > room:
                    piece, more = piece.cut(room)
                    self.add(more)
                chosen.append(piece)
                room -= len(piece.ids)
            yield chosen


def sequences(documents: Iterator[tuple[object, np.ndarray]], window: int = WINDOW) -> Iterator[list[Piece]]:
    """Packs (id, token ids) pairs; each token lies in exactly one piece of one sequence."""
    pool = Pool(window)
    for doc_id, ids in documents:
        whole = len(ids) - len(ids) % window
        for start in range(0, whole, window):
            yield [Piece(doc_id, start, ids[start:start + window], len(ids))]
        if whole < len(ids):
            pool.add(Piece(doc_id, whole, ids[whole:], len(ids)))
        while pool.tokens >= POOL_WINDOWS * window:
            yield pool.sequence()
    while pool.tokens >= window:
        yield pool.sequence()
    yield from pool.rest()


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID,
         tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document: which sequence it lies in, where, and its token ids.

    ``ids`` holds little-endian unsigned 32-bit numbers; a document's ids end with
    ``end_id``.  ``offset`` is the piece's place in its sequence, without gaps.
    Sequences have ``window`` tokens or, at the end of a partition, a power of two.
    Null and empty texts have only the end id; rows with null or repeated ids are
    packed like any other; other columns are not read.
    """
    small_batches(docs.sparkSession)
    folder = tokenizer_folder(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(folder)
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def documents():
            for batch in batches:
                types[:-6] = [batch.schema.field(0).type]
                for key, body in zip(batch.column(0), batch.column(1)):
                    ids = encoding.encode_to_numpy(body.as_py() or "", allowed_special="all")
                    yield key.as_py(), np.append(ids, end_id).astype("<u4")

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns)

        rows, first = [], TaskContext.get().partitionId() << 33
        for number, pieces in enumerate(sequences(documents(), window), first):
            offset = 0
            for p in pieces:
                rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset))
                offset += len(p.ids)
            if len(rows) >= 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    schema = PACKED.format(id_type=docs.schema[doc_id].dataType.simpleString())
    columns = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
