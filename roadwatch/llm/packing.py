"""Packing token streams into training sequences of a fixed length.

Documents are tokenised once and cut only where they are longer than a sequence. The pieces,
a few numbers each, are then spread evenly over tasks, and every task packs its own pieces
best-fit: a piece goes to the open sequence with the least room that still holds it. Only a
fixed number of sequences stays open, and the fullest closes first, so memory is bounded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tokens import default_tokenizer, encode_batches
from roadwatch.session import run_dir, share_package

CAPACITY = 2048
END_ID = 0

#: Pieces that one task packs; each task leaves a few sequences unfilled, so tasks are large.
PIECES_PER_TASK = 100_000

#: Longest pieces first, most sequences begin before the short pieces that fill them arrive.
OPEN_SEQUENCES = 65_536

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE = f"{PIECE}, sequence_id long, offset long"


class OpenSequences:
    """The open sequences by free room; bit r of ``rooms`` is set where one has r tokens free."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.rooms, self.by_room = 0, [[] for _ in range(capacity + 1)]
        self.open, self.begun = 0, 0

    def _take(self, room: int) -> int:
        found = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece and the piece's offset in it."""
        if fitting := self.rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.begun
            self.begun += 1
        if left := room - length:
            if self.open == self.most_open:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def cut(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """The pieces of each document: its ids and the end id, cut only if longer than a sequence.

    The first piece of a cut document may be shorter; all others fill a sequence. A null text
    counts as empty and gives one piece, the end id. Repeated rows give pieces of their own.
    """
    path = tokenizer or default_tokenizer()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, ends in encode_batches(batch, "text", path):
                doc, piece, start, length, crc = [], [], [], [], []
                for i, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                    own = np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id)).astype("<u4", copy=False)
                    bounds = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    if len(own) < capacity:
                        bounds = [0, len(own)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        doc.append(doc_id)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(own[a:b].tobytes()))
                yield pa.record_batch([pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE)


def place(pieces: DataFrame, n_pieces: int, capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Give each piece a sequence and an offset in it, without gaps; the longest are placed first."""

    def pack(batches):
        bins, base = OpenSequences(capacity, most_open), TaskContext.get().partitionId() << 40
        for rows in batches:
            placed = [bins.place(n) for n in rows["length"].tolist()]
            yield rows.assign(sequence_id=[base + s for s, _ in placed], offset=[o for _, o in placed])

    tasks = -(-n_pieces // PIECES_PER_TASK) or 1
    spread = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return spread.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32").mapInPandas(pack, PLACE)


def pack(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, tokenizer: str | None = None,
         most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack all documents into sequences: one row per piece with its span, sequence and offset.

    Reads ``doc_id`` and ``text`` only. An empty table gives no rows; null texts, repeated rows
    and null ids are packed like any other.
    """
    spark = docs.sparkSession
    share_package(spark)
    folder = run_dir(spark, "pieces")
    cut(docs, capacity, end_id, tokenizer).write.parquet(folder)
    pieces = spark.read.schema(PIECE).parquet(folder)
    return place(pieces, pieces.count(), capacity, most_open)
