"""Token files: the ids of a corpus in document order, entropy-coded in independent blocks.

A token folder holds ``codes`` (id, bits), which gives the canonical Huffman code built from the
counts of all ids, and ``blocks``, each a run of whole documents: their ids and lengths, one
byte-aligned bit stream per document, and checkpoints, the bit offsets at which every 512th id
of a document begins. Any block, and any stretch between checkpoints, decodes without the rest.
Both are Parquet, so the files can lie wherever Spark reads and writes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.huffman import SPACING, Code, code_lengths
from roadwatch.llm.tokens import default_tokenizer, encode_batches, forget, largest_id
from roadwatch.session import join, run_dir, share_package

END_ID = 2

#: A block closes once its streams have so many bytes.
BLOCK_BYTES = 1 << 18

#: Rows whose ids are worked on at once.
ROWS_AT_ONCE = 500

_IDS = "doc_id long, ids binary, counts binary"
_STREAM = "part int, doc_id long, n_ids long, stream binary, checkpoints array<long>"
_BLOCK = ("part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, "
          "streams binary")


def _joined(column: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a binary column one after another, and where each row's begin and end."""
    size = id_type.itemsize
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], id_type)[ends[0] // size:ends[-1] // size], (ends - ends[0]) // size


def _column(ends: np.ndarray, data: bytes) -> pa.Array:
    """A binary column of the bytes between ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def tokenize(docs: DataFrame, end_id: int = END_ID, tokenizer: str | None = None, id_type: str = "<u4") -> DataFrame:
    """``doc_id`` and the text's ids with the end id, by default as little-endian unsigned 32-bit integers.

    Some rows also have ``counts``: how often each id occurs in this row and those after it, up to
    the next such row.
    """
    path = tokenizer or default_tokenizer()
    share_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, ends in encode_batches(batch, "text", path):
                closed = np.insert(ids, ends[1:], end_id).astype(id_type, copy=False)
                own = _column(closed.itemsize * (ends + np.arange(len(ends))), closed.tobytes())
                counts = pa.array([np.bincount(closed).astype("<i4").tobytes(), *[None] * (len(rows) - 1)], pa.binary())
                yield pa.record_batch([rows.column("doc_id"), own, counts], names=["doc_id", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _IDS)


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the largest id, so bounded by the vocabulary."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(0, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                own = np.frombuffer(counts.as_py(), "<i4").astype(np.int64)
                short, long = sorted((n, own), key=len)
                n = long + np.pad(short, (0, len(long) - len(short)))
        seen = np.flatnonzero(n)
        yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(n[seen], pa.int64())], names=["id", "n"])

    rows = tokens.where("counts is not null").select("counts").mapInArrow(total, "id long, n long")
    rows = rows.groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


def write_tokens(docs: DataFrame, folder: str, end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Write the documents' ids, in ascending order of ``doc_id``, as a token folder.

    Null texts count as empty and hold only the end id; rows of equal ``doc_id`` lie side by
    side, null ids first. An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    staged = run_dir(spark, "token-ids")
    # Most vocabularies fit 16 bits, which halves what is staged.
    id_type = np.dtype("<u2" if max(end_id, largest_id(tokenizer or default_tokenizer())) < 1 << 16 else "<u4")
    tokenize(docs, end_id, tokenizer, id_type.str).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.schema(_IDS).parquet(staged)
    bits = code_lengths(count_ids(tokens))
    used = [(int(i), int(bits[i])) for i in np.flatnonzero(bits)]
    spark.createDataFrame(used, "id int, bits int").coalesce(1).write.parquet(join(folder, "codes"))

    # Documents go to partitions by the order of their ids; quantiles of the ids part them evenly.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        code = Code(bits)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids, ends = _joined(rows.column("ids"), id_type)
                streams, stream_ends, checkpoints, checkpoint_ends = code.encode(ids, ends)
                doc_ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.record_batch([
                    pa.array(np.searchsorted(cuts, doc_ids, side="left"), pa.int32()), rows.column("doc_id"),
                    pa.array(np.diff(ends)), _column(stream_ends, streams),
                    pa.ListArray.from_arrays(pa.array(checkpoint_ends, pa.int32()), pa.array(checkpoints, pa.int64()))],
                    names=["part", "doc_id", "n_ids", "stream", "checkpoints"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, block, size = 0, [], 0

        def close() -> pa.RecordBatch:
            rows = pa.concat_batches(block)
            streams = rows.column("stream").to_pylist()
            lengths = np.array([len(s) for s in streams], np.int64)
            marks = rows.column("checkpoints")
            checkpoints = marks.flatten().to_numpy() + np.repeat(8 * (np.cumsum(lengths) - lengths), pc.list_value_length(marks).to_numpy())
            one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
            return pa.record_batch([
                rows.column("part")[:1], pa.array([start]), pa.array([pc.sum(rows.column("n_ids")).as_py()]), one(rows.column("doc_id")),
                one(rows.column("n_ids")), one(pa.array(checkpoints, pa.int64())), pa.array([b"".join(streams)])],
                names=["part", "start", "n_ids", "doc_ids", "lengths", "checkpoints", "streams"])

        for batch in batches:
            until, at = np.cumsum(pc.binary_length(batch.column("stream")).to_numpy(), dtype=np.int64), 0
            while at < len(batch):
                before = int(until[at - 1]) if at else 0
                end = int(np.searchsorted(until, before + BLOCK_BYTES - size)) + 1
                block.append(batch.slice(at, end - at))
                size += int(until[min(end, len(batch)) - 1]) - before
                at = end
                if size >= BLOCK_BYTES:
                    done = close()
                    yield done
                    start, block, size = start + done.column("n_ids")[0].as_py(), [], 0
        if block:
            yield close()

    ordered = (tokens.select("doc_id", "ids").mapInArrow(compress, _STREAM).repartitionById(len(cuts) + 1, "part")
               .sortWithinPartitions("doc_id", "stream"))
    ordered.mapInArrow(assemble, _BLOCK).write.option("compression", "uncompressed").parquet(join(folder, "blocks"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, with the end id.
    """
    share_package(spark)
    codes = spark.read.schema("id int, bits int").parquet(join(folder, "codes")).collect()
    bits = np.zeros(max((r["id"] for r in codes), default=-1) + 1, np.int64)
    for r in codes:
        bits[r["id"]] = r["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        code = Code(bits)
        for batch in batches:
            for start in range(0, len(batch), 8):
                rows = batch.slice(start, 8).to_pylist()
                lengths = np.array([n for r in rows for n in r["lengths"]], np.int64)
                shift = np.cumsum([0, *(8 * len(r["streams"]) for r in rows)])
                begins = np.concatenate([np.array(r["checkpoints"]) + s for r, s in zip(rows, shift)])
                # Each document is runs of SPACING ids, the last one shorter.
                runs = -(-lengths // SPACING)
                counts = np.full(len(begins), SPACING)
                counts[np.cumsum(runs) - 1] = lengths - (runs - 1) * SPACING
                ids = code.decode(b"".join(r["streams"] for r in rows), begins, counts).astype("<u4", copy=False)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                before = np.concatenate([r["before"] + r["start"] + np.cumsum([0, *r["lengths"][:-1]]) for r in rows])
                yield pa.record_batch([pa.array([d for r in rows for d in r["doc_ids"]], pa.int64()), pa.array(before, pa.int64()),
                                       _column(4 * ends, ids.tobytes())], names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(_BLOCK).parquet(join(folder, "blocks"))
    # One row per written partition: few enough to total in one task and to broadcast.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = parts.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before"))
    found = blocks.join(F.broadcast(before), "part").select("before", "start", "doc_ids", "lengths", "checkpoints", "streams")
    return found.mapInArrow(decode, "doc_id long, start long, ids binary")
