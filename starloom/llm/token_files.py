"""Binary files of token ids, packed into 64-bit words.

A file is a row of little-endian 64-bit words, made of chunks.  A chunk holds
whole documents:

    MAGIC, documents, blocks, packed words
    document numbers; ids per document
    first packed word of each block
    packed words
    END

Every document starts a new block, and a block holds at most BLOCK ids and
starts on a word of its own, so any document can be decoded alone and all
blocks can be decoded together.  The top four bits of a packed word select how
many ids of which width its other 60 bits hold, lowest bits first.  An id too
wide for its neighbours escapes to a word of 60 bits of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.batches import identified_texts, slices
from starloom.llm.tokens import BATCH_BYTES, encoder, with_end
from starloom.session import ensure_checkpoint_dir, join_path

MAGIC = int.from_bytes(b"TOKENS8B", "little")
END = "ENDCHUNK"
BLOCK = 256
#: Ids in a word by selector; each is 60 // count bits wide.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Chunks to a file: about 16 MB, which a reader holds at once.
CHUNKS_PER_FILE = 1


def pack_words(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack documents' ids, given in a row; return words and the blocks' first words."""
    per_doc = -(-lengths // BLOCK)
    starts = np.cumsum(lengths) - lengths
    number = np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    size = np.minimum(BLOCK, np.repeat(lengths, per_doc) - number * BLOCK)
    first = np.repeat(starts, per_doc) + number * BLOCK
    # A last word may hold ids from beyond its block, which the reader leaves out.
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(int(COUNTS[0]), np.uint64)])
    bits = np.maximum((padded.astype(np.float64).view(np.int64) >> 52) - 1022, 0).astype(np.uint8)
    # spans[k]: bits that the widest of the next 2**k ids needs.
    spans = [bits]
    while 2 ** len(spans) <= COUNTS[0]:
        near, reach = spans[-1].copy(), 2 ** (len(spans) - 1)
        np.maximum(near[:-reach], spans[-1][reach:], out=near[:-reach])
        spans.append(near)
    choice = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    for k in range(len(COUNTS) - 2, -1, -1):
        power = int(COUNTS[k]).bit_length() - 1
        rest = int(COUNTS[k]) - 2**power
        widest = np.maximum(spans[power][: len(ids)], spans[power][rest : rest + len(ids)])
        choice[widest <= WIDTHS[k]] = k
    # All blocks step forward together, a word at a time.
    rows, pos, stop, step, found = np.arange(len(size)), first, first + size, 0, []
    while len(rows):
        pick = choice[pos]
        found.append((rows, np.full(len(rows), step), pos, pick))
        pos = pos + COUNTS[pick]
        go = pos < stop
        rows, pos, stop, step = rows[go], pos[go], stop[go], step + 1
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    rows, steps, pos, pick = (np.concatenate(x) for x in zip(*found, strict=True))
    per_block = np.bincount(rows, minlength=len(size))
    first_word = np.cumsum(per_block) - per_block
    words = np.zeros(len(rows), np.uint64)
    target = first_word[rows] + steps
    for k in np.unique(pick).tolist():
        mine = np.flatnonzero(pick == k)
        here = pos[mine]
        word = np.full(len(mine), k, np.uint64) << np.uint64(60)
        for j in range(int(COUNTS[k])):
            word |= padded[here + j] << np.uint64(j * WIDTHS[k])
        words[target[mine]] = word
    return words, first_word.astype(np.uint64)


def unpack_words(words: np.ndarray, first_word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of all documents in a row, from their packed words."""
    per_doc = -(-lengths // BLOCK)
    number = np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    size = np.minimum(BLOCK, np.repeat(lengths, per_doc) - number * BLOCK)
    if not len(size):
        return np.zeros(0, np.uint32)
    pick = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[pick]
    before = np.cumsum(counts) - counts
    first_word = first_word.astype(np.int64)
    per_block = np.diff(np.append(first_word, len(words)))
    # Where each word's first id goes, and the end of its block.
    start = np.cumsum(size) - size
    goes = np.repeat(start - before[first_word], per_block) + before
    end = np.repeat(start + size, per_block)
    out = np.zeros(int(size.sum()), np.uint32)
    for k in np.unique(pick).tolist():
        mine, mask = pick == k, np.uint64((1 << int(WIDTHS[k])) - 1)
        word, to, stop = words[mine], goes[mine], end[mine]
        for j in range(int(COUNTS[k])):
            inside = to + j < stop
            out[to[inside] + j] = (word[inside] >> np.uint64(j * WIDTHS[k])) & mask
    return out


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=2 * BATCH_BYTES):
        ids, bounds = with_end(*encoder(tokenizer).encode(batch.column("text")), end_id)
        lengths = np.diff(bounds)
        words, blocks = pack_words(ids, lengths)
        head = np.array([MAGIC, len(lengths), len(blocks), len(words)], "<u8")
        numbers = batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8")
        chunk = b"".join(x.astype("<u8").tobytes() for x in (head, numbers.view("<u8"), lengths, blocks, words))
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.binary())], ["chunk"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode whole texts and write their ids as files in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a NULL or empty text has that id
    alone, and rows without a ``doc_id`` are left out.  File names sort in the
    order of the documents; rows that share a ``doc_id`` follow each other in
    any order.  No documents give a folder without chunks.  Spark's text writer
    carries the bytes, so any storage that Spark reaches can hold the files and
    a lost executor's files are written anew.
    """
    ordered = identified_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(lambda batches: _chunks(batches, tokenizer, end_id), "chunk binary")
    writer = chunks.select(F.col("chunk").cast("string")).write
    writer.option("lineSep", END).option("maxRecordsPerFile", CHUNKS_PER_FILE).text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data, at, before = np.frombuffer(content.as_buffer(), "<u8"), 0, 0
            while at < len(data):
                magic, docs, blocks, size = (int(x) for x in data[at : at + 4])
                if magic != MAGIC:
                    raise ValueError(f"no chunk of token ids at word {at} of {name}")
                cuts = np.cumsum([at + 4, docs, docs, blocks, size])
                numbers, lengths, first, words = (data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
                lengths = lengths.astype(np.int64)
                ids = unpack_words(words, first, lengths).astype("<u4")
                bounds = np.append(0, np.cumsum(lengths)) * 4
                binary = pa.Array.from_buffers(pa.large_binary(), docs, [None, pa.py_buffer(bounds.astype("<i8")), pa.py_buffer(ids)])
                starts = pa.array(before + np.cumsum(lengths) - lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * docs), starts, pa.array(numbers.view("<i8")), pa.array(lengths), binary.cast(pa.binary())],
                    ["file", "before", "doc_id", "n_tokens", "ids"],
                )
                at, before = int(cuts[-1]) + 1, before + int(lengths.sum())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: a row per document.

    Columns: ``file``, ``before`` (ids before the document in its file), ``doc_id``, ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(
        _documents, "file string, before long, doc_id long, n_tokens long, ids binary"
    )


def with_starts(read: DataFrame) -> DataFrame:
    """Replace ``file`` and ``before`` by ``start``, the ids before a document in all files.

    Takes what was kept of the rows of ``read_token_files``, which are used twice.
    """
    part, piece = (F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)", k).cast("int") for k in (1, 2))
    files = read.groupBy("file").agg(F.max(F.col("before") + F.col("n_tokens")).alias("_ids"))
    # One row per file is all that meets in this window.
    earlier = Window.orderBy(part, piece).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_start"))
    return read.join(files, "file").withColumn("start", F.col("_start") + F.col("before")).drop("file", "before", "_start")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder of this run alone, on the storage that executors share."""
    return join_path(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
