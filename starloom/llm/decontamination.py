"""Benchmark passages inside training documents.

An item's windows are its runs of a fixed number of words.  A document can only
contain a window if it contains the window's rarest word, so windows are
indexed by that word alone; where it occurs, its place in the window says where
the window would have to begin, and the words there are looked up as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import identified_texts, slices

#: Text bytes of benchmark items compared in one pass over the documents.
PASS_BYTES = 32 << 20

# A-Z to a-z; other ASCII signs than digits and letters part words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

#: Rarest word -> its place in a window and the window's length -> the window -> items that hold it.
Index = dict[bytes, dict[tuple[int, int], dict[bytes, set[str | None]]]]

_FOUND = "doc_id long, copy long, n_words long, spans array<struct<first: long, last: long>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def windows_of(words: list[bytes], size: int) -> list[list[bytes]]:
    """Runs of ``size`` words; fewer words, but not none, are one window."""
    return [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []


def _holding(batches: Iterator[pa.RecordBatch], vocabulary: set[bytes]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            found.update(vocabulary.intersection(words_of(text)))
    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])


def prefix_index(items: list[tuple[str | None, bytes]], rarity: Counter[bytes], size: int) -> Index:
    """Each different window under its rarest word (ties: the smaller word), with that word's first place."""
    index: Index = {}
    for item, text in items:
        for window in windows_of(words_of(text), size):
            place = min(range(len(window)), key=lambda k: (rarity[window[k]], window[k], k))
            alike = index.setdefault(window[place], {}).setdefault((place, len(window)), {})
            alike.setdefault(b" ".join(window), set()).add(item)
    return index


def hits_of(words: list[bytes], index: Index) -> tuple[list[tuple[int, int]], set[str | None]]:
    """Word ranges inside windows of the index, and the items that hold these windows.

    A word is looked up once for each place and length that windows have it
    in, however many windows, items or repetitions there are.
    """
    spans, met = [], {}
    for at, word in enumerate(words):
        for (place, length), alike in index.get(word, {}).items():
            start = at - place
            window = b" ".join(words[start : start + length]) if start >= 0 else b""
            if window in alike:
                spans.append((start, start + length))
                met[window] = alike[window]
    return merged(spans), set().union(*met.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that overlap or touch as one."""
    whole: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if whole and first <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(last, whole[-1][1]))
        else:
            whole.append((first, last))
    return whole


def _rows(doc_ids: pa.Array, copies: pa.Array, counts: list[int], spans: list, items: list) -> pa.RecordBatch:
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    spans = [[{"first": a, "last": b} for a, b in row] for row in spans]
    return pa.RecordBatch.from_arrays(
        [doc_ids, copies, pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
        ["doc_id", "copy", "n_words", "spans", "items"],
    )


def _found(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts, spans, items = [], [], []
        for text in batch.column("text").to_pylist():
            words = words_of(text)
            here, named = ([], set()) if index.keys().isdisjoint(words) else hits_of(words, index)
            counts.append(len(words))
            spans.append(here)
            items.append(sorted(named - {None}))
        yield _rows(batch.column("doc_id"), batch.column("copy"), counts, spans, items)


def _together(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    """The rows of all passes over a document as one row; documents that stand in the table twice stay two."""
    for batch in batches:
        rows = [r for r in batch.to_pylist() for _ in range(r["n"] // passes)]
        yield _rows(
            pa.array([r["doc_id"] for r in rows], pa.int64()),
            pa.array([r["copy"] for r in rows], pa.int64()),
            [r["n_words"] for r in rows],
            [merged([(s["first"], s["last"]) for found in r["spans"] for s in found]) for r in rows],
            [sorted({i for found in r["items"] for i in found}) for r in rows],
        )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """What each document holds of the benchmark's windows.

    Columns: ``doc_id``, ``n_words``, ``spans`` (the word ranges that windows
    cover, in order and apart) and ``items`` (ids of their items as sorted
    text).  NULL and empty texts have no words.  Each row of ``docs`` with a
    ``doc_id`` gives one row, repeated ones too.  An item without an id is
    found but not named, and repeated items count once.  A large benchmark is
    compared in several passes, each over all documents.
    """
    texts = identified_texts(docs).withColumn("copy", F.xxhash64("text"))
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")
    )
    size_now = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size_now // PASS_BYTES
    found = []
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).distinct().collect()  # about PASS_BYTES
        some = [(r["item"], bytes(r["text"])) for r in some]
        vocabulary = {w for _, text in some for w in words_of(text)}
        held = texts.mapInArrow(lambda b, v=vocabulary: _holding(b, v), "word binary, n long")
        rarity = Counter({bytes(w): n for w, n in held.groupBy("word").agg(F.sum("n")).collect()})
        index = prefix_index(some, rarity, size)
        found.append(texts.mapInArrow(lambda b, i=index: _found(b, i), _FOUND))
    together = found[0]
    if passes > 1:
        for more in found[1:]:
            together = together.unionByName(more)
        together = together.groupBy("doc_id", "copy").agg(
            F.count(F.lit(1)).alias("n"),
            F.first("n_words").alias("n_words"),
            F.collect_list("spans").alias("spans"),
            F.collect_list("items").alias("items"),
        ).mapInArrow(lambda b: _together(b, passes), _FOUND)
    return together.drop("copy")


def words_covered(spans: str = "spans") -> Column:
    """Words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
