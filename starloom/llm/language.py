"""The languages a text is written in, and in what proportions.

Hashed three-byte grams of labelled texts give each word a likelihood under
every language.  For each text, expectation-maximisation estimates the shares
of the languages that its words are drawn from.  Languages are added while the
likelihood gains more than a penalty for each share to estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import flat_bytes, identified_texts, slices

BUCKETS = 1 << 16
#: About so many labelled texts, chosen by a hash of their ids, teach the model.
TRAINING_TEXTS = 40_000
ROUNDS = 6
UNKNOWN = "und"

# Lower-case letters and bytes of other scripts; the rest parts words.
_SIGNS = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the grams around each letter, first gram of each word, first word of each text."""
    data, bounds = flat_bytes(column)
    signs = np.full(len(data) + 2, 32, np.uint32)
    signs[1:-1] = _SIGNS[data]
    three = signs[:-2] << 16 | signs[1:-1] << 8 | signs[2:]
    bucket = (three * np.uint32(0x9E3779B1)) >> np.uint32(16)
    letter = signs[1:-1] != 32
    starts = letter & (signs[:-2] == 32)
    starts[bounds[:-1][bounds[:-1] < len(data)]] |= letter[bounds[:-1][bounds[:-1] < len(data)]]
    before = np.concatenate([[0], np.cumsum(letter)])
    words = np.concatenate([[0], np.cumsum(starts)])
    return bucket[letter], before[np.flatnonzero(starts)], words[bounds]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            mine = batch.filter(pa.array(langs == lang)).column("text")
            grams = np.bincount(_grams(mine)[0], minlength=BUCKETS)
            total[lang] = total.get(lang, 0) + grams
    for lang, counts in total.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found)), pa.array(found), pa.array(counts[found])], ["lang", "bucket", "n"]
        )


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the log-likelihood of each gram under each of them.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a text or a
    language teach nothing.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    share = TRAINING_TEXTS / max(rows.count(), 1)
    rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    rows = rows.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("binary").alias("text"))
    counts = rows.mapInArrow(_counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most BUCKETS rows for each language
    names = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(names)), 0.5)
    table[found["bucket"].to_numpy(), np.searchsorted(names, found["lang"])] += found["n"].to_numpy()
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixtures(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares of the languages in each text, from log-likelihoods of its words.

    Text k has the rows from ``first[k]`` to ``first[k + 1]``, at least one.
    """
    sizes, n = np.diff(first), words.shape[1]
    best = words.max(axis=1, keepdims=True)
    likely = np.exp(words - best)
    chosen = np.eye(n, dtype=np.float32)[np.add.reduceat(words, first[:-1], axis=0).argmax(axis=1)]
    if n == 1:
        return chosen

    def fit(rows: np.ndarray, sizes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares after some rounds, and the log-likelihood that they reach."""
        at, shares = np.append(0, np.cumsum(sizes)[:-1]), start
        for _ in range(ROUNDS):
            joint = rows * np.repeat(shares, sizes, axis=0)
            joint /= joint.sum(axis=1, keepdims=True) + 1e-30
            shares = np.add.reduceat(joint, at, axis=0) / sizes[:, None]
        level = np.log((rows * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-30)
        return shares, np.add.reduceat(level, at)

    full, _ = fit(likely, sizes, np.full((len(sizes), n), 1 / n, np.float32))
    rank = np.argsort(np.argsort(-(full + chosen), axis=1), axis=1)
    alone = np.log((likely * np.repeat(chosen, sizes, axis=0)).sum(axis=1) + 1e-30)
    reached = np.add.reduceat(alone, first[:-1])
    open_texts = np.arange(len(sizes))
    for count in range(2, n + 1):
        rows = likely[np.repeat(np.isin(np.arange(len(sizes)), open_texts), sizes)]
        start = np.where(rank[open_texts] < count, full[open_texts] + 0.01, 0).astype(np.float32)
        shares, level = fit(rows, sizes[open_texts], start / start.sum(axis=1, keepdims=True))
        better = level - reached[open_texts] > 3 + np.log(sizes[open_texts])
        open_texts = open_texts[better]
        if not len(open_texts):
            break
        chosen[open_texts], reached[open_texts] = shares[better], level[better]
    return chosen


def _told(batches: Iterator[pa.RecordBatch], names: list[str], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        grams, first_gram, first_word = _grams(batch.column("text"))
        shares = np.zeros((batch.num_rows, len(names)), np.float32)
        filled = np.diff(first_word) > 0
        if filled.any():
            words = np.add.reduceat(table[grams], first_gram, axis=0)
            shares[filled] = mixtures(words, np.append(first_word[:-1][filled], first_word[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(shares.astype(float).tolist(), pa.list_(pa.float64()))], ["doc_id", "shares"]
        )


def language_mixtures(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` of every text.

    ``languages`` maps each language found to its share, ``lang_pred`` is the
    one with the largest share and ``score`` that share.  Texts that are NULL or
    have no letter, and all texts if nothing was learned, are ``und`` with
    score 0.  Ties go to the first language by name.
    """
    names, table = learn_languages(labelled)
    texts = identified_texts(docs)
    if not names:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map().cast("map<string,double>").alias("languages"))
    lettered = F.when(F.col("text").cast("string").rlike(r"\p{L}"), F.col("text")).otherwise(F.lit(b""))
    told = texts.withColumn("text", lettered).mapInArrow(lambda b: _told(b, names, table), "doc_id long, shares array<double>")
    score = F.array_max("shares")
    lang = F.element_at(F.array(*map(F.lit, names)), F.array_position("shares", score).cast("int"))
    shares = F.map_filter(F.map_from_arrays(F.array(*map(F.lit, names)), F.col("shares")), lambda _, v: v > 0)
    return told.select("doc_id", F.when(score > 0, lang).otherwise(UNKNOWN).alias("lang_pred"), F.least(score, F.lit(1.0)).alias("score"), shares.alias("languages"))
