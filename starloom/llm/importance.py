"""Importance resampling: keep the texts that look most like a target set.

Two generative models over hashed character n-grams, one of target texts and
one of the raw corpus, give each text the mean log of its n-grams' likelihood
ratios, so that its length alone says nothing.  Adding Gumbel noise and taking the k largest samples k texts without replacement, in
proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import flat_bytes, identified_texts, slices
from starloom.session import reliable_checkpoint

BUCKETS = 1 << 18
#: Counts added to each n-gram, so that rare ones say little.
PRIOR = 1.0
#: An n-gram speaks against a text where the target has less than 1/e of its raw share.
#: The others count as 0, so that common words do not outweigh what speaks against a text.
LEAST_LOG_RATIO = -1.0
#: Every text is weighed as if it had so many n-grams.
LENGTH = 3000
#: Neutral n-grams added to each text, so that a few in a short one do not decide.
NEUTRAL = 500

_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[9:14] = 32


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the four bytes from each byte on, -1 where they leave their text."""
    data, bounds = flat_bytes(column)
    data = np.concatenate([_CLEAN[data], np.zeros(3, np.uint8)]).astype(np.uint32)
    four = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    found = ((four * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int32)
    for back in (1, 2, 3):
        ends = bounds[1:] - back
        found[ends[ends >= bounds[:-1]]] = -1
    return found, bounds


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS + 1, np.int64)
    for batch in slices(batches):
        total += np.bincount(_buckets(batch.column("text"))[0] + 1, minlength=BUCKETS + 1)
    found = np.flatnonzero(total[1:])
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[1:][found])], ["bucket", "n"])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in all texts: an array of fixed size."""
    rows = identified_texts(docs).mapInArrow(_counted, "bucket long, n long")
    total = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[total.column("bucket").to_numpy()] = total.column("n").to_numpy()
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of how much likelier the target model makes each n-gram than the raw model."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + PRIOR) / (expected + PRIOR))
    return np.where(ratio < LEAST_LOG_RATIO, ratio, 0).astype(np.float32)


def _weighed(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    ratios = np.append(ratios, np.float32(0))  # for bucket -1
    for batch in slices(batches):
        found, bounds = _buckets(batch.column("text"))
        total = np.concatenate([[0.0], np.cumsum(ratios[found], dtype=np.float64)])
        ngrams = np.maximum(np.diff(bounds) - 3, 0) + NEUTRAL
        weight = np.round(LENGTH * (total[bounds[1:]] - total[bounds[:-1]]) / ngrams, 6)
        weight[ngrams == NEUTRAL] = -np.inf  # nothing speaks for such a text
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weight)], ["doc_id", "log_weight"])


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every text.

    NULL, empty and tiny texts (under four bytes) have minus infinity, so they
    are sampled last.  Without target texts there is nothing to compare with, and
    all others have 0.  Equal rows are weighed alike, each for itself.
    """
    wanted, raw = ngram_counts(target), ngram_counts(docs)
    ratios = log_ratios(wanted, raw) if wanted.any() else np.zeros(BUCKETS, np.float32)
    return identified_texts(docs).mapInArrow(lambda b: _weighed(b, ratios), "doc_id long, log_weight double")


def gumbel_top(weighed: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """Sample the given share of all rows by importance, without replacement.

    The noise of a row depends on its ``doc_id`` and the seed alone.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) + F.lit(0.5)) / F.lit(float(1 << 53))
    noisy = weighed.withColumn("_key", F.col("log_weight") - F.log(-F.log(uniform)))
    # Ranges of falling keys: whole ranges are kept or left, and one is cut within.
    ranged = reliable_checkpoint(
        noisy.repartitionByRange(F.desc("_key"), "doc_id").withColumn("_range", F.spark_partition_id())
    )
    sizes = sorted(ranged.groupBy("_range").count().collect())  # a row per range
    left, cut = round(share * sum(n for _, n in sizes)), -1
    for cut, n in sizes:
        if n > left:
            break
        left -= n
    else:
        cut, left = cut + 1, 0
    place = F.row_number().over(Window.partitionBy("_range").orderBy(F.desc("_key"), "doc_id"))
    whole = ranged.where(F.col("_range") < cut)
    partly = ranged.where(F.col("_range") == cut).withColumn("_place", place).where(F.col("_place") <= left)
    return whole.unionByName(partly.drop("_place")).drop("_key", "_range")
