"""Log-probabilities of whole texts under a log-bilinear neural language model.

The network predicts the class of the next token from the classes of the three
tokens before it: the commonest words are classes of their own and all others
are classed by their last two bytes.  A word's probability within its class
comes from counts over the whole corpus.  Noise-contrastive estimation trains
the network without normalising, on the windows of all training texts: in each
round, tasks follow the gradients of their windows from the same weights, and
the driver averages where they arrive.  Scoring normalises it exactly, with one matrix
product for a block of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import hashed_words, identified_texts, mixed, slices
from starloom.session import reliable_checkpoint, staged_columns

CLASSES = 128
OWN_CLASSES = 64  # class 0 ends a text, the next ones are common words
START = CLASSES
CONTEXT = 3
SIZE = 24
#: Each round trains on its own part of every text's windows.
ROUNDS = 10
#: Windows of all rounds in one task at least, if there are so many; fewer would take it nowhere between two averages.
TASK_WINDOWS = 2_000_000
#: A task with few windows goes through them again, up to so many steps in a round.
LEAST_STEPS = 90
BATCH, NOISE, RATE = 2_048, 10, 0.1
#: Results of tasks that are added up before they reach the driver.
ADDED = 64
#: Words with at least this share of all tokens travel to every task: so many at most.
COMMON_WORDS = 1_000_000
#: Tokens normalised together.
BLOCK = 8_192

END = np.int64(0)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the tokens of all texts in a row, their classes by ending, and the texts' bounds.

    Tokens are lower-cased words, and END after each text.
    """
    hashes, endings, words_before = hashed_words(column)
    n_texts = len(column)
    goes = np.arange(len(hashes)) + np.repeat(np.arange(n_texts), np.diff(words_before))
    tokens = np.full(len(hashes) + n_texts, END)
    tokens[goes] = (hashes | np.uint64(1)).view(np.int64)
    classes = np.zeros(len(tokens), np.int64)
    classes[goes] = OWN_CLASSES + endings % (CLASSES - OWN_CLASSES)
    return tokens, classes, words_before + np.arange(n_texts + 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        token, kind, n = (np.concatenate(x) for x in zip(*held, strict=True))
        found, at, back = np.unique(token, return_index=True, return_inverse=True)
        held.clear()
        total = np.bincount(back, n).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(kind[at]), pa.array(total)], ["token", "kind", "n"])

    for batch in slices(batches):
        tokens, kinds, _ = tokens_of(batch.column("text"))
        found, at, n = np.unique(tokens, return_index=True, return_counts=True)
        held.append((found, kinds[at], n))
        if sum(len(x[0]) for x in held) > 2_000_000:
            yield merged()
    if held:
        yield merged()


def token_counts(docs: DataFrame) -> DataFrame:
    """``token`` (hash), ``kind`` (class by ending) and ``n`` over all texts."""
    rows = identified_texts(docs).mapInArrow(_counted, "token long, kind long, n long")
    return rows.groupBy("token").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


class Vocabulary:
    """Common tokens with their counts and classes, and each class's denominator."""

    def __init__(self, counts: DataFrame) -> None:
        row = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        self.total, self.distinct = row[0], row[1]
        common = counts.where(F.col("n") * COMMON_WORDS >= self.total).toArrow()
        tokens, kinds, n = (common.column(c).to_numpy() for c in ("token", "kind", "n"))
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], n[order]
        self.classes = kinds[order].copy()
        words = np.flatnonzero(self.tokens != END)
        own = words[np.lexsort((self.tokens[words], -self.counts[words]))][: OWN_CLASSES - 1]
        self.classes[own] = 1 + np.arange(len(own))
        sums = np.zeros((2, CLASSES))
        for kind, n_kind, tokens_kind in counts.groupBy("kind").agg(F.sum("n"), F.count(F.lit(1))).collect():
            sums[:, kind] = n_kind, tokens_kind
        for k in own:  # these words left their class by ending
            sums[:, kinds[order][k]] -= self.counts[k], 1
            sums[:, self.classes[k]] = self.counts[k], 1
        self.shares = (sums[0] + 1) / (sums[0] + 1).sum()
        # A class keeps room for one word that was never seen, as the corpus does.
        self.log_sizes = np.log10(sums[0] + 0.1 * (sums[1] + 1))

    def look_up(self, tokens: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of common tokens (-1 for others), and the classes of all."""
        if not len(self.tokens):
            return np.full(len(tokens), -1), kinds
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], kinds)


def contexts_of(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classes of the tokens before each token, nearest first; START before a text."""
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = np.full((CONTEXT, len(classes)), START)
    for k in range(1, CONTEXT + 1):
        before[k - 1, k:] = np.where(place[k:] >= k, classes[:-k], START)
    return before


def _windows(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        tokens, kinds, bounds = tokens_of(batch.column("text"))
        classes = vocabulary.look_up(tokens, kinds)[1]
        rows = np.vstack([classes, contexts_of(classes, bounds)]).astype(np.uint8).T
        parts = [rows[k::ROUNDS].tobytes() for k in range(ROUNDS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(ROUNDS), pa.int32()), pa.array(parts, pa.binary())], ["round", "windows"])


class Network:
    """Log-bilinear scores of the next class: context vectors times class vectors."""

    def __init__(self, shares: np.ndarray) -> None:
        random = np.random.default_rng(7)
        self.context = random.normal(0, 0.1, (CONTEXT, CLASSES + 1, SIZE)).astype(np.float32)
        self.target = random.normal(0, 0.1, (CLASSES, SIZE)).astype(np.float32)
        self.bias = np.log(shares).astype(np.float32)
        self.squares = [np.full(p.shape, 1e-3, np.float32) for p in (self.context, self.target, self.bias)]

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return sum(self.context[k][before[k]] for k in range(CONTEXT))

    def train(self, windows: np.ndarray, shares: np.ndarray, seed: int) -> None:
        """Noise-contrastive estimation with Adagrad; ``windows`` has a class and its context per row.

        The noise counts with its expected value, so none has to be drawn.
        """
        random = np.random.default_rng(seed)
        offset, noise = np.log(NOISE * shares).astype(np.float32), (NOISE * shares).astype(np.float32)
        one_hot = np.eye(CLASSES + 1, dtype=np.float32)
        parameters = [self.context, self.target, self.bias]
        for _ in range(max(1, LEAST_STEPS * BATCH // len(windows)) if len(windows) > BATCH else LEAST_STEPS):
            order = random.permutation(len(windows))
            for a in range(0, len(windows), BATCH):
                some = windows[order[a : a + BATCH]].T.astype(np.int64)
                predicted = self.predicted(some[1:])
                # How surely each class is data and not noise.
                data = 1 / (1 + np.exp(offset - predicted @ self.target.T - self.bias))
                slope = noise * data
                at = (np.arange(len(predicted)), some[0])
                slope[at] -= 1 - data[at]
                slope /= len(predicted)
                back = slope @ self.target
                context = np.stack([one_hot[some[1 + k]].T @ back for k in range(CONTEXT)])
                for p, s, g in zip(parameters, self.squares, (context, slope.T @ predicted, slope.sum(axis=0)), strict=True):
                    s += g * g
                    p -= RATE * g / np.sqrt(s)

    def state(self) -> np.ndarray:
        """All weights and sums of squared gradients in a row."""
        return np.concatenate([p.ravel() for p in (self.context, self.target, self.bias, *self.squares)]).astype(np.float64)

    def set_state(self, state: np.ndarray) -> None:
        for p in (self.context, self.target, self.bias, *self.squares):
            p[...], state = state[: p.size].reshape(p.shape), state[p.size :]

    def log10_probabilities(self, classes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Normalised log-probability of each class in its context."""
        found = np.empty(len(classes), np.float32)
        for a in range(0, len(classes), BLOCK):
            some = slice(a, a + BLOCK)
            scores = self.predicted(before[:, some]) @ self.target.T + self.bias
            mine = scores[np.arange(len(scores)), classes[some]]
            top = scores.max(axis=1)
            scores -= top[:, None]
            found[some] = mine - top - np.log(np.exp(scores, out=scores).sum(axis=1))
        return found / np.log(10)


def _trained(batches: Iterator[pa.RecordBatch], network: Network, shares: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    """Where the windows of this task take the network, times their number."""
    windows = b"".join(w for batch in batches for w in batch.column("windows").to_pylist())
    if windows:
        rows = np.frombuffer(windows, np.uint8).reshape(-1, CONTEXT + 1)
        network.train(rows, shares, seed)
        yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([(network.state() * len(rows)).tobytes()])], ["n", "state"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, np.zeros(1)
    for batch in batches:
        for more, state in zip(batch.column("n").to_pylist(), batch.column("state").to_pylist(), strict=True):
            n, total = n + more, total + np.frombuffer(state)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])], ["n", "state"])


def train_on_all(network: Network, training: DataFrame, vocabulary: Vocabulary) -> int:
    """Train on every window of the training texts; returns how many there were."""
    rows = identified_texts(training).mapInArrow(lambda b: _windows(b, vocabulary), "round int, windows binary")
    rows, shares, seen = staged_columns(rows), vocabulary.shares, 0
    tasks = max(1, int(vocabulary.total) // TASK_WINDOWS)
    for k in range(ROUNDS):
        part = rows.where(F.col("round") == k).select("windows").coalesce(tasks)
        ends = part.mapInArrow(lambda b, k=k: _trained(b, network, shares, k), "n long, state binary")
        sums = ends.repartition(-(-tasks // ADDED)).mapInArrow(_added, "n long, state binary").collect()
        if sums:
            n = sum(r["n"] for r in sums)
            network.set_state(sum(np.frombuffer(r["state"]) for r in sums) / n)
            seen += n
    return seen


def _scored(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, network: Network) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "token", "n_tokens", "n_common", "common_log", "model_log"]
    for batch in slices(batches):
        tokens, kinds, bounds = tokens_of(batch.column("text"))
        counts, classes = vocabulary.look_up(tokens, kinds)
        common = counts >= 0
        model = network.log10_probabilities(classes, contexts_of(classes, bounds)) - vocabulary.log_sizes[classes]
        sums = [np.add.reduceat(x.astype(np.float64), bounds[:-1]) for x in (common, np.where(common, np.log10(np.maximum(counts, 0) + 0.1), 0), model)]
        ids = batch.column("doc_id").to_numpy()
        # A row for each text; its hash only deals the rows out evenly.
        own = (mixed(ids.astype(np.uint64)) << np.uint64(1)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(own), pa.array(np.diff(bounds)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], names
        )
        # And one for each token whose count has to be looked up elsewhere.
        rest = np.flatnonzero(~common)
        none, zero = pa.array(np.zeros(len(rest), np.int64)), pa.array(np.zeros(len(rest)))
        of = np.repeat(ids, np.diff(bounds))[rest]
        yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(tokens[rest]), none, none, zero, zero], names)


def language_model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every text by a model learned from the training texts.

    Columns: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that training texts hold), ``train_tokens``, ``base_score`` (log10 of the
    text's probability by smoothed word counts alone) and ``score`` (by the
    network).  NULL and empty texts are one end.  Rows that share a ``doc_id``
    are scored as one.
    """
    counts = reliable_checkpoint(token_counts(training))
    vocabulary = Vocabulary(counts)
    network = Network(vocabulary.shares)
    if vocabulary.total:
        train_on_all(network, training, vocabulary)
    scored = identified_texts(docs).mapInArrow(
        lambda b: _scored(b, vocabulary, network),
        "doc_id long, token long, n_tokens long, n_common long, common_log double, model_log double",
    )
    rare = F.when(F.col("n_tokens") == 0, F.log10(F.coalesce(F.col("n"), F.lit(0)) + 0.1)).otherwise(0.0)
    totals = (
        scored.join(counts.select("token", "n"), "token", "left")
        .select("doc_id", "n_tokens", "model_log", (F.col("common_log") + rare).alias("log_counts"),
                (F.col("n_common") + F.when((F.col("n_tokens") == 0) & F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"))
        .groupBy("doc_id")
        .agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "model_log")))
    )
    size = float(np.log10(vocabulary.total + 0.1 * (vocabulary.distinct + 1)))
    return totals.select(
        "doc_id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (F.col("log_counts") + F.col("model_log")).alias("score"),
    )
