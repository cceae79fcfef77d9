"""Fill-in-the-middle texts: the end of a document is told before its middle.

Documents are cut between tokens (a run of letters A-Z and a-z, or any other
character).  To find the k-th token of a text without scanning it anew, a
rolling hash parts the text into chunks where its own content says so, and a
task remembers a summary of each chunk: its tokens, its characters, and whether
a letter stands at either end.  Passages that many texts share are summed up
once.  Two summaries combine by adding their counts, less one where a run of
letters crosses the boundary, and running sums of them lead to the chunk that
holds a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import flat_bytes, identified_texts, slices

MARKS = ("<P>", "<S>", "<M>")
#: A chunk ends where this many bits of the rolling hash are 0, so after 512 bytes on average.
CHUNK_BITS = 9
#: Ends closer to the one before than this are no ends, so that monotonous text isn't shredded.
LEAST_CHUNK = 64
#: Text bytes whose summaries a task remembers; beyond it, memory starts anew.
MEMORY_BYTES = 32 << 20

_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_GEAR = np.random.default_rng(29).integers(0, 1 << 32, 256, np.uint64).astype(np.uint32)


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks end: at every text's end, and inside by the 32 bytes before.

    A chunk never ends within a character.
    """
    rolling, reach = _GEAR[data], 1
    while reach < 32:  # each byte's number, shifted by one more bit for every byte since
        rolling[reach:] += rolling[:-reach] << np.uint32(reach)
        reach *= 2
    ends = np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    ends = ends[np.diff(ends, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    ends = ends[ends < len(data)]
    ends = ends[data[ends] & 0xC0 != 0x80]
    return np.union1d(ends, bounds[1:])


def token_starts(data: np.ndarray) -> np.ndarray:
    """Whether a token starts at each byte, the first one counting as a start."""
    letter = _LETTER[data]
    starts = data & 0xC0 != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


class Summaries:
    """Tokens, characters and letters at the ends of chunks, remembered by the chunks' content."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._number: dict[bytes, int] = {}
        self._table = np.zeros((0, 4), np.int64)
        self._bytes = 0

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row for each chunk: tokens, characters, letter at the start, letter at the end."""
        if self._bytes > MEMORY_BYTES:
            self._forget()
        text, number = data.tobytes(), self._number
        known = len(number)
        # Looking a chunk up compares its whole content, not a hash alone.
        which = [number.setdefault(text[a:b], len(number)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        which = np.array(which, np.int64)
        new, first = np.unique(which, return_index=True)
        first = first[new >= known]
        if len(first):
            a, b = starts[first], ends[first]
            begins = token_starts(data)
            tokens = np.append(0, np.cumsum(begins))
            characters = np.append(0, np.cumsum(data & 0xC0 != 0x80))
            # A run of letters from the chunk before starts anew here.
            cut = (~begins[a]).astype(np.int64)
            rows = [tokens[b] - tokens[a] + cut, characters[b] - characters[a], _LETTER[data[a]], _LETTER[data[b - 1]]]
            self._table = np.concatenate([self._table, np.stack(rows, axis=1).astype(np.int64)])
            self._bytes += int((b - a).sum())
        return self._table[which]


def _character_of_token(chunk: np.ndarray, token: int, joined: bool) -> int:
    """How many characters stand before a token of a chunk; ``joined`` if its first run of letters began earlier."""
    starts = token_starts(chunk)
    starts[0] &= not joined
    return int(np.count_nonzero(chunk[: np.flatnonzero(starts)[token]] & 0xC0 != 0x80))


def locate(texts: pa.Array, draws: list[np.ndarray], memory: Summaries) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and for each draw the characters before token ``draw % (tokens + 1)``."""
    data, bounds = flat_bytes(texts)
    tokens, places = np.zeros(len(texts), np.int64), np.zeros((len(draws), len(texts)), np.int64)
    if not len(data):
        return tokens, places
    filled = np.flatnonzero(np.diff(bounds))
    ends = chunk_ends(data, bounds)
    ends = ends[ends > 0]
    starts = np.append(0, ends[:-1])
    count, characters, begins, stops = memory.of(data, starts, ends).T
    joined = np.append(False, (begins[1:] & stops[:-1]).astype(bool)) & ~np.isin(starts, bounds)
    upto = np.append(0, np.cumsum(count - joined))
    before = np.append(0, np.cumsum(characters))
    chunk = np.searchsorted(starts, bounds[:-1]), np.searchsorted(ends, bounds[1:], side="right")
    tokens = upto[chunk[1]] - upto[chunk[0]]
    tokens[np.diff(bounds) == 0] = 0
    for row, draw in zip(places, draws, strict=True):
        wanted = draw % (tokens + 1)
        holds = np.searchsorted(upto, upto[chunk[0]] + wanted, side="right") - 1
        for k in filled.tolist():
            if wanted[k] == tokens[k]:
                row[k] = before[chunk[1][k]] - before[chunk[0][k]]
                continue
            c = holds[k]
            inside = int(upto[chunk[0][k]] + wanted[k] - upto[c])
            row[k] = before[c] - before[chunk[0][k]] + _character_of_token(data[starts[c] : ends[c]], inside, bool(joined[c]))
    return tokens, places


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    memory = Summaries()
    for columns in batches:
        found = [np.zeros((3, 0), np.int64)]
        for some in slices([pa.RecordBatch.from_arrays(list(columns), ["text", "first", "second"])]):
            tokens, places = locate(some.column("text"), [some.column(c).to_numpy() for c in ("first", "second")], memory)
            found.append(np.stack([tokens, places.min(axis=0), places.max(axis=0)]))
        yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["n", "start", "stop"])


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Move the middle of texts to their end, each part after a mark of its own.

    Columns: ``doc_id``; ``n`` (tokens); ``form``; ``prefix_chars`` and
    ``middle_chars`` (NULL if plain); ``output``.  About ``percent`` of the
    texts are rearranged: prefix, suffix, middle (``psm``), or for
    ``suffix_first_percent`` of them suffix, prefix, middle (``spm``).  The others
    stay ``plain``, as do NULL and empty texts (both '') and those that hold a
    mark already.  Draws depend on ``doc_id`` and ``seed`` alone, so equal rows
    give equal results; rows without a ``doc_id`` are left out.
    """
    cuts = F.arrow_udf(_cuts, "n long, start long, stop long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    texts = identified_texts(docs).select("doc_id", "text", *draws)
    text = F.col("text").cast("string")
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains(text, F.lit(mark))
    plain = (F.length("text") == 0) | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    found = texts.select("doc_id", text.alias("text"), form.alias("form"), cuts("text", "h1", "h2").alias("cut"))
    prefix = F.substr("text", F.lit(1), F.col("cut.start"))
    middle = F.substr("text", F.col("cut.start") + 1, F.col("cut.stop") - F.col("cut.start"))
    suffix = F.substr("text", F.col("cut.stop") + 1)
    before, after, between = map(F.lit, MARKS)
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(before, prefix, after, suffix, between, middle))
        .otherwise(F.concat(after, suffix, before, prefix, between, middle))
    )
    moved = F.col("form") != "plain"
    return found.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.start")).alias("prefix_chars"),
        F.when(moved, F.col("cut.stop") - F.col("cut.start")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
