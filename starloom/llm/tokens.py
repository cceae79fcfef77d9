"""Token ids of whole texts, encoding each distinct word of a batch once.

Most words of a corpus are repeats.  Where a tokenizer's own rules part texts
at white space before anything else, the ids of a text are those of its words
in a row, so a batch's distinct words are encoded and all others are looked up.
Nothing is kept from one batch to the next.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes whose words are encoded together.
BATCH_BYTES = 8 << 20
#: Words given to the tokenizer at once, as one text.
GROUP = 100

# The splitting rule under which letters and the marks after them are encoded apart.
_WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters that are lower-cased one by one, then ASCII marks.
_STEM_AND_MARKS = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-į]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _parts_words(rules: dict) -> bool:
    """Whether a tokenizer file lower-cases texts and splits them by the word rule."""
    steps = (rules.get("normalizer") or {}).get("normalizers", [])
    split = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and split.get("pattern") == {"Regex": _WORD_RULE}
        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in rules["added_tokens"])
    )


def _gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of values that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes texts to the ids that the tokenizer gives for each alone."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            self._by_word = _parts_words(json.load(file))

    def _units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and the n + 1 bounds between them."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for first in range(0, len(units), GROUP):
            some = units[first : first + GROUP]
            got = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            starts = np.cumsum([0] + [len(u) + 1 for u in some[:-1]])
            places = np.array([a for a, _ in got.offsets], np.int64)
            ids.append(np.array(got.ids, np.uint32))
            counts.append(np.bincount(np.searchsorted(starts, places, side="right") - 1, minlength=len(some)))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words, of which many share a stem: each stem is encoded once."""
        parted = pc.extract_regex(words, pattern=_STEM_AND_MARKS)
        whole = pc.if_else(parted.is_valid(), pc.utf8_lower(pc.struct_field(parted, 0)), words).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(parted, 1), "").dictionary_encode()
        units = whole.dictionary.to_pylist()
        ids, bounds = self._units(units + marks.dictionary.to_pylist())
        pairs = np.stack([whole.indices.to_numpy(), marks.indices.to_numpy() + len(units)], axis=1).ravel()
        lengths = np.diff(bounds)[pairs]
        return _gathered(ids, bounds[pairs], lengths), np.append(0, np.cumsum(lengths)[1::2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 bounds between texts.

        ``texts`` holds UTF-8 bytes; bytes that are none become U+FFFD.
        """
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
        if not self._by_word:
            found = self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            ids = [np.array(e.ids, np.uint32) for e in found]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])
        parted = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = parted.flatten().dictionary_encode()
        ids, bounds = self._words(words.dictionary)
        which = words.indices.to_numpy()
        lengths = np.diff(bounds)[which]
        ends = np.append(0, np.cumsum(lengths))
        offsets = parted.offsets.to_numpy()
        return _gathered(ids, bounds[which], lengths), ends[offsets - offsets[0]]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Close every text's ids with ``end_id``."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
