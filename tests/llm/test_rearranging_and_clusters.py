"""Fill-in-the-middle texts, vector clusters, best-fit sequences and token ids against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import best_fit, centroids, fill_in_middle
from starloom.llm.tokens import Encoder, default_tokenizer

TOKENS = re.compile("[A-Za-z]+|[^A-Za-z]")


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: shared passages, runs of letters longer than a chunk, marks, odd characters and none at all."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcXYZé", k=draw.randint(1, 9)))
    shared = " ".join(word() for _ in range(2000))
    texts: dict[int, str | None] = {1: None, 2: "", 3: "a", 4: "é", 5: " ", 6: "has <S> in it", 7: "x" * 5000, 8: "\U0001f600" * 900, 9: "ab" * 3000 + "\n"}
    for k in range(20, 60):
        texts[k] = word() + shared[draw.randrange(500) : draw.randrange(600, 9000)] + word()
    return texts


TEXTS = made_up_texts()


def rearranged(doc_id: int, text: str) -> tuple:
    """The same by the definition: tokens are listed, and cut at two drawn places."""
    tokens, digest = TOKENS.findall(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    first, second, kept, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or kept % 100 >= 90 or any(m in text for m in fill_in_middle.MARKS):
        return len(tokens), "plain", None, None, text
    if order % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    rows = [(k, v, "x", 1) for k, v in TEXTS.items()] + [(None, "no id", "x", 1), (20, TEXTS[20], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(2)
    found = fill_in_middle.fill_in_middle(docs).withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form")))
    got = found.collect()
    assert sorted(r["doc_id"] for r in got) == sorted([*TEXTS, 20])
    for r in got:
        text = TEXTS[r["doc_id"]] or ""
        assert tuple(r)[1:6] == rearranged(r["doc_id"], text)
        assert r["again"] == text
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.where("doc_id < 0")).collect() == []


def test_shared_chunks_are_summed_up_once():
    texts = pa.array([(TEXTS[k] or "").encode() for k in range(20, 60)])
    memory, draws = fill_in_middle.Summaries(), [np.zeros(40, np.int64)]
    first, _ = fill_in_middle.locate(texts, draws, memory)
    known = len(memory._number)
    again, _ = fill_in_middle.locate(texts, draws, memory)
    assert len(memory._number) == known < 200
    assert first.tolist() == again.tolist() == [len(TOKENS.findall(TEXTS[k])) for k in range(20, 60)]


def plain_clusters(vectors: list[tuple[int, list[int]]], clusters: int, rounds: int) -> tuple[list, list]:
    """Nearest centroids with Python's whole numbers."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    middles = [list(v) for _, v in order[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    near = lambda v: min((far(v, c), k) for k, c in enumerate(middles))
    for _ in range(rounds):
        members = [[] for _ in middles]
        for _, v in vectors:
            members[near(v)[1]].append(v)
        middles = [[sum(d) // len(some) for d in zip(*some, strict=True)] if some else c for some, c in zip(members, middles, strict=True)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in vectors), middles


def test_clusters(spark):
    draw = random.Random(2)
    vector = lambda: [draw.gauss(0, 0.2) for _ in range(4)]
    good = [(k, vector()) for k in range(60)] + [(k, [0.5, -0.25, 0.125, 0.0]) for k in range(60, 90)] + [(5, vector())]
    good.append((99, [1e300, -1e300, 0.0, 0.0]))
    odd = [(200, None), (201, [1.0]), (202, [0.0] * 5), (203, [None, 0.0, 0.0, 0.0]), (204, [math.nan] * 4), (205, [math.inf] * 4), (None, [0.0] * 4)]
    rows = spark.createDataFrame([(*r, 3, "x") for r in good + odd], "vec_id long, embedding array<double>, cluster int, vector string").repartition(3)
    whole = [(i, [max(min(math.floor(256 * x), centroids.LARGEST), -centroids.LARGEST) for x in v]) for i, v in good]
    expected, middles = plain_clusters(whole, 7, 3)
    vectors, clusters = centroids.cluster(rows, clusters=7, rounds=3, dimensions=4)
    assert sorted(map(tuple, vectors.collect())) == expected
    got = {r["cluster"]: r for r in clusters.collect()}
    assert [got[k]["centroid"] for k in range(7)] == middles
    for k in range(7):
        assert (got[k]["cluster_inertia"] or 0) == sum(d for _, c, d in expected if c == k)
    few, groups = centroids.cluster(rows.where("vec_id < 3"), clusters=7, rounds=1, dimensions=4)
    assert few.count() == groups.count() == 3
    none, groups = centroids.cluster(rows.where("vec_id > 1000"), dimensions=4)
    assert none.count() == groups.count() == 0


def test_dictionaries_lose_nothing():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 3, (500, 10)).astype(np.int32)
    vectors[100:400] = vectors[0]
    blocks = centroids.dictionaries(vectors)
    assert np.array_equal(np.hstack([subvectors[codes] for _, subvectors, codes in blocks]), vectors)
    assert len(blocks) < 10
    assert all(len(np.unique(s, axis=0)) == len(s) for _, s, _ in blocks)


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("documents,attention", [(None, None), (3, None), (None, 2500)])
def test_sequences_keep_every_capacity(spark, rule, documents, attention):
    draw = random.Random(4)
    lengths = [draw.choice([1, 1, 2, 7, 19, 30, 31, 50]) for _ in range(700)]
    pieces = spark.createDataFrame([(k % 600, n, "x") for k, n in enumerate(lengths)], "doc_id long, length long, _count string").repartition(5)
    limits = best_fit.Capacities(64, documents, attention)
    got = best_fit.pack(pieces, limits, rule).toPandas()
    assert sorted(got["length"]) == sorted(lengths)
    for _, some in got.sort_values("offset").groupby("sequence_id"):
        assert some["offset"].tolist() == (some["length"].cumsum() - some["length"]).tolist()
        assert some["length"].sum() <= 64 and len(some) <= (documents or 64) and (some["length"] ** 2).sum() <= (attention or 64**2)
    least = max(sum(lengths) / 64, len(lengths) / (documents or 64), sum(n * n for n in lengths) / (attention or 64**2), lengths.count(50) if attention else 0)
    assert got["sequence_id"].nunique() <= 1.1 * least + 1


def test_sequences_of_nothing_and_of_too_much(spark):
    pieces = spark.createDataFrame([(1, 65)], "doc_id long, length long")
    assert best_fit.pack(pieces.where("length = 0")).count() == 0
    with pytest.raises(ValueError, match="65 tokens"):
        best_fit.pack(pieces, best_fit.Capacities(65, attention=100))


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_are_those_of_the_tokenizer(file):
    """Random texts of letters that change length or neighbours when lower-cased or composed."""
    from tokenizers import Tokenizer

    path, draw = default_tokenizer().replace("word_bpe_49k.json", file), random.Random(5)
    parts = [*"abİıĞŞçßΣσςA'’.,!?-_ \n\t\r\x1c\x85\xa0́̇̈가각가०½Ⅷ", "\U0001f600", "<|endoftext|>", "'s", "'LL", "YENİ,", "GİZLİ.", "ΑΣ."]
    texts = ["", "YENİ,"] + ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(4000)]
    ids, bounds = Encoder(path).encode(pa.array([t.encode() for t in texts]))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [e.ids for e in expected]
