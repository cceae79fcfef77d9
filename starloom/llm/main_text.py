"""The main text of a web page, as its best contiguous run of content.

A page is a row of tags and words.  Pages whose main part is marked up by their
authors teach a weight for every kind of tag and for words by the element that
they stand in: the log of how much likelier it is inside the main part than
outside.  A linear scan finds the run with the largest sum.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import ship_package, slices

#: About so many pages, chosen by a hash of their ids, teach the weights.
TRAINING_PAGES = 3_000

def _markup(attributes: str) -> re.Pattern[str]:
    return re.compile(
        rf"""<!--.*?(?:-->|\Z)
        |<(?P<raw>script|style|noscript|template|textarea|iframe|svg(?![^>]*/>))(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
        |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>{attributes})>
        |<[!?/][^>]*>""",
        re.DOTALL | re.IGNORECASE | re.VERBOSE,
    )


_MARKUP = _markup(r"""(?:[^>"']|"[^"]*"|'[^']*')*+""")
_UNQUOTED = _markup("[^>]*")
_CUT_OFF = re.compile(r"<(?:!--.*|[a-z!/?][^<>]*)(?P<name>)\Z", re.DOTALL | re.IGNORECASE)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_MAIN = frozenset(["article", "main"])
# Elements, and names in class, id or role, that hold no part of an article.
_ASIDE = frozenset("nav aside footer form button select head title".split())
_ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|comments?|cookies?|footer|menu|nav\w*|newsletter|notice|promo\w*|related|share|sidebar|sponsor\w*|subscribe)(?:$|[\s_-])", re.IGNORECASE)

#: Kind of token, its number of words (0: a tag), its text, and flags:
#: a new block starts, it stands in the main part, it stands aside.
Token = tuple[str, int, str, bool, bool, bool]


def markup_of(html: str) -> Iterator[re.Match[str]]:
    """Comments, scripts and tags in order, in time that grows with the page's length alone.

    Quotes may hold a closing bracket, but once one stays open up to the end of
    the page, tags end at the next bracket from there on.
    """
    pattern, last = _MARKUP, html.rfind(">")
    at = html.find("<")
    while 0 <= at < last:
        tag = pattern.match(html, at)
        if not tag and (tag := _UNQUOTED.match(html, at)):
            pattern = _UNQUOTED
        if tag:
            yield tag
        at = html.find("<", tag.end() if tag else at + 1)
    if at >= 0 and (tag := _CUT_OFF.search(html, at)):
        yield tag


def tokens_of(html: str) -> list[Token]:
    """Tags and runs of words between them; comments, scripts and styles are neither."""
    found: list[Token] = []
    open_elements: list[tuple[str, bool, bool]] = [("", False, False)]
    depths: Counter[str] = Counter()  # open elements of each name

    def words(text: str) -> None:
        if text and not text.isspace():
            name, main, aside = open_elements[-1]
            found.append((f"words in {name}", len(text.split()), text, False, main, aside))
        elif text and found:
            found.append(("space", 0, " ", False, *open_elements[-1][1:]))

    at = 0
    for tag in markup_of(html):
        words(html[at : tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        _, main, aside = open_elements[-1]
        if tag["end"]:
            closed = "" if depths[name] else name
            while closed != name:
                closed = open_elements.pop()[0].split(".")[0]
                depths[closed] -= 1
            found.append((f"/{name}", 0, "", name not in _INLINE, main, aside))
            continue
        named = _CLASS.search(tag["rest"])
        full = f"{name}.{named[1].strip().lower()}" if named and named[1].strip() else name
        main = main or name in _MAIN
        aside = aside or name in _ASIDE or (name == "header" and not main) or any(map(_ASIDE_NAMES.search, _CLASS.findall(tag["rest"])))
        if name not in _VOID and not tag["rest"].endswith("/"):
            open_elements.append((full, main, aside))
            depths[name] += 1
        found.append((full, 0, " " if name == "br" else "", name not in _INLINE, main, aside))
    words(html[at:])
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in slices(batches, "html"):
        for html in batch.column("html").to_pylist():
            tokens = tokens_of(html.decode("utf-8", "replace"))
            if any(t[4] for t in tokens):
                for kind, n, _, _, main, aside in tokens:
                    if not (main and aside):
                        (inside if main else outside)[kind] += max(n, 1)
    kinds = sorted(inside.keys() | outside.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()), pa.array([outside[k] for k in kinds], pa.int64())],
        ["kind", "inside", "outside"],
    )


def _pages(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of the tokens seen in pages that mark their main part up."""
    share = TRAINING_PAGES / max(pages.count(), 1)
    some = _pages(pages).where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    counts = some.mapInArrow(_counted, "kind string, inside long, outside long").groupBy("kind")
    # Kinds seen in a few pages only are left to the general weights.
    rows = counts.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).where("inside + outside >= 5").collect()
    return {r["kind"]: math.log((r["inside"] + 0.5) / (r["outside"] + 0.5)) for r in rows}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the run with the largest positive sum, the first and shortest of equals."""
    best, run, start, bounds = 0.0, 0.0, 0, (0, 0)
    for k, score in enumerate(scores):
        if run <= 0:
            run, start = 0.0, k
        run += score
        if run > best:
            best, bounds = run, (start, k + 1)
    return bounds


def main_text(html: str, weights: dict[str, float]) -> str:
    """Blocks of the best run, without what stands aside in it."""
    tokens = tokens_of(html)
    scores = []
    for kind, n, _, _, main, aside in tokens:
        if main and aside:  # left out below, so it doesn't part what surrounds it
            scores.append(0.0)
            continue
        # Unseen kinds: words speak for content and tags against it.
        weight = weights.get(kind, 1.0 if n else -1.0)
        scores.append(-abs(weight) * max(n, 1) if aside else weight * max(n, 1))
    first, last = best_run(scores)
    blocks = [""]
    for _, _, text, block, _, aside in tokens[first:last]:
        if block:
            blocks.append("")
        if not aside:
            blocks[-1] += text
    clean = (" ".join(unescape(b).split()) for b in blocks)
    return "\n\n".join(b for b in clean if b)


def _extracted(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(h.decode("utf-8", "replace"), weights) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a NULL or empty page has an empty text."""
    weights = learn_weights(pages)
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return _pages(pages).mapInArrow(lambda b: _extracted(b, weights), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
