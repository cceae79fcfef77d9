"""Quality rules on single texts, and on lines that a host repeats across documents.

Menus, notices and templates show as lines that many documents of one host
share.  Such lines are removed from all documents but the first that holds
them, and documents left with little text are rejected.  Everything here runs
as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import sized
from starloom.session import reliable_checkpoint

#: A line is boilerplate in so many documents of a host, however large the host is.
MANY_DOCS = 51
#: On smaller hosts this share of the documents is enough, but never fewer than FEW_DOCS.
HOST_SHARE = 0.05
FEW_DOCS = 5
#: Share of its words that a document must keep once such lines are gone.
LEAST_LEFT = 0.2
#: Words in a window, for repetition within a text; built up by doubling.
WINDOW = 8
#: Parts into which the documents that share one line are dealt.
SALTS = 16

_SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"


def _words(text: Column | str) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def _line_hash(line: Column) -> Column:
    """Equal for lines of one host that differ in case, white space and digits alone."""
    plain = F.translate(F.trim(F.regexp_replace(line, _SPACE, " ")), "123456789", "000000000")
    return F.xxhash64("host", F.lower(plain))


def _doubled(hashes: str, words: int) -> Column:
    """Hashes of runs twice as long, from those of runs of ``words`` words; the last ones run over the end."""
    later = F.slice(hashes, words + 1, F.greatest(F.size(hashes) - words, F.lit(0)))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    host = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host")
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), host, text)


def text_measures(docs: DataFrame) -> DataFrame:
    """Each text with its host, words, their characters, symbols, repeated lines and repeated windows.

    ``n_repeat_words`` counts the words inside windows of eight words that the
    text holds more than once.  Windows are compared by 64-bit hashes.
    """
    rows = _identified(docs).select(
        "doc_id",
        "host",
        "text",
        _words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    symbols = F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))
    rows = rows.select(
        "doc_id",
        "host",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(F.col("text").rlike(f"[{_SYMBOLS}]"), symbols).otherwise(0).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    )
    kept = ["doc_id", "host", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    # Hashes of runs of 2 and then 4 words; a text that repeats none repeats no window.
    for words in (1, 2):
        rows = rows.select(*kept, _doubled("runs", words).alias("runs"))
    runs = F.slice("runs", 1, F.greatest(F.size("runs") - 3, F.lit(0)))
    rows = rows.select(*kept, F.when(F.size(F.array_distinct(runs)) < F.size(runs), _doubled("runs", 4)).alias("windows"))
    windows = F.slice("windows", 1, F.greatest(F.size("windows") - (WINDOW - 1), F.lit(0)))
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select(*kept, pairs.alias("pairs"))
    beside = lambda x, k: F.get("pairs", k)["h"].eqNullSafe(x["h"])
    twice = F.filter("pairs", lambda x, k: beside(x, k - 1) | beside(x, k + 1))
    rows = rows.select(*kept, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("starts"))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(s, a["reach"])).alias("n"), (s + WINDOW).alias("reach")),
        lambda a: a["n"],
    )
    return rows.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def boilerplate_words(docs: DataFrame) -> DataFrame:
    """Lines that too many documents of the host share: ``doc_id``, their ``line_hashes`` and words (``n_removed``).

    Lines are compared in lower case, with runs of white space as one space and
    digits as zeros.  Documents without such lines have no row.
    """
    line, texts = F.col("line"), _identified(docs)
    lines = (
        texts
        .select("doc_id", "host", F.explode(F.split("text", "\n")).alias("line"))
        .where(line.rlike(_WORD))
        .select("doc_id", F.xxhash64("host").alias("host_hash"), _line_hash(line).alias("line_hash"), F.size(_words("line")).alias("n"))
        .groupBy("line_hash", "host_hash", "doc_id")
        .agg(F.sum("n").alias("n"))
    )
    lines = reliable_checkpoint(lines)
    shared = lines.groupBy("line_hash", "host_hash").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first_doc"))
    enough = F.least(F.lit(MANY_DOCS), F.greatest(F.lit(FEW_DOCS), F.ceil(HOST_SHARE * F.count(F.lit(1)))))
    hosts = texts.groupBy(F.xxhash64("host").alias("host_hash")).agg(enough.alias("enough"))
    shared = shared.where(F.col("docs") >= FEW_DOCS).join(sized(reliable_checkpoint(hosts)), "host_hash")
    # A shared line meets its documents in several parts.
    shared = shared.where(F.col("docs") >= F.col("enough")).select(
        "line_hash", "first_doc", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    removed = salted.join(shared, ["line_hash", "salt"]).where(F.col("doc_id") != F.col("first_doc"))
    return removed.groupBy("doc_id").agg(F.sum("n").alias("n_removed"), F.collect_list("line_hash").alias("line_hashes"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, and its ``text`` without boilerplate lines.

    ``base_failed`` marks texts of under 20 words (NULL and empty ones too) and
    texts whose words lie to more than 30 % in repeated windows.  ``kept`` is
    false for them and for documents left with too few words once boilerplate
    lines are removed.  Rows without a ``doc_id`` are left out.
    """
    measured = text_measures(docs).join(sized(reliable_checkpoint(boilerplate_words(docs))), "doc_id", "left")
    own_lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("line_hashes", _line_hash(line)))
    removed = F.coalesce(F.col("n_removed"), F.lit(0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        removed.alias("n_boilerplate_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - removed >= LEAST_LEFT * F.col("n_words"))).alias("kept"),
        F.when(F.col("line_hashes").isNull(), F.col("text")).otherwise(F.array_join(own_lines, "\n")).alias("text"),
    )
