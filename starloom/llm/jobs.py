"""The corpus operators over the tables of a folder, each with its production settings.

Every function takes the session and a folder that holds ``documents.parquet``
and, where needed, ``benchmark.parquet``, ``labels.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import best_fit, centroids, decontamination, fill_in_middle, importance, language, line_frequency, main_text, neural_scores, packing, repeats, similarity, token_files
from starloom.llm.tokens import default_tokenizer
from starloom.session import join_path, reliable_checkpoint

#: Labelled texts that teach what a good text is.
TARGET_TEXTS = 20_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, and a checksum of its ids."""
    return pack_documents(table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of all documents with their token ids and their place in training sequences."""
    return packing.pack_texts(docs, default_tokenizer())


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, and list what they hold as read back."""
    path = token_files.new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, default_tokenizer())
    read = token_files.read_token_files(spark, path)
    read = reliable_checkpoint(read.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return token_files.with_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    told = language.language_mixtures(docs, docs.where(~held_out))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.words_covered().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by importance resampling towards good, harmless texts."""
    return sample_good_texts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def sample_good_texts(docs: DataFrame, labels: DataFrame, target_texts: int = TARGET_TEXTS) -> DataFrame:
    """``doc_id`` and ``log_weight`` of the texts kept: as large a share as is good among the labelled.

    At most ``target_texts`` good texts teach what to look for; all texts are weighed.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    # Those that teach are chosen by a hash of their ids.
    ids = labels.where(good).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(target_texts)
    target = docs.join(F.broadcast(ids), "doc_id")
    return importance.gumbel_top(importance.importance(docs, target), 1.0 if share is None else share)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return line_frequency.quality_verdicts(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a model of nine tenths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = neural_scores.language_model_scores(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out)


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.similar_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what is left."""
    cut = repeats.without_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of the output and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    again = fill_in_middle.restored(F.col("output"), F.col("form"))
    sums = [F.sha2(text, 256).alias(name) for name, text in (("output_sha256", F.col("output")), ("restored_sha256", again))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *sums)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with its distance and its cluster's checksum and inertia."""
    vectors, clusters = centroids.cluster(table(spark, folder, "embeddings"))
    clusters = clusters.select("cluster", "cluster_inertia", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    # A row per cluster meets in this window, and is sent to all tasks.
    clusters = clusters.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(1))))
    return vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences of 2048 tokens as possible."""
    window = best_fit.Capacities().tokens
    pieces = packing.cut_pieces(table(spark, folder, "documents"), default_tokenizer(), end_id=0, window=window)
    return best_fit.pack(pieces.drop("doc_tokens")).select(
        "doc_id",
        (F.col("start") / window).cast("int").alias("piece"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
