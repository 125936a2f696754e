"""Ready-made jobs of the corpus operators over a folder of tables.

Each takes ``(spark, tables_dir)`` and reads whole tables with production
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from atheneum.functions.markup import strip_markup
from atheneum.llm import (
    language,
    licences,
    matrices,
    mixing,
    neardup,
    neighbours,
    packing,
    periods,
    quality,
    quotes,
    ranked,
    repeats,
    suffix_tree,
    tokens,
    words,
)
from atheneum.llm.graph import saved
from atheneum.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: five-word shingles, similarity of 0.75 or more."""
    return neardup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document, with the verdict of the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.quality_flags(docs, keep_text=False)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.balanced_copies(words.word_counts(docs, column="size", keep_text=False))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = tokens.token_pieces(docs, SEQUENCE_TOKENS)
    digest = saved(pieces.withColumn("ids_crc32", F.crc32("ids").cast(LongType())).drop("ids"))
    return packing.pack_sequences(digest, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, by its text, markup and address.

    The text model is counted on all labelled documents.
    """
    model = language.fit_text_model(read_table(spark, tables_dir, "documents"))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    in_path = F.regexp_extract("url", r"^[^/]*//[^/]*/([a-zA-Z]{2})(?:[/?#]|$)", 1)
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id",
        strip_markup(F.regexp_replace("html", r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")).alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z-]+)", 1).alias("declared"),
        F.when(in_path != "", in_path).otherwise(F.regexp_extract(host, r"\.([a-z]{2})$", 1)).alias("suffix"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
    )
    found = language.identify_languages(pages, model, "text", "declared", "suffix", "host", "domain", keep_text=False)
    return found.withColumnRenamed("language_kept", "kept")


def suffix_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a suffix tree that a seventh of them did not train."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    tree = suffix_tree.fit(docs.where("not held_out").select("text"))
    scored = suffix_tree.score(docs, tree).withColumn("train_tokens", F.lit(tree.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, by phrase and by notice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.scan_licences(docs, keep_text=False)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def reply_ordered_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations without quoted passages, each message after the one it answers."""
    return quotes.reply_threads(read_table(spark, tables_dir, "conversations"))


def packed_token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents as binary matrix rows of 2048 ids, with segment ends and positions."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // matrices.BLOCK_BYTES))
    return matrices.token_matrix(tokens.token_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS, blocks)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that stand more than once in the corpus."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def period_digest(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the most repetitive one, and digests of all runs and the collapsed text."""
    found = periods.collapse_runs(docs.select("doc_id", "text"), keep_text=False)
    # exact comparison of length / period; runs are in order, so the first of equal ones stays
    top = F.reduce(
        "runs",
        F.lit(None).cast(periods.RUN),
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best),
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast(LongType()).alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    items = read_table(spark, tables_dir, "benchmark")
    return ranked.search(read_table(spark, tables_dir, "documents"), items, k=50)
