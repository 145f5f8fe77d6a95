"""Queries that run each corpus operator with default parameters, given a session and a directory.

Large outputs such as texts and token ids are reported as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, expr, sha2, size

from hearthbook.llm import language, packing, token_store
from hearthbook.llm.decontamination import find_contamination
from hearthbook.llm.jaccard import cluster_near_duplicates
from hearthbook.llm.licenses import scan_licenses
from hearthbook.llm.parity import JaccardSimilarity
from hearthbook.llm.substring_dedup import remove_repeated_words
from hearthbook.llm.suffix_dedup import remove_repeated_bytes
from hearthbook.llm.tables import read_benchmark, read_documents, read_pages
from hearthbook.llm.tokens import Vocabulary, vocabulary_path
from hearthbook.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from hearthbook.session import make_temp_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with 25% of documents held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, sf_dir)
    profiles = language.learn_profiles(docs.filter(~held_out))
    predictions = language.identify_language(docs, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, sf_dir), JaccardSimilarity(4, percent=85)
    )


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document statistics.

    ``n_repeated`` counts the bytes in repeats of at least 250 bytes (about fifty short words),
    whether or not they were removed.
    """
    docs = read_documents(spark, sf_dir)
    return remove_repeated_bytes(docs, min_bytes=400, report_bytes=250).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated sequences of at least 35 words and return per-document statistics."""
    deduped = remove_repeated_words(read_documents(spark, sf_dir), min_words=35)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and closest match."""
    contamination = find_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )
    by_edits_expr = (
        "transform(matches, m -> struct(m.edits, m.item_id, m.start, m.end))"
    )
    closest = array_min(expr(by_edits_expr)).alias("closest")
    summary = contamination.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), closest
    )
    return summary.select("doc_id", "contaminated", "n_items", "closest.*")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license notices, best match and most restrictive category."""
    scanned = scan_licenses(read_documents(spark, sf_dir))
    return scanned.select("doc_id", "license", "coverage", "category", "notices")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` and host reputation."""
    classified = classify_urls(read_pages(spark, sf_dir), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def token_blocks(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a compressed token store, then read it back and summarize it."""
    path = output or make_temp_path(spark, "token_blocks")
    vocabulary = Vocabulary.load(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    token_store.write_token_store(read_documents(spark, sf_dir), path, vocabulary)
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def tiered_packing(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of up to 2,048 tokens and return the manifest."""
    path = output or make_temp_path(spark, "tiered_packing")
    vocabulary = Vocabulary.load(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)
    return packing.pack_documents(
        read_documents(spark, sf_dir), path, vocabulary
    ).manifest()
