"""Predefined queries that run each corpus operator with its production settings on a directory of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.jaccard import similarity_classes
from shopstream.llm.language import identify_languages, train_language_model
from shopstream.llm.lines import remove_repeated_lines
from shopstream.llm.mixing import MixConfig, mix_report
from shopstream.llm.packing import pack_documents
from shopstream.llm.page_archive import archive_inventory, archive_pages
from shopstream.llm.quality import assess_quality, fit_lower_limits
from shopstream.llm.search import build_search_index, search
from shopstream.llm.substrings import remove_repeats
from shopstream.llm.token_store import read_token_store, write_token_store
from shopstream.session import scratch_folder, new_scratch_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget_share=1.5, max_epochs=2)

VOCABULARY = "word_bpe_49k.json"
STORED_END_ID = 1
PACKED_END_ID = 2

QUERY_SAMPLE_INTERVAL = 50


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source`, `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document; return word counts and a hash of the retained text."""
    retained_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds, excluding `held_out` rows."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and read back its inventory."""
    location = new_scratch_path(spark, "archive")
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), location)
    return archive_inventory(spark, location).drop("url")


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    return pack_documents(docs, _tokenizer_file(tokenizer_dir), PACKED_END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return piece_digests(documents(spark, data_dir), tokenizer_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, compression ratio and filter decision."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = documents(spark, data_dir)
    assessed = assess_quality(
        docs.select("doc_id", "text", "lang"), limits=fit_lower_limits(docs)
    )
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "compression_ratio"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a grammar-compressed token store, read it back, and return each document's offset and checksum."""
    location = new_scratch_path(spark, "tokens")
    write_token_store(
        documents(spark, data_dir),
        location,
        _tokenizer_file(tokenizer_dir),
        STORED_END_ID,
    )
    return read_token_store(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    report = mix_report(documents(spark, data_dir), TRAINING_MIX)
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8, 5-word shingles)."""
    return similarity_classes(documents(spark, data_dir))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches per query, using the full text of every 50th document as a query."""
    docs = documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    with scratch_folder(spark) as location:
        build_search_index(docs, location)
        return search(queries, location)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line and return the resulting documents."""
    docs = remove_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_removed", "text")
