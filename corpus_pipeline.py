"""Corpus pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve their input columns. See
`shopstream.llm` and the individual operators for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import WORD
from shopstream.llm.jaccard import drop_near_duplicates
from shopstream.llm.lines import remove_repeated_lines
from shopstream.llm.mixing import mixed_documents
from shopstream.llm.quality import fit_lower_limits, filter_by_quality
from shopstream.llm.queries import TRAINING_MIX, documents, piece_digests
from shopstream.session import materialize, passing_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs, limits=fit_lower_limits(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update `n_chars`. Drop a document if the removal leaves it with no words."""
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduplicated = remove_repeated_lines(wrapped).filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents according to the training mix, which samples each at most twice."""
    return mixed_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the sequence segments."""
    return piece_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with passing_steps(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
