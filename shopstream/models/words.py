"""Chinese new-word discovery from product names and search keywords.

A character n-gram is treated as a word if it has high cohesion and high freedom: its parts co-occur far more often
than by chance (pointwise mutual information, PMI), and its left and right neighbours vary (branching entropy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import HAN, tokens
from shopstream.operators.dictionary import get_valid_words, with_matched_words
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.session import materialize

_COUNTS = ("texts", "sold_lines", "searches")

# N-grams up to this length are counted in one pass; few words are longer.
_INITIAL_MAX_LENGTH = 6


def _han_runs(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract contiguous runs of Han characters and count their distinct texts, sold lines and searches.

    Statistics use distinct texts so that a single bestseller's name is not mistaken for a word.
    """
    texts = union_by_name(
        lines.groupBy(F.col("sku_name").alias("text")).agg(
            F.count("*").alias("sold_lines")
        ),
        requests.groupBy(F.col("keyword").alias("text")).agg(
            F.count("*").alias("searches")
        ),
    )
    return (
        texts.withColumns(
            {
                "texts": F.lit(1),
                "run": F.explode(F.regexp_extract_all("text", F.lit(f"{HAN}+"), 0)),
            }
        )
        .groupBy("run")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNTS))
    )


def _candidate_ngrams(runs: DataFrame, min_texts: int) -> DataFrame:
    """Return the n-grams of any length that could be a word or part of one.

    The maximum length doubles on each iteration. A word's prefix has at least as many occurrences and distinct
    left neighbours as the word itself, so only frequent prefixes with varied left neighbours are extended.
    """
    max_length = _INITIAL_MAX_LENGTH
    ngram_batches = [materialize(_ngram_stats(runs, 1, max_length))]
    while True:
        is_extendable = (
            (F.length("word") == max_length)
            & (F.col("texts") >= min_texts)
            & F.col("begins_freely")
        )
        prefixes = (
            ngram_batches[-1]
            .filter(is_extendable)
            .select(F.col("word").alias("beginning"))
        )
        if prefixes.isEmpty():
            return union_by_name(*ngram_batches)
        ngram_batches.append(
            materialize(_ngram_stats(runs, max_length + 1, 2 * max_length, prefixes))
        )
        max_length *= 2


def _ngram_stats(
    runs: DataFrame, min_length: int, max_length: int, prefixes: DataFrame | None = None
) -> DataFrame:
    """Compute counts and the minimum of left and right entropy per n-gram, optionally filtered by `prefixes`."""
    # Each match holds a character's left neighbour (a space at a run boundary), the character and the text after it.
    contexts = F.regexp_extract_all(
        F.format_string(" %s ", "run"),
        F.lit(rf"(?=(.\S.{{{min_length},{max_length}}}))."),
        1,
    )
    starts = runs.withColumn("stretch", F.explode(contexts)).drop("run")
    if prefixes is not None:
        starts = filter_by_keys(
            starts.withColumn("beginning", F.substring("stretch", 2, min_length - 1)),
            prefixes,
            "beginning",
        )
    occurrences = starts.withColumn(
        "length", F.explode(F.sequence(F.lit(min_length), F.length("stretch") - 2))
    ).select(
        F.substring("stretch", 2, F.col("length")).alias("word"),
        F.substring("stretch", 1, 1).alias("before"),
        F.substring("stretch", F.col("length") + 2, 1).alias("after"),
        *_COUNTS,
    )
    sums = [F.sum(name).alias(name) for name in _COUNTS]
    # A run boundary is always a word boundary, so each occurrence there counts as a distinct neighbour.
    entropy_term = F.when(
        F.col("neighbour") != " ", F.col("texts") * F.log2("texts")
    ).otherwise(0.0)
    return (
        occurrences.unpivot(
            ["word", *_COUNTS], ["before", "after"], "side", "neighbour"
        )
        .groupBy("word", "side", "neighbour")
        .agg(*sums)
        .groupBy("word", "side")
        .agg(
            *sums,
            (F.log2(F.sum("texts")) - F.sum(entropy_term) / F.sum("texts")).alias(
                "entropy"
            ),
            ((F.count("*") > 1) | F.bool_or(F.col("neighbour") == " ")).alias("varies"),
        )
        .groupBy("word", *_COUNTS)
        .agg(
            F.min("entropy").alias("freedom"),
            F.bool_or(F.col("varies") & (F.col("side") == "before")).alias(
                "begins_freely"
            ),
        )
    )


def discover_words(
    lines: DataFrame,
    requests: DataFrame,
    search_words: DataFrame,
    min_texts: int = 3,
    min_cohesion: float = 2.0,
    min_freedom: float = 1.5,
) -> DataFrame:
    """Find words missing from the dictionary, with their counts, `cohesion` and `freedom` (both in bits).

    Candidates that only concatenate known or discovered words are excluded.
    """
    ngrams = _candidate_ngrams(_han_runs(lines, requests), min_texts)
    total_chars = ngrams.filter(F.length("word") == 1).select(F.sum("texts")).scalar()
    splits = (
        ngrams.filter(
            (F.length("word") > 1)
            & (F.col("texts") >= min_texts)
            & (F.col("freedom") >= min_freedom)
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length("word") - 1)))
        .withColumns(
            {"head": F.left("word", "cut"), "tail": F.substr("word", F.col("cut") + 1)}
        )
    )
    for part in ("head", "tail"):
        splits = join_dimension(
            splits,
            ngrams.select("word", "texts").toDF(part, f"{part}_texts"),
            [part],
            "left",
        )
    # An uncounted suffix always follows the same character, so that split never has the lowest PMI.
    splits = splits.withColumn("tail_texts", F.coalesce("tail_texts", "texts"))
    candidates = materialize(
        splits.withColumn(
            "bond",
            F.log2(
                F.col("texts") / F.col("head_texts") * total_chars / F.col("tail_texts")
            ),
        )
        .groupBy("word", *_COUNTS, "freedom")
        .agg(F.min("bond").alias("cohesion"))
        .filter(F.col("cohesion") >= min_cohesion)
    )
    known_words = get_valid_words(search_words)
    subword_tokens = tokens("word", F.array_remove("words", F.col("word")))
    return (
        with_matched_words(
            candidates, "word", known_words.union(candidates.select("word"))
        )
        .filter(F.exists(subword_tokens, lambda token: F.length(token) == 1))
        .join(known_words, "word", "left_anti")
        .select(
            "word",
            *_COUNTS,
            *(F.round(name, 6).alias(name) for name in ("cohesion", "freedom")),
        )
    )
