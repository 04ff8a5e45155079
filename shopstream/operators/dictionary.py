"""Search with dictionary-based tokenization, which keeps known Chinese words as single tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import HAN, tokens
from shopstream.functions.values import full_match
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.search import SEARCH_KEY, normalize_query, match_queries
from shopstream.session import materialize


def get_valid_words(search_words: DataFrame) -> DataFrame:
    """Return the distinct entries that affect tokenization: those consisting solely of two or more Han characters."""
    return (
        search_words.filter(full_match("word", f"{HAN}{{2,}}"))
        .select("word")
        .distinct()
    )


def with_matched_words(df: DataFrame, text_col: str, words: DataFrame) -> DataFrame:
    """Add `words`, the dictionary words found in `text_col`, or null if none match.

    Text bigrams are joined to each word's two-character prefix, so the dictionary can be of any size.
    """
    bigrams = F.array_distinct(
        F.regexp_extract_all(text_col, F.lit(f"(?=({HAN}{{2}}))"), 1)
    )
    text_bigrams = (
        df.select(text_col).distinct().withColumn("beginning", F.explode(bigrams))
    )
    word_prefixes = words.select(
        F.col("word").alias("entry"), F.substring("word", 1, 2).alias("beginning")
    )
    matches = (
        join_dimension(text_bigrams, word_prefixes, ["beginning"])
        .filter(F.col(text_col).contains(F.col("entry")))
        .groupBy(text_col)
        .agg(F.collect_set("entry").alias("words"))
    )
    return join_dimension(df, matches, [text_col], "left")


def compare_dictionary_search(
    sales: DataFrame, requests: DataFrame, search_words: DataFrame
) -> DataFrame:
    """Count each request's hits with character-based and dictionary-based tokenization."""
    words = get_valid_words(search_words)
    join_keys = [*SEARCH_KEY, "by_dictionary"]

    def tokenize_both_modes(df: DataFrame, text_col: str) -> DataFrame:
        variants = with_matched_words(df, text_col, words).withColumn(
            "by_dictionary", F.explode(F.lit([False, True]))
        )
        return variants.withColumn(
            "tokens", tokens(text_col, F.when(F.col("by_dictionary"), F.col("words")))
        )

    def sum_hits(by_dictionary: bool) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("by_dictionary") == by_dictionary, F.col("total")))
        )

    sku_names = tokenize_both_modes(
        materialize(sales.groupBy("dt", "sku_name").count()), "sku_name"
    )
    searches = materialize(
        tokenize_both_modes(requests, "keyword").select(
            "request_id",
            F.col("search_date").alias("dt"),
            normalize_query(F.col("tokens")).alias("query"),
            "by_dictionary",
        )
    )
    hit_counts = (
        match_queries(
            sku_names.withColumnRenamed("tokens", "name_tokens"),
            searches,
            ("dt", "by_dictionary"),
        )
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("total"))
    )
    return (
        join_dimension(searches, hit_counts, join_keys, "left")
        .groupBy("request_id")
        .agg(
            sum_hits(False).alias("plain_total"),
            sum_hits(True).alias("dictionary_total"),
        )
    )
