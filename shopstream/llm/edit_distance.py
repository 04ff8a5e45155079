"""Bounded edit distance as a column expression, using the banded bit-parallel algorithm of Myers and Hyyrö."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * limit + 1 diagonals plus a carry bit must fit in a signed 64-bit integer.
MAX_LIMIT = 30


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, capped at `limit + 1`."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must lie between 0 and {MAX_LIMIT}")
    texts = F.array(left, right)
    # Stripping the common prefix and suffix preserves the distance, as does reversing both strings.
    reversed_texts = F.transform(
        _let(texts, _strip_common_prefix), lambda text: F.reverse(text)
    )
    char_arrays = F.transform(
        _let(reversed_texts, _strip_common_prefix),
        lambda text: F.regexp_extract_all(text, F.lit("(?s)."), 0),
    )
    distance = _let(char_arrays, lambda pair: _banded_distance(pair[0], pair[1], limit))
    return F.when(F.abs(F.length(left) - F.length(right)) > limit, limit + 1).otherwise(
        distance
    )


def bigram_sketch(text: Column) -> Column:
    """Compute a 64-bit sketch in which each character bigram flips one bit. An edit flips at most four bits."""
    return F.aggregate(
        F.regexp_extract_all(text, F.lit("(?s)(?=(..))."), 1),
        F.lit(0).cast("long"),
        lambda acc, bigram: acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(bigram))
        ),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(length: Column, bit: Column) -> Column:
            candidate = length + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                (candidate <= min_length) & left.startswith(F.left(right, candidate)),
                candidate,
            ).otherwise(length)

        return F.aggregate(
            F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0), F.lit(-1)),
            F.lit(0),
            extend_prefix,
        )

    return _let(F.least(F.length(left), F.length(right)), binary_search)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _bitwise_or_all(*masks: Column) -> Column:
    return functools.reduce(lambda left, right: left.bitwiseOR(right), masks)


def _strip_common_prefix(texts: Column) -> Column:
    prefix_length = common_prefix_length(texts[0], texts[1])
    return _let(
        prefix_length,
        lambda length: F.transform(texts, lambda text: F.substr(text, length + 1)),
    )


def _banded_distance(row_chars: Column, column_chars: Column, limit: int) -> Column:
    """Compute the edit distance of two arrays column by column, storing the matrix's diagonal band in one word.

    In column `n`, bit `b` represents row `n - limit + b`. `rises` and `falls` are the positive and negative vertical
    delta vectors (VP and VN). `edits` is the distance along the diagonal ending in the last cell and never decreases.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    above_first_row_mask = (1 << limit) - 1
    length_diff = F.size(row_chars) - F.size(column_chars)

    def process_column(state: Column, column: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def compute_diagonal_zero(eq: Column) -> Column:
            return _bitwise_or_all(
                (eq.bitwiseAND(vp) + vp).bitwiseXOR(vp), eq, vn
            ).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = F.shiftright(d0, 1)
            next_vp = vp.bitwiseAND(d0).bitwiseOR(
                F.bitwise_not(d0_shifted.bitwiseOR(hp))
            )
            return F.struct(
                next_vp.bitwiseAND(band_mask).alias("rises"),
                d0_shifted.bitwiseAND(hp).alias("falls"),
                (state["edits"] + 1 - F.getbit(d0, length_diff + limit)).alias("edits"),
            )

        match_bits = (
            F.when(
                F.get(row_chars, column + (bit - limit)) == F.get(column_chars, column),
                1 << bit,
            )
            .otherwise(0)
            .cast("long")
            for bit in range(2 * limit + 1)
        )
        next_state = _let(
            _let(_bitwise_or_all(*match_bits), compute_diagonal_zero),
            compute_next_state,
        )
        return F.when(state["edits"] > limit, state).otherwise(next_state)

    initial_state = F.struct(
        F.lit(band_mask - above_first_row_mask).cast("long").alias("rises"),
        F.lit(above_first_row_mask).cast("long").alias("falls"),
        F.abs(length_diff).alias("edits"),
    )
    return F.aggregate(
        F.transform(column_chars, lambda _, column: column),
        initial_state,
        process_column,
    )["edits"]
