"""Exact and near-duplicate line removal using only built-in DataFrame functions.

Near-duplicates are found with a partition-based edit distance join (Pass-Join). Each line is split into
`max_edits + 1` segments, so `max_edits` edits leave at least one intact. Segments are indexed by length class,
segment number and text. Each line probes the index with the few substrings that could match such a segment, and
the candidates are verified by edit distance. Lines are shuffled as hashes; text is fetched only for candidates.

Lines from the same template skew the buckets of its fixed parts. These buckets are split by stripping the shared
text and applying the same method to the remainders.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.corpus import KEY, WORD, to_keyed, from_keyed
from shopstream.llm.edit_distance import (
    MAX_LIMIT,
    bigram_sketch,
    common_prefix_length,
    edit_distance,
)
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.session import Store, materialize, passing_steps

_LINE_KEY = (*KEY, "line_no")

# Above this bucket size, sketching each line is cheaper than verifying every pair.
_SKETCH_THRESHOLD = 8


@dataclass(frozen=True)
class LineRule:
    """Thresholds for line deduplication.

    Lines of at least `min_chars` characters are duplicates if equal. Lines of at least `min_near_chars` characters
    are also duplicates if their edit distance is at most `max_edits`.

    `tile_lines` is the number of lines per side of a tile in a bucket's self-join. It does not affect results.
    """

    max_edits: int = 2
    min_chars: int = 1
    min_near_chars: int = 30
    tile_lines: int = 512

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_edits <= MAX_LIMIT
            or self.min_near_chars <= self.max_edits
            or self.tile_lines < 1
        ):
            raise ValueError(
                f"max_edits must lie between 1 and {MAX_LIMIT} and below min_near_chars"
            )


def remove_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove lines that duplicate an earlier line in the same document or a line with a smaller `doc_id`.

    Returns each input row with its deduplicated `text`, `n_lines` (before removal), `n_removed`, and `removed_lines`
    (zero-based line numbers). Lines are split on `\\n` and compared against the original input, so the earlier line
    may itself be removed.

    Lines without words are kept. Short lines are removed only as exact duplicates, since a few edits can turn them
    into unrelated lines. A null text stays null and has no lines. Rows with the same `doc_id` and text count as one
    document, and different texts with the same `doc_id` are ordered by hash.
    """
    keyed_docs = to_keyed(docs)
    texts = keyed_docs.select(*KEY, "text")
    with passing_steps(docs.sparkSession) as store:
        lines = store(_hashed_lines(texts, rule))
        distinct_lines = store(
            lines.groupBy("fingerprint").agg(
                F.min(F.struct(*_LINE_KEY)).alias("first"),
                F.count("*").alias("copies"),
                F.first("probes").alias("probes"),
            )
        )
        repeated = distinct_lines.filter(F.col("copies") > 1).select(
            "fingerprint", "first"
        )
        exact_duplicates = join_dimension(lines, repeated, ["fingerprint"]).filter(
            F.struct(*_LINE_KEY) != F.col("first")
        )
        candidates = store(
            _filter_candidate_entries(_build_index_entries(distinct_lines, rule))
        )
        near_duplicates = _verified(
            _split_large_buckets(store(_with_line(candidates, texts)), rule, store),
            rule,
        )
        removed_lines = materialize(
            union_by_name(exact_duplicates.select(*_LINE_KEY), near_duplicates)
            .groupBy(*KEY)
            .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
        )

    split_docs = join_dimension(keyed_docs, removed_lines, KEY, "left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    deduplicated_docs = split_docs.select(
        "row",
        F.when(F.isnull("removed_lines"), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("removed_lines")).cast("long").alias("n_removed"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
    )
    return from_keyed(deduplicated_docs, "n_lines", "n_removed", "removed_lines")


def _hashed_lines(texts: DataFrame, rule: LineRule) -> DataFrame:
    """Return the key, `fingerprint` and index `probes` of each line eligible for deduplication."""
    lines = (
        texts.select(*KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("size", F.length("line"))
        .filter((F.col("size") >= rule.min_chars) & F.col("line").rlike(WORD))
    )

    # A length class is identified by its lower bound and is wide enough that near-duplicates span at most two classes.
    def get_length_class(size: Column) -> Column:
        size = F.greatest(size, F.lit(rule.min_near_chars))
        return size - (size - rule.min_near_chars) % (8 * rule.max_edits)

    own, lower, upper = (
        get_length_class(F.col("size") + delta)
        for delta in (0, -rule.max_edits, rule.max_edits)
    )
    classified = lines.withColumns(
        {"own": own, "other": F.when(lower < own, lower).when(upper > own, upper)}
    )
    adjacent_probes = F.when(
        F.isnotnull("other"), _probe_buckets(F.col("other"), rule)
    ).otherwise(F.array())
    probes = F.when(
        F.col("size") >= rule.min_near_chars,
        F.concat(_probe_buckets(F.col("own"), rule), adjacent_probes),
    )
    fingerprint = F.unhex(F.md5("line"))
    return classified.select(
        *_LINE_KEY,
        fingerprint.alias("fingerprint"),
        F.array_distinct(probes).alias("probes"),
    )


def _shifted_segments(rule: LineRule) -> list[tuple[int, int]]:
    """Return the (segment number, shift) pairs to probe, with unshifted segments first.

    Some intact segment `n` has `n` edits before it and the rest after it, so its shift is at most `n`.
    The last segment is anchored to the end of the line and never shifts.
    """
    shifted = [
        (segment, shift)
        for segment in range(rule.max_edits)
        for shift in range(-segment, segment + 1)
        if shift
    ]
    return [*((segment, 0) for segment in range(rule.max_edits + 1)), *shifted]


def _segment_span(
    length_class: Column, segment: int, shift: int, rule: LineRule
) -> tuple[Column, Column]:
    """Return the one-based start and the width of a length class's segment in a string of `size` characters."""
    width = F.floor(length_class / (rule.max_edits + 1)).cast("int")
    start = (
        F.col("size") - width if segment == rule.max_edits else segment * width + shift
    )
    return F.greatest(start, F.lit(0)) + 1, width


def _probe_buckets(length_class: Column, rule: LineRule) -> Column:
    """Return the index buckets to probe for a line's near-duplicates in the given length class."""
    return F.array(
        *(
            F.xxhash64(
                length_class,
                F.lit(segment),
                F.substring("line", *_segment_span(length_class, segment, shift, rule)),
            )
            for segment, shift in _shifted_segments(rule)
        )
    )


def _build_index_entries(distinct_lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return one row per line and bucket. A line's first probes are its own segments, which form the index."""
    return distinct_lines.select(
        "first.*", F.posexplode("probes").alias("number", "bucket")
    ).select(
        *_LINE_KEY, "bucket", (F.col("number") <= rule.max_edits).alias("is_segment")
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets with multiple entries and an indexed segment, adding the bucket size as `crowd`."""
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("crowd"), F.bool_or("is_segment").alias("indexed"))
        .filter(F.col("indexed") & (F.col("crowd") > 1))
    )
    return join_dimension(entries, candidate_buckets.drop("indexed"), ["bucket"])


def _with_line(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the line text to each entry, splitting each document only once."""
    entries_by_doc = entries.groupBy(*KEY).agg(
        F.collect_list(F.struct("line_no", "bucket", "is_segment", "crowd")).alias(
            "entries"
        )
    )
    split_docs = join_dimension(texts, entries_by_doc, KEY).select(
        *KEY, "entries", F.explode(F.array(F.split("text", "\n"))).alias("lines")
    )
    entries_with_line = F.transform(
        "entries",
        lambda entry: entry.withField("line", F.get("lines", entry["line_no"])),
    )
    return split_docs.select(*KEY, F.inline(entries_with_line)).distinct()


def _split_large_buckets(entries: DataFrame, rule: LineRule, store: Store) -> DataFrame:
    """Split oversized buckets so that every near-duplicate pair still shares a bucket.

    A split can multiply entries by the number of segments, so splitting continues only while tiling would
    replicate them more.
    """
    completed = []
    pending = entries.withColumn("rest", F.col("line"))
    for depth in itertools.count(1):
        is_oversized = F.col("crowd") > rule.tile_lines * (rule.max_edits + 1) ** depth
        completed.append(pending.filter(~is_oversized).drop("rest"))
        if pending.filter(is_oversized).isEmpty():
            break
        pending = store(
            _filter_candidate_entries(
                _reindex_remainders(
                    _strip_common_affixes(pending.filter(is_oversized)), rule
                )
            )
        )
    unsplit, *split = completed
    if not split:
        return unsplit
    return union_by_name(
        unsplit,
        join_dimension(
            union_by_name(*split).distinct(),
            entries.select(*_LINE_KEY, "line").distinct(),
            _LINE_KEY,
        ),
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`, and add the bucket's min and max remaining length."""
    prefix_length, suffix_length = (
        common_prefix_length(F.min(text), F.max(text))
        for text in (F.col("rest"), F.reverse("rest"))
    )
    min_length = F.min(F.length("rest"))
    max_length = F.max(F.length("rest"))
    affix_length = F.least(prefix_length + suffix_length, min_length)
    bucket_stats = entries.groupBy("bucket").agg(
        prefix_length.alias("head"),
        affix_length.alias("shared"),
        (min_length - affix_length).alias("shortest"),
        (max_length - affix_length).alias("longest"),
    )
    size = F.length("rest") - F.col("shared")
    stripped_columns = {
        "size": size,
        "rest": F.substring("rest", F.col("head") + 1, size),
    }
    return join_dimension(entries, bucket_stats, ["bucket"]).withColumns(
        stripped_columns
    )


def _reindex_remainders(entries: DataFrame, rule: LineRule) -> DataFrame:
    """Reindex and probe within each bucket using one class per length, removing the matched segment from `rest`."""
    size = F.col("size")
    length_class = F.col("length_class")
    classes = F.sequence(
        F.greatest(size - rule.max_edits, "shortest"),
        F.least(size + rule.max_edits, "longest"),
    )

    def build_entry(segment: int, shift: int) -> Column:
        span = _segment_span(length_class, segment, shift, rule)
        return F.struct(
            F.xxhash64(
                "bucket", length_class, F.lit(segment), F.substring("rest", *span)
            ).alias("bucket"),
            (F.col("is_segment") & (length_class == size) & F.lit(shift == 0)).alias(
                "is_segment"
            ),
            F.overlay("rest", F.lit(""), *span).alias("rest"),
        )

    probes = F.array(*itertools.starmap(build_entry, _shifted_segments(rule)))
    return entries.withColumn("length_class", F.explode(classes)).select(
        *_LINE_KEY, F.inline(probes)
    )


def _verified(entries: DataFrame, rule: LineRule) -> DataFrame:
    """Return the keys of lines that share a bucket with an earlier line within `max_edits`.

    Large buckets are salted on both sides to form a grid of tiles. The semi join avoids materializing pairs and
    stops at a line's first match.
    """
    n_salts = F.ceil(F.col("crowd") / rule.tile_lines)
    salt = F.pmod(F.xxhash64(*_LINE_KEY), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    sketch = F.when(
        F.col("crowd") > _SKETCH_THRESHOLD, bigram_sketch(F.col("line"))
    ).otherwise(0)
    entries = entries.withColumns({"size": F.length("line"), "sketch": sketch})
    line_columns = (
        "bucket",
        F.struct(*_LINE_KEY).alias("place"),
        "line",
        "size",
        "sketch",
    )
    probes = entries.select(
        *line_columns, salt.alias("across"), all_salts.alias("down")
    ).alias("probe")
    segments = entries.filter("is_segment").select(
        *line_columns, all_salts.alias("across"), salt.alias("down")
    )

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"probe.{name}"), F.col(f"segment.{name}")

    same_tile = [
        left == right
        for left, right in map(get_column_pair, ("bucket", "across", "down"))
    ]
    is_near_duplicate = (
        F.when(
            F.abs(F.col("probe.size") - F.col("segment.size")) > rule.max_edits, False
        )
        .when(
            F.bit_count(F.col("probe.sketch").bitwiseXOR(F.col("segment.sketch")))
            > 4 * rule.max_edits,
            False,
        )
        .when(F.col("segment.place") >= F.col("probe.place"), False)
        .otherwise(
            edit_distance(*get_column_pair("line"), rule.max_edits) <= rule.max_edits
        )
    )
    return probes.join(
        segments.alias("segment"), [*same_tile, is_near_duplicate], "left_semi"
    ).select("place.*")
