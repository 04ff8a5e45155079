"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

1. Winnowing: each window of `min_words` words selects its lowest-hash k-gram as its anchor. Identical windows
   select the same anchor and adjacent windows usually share one, so a few rows represent the whole text.
2. Seeding: each occurrence of an anchor is joined only to the anchor's first occurrence. Even a passage found
   in a third of all documents produces one seed per copy rather than one per pair.
3. Extension: consecutive seeds are chained, the surrounding text is fetched from both documents, and the match
   is extended in both directions. Maximal matches of at least `min_words` words are duplicates.
4. A window that does not match at its anchor's first occurrence is unresolved and can only equal other
   unresolved windows. These few, at the edges of duplicates, are compared with each other for an exact result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.arrays import (
    RaggedArray,
    ragged_arange,
    ranges_to_mask,
    lengths_to_offsets,
    find_runs,
)
from shopstream.llm.corpus import KEY, to_keyed, from_keyed
from shopstream.llm.tasks import Columns, map_partitions, slice_batches, make_text_udf
from shopstream.llm.words import Words, mix_bits, sliding_reduce, window_hashes
from shopstream.operators.relational.joins import join_dimension, union_by_name
from shopstream.session import materialize, passing_steps

# `word` and the window columns are 0-based word offsets within a document.
# The byte range covers all windows that contain the anchor.
_ANCHOR_SCHEMA = "anchor long, id long, version int, word int, first_window int, last_window int, from_byte int, to_byte int"
# Either a duplicate word span [`start`, `end`), or an unresolved window with a fingerprint in `high` and `low`.
_MATCH_SCHEMA = "id long, version int, start int, end int, high long, low long"
_DEDUPLICATED_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class RepeatRule:
    """Settings for detecting duplicate passages of at least `min_words` words.

    A larger `anchor_words` produces more anchors but leaves fewer windows unresolved.
    """

    min_words: int = 50
    anchor_words: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")

    @property
    def lead(self) -> int:
        """Maximum offset of an anchor from the start of its window, in words."""
        return self.min_words - self.anchor_words


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Remove every window of `rule.min_words` words that also occurs in a document with a smaller `doc_id`.

    Returns each input row with its deduplicated `text`, `n_words` (before removal), `n_removed`, and `repeats`:
    the maximal removed word ranges, 0-based and half-open. Whitespace between retained words is preserved.

    Windows are matched against the original input. Duplicates within one document, or between rows with the same
    `doc_id`, are not removed. Null text stays null and has no words. Words are compared by 64-bit hash.
    """
    spark = docs.sparkSession
    keyed_docs = to_keyed(docs)
    texts = keyed_docs.select(*KEY, F.col("text").cast("binary"))
    with passing_steps(spark) as materialize_temp:
        anchors = materialize_temp(
            map_partitions(texts, functools.partial(_winnow, rule), _ANCHOR_SCHEMA)
        )
        chains = materialize_temp(_chain_seeds(_find_seeds(anchors)))
        passages = _with_passage(_with_passage(chains, texts, "source"), texts, "own")
        extend = functools.partial(_extend_matches, rule)
        matches = materialize_temp(
            map_partitions(
                passages.withColumnRenamed("own_text", "text"), extend, _MATCH_SCHEMA
            )
        )
        duplicates = union_by_name(
            matches.filter(F.isnull("high")),
            _repeated_windows(matches.filter(F.isnotnull("high"))),
        )
        spans = materialize(
            duplicates.groupBy(*KEY).agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )

    remove_spans_udf = make_text_udf(
        spark, functools.partial(_remove_spans, rule), _DEDUPLICATED_SCHEMA
    )
    deduplicated = join_dimension(keyed_docs, spans, KEY, "left").select(
        "row", remove_spans_udf("text", "spans").alias("cut")
    )
    return from_keyed(
        deduplicated.select("row", "cut.*"), "n_words", "n_removed", "repeats"
    )


def _winnow(rule: RepeatRule, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        words = Words.of(batch["text"])
        windows, rows = words.windows(rule.min_words)
        if not len(windows):
            continue
        kgram_hashes = mix_bits(window_hashes(words.hashes.values, rule.anchor_words))
        # Pack each k-gram's position into the low 32 bits so that the minimum breaks hash ties by leftmost position.
        sort_keys = kgram_hashes << np.uint64(32) | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        minimizers = (
            sliding_reduce(sort_keys, rule.lead + 1, np.minimum)[windows]
            .astype(np.uint32)
            .astype(np.int64)
        )
        first_idx = np.flatnonzero(np.diff(minimizers, prepend=-1))
        last_idx = np.append(first_idx[1:], len(minimizers)) - 1

        # Deduplicate anchors with identical windows within a text; `_remove_spans` finds the other occurrences.
        context_hashes = np.add.reduceat(
            mix_bits(window_hashes(words.hashes.values, rule.min_words)[windows]),
            first_idx,
        )
        unique_idx = np.sort(
            np.unique(context_hashes + mix_bits(rows[first_idx]), return_index=True)[1]
        )
        first_idx = first_idx[unique_idx]
        last_idx = last_idx[unique_idx]

        anchors, rows = minimizers[first_idx], rows[first_idx]
        doc_start = words.hashes.offsets[rows]
        doc_end = words.hashes.offsets[rows + 1]
        doc_start_byte = words.text.offsets[rows]
        yield (
            kgram_hashes[anchors].view(np.int64),
            *(batch[name].take(rows) for name in KEY),
            anchors - doc_start,
            windows[first_idx] - doc_start,
            windows[last_idx] - doc_start,
            words.starts[np.maximum(anchors - rule.lead, doc_start)] - doc_start_byte,
            words.ends[np.minimum(anchors + rule.min_words, doc_end) - 1]
            - doc_start_byte,
        )


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """For anchors shared by multiple documents, join each later occurrence to the first one as `source`."""
    occurrence = F.struct(*KEY, "word", "from_byte", "to_byte")
    sources = (
        anchors.groupBy("anchor")
        .agg(F.min(occurrence).alias("source"), F.max("id").alias("last_id"))
        .filter(F.col("last_id") > F.col("source.id"))
        .drop("last_id")
    )
    return (
        join_dimension(anchors, sources, ["anchor"])
        .filter(occurrence != F.col("source"))
        .drop("anchor")
        .distinct()
    )


def _chain_seeds(seeds: DataFrame) -> DataFrame:
    """Merge seeds that are consecutive in both documents, so that a long duplicate passage is fetched once."""
    window_spec = Window.partitionBy(*KEY).orderBy("first_window")
    diagonal = F.struct(
        "source.id",
        "source.version",
        (F.col("source.word") - F.col("word")).alias("shift"),
    )
    continues_chain = (F.lag(diagonal).over(window_spec) == diagonal) & (
        F.lag("last_window").over(window_spec) + 1 == F.col("first_window")
    )
    occurrence = F.struct(*KEY, "word", "from_byte", "to_byte")
    return (
        seeds.withColumn("opens", ~F.coalesce(continues_chain, F.lit(False)))
        .withColumn("chain", F.count_if("opens").over(window_spec))
        .groupBy(*KEY, "chain")
        .agg(
            F.min("first_window").alias("first_window"),
            F.max("last_window").alias("last_window"),
            F.min(occurrence).withField("to_byte", F.max("to_byte")).alias("own"),
            F.min("source")
            .withField("to_byte", F.max("source.to_byte"))
            .alias("source"),
        )
        .drop(*KEY, "chain")
    )


def _with_passage(chains: DataFrame, texts: DataFrame, side: str) -> DataFrame:
    """Add a `<side>_text` column with the bytes covered by that side of each chain."""
    occurrence = F.col(side)
    passage = F.substring(
        "text",
        occurrence["from_byte"] + 1,
        occurrence["to_byte"] - occurrence["from_byte"],
    )
    joined = join_dimension(
        chains.withColumns({name: occurrence[name] for name in KEY}), texts, KEY
    )
    return joined.select(*chains.columns, passage.alias(f"{side}_text"))


def _extend_matches(
    rule: RepeatRule, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        own, source = batch["own"], batch["source"]
        own_hashes, source_hashes = (
            Words.of(batch["text"]).hashes,
            Words.of(batch["source_text"]).hashes,
        )
        own_seed = own.field("word").to_numpy()
        source_seed = source.field("word").to_numpy()
        own_lead = np.minimum(own_seed, rule.lead)
        source_lead = np.minimum(source_seed, rule.lead)
        doc_offsets = own_seed - own_lead - own_hashes.offsets[:-1]

        # Align the passages at their seeds. A run of equal words is a match extended in both directions.
        rows = own_hashes.rows()
        source_idx = ragged_arange(own_hashes.lengths) + (source_lead - own_lead)[rows]
        is_match = (source_idx >= 0) & (source_idx < source_hashes.lengths[rows])
        is_match &= own_hashes.values == source_hashes.values.take(
            source_hashes.offsets[rows] + source_idx, mode="clip"
        )

        starts, ends = find_runs(is_match, rows)
        source_is_earlier = source.field("id").to_numpy() < own.field("id").to_numpy()
        is_duplicate = (ends - starts >= rule.min_words) & source_is_earlier[
            rows[starts]
        ]
        starts, ends = starts[is_duplicate], ends[is_duplicate]
        shift = doc_offsets[rows[starts]]
        nulls = pa.nulls(len(starts))
        yield *(
            own.field(name).take(rows[starts]) for name in KEY
        ), starts + shift, ends + shift, nulls, nulls

        first = batch["first_window"].to_numpy()
        last = batch["last_window"].to_numpy()
        windows = np.repeat(first - doc_offsets, last - first + 1) + ragged_arange(
            last - first + 1
        )
        windows = windows[
            ~sliding_reduce(is_match, rule.min_words, np.logical_and)[windows]
        ]
        starts = windows + doc_offsets[rows[windows]]
        fingerprint_halves = (
            window_hashes(hashes, rule.min_words)[windows]
            for hashes in (own_hashes.values, mix_bits(own_hashes.values))
        )
        yield (
            *(own.field(name).take(rows[windows]) for name in KEY),
            starts,
            starts + rule.min_words,
            *(half.view(np.int64) for half in fingerprint_halves),
        )


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """Return the unresolved windows that match an unresolved window in a document with a smaller id."""
    shared = (
        windows.groupBy("high", "low")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    return (
        join_dimension(windows, shared, ["high", "low"])
        .filter(F.col("id") > F.col("first_id"))
        .select(*windows.columns)
    )


def _remove_spans(rule: RepeatRule, texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = Words.of(texts)
    hashes = words.hashes.values
    offsets = words.hashes.offsets
    doc_starts = np.repeat(
        offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        doc_starts + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )

    # Remove a window if it is inside a duplicate span, or equals such a window in the same text.
    windows, rows = words.windows(rule.min_words)
    has_spans = spans.is_valid().to_numpy(zero_copy_only=False)[rows]
    windows = windows[has_spans]
    rows = rows[has_spans]
    fingerprints = window_hashes(hashes, rule.min_words)[windows] + mix_bits(rows)
    is_duplicate = ranges_to_mask(starts, ends - rule.min_words + 1, len(hashes))[
        windows
    ]
    is_duplicate[~is_duplicate] = np.isin(
        fingerprints[~is_duplicate], fingerprints[is_duplicate]
    )
    is_removed = ranges_to_mask(
        windows[is_duplicate], windows[is_duplicate] + rule.min_words, len(hashes)
    )

    rows = words.hashes.rows()
    starts, ends = find_runs(is_removed, rows)
    rows = rows[starts]
    # Also remove each span's trailing whitespace and the space that `Words` appended to each text.
    padding_idx = words.text.offsets[1:] - 1
    to_byte = np.minimum(
        np.append(words.starts, padding_idx[-1])[ends], padding_idx[rows]
    )
    keep_mask = ~ranges_to_mask(words.starts[starts], to_byte, len(words.text.values))
    keep_mask[padding_idx] = False
    retained_texts = (
        RaggedArray(
            words.text.values[keep_mask], lengths_to_offsets(words.text.sums(keep_mask))
        )
        .to_binary()
        .view(pa.large_string())
    )
    ranges = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return (
        pc.if_else(texts.is_valid(), retained_texts, None),
        words.hashes.lengths,
        words.hashes.sums(is_removed),
        pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), ranges
        ),
    )
