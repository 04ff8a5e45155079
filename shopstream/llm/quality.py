"""Text quality filters based on word counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetition, and text that
barely compresses is noise or encoded data. Per-chunk ratios detect either when surrounding prose masks it overall.

The fixed bands are wide enough for prose in any script. Ratios vary far less within one language, so
`fit_lower_limits` fits tighter limits from the corpus, which also separate menus and symbol-heavy text from prose.
Fitted limits are relative ratios (the ratio divided by the band midpoint for its size), comparable across sizes.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.llm.arrays import ranges_to_mask
from shopstream.llm.tasks import Columns, map_groups, make_text_udf
from shopstream.llm.words import WHITE_SPACE, Words, mix_bits, window_hashes
from shopstream.operators.relational.joins import join_dimension
from shopstream.session import materialize

# (size in bytes, min ratio, max ratio) for prose compressed with zstandard at level 3.
PROSE_BANDS = (
    (128, 0.35, 1.10),
    (256, 0.32, 0.95),
    (512, 0.28, 0.84),
    (1024, 0.24, 0.75),
    (4096, 0.19, 0.68),
    (16384, 0.16, 0.64),
    (65536, 0.13, 0.60),
)

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_REPEAT_WORDS = 3
_FAMILY_SHINGLE_WORDS = 5
_SIZE_CLASSES_PER_DOUBLING = 2
# A Spark string has fewer than 2 ** 31 bytes.
_SIZE_CLASSES = 31 * _SIZE_CLASSES_PER_DOUBLING
# Weight of one text in the fit. It is split across the text's chunks as integers, so sums are order-independent.
_TEXT_WEIGHT = 1 << 20
_PROFILE_SCHEMA = (
    "family long, parts array<struct<size long, relative double, weight long>>"
)
_LIMITS_SCHEMA = "lang string, n_texts long, lowest array<float>, lowest_chunk array<float>, highest_chunk array<float>"
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, compression_ratio double,
    lowest_ratio double, highest_ratio double, repetitive_share double, incompressible_share double
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `bands` are interpolated over log size and clamped outside the listed sizes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.4

    def band(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed at each size."""
        band_sizes, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(band_sizes), min_ratios), np.interp(
            log_sizes, np.log(band_sizes), max_ratios
        )


@dataclass(frozen=True)
class OutlierFence:
    """Outlier thresholds for flagging a text as repetitive relative to its peer group.

    The ratio must be more than `quartile_ranges` IQRs below the first quartile, more than the fraction `margin`
    below the median and, since short texts have higher variance, more than the fraction `noise` / sqrt(bytes)
    below the median. The peer group is widened until it contains `min_peers` texts.

    Chunks also get an upper fence at `upward` times these distances, since a single key or address raises the
    ratio of good prose by as much as junk lowers it.
    """

    quartile_ranges: float = 2.0
    margin: float = 0.08
    noise: float = 3.0
    min_peers: int = 20
    upward: float = 2.0


def fit_lower_limits(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    fence: OutlierFence = OutlierFence(),
) -> DataFrame:
    """Fit limits on the corpus, returning one row per `lang` with the `lowest` relative ratio for each size class.

    Peers share a `lang` and a size class; a null or missing `lang` is treated as a separate language. A class with
    too few texts is pooled with the nearest classes. A language with too few texts overall gets no row and falls
    back to the row whose `lang` is null, which is fitted on all languages together regardless of sample size.

    Only texts that are long enough and within the fixed bands are used. They are deduplicated by minimum shingle
    hash so that near-duplicates cannot skew the fit.

    `lowest_chunk` and `highest_chunk` are fitted the same way on all chunks of these texts. A text's full chunks
    together count as one peer, so a very large text cannot skew the fit either.
    """
    text = F.col("text").cast("string")
    profile = make_text_udf(
        docs.sparkSession, functools.partial(_profile_texts, rules), _PROFILE_SCHEMA
    )(text)
    # Filtering before the aggregation would make Spark run the UDF twice per text, in two Python workers per task.
    deduped_profiles = (
        docs.select(_language(docs).alias("lang"), profile.alias("text"))
        .select(
            "lang",
            "text.family",
            F.posexplode_outer("text.parts").alias("number", "part"),
        )
        .groupBy(
            "lang",
            _size_class(F.col("part.size")).alias("size_class"),
            "family",
            "number",
        )
        .agg(
            F.min("part.relative").alias("relative"),
            F.min("part.weight").alias("weight"),
        )
        .filter(F.isnotnull("relative"))
    )
    # Rounding leaves about a thousand distinct ratios, which bounds the memory needed for exact quartiles.
    histograms = (
        deduped_profiles.withColumn("lang", F.explode(F.array("lang", F.lit(None))))
        .withColumns(
            {"is_chunk": F.col("number") > 0, "relative": F.round("relative", 3)}
        )
        .groupBy("lang", "is_chunk", "size_class", "relative")
        .agg(F.sum("weight").alias("weight"))
    )
    limits = map_groups(
        histograms,
        "lang",
        functools.partial(_fit_language_limits, rules, fence),
        _LIMITS_SCHEMA,
    )
    return materialize(
        limits.filter(F.isnull("lang") | (F.col("n_texts") >= fence.min_peers))
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    limits: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics and a pass/fail result to every row. `limits` from `fit_lower_limits` tighten the bands.

    - `n_words`: word count; `word_chars`: code points in words; `n_symbols`: characters in `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text;
    - `compression_ratio` of the whole text, and the `lowest_ratio` and `highest_ratio` allowed for its size;
    - `repetitive_share`, `incompressible_share`: fraction of bytes in chunks below and above the band for their size;
    - `base_failed`: too few words or too many repeated words; `reason`: first rule failed; `kept`: all rules passed.

    A null or empty text has zero counts and a null ratio, and fails as too short. No text is shuffled as long as
    the limits are small enough for Spark to broadcast.
    """
    wrapped = docs.select(F.struct("*").alias("row"), _language(docs).alias("lang"))
    metrics_udf = make_text_udf(
        docs.sparkSession, functools.partial(_compute_metrics, rules), _METRICS_SCHEMA
    )
    text = F.col("row.text").cast("string")
    metrics = (
        metrics_udf(text)
        if limits is None
        else metrics_udf(text, *_chunk_limits(F.octet_length(text), rules))
    )
    metric_cols = {
        name: metrics[name] for name in StructType.fromDDL(_METRICS_SCHEMA).names
    }
    if limits is not None:
        wrapped = _with_limits(wrapped, limits)
        band_midpoint = (metrics["lowest_ratio"] + metrics["highest_ratio"]) / 2
        relative_limit = F.get("fitted.lowest", _size_class(F.octet_length(text)))
        metric_cols["lowest_ratio"] = F.greatest(
            metrics["lowest_ratio"], relative_limit * band_midpoint
        )

    too_short = metrics["n_words"] < rules.min_words
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        F.when(too_short, "too short")
        .when(too_many_repeats, "repeated words")
        .when(metrics["compression_ratio"] < metric_cols["lowest_ratio"], "repetitive")
        .when(
            metrics["compression_ratio"] > metric_cols["highest_ratio"],
            "incompressible",
        )
        .when(
            metrics["repetitive_share"] + metrics["incompressible_share"]
            > rules.max_odd_chunk_share,
            "odd chunks",
        )
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "reason": reason,
        "kept": reason.isNull(),
    }
    row = F.col("row")
    for name, value in (metric_cols | result_cols).items():
        row = row.withField(name, value)
    return wrapped.select(row.alias("row")).select("row.*")


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    limits: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns unchanged."""
    other_cols = F.struct("*").withField("text", F.lit(None))
    wrapped = docs.select(
        "text", _language(docs).alias("lang"), other_cols.alias("others")
    )
    passing_docs = assess_quality(wrapped, rules, limits).filter("kept")
    return passing_docs.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _language(docs: DataFrame) -> Column:
    return (
        F.coalesce(F.col("lang").cast("string"), F.lit(""))
        if "lang" in docs.columns
        else F.lit("")
    )


def _size_class(size: Column) -> Column:
    return F.floor(_SIZE_CLASSES_PER_DOUBLING * F.log2(size)).cast("int")


def _with_limits(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Add a `fitted` column with the limits for each row's language, falling back to the pooled limits."""
    fitted = F.struct(*limits.drop("lang", "n_texts").columns)
    per_lang = limits.select("lang", fitted.alias("own"))
    pooled = limits.filter(F.isnull("lang"))
    joined = join_dimension(df, per_lang, ["lang"], "left").crossJoin(
        F.broadcast(pooled.agg(F.first(fitted).alias("pooled")))
    )
    return joined.select("row", F.coalesce("own", "pooled").alias("fitted"))


def _chunk_limits(size: Column, rules: QualityRules) -> list[Column]:
    """Return the lower and upper relative ratio limits for a text's full chunks, then for its trailing partial chunk."""
    sizes = F.lit(rules.chunk_bytes), size % rules.chunk_bytes
    return [
        F.get(f"fitted.{bound}_chunk", _size_class(size))
        for size in sizes
        for bound in ("lowest", "highest")
    ]


def _fit_language_limits(
    rules: QualityRules, fence: OutlierFence, histogram: pa.RecordBatch
) -> Columns:
    is_chunk = histogram["is_chunk"].to_numpy(zero_copy_only=False)
    texts = histogram.filter(~is_chunk)
    chunks = histogram.filter(is_chunk)
    lowest, _ = _compute_fences(fence, texts, _SIZE_CLASSES)
    n_chunk_classes = int(_SIZE_CLASSES_PER_DOUBLING * np.log2(rules.chunk_bytes)) + 1
    lowest_chunk, highest_chunk = _compute_fences(fence, chunks, n_chunk_classes)
    n_texts = texts["weight"].to_numpy().sum() // _TEXT_WEIGHT
    return histogram["lang"][:1], [n_texts], [lowest], [lowest_chunk], [highest_chunk]


def _compute_fences(
    fence: OutlierFence, histogram: pa.RecordBatch, n_classes: int
) -> tuple[list[float], list[float]]:
    """Compute lower and upper relative ratio fences per size class, pooling nearby classes to get enough peers."""
    histogram = histogram.sort_by("relative")
    classes, ratios, weights = (
        histogram[name].to_numpy() for name in ("size_class", "relative", "weight")
    )
    lower_fences, upper_fences = [], []
    for size_class in range(n_classes):
        distances = np.abs(classes - size_class)
        is_peer = distances <= np.searchsorted(
            np.cumsum(np.bincount(distances, weights)), fence.min_peers * _TEXT_WEIGHT
        )
        cum_weights = np.cumsum(weights[is_peer])
        q1, median, q3 = ratios[is_peer][
            np.searchsorted(cum_weights, cum_weights[-1] * np.array([0.25, 0.5, 0.75]))
        ]
        iqr_margin = fence.quartile_ranges * (q3 - q1)
        margin = max(
            fence.margin,
            fence.noise / np.sqrt(2 ** (size_class / _SIZE_CLASSES_PER_DOUBLING)),
        )
        lower_fences.append(min(q1 - iqr_margin, median * (1 - margin)))
        upper_fences.append(
            max(q3 + fence.upward * iqr_margin, median * (1 + fence.upward * margin))
        )
    return lower_fences, upper_fences


def _profile_texts(rules: QualityRules, column: pa.Array) -> Columns:
    """Return each text's minimum shingle hash and the stats of its parts: the whole text, followed by its chunks.

    Relative ratios are null unless the text is long enough and within the fixed bands.
    """
    words = Words.of(column)
    windows, rows = words.windows(_FAMILY_SHINGLE_WORDS)
    minhashes = np.full(len(column), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes,
        rows,
        mix_bits(
            window_hashes(words.hashes.values, _FAMILY_SHINGLE_WORDS)[windows]
        ).view(np.int64),
    )
    texts = _as_bytes(column)
    sizes, ratios = _sizes_and_ratios(rules, texts)
    min_ratios, max_ratios = rules.band(sizes)
    is_excluded = (
        (words.hashes.lengths < max(rules.min_words, 1))
        | (ratios < min_ratios)
        | (ratios > max_ratios)
    )

    text_idx, chunk_sizes, chunk_ratios = _chunk_stats(rules, texts)
    weight_divisors = np.where(
        chunk_sizes == rules.chunk_bytes, sizes[text_idx] // rules.chunk_bytes, 1
    )
    first_chunk_idx = np.searchsorted(text_idx, np.arange(len(texts)))
    part_sizes = np.insert(chunk_sizes, first_chunk_idx, sizes)
    relative_ratios = np.insert(chunk_ratios, first_chunk_idx, ratios) / np.mean(
        rules.band(part_sizes), axis=0
    )
    parts = {
        "size": part_sizes,
        "relative": pa.array(
            relative_ratios,
            mask=np.insert(is_excluded[text_idx], first_chunk_idx, is_excluded),
        ),
        "weight": np.insert(
            -(-_TEXT_WEIGHT // weight_divisors), first_chunk_idx, _TEXT_WEIGHT
        ),
    }
    offsets = np.append(first_chunk_idx + np.arange(len(texts)), len(part_sizes))
    return minhashes, pa.ListArray.from_arrays(
        offsets, pa.record_batch(parts).to_struct_array()
    )


def _as_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def _compute_metrics(
    rules: QualityRules, column: pa.Array, *chunk_limits: pa.Array
) -> Columns:
    words, texts = Words.of(column), _as_bytes(column)
    return (
        words.hashes.lengths,
        [len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        *_compression_metrics(rules, texts, chunk_limits),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows, rows = words.windows(_REPEAT_WORDS)
    ngram_keys = window_hashes(words.hashes.values, _REPEAT_WORDS)[windows] + mix_bits(
        rows
    )
    _, ngram_ids, counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    repeated = windows[counts[ngram_ids] > 1]
    return words.hashes.sums(
        ranges_to_mask(repeated, repeated + _REPEAT_WORDS, len(words.hashes.values))
    )


def _sizes_and_ratios(
    rules: QualityRules, parts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    sizes = np.array([len(part) for part in parts], np.int64)
    return sizes, np.array([len(compress(part)) for part in parts]) / np.maximum(
        sizes, 1
    )


def _chunk_stats(
    rules: QualityRules, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into chunks and return each chunk's text index, size and compression ratio."""
    step = rules.chunk_bytes
    chunks = [
        text[start : start + step]
        for text in texts
        for start in range(0, len(text), step)
    ]
    text_idx = np.repeat(
        np.arange(len(texts)), [-(-len(text) // step) for text in texts]
    )
    return text_idx, *_sizes_and_ratios(rules, chunks)


def _compression_metrics(
    rules: QualityRules, texts: list[bytes], chunk_limits: tuple[pa.Array, ...]
) -> Columns:
    sizes, ratios = _sizes_and_ratios(rules, texts)
    text_idx, chunk_sizes, chunk_ratios = _chunk_stats(rules, texts)
    min_ratios, max_ratios = rules.band(chunk_sizes)
    if chunk_limits:
        full_limits, partial_limits = np.split(
            np.array(
                [
                    limit.to_numpy(zero_copy_only=False)[text_idx]
                    for limit in chunk_limits
                ]
            ),
            2,
        )
        fitted_min, fitted_max = (
            np.where(chunk_sizes == rules.chunk_bytes, full_limits, partial_limits)
            * (min_ratios + max_ratios)
            / 2
        )
        min_ratios, max_ratios = np.fmax(min_ratios, fitted_min), np.fmin(
            max_ratios, fitted_max
        )
    outlier_shares = (
        np.bincount(text_idx, chunk_sizes * is_outlier, len(texts))
        / np.maximum(sizes, 1)
        for is_outlier in (chunk_ratios < min_ratios, chunk_ratios > max_ratios)
    )
    return pa.array(ratios, mask=sizes == 0), *rules.band(sizes), *outlier_shares
