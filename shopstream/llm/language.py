"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrays import lengths_to_offsets
from shopstream.llm.tasks import Columns, map_partitions, slice_batches, make_text_udf

UNDETERMINED = "und"

# Limit on languages * buckets. Caps the broadcast model at 64 MiB regardless of corpus size.
MAX_MODEL_CELLS = 1 << 24

_CHARS_PER_BATCH = 1 << 16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class Ngrams:
    """A hashing vectorizer that maps lowercase n-grams of 1 to `longest` characters into 2 ** `bits` buckets."""

    longest: int = 3
    bits: int = 16

    def count(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse n-gram counts as (text index, bucket, count), in bounded chunks that sum to the full matrix."""
        padding = " " * (self.longest - 1)
        normalized = [
            padding
            + text.translate(_ASCII_NON_LETTERS_TO_SPACE)
            .decode(errors="replace")
            .lower()
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        offsets = lengths_to_offsets(list(map(len, normalized)))
        stream = "".join(normalized) + padding
        cell_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.bits)
        )
        row_offsets = np.arange(len(texts), dtype=cell_dtype) << self.bits
        for start in range(0, offsets[-1], _CHARS_PER_BATCH):
            size = min(_CHARS_PER_BATCH, offsets[-1] - start)
            code_points = np.frombuffer(
                stream[start : start + size + len(padding)].encode("utf-32-le"), "<u4"
            )
            char_row_offsets = np.repeat(
                row_offsets, np.diff(np.clip(offsets, start, start + size))
            )
            hashes, cells = np.ones(size, np.uint32), []
            for position in range(self.longest):
                hashes = (
                    hashes ^ hashes >> 15 ^ code_points[position : position + size]
                ) * _HASH_FACTOR
                cells.append(char_row_offsets | hashes >> (32 - self.bits))
            cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            yield (cells >> self.bits).astype(np.int64), (
                cells % (1 << self.bits)
            ).astype(np.int64), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: log priors by language, and log probabilities by bucket and language."""

    ngrams: Ngrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its posterior probability. Ties break in code point order."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        for rows, buckets, counts in self.ngrams.count(texts):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            scores[rows[starts]] += np.add.reduceat(
                self.log_probabilities.take(buckets, 0) * counts[:, None], starts
            )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return pa.array(self.languages).take(scores.argmax(axis=1)), 1 / odds.sum(
            axis=1
        )


def train_language_model(
    docs: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the n-gram counts of rows with non-null `lang` and `text`. Rows are not deduplicated.

    Counts are pre-aggregated per partition, so the shuffle is unaffected by language skew.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> ngrams.bits
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model with {ngrams.bits} bits holds {max_languages} languages; choose fewer bits"
        )
    languages = list(doc_counts)

    partial_counts = map_partitions(
        labelled,
        functools.partial(_count_cells, ngrams, languages),
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((1 << ngrams.bits, len(languages)), float(smoothing))
    counts.flat[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    log_priors = np.log(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )
    return LanguageModel(
        ngrams,
        languages,
        log_priors,
        np.log(counts / counts.sum(axis=0)).astype(np.float32),
    )


def _count_cells(
    ngrams: Ngrams, languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    totals = np.zeros(len(languages) << ngrams.bits, np.int64)
    for batch in slice_batches(batches):
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for rows, buckets, counts in ngrams.count(batch["text"]):
            np.add.at(totals, buckets * len(languages) + labels[rows], counts)
    cells = np.flatnonzero(totals)
    yield cells, totals[cells]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior `score` to every row, from the text alone and without a shuffle.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model has no languages.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        spark = docs.sparkSession
        text = F.col("text").cast("string")
        broadcast_model = spark.sparkContext.broadcast(model)
        predict_udf = make_text_udf(
            spark,
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, score double",
        )
        prediction = F.when(text.rlike(r"\p{L}"), predict_udf(text)).otherwise(
            prediction
        )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})
