"""Batch tokenization of texts using a `tokenizers` vocabulary file."""

from __future__ import annotations

import array
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shopstream.llm.arrays import RaggedArray, lengths_to_offsets
from shopstream.llm.tasks import slice_batches
from shopstream.llm.words import WHITE_SPACE, Words

# Columns named `ids` hold token ids as a packed array of this dtype.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 80 << 20
_SLICE_BYTES = 3 << 20
_TEXTS_PER_CALL = 512
_WORD_SEPARATOR = b" \x01 "
_PROBE_TEXT = b" One two,  it's 42\n\nThree\t(four)\r\nfive... \v\f six.seven, Eight. "


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and split off periods and commas (`Word,` -> `word ,`). ASCII letters only."""
    text = RaggedArray.from_binary(texts.cast(pa.binary()).fill_null(b""))
    data = np.pad(text.values, 1, constant_values=ord(" "))

    def is_lowercase(positions: np.ndarray) -> np.ndarray:
        return data[positions] - np.uint8(ord("a")) < 26

    upper_idx = np.flatnonzero(data - np.uint8(ord("A")) < 26)
    data[
        upper_idx[
            np.isin(data[upper_idx - 1], list(WHITE_SPACE))
            & is_lowercase(upper_idx + 1)
        ]
    ] += 32
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_idx = punct_idx[is_lowercase(punct_idx - 1)] - 1
    return RaggedArray(
        np.insert(data[1:-1], punct_idx, ord(" ")),
        text.offsets + punct_idx.searchsorted(text.offsets),
    ).to_binary()


class Encoder:
    """Encodes texts without special tokens.

    If the tokenizer drops whitespace, a word's token ids do not depend on its context. Each word is then encoded
    once and cached by hash, which is several times faster. If the tokenizer also ignores case and splits off
    punctuation, texts are normalized first to reduce the number of distinct words. Other tokenizers encode
    whole texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        probe_ids = self._tokenize([_PROBE_TEXT]).values
        self._drops_white_space, self._reads_plain_words = (
            np.array_equal(probe_ids, self._tokenize(text.split()).values)
            for text in (
                _PROBE_TEXT,
                _normalize_words(pa.array([_PROBE_TEXT]))[0].as_py(),
            )
        )
        self._word_end = self._tokenize([_WORD_SEPARATOR]).values
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by `end_id`."""
        if self._drops_white_space:
            ids = self._encode_words(
                Words.of(_normalize_words(texts) if self._reads_plain_words else texts)
            )
        else:
            ids = self._tokenize(texts.cast(pa.binary()).fill_null(b"").to_pylist())
        return RaggedArray(
            np.insert(ids.values.astype(ID_TYPE), ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    def _tokenize(self, texts: list[bytes]) -> RaggedArray:
        ids, lengths = array.array("I"), []
        for i in range(0, len(texts), _TEXTS_PER_CALL):
            decoded = [
                text.decode(errors="replace") for text in texts[i : i + _TEXTS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return RaggedArray(np.array(ids, self._id_type), lengths_to_offsets(lengths))

    def _tokenize_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words as one separator-delimited text, which halves the cost.

        Falls back to encoding each word individually if the separator is ambiguous.
        """
        ids = self._tokenize([_WORD_SEPARATOR.join([*words, b""])]).values
        ends = np.flatnonzero(np.isin(ids, self._word_end))
        if len(self._word_end) != 1 or len(ends) != len(words):
            return self._tokenize(words)
        return RaggedArray(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _forget(self) -> None:
        self._hashes, self._rows, self._ids = (
            np.empty(0, np.uint64),
            np.empty(0, np.int32),
            self._tokenize([]),
        )

    def _encode_words(self, words: Words) -> RaggedArray:
        cache_arrays = (self._hashes, self._rows, self._ids.values, self._ids.offsets)
        if sum(values.nbytes for values in cache_arrays) > _REMEMBERED_BYTES:
            self._forget()
        hashes, inverse = np.unique(words.hashes.values, return_inverse=True)
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[inverse] = np.arange(len(inverse))

        cache_idx = np.searchsorted(self._hashes, hashes)
        is_miss = cache_idx == np.searchsorted(self._hashes, hashes, "right")
        text = words.text.values.tobytes()
        spans = zip(
            words.starts[word_idx[is_miss]].tolist(),
            words.ends[word_idx[is_miss]].tolist(),
        )
        uncached_words = [text[start:end] for start, end in spans]
        word_batches = (
            uncached_words[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(uncached_words), _TEXTS_PER_CALL)
        )
        self._hashes = np.insert(self._hashes, cache_idx[is_miss], hashes[is_miss])
        self._rows = np.insert(
            self._rows,
            cache_idx[is_miss],
            len(self._ids) + np.arange(len(uncached_words)),
        )
        self._ids = RaggedArray.concatenate(
            [self._ids, *map(self._tokenize_words, word_batches)]
        )

        ids_by_word = self._ids.take(
            self._rows[cache_idx + np.cumsum(is_miss) - is_miss][inverse]
        )
        return RaggedArray(
            ids_by_word.values, ids_by_word.offsets[words.hashes.offsets]
        )


_get_encoder = functools.lru_cache(maxsize=1)(Encoder)


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_file: str, end_id: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield document ids and token ids for batches of (`id`, `text`). The encoder is cached per worker."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield batch["id"].to_numpy().copy(), _get_encoder(tokenizer_file).encode(
            batch["text"], end_id
        )
