"""Inverted index shards and top-k BM25 search using block-max WAND."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstream.llm.arrays import RaggedArray, narrowed, lengths_to_offsets
from shopstream.llm.words import Words

# Fixed-point scale: each term score is rounded up to a multiple of 1 / SCORE_UNITS. Sums and bounds are then exact
# in any order, and identical documents tie regardless of their shard.
SCORE_UNITS = 1 << 20

BLOCK_DOCS = 16

_ASCII_NON_ALPHANUMERICS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_NON_ALPHANUMERICS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Posting lists with fewer postings per block than this are cheaper to scan than to skip through.
_POSTINGS_PER_BLOCK = 2
# WAND may skip posting lists as long as their upper bounds sum to less than the threshold. Staying well below it
# scans a few more postings but leaves far fewer pivots.
_MAX_SKIPPED_FRACTION = 0.45
# Above this many pivots per requested hit, the top pivots are scored first to raise the threshold for the rest.
_PIVOTS_PER_HIT = 4


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (`k1`) and document length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75


class Shard(NamedTuple):
    """An index shard: documents (`ids`, `lengths`), sorted term hashes (`terms`) and posting list lengths (`sizes`).

    Each posting consists of an index into `ids`, stored in `docs`, and a term frequency, stored in `counts`.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array) -> Shard:
        """Build a shard from `texts`, tokenized into lowercase runs of Unicode letters, marks and digits."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_NON_ALPHANUMERICS, " "
        )
        words = Words.of(normalized, _ASCII_NON_ALPHANUMERICS).hashes
        terms, term_ids = np.unique(words.values.view(np.int64), return_inverse=True)
        postings, counts = np.unique(
            term_ids * len(ids) + words.rows(), return_counts=True
        )
        term_ids, docs = np.divmod(postings, len(ids))
        return cls(
            ids.copy(),
            words.lengths,
            terms,
            *map(narrowed, (np.bincount(term_ids), docs, counts)),
        )

    @classmethod
    def merge(cls, shards: Sequence[Shard]) -> Shard:
        """Merge `shards` into a single shard containing all their documents."""
        ids, lengths, terms, sizes, docs, counts = map(np.concatenate, zip(*shards))
        doc_offsets = narrowed(lengths_to_offsets([len(shard.ids) for shard in shards]))
        docs = docs + np.repeat(doc_offsets[:-1], [len(shard.docs) for shard in shards])
        order = np.argsort(terms, kind="stable")
        offsets = lengths_to_offsets(sizes.astype(np.int64))
        docs, counts = (
            RaggedArray(values, offsets).take(order) for values in (docs, counts)
        )
        terms, lists_per_term = np.unique(terms[order], return_counts=True)
        sizes = narrowed(np.diff(docs.offsets[lengths_to_offsets(lists_per_term)]))
        return cls(ids, lengths, terms, sizes, docs.values, counts.values)


class Searcher:
    """Searches a shard's posting lists for the given `terms`, scoring with corpus-wide statistics."""

    def __init__(
        self,
        shard: Shard,
        terms: np.ndarray,
        idfs: np.ndarray,
        mean_length: float,
        bm25: Bm25Params,
    ) -> None:
        term_idx = np.searchsorted(shard.terms, terms)
        in_shard = term_idx < np.searchsorted(shard.terms, terms, "right")
        self._lists = np.where(in_shard, np.cumsum(in_shard) - 1, -1)
        offsets = lengths_to_offsets(shard.sizes.astype(np.int64))
        docs, counts = (
            RaggedArray(values, offsets).take(term_idx[in_shard])
            for values in (shard.docs, shard.counts)
        )

        term_scores = (bm25.k1 * (1 - bm25.b + bm25.b * shard.lengths / mean_length))[
            docs.values
        ]
        term_scores += counts.values
        np.divide(counts.values, term_scores, out=term_scores)
        term_scores *= np.repeat(
            idfs[in_shard] * (bm25.k1 + 1) * SCORE_UNITS, docs.lengths
        )
        scores = RaggedArray(
            np.ceil(term_scores, out=term_scores).astype(np.int32), docs.offsets
        )

        self._ids = shard.ids
        self._doc_type = docs.values.dtype
        self._docs = docs.to_binary()
        self._scores = scores.to_binary()
        self._bounds = np.maximum.reduceat(scores.values, scores.offsets[:-1]).astype(
            np.int64
        )

        # Store long posting lists as dense arrays indexed by document, so skipping to a pivot is a single lookup.
        n_blocks = -(-len(shard.ids) // BLOCK_DOCS)
        is_long = docs.lengths >= _POSTINGS_PER_BLOCK * n_blocks
        long_lists = np.flatnonzero(is_long)
        self._long_rows = np.where(is_long, np.cumsum(is_long) - 1, -1)
        self._by_document = np.zeros((len(long_lists), n_blocks * BLOCK_DOCS), np.int32)
        for row, list_id in zip(self._by_document, long_lists):
            row[docs[list_id]] = scores[list_id]
        self._block_maxima = self._by_document.reshape(
            len(long_lists), n_blocks, BLOCK_DOCS
        ).max(axis=2)
        self.fully_scored = 0

    def top(
        self, query: np.ndarray, k: int, threshold: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` documents that score at least `threshold`.

        `query` holds indices into `terms`. This is a vectorized block-max WAND that finds all pivots in the shard
        at once instead of advancing cursors.
        """
        list_ids = self._lists[query]
        list_ids = list_ids[list_ids >= 0]
        if self._bounds[list_ids].sum() < max(threshold, 1):
            return self._ids[:0], self._bounds[:0]
        is_long = self._long_rows[list_ids] >= 0
        short_lists = list_ids[~is_long]
        long_lists = list_ids[is_long]
        long_lists = long_lists[np.argsort(self._bounds[long_lists])]
        if not threshold:
            all_docs = np.arange(len(self._ids))
            threshold = self._score_reached(
                all_docs, self._read(short_lists), self._long_rows[long_lists, None], k
            )

        # Skip the lists with the lowest upper bounds: no document can reach the threshold from these alone.
        n_skipped = np.searchsorted(
            np.cumsum(self._bounds[long_lists]), _MAX_SKIPPED_FRACTION * threshold
        )
        skipped_rows = self._long_rows[long_lists[:n_skipped], None]
        scores = self._read(np.append(short_lists, long_lists[n_skipped:]))
        skipped_bound = self._bounds[long_lists[:n_skipped]].sum()
        pivots = np.flatnonzero(scores >= threshold - skipped_bound)
        if len(pivots) > _PIVOTS_PER_HIT * k:
            threshold = max(
                threshold, self._score_reached(pivots, scores, skipped_rows, k)
            )
            pivots = pivots[scores[pivots] >= threshold - skipped_bound]
        pivots = pivots[
            scores[pivots]
            + self._block_maxima[skipped_rows, pivots // BLOCK_DOCS].sum(axis=0)
            >= threshold
        ]

        self.fully_scored += len(pivots)
        ids = self._ids[pivots]
        scores = scores[pivots].astype(np.int64) + self._by_document[
            skipped_rows, pivots
        ].sum(axis=0)
        hits = np.flatnonzero(scores >= threshold)
        hits = hits[np.lexsort((ids[hits], -scores[hits]))[:k]]
        return ids[hits], scores[hits]

    def _read(self, list_ids: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and sum their score contributions per document."""
        indices = pa.array(list_ids)
        docs = np.frombuffer(self._docs.take(indices).buffers()[2], self._doc_type)
        return np.bincount(
            docs,
            np.frombuffer(self._scores.take(indices).buffers()[2], np.int32),
            len(self._ids),
        )

    def _score_reached(
        self,
        docs: np.ndarray,
        partial_scores: np.ndarray,
        skipped_rows: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th best score: the lowest full score of the top `k` `docs` by partial score."""
        if len(docs) <= k:
            return 1
        top_docs = docs[np.argpartition(-partial_scores[docs], k)[:k]]
        return max(
            int(
                (
                    partial_scores[top_docs]
                    + self._by_document[skipped_rows, top_docs].sum(axis=0)
                ).min()
            ),
            1,
        )
