"""Re-Pair compression of a shard of token ids into a straight-line grammar with random-access decoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopstream.llm.arrays import narrowed, lengths_to_offsets
from shopstream.llm.words import mix_bits

# Storing a rule costs about four symbols, so it must replace more than four pairs to save space.
MIN_USES = 5
CHECKPOINT_INTERVAL = 256

# Each pass lowers the count threshold by this factor and takes all pairs that meet it, not just the most frequent.
_FREQUENCY_STEP = 8
_MIN_GAIN = 0.03
_HASH_FACTOR = 0x9E3779B1


class Grammar(NamedTuple):
    """A grammar in which symbol `n` is token id `terminals[n]` and higher symbols are rules (`lefts`, `rights`).

    `lengths` holds the expanded length of each symbol, and `marks` holds the token offset of every
    `CHECKPOINT_INTERVAL`th symbol in `sequence`.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in [`start`, `stop`), expanding only the symbols that overlap the range."""
        if start >= stop:
            return self.terminals[:0]
        first, last = np.searchsorted(self.marks, [start, stop - 1], "right") - 1
        symbols = self.sequence[
            first * CHECKPOINT_INTERVAL : (last + 1) * CHECKPOINT_INTERVAL
        ]
        offsets = lengths_to_offsets(self.lengths[symbols].astype(np.int64)) + int(
            self.marks[first]
        )
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        symbols = symbols[first : last + 1]
        positions = offsets[first : last + 1] - offsets[first]

        expanded = np.empty(offsets[last + 1] - offsets[first], np.uint32)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            rules = symbols[nonterminal_idx].astype(np.int64) - len(self.terminals)
            positions = positions[nonterminal_idx]
            left_symbols = self.lefts[rules]
            symbols = np.concatenate([left_symbols, self.rights[rules]])
            positions = np.concatenate(
                [positions, positions + self.lengths.take(left_symbols)]
            )
        return self.terminals.take(
            expanded[start - offsets[first] : stop - offsets[first]]
        )


def build_grammar(token_ids: np.ndarray) -> Grammar:
    """Replace frequent symbol pairs with new symbols, most frequent first, until the compression gain is too small.

    Symbols fit in 16 bits unless the shard has too many distinct token ids.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present)
    symbol_bits, pair_dtype = (
        (16, np.uint32) if len(terminals) < 1 << 16 else (32, np.uint64)
    )
    sequence = (np.cumsum(is_present) - 1).astype(pair_dtype).take(token_ids)
    rules = np.empty(0, pair_dtype)
    lengths = np.ones(len(terminals), np.int64)

    min_count = len(token_ids)
    while len(sequence) > MIN_USES:
        pairs = sequence[:-1] << symbol_bits | sequence[1:]
        unique_pairs, counts = np.unique(pairs, return_counts=True)
        min_count = max(MIN_USES, min(min_count, counts.max()) // _FREQUENCY_STEP)
        unique_pairs = unique_pairs[counts >= min_count]
        counts = counts[counts >= min_count]
        # Break ties by hash: in symbol order, a pass might replace only one pair of a long phrase.
        candidates = unique_pairs[np.lexsort((mix_bits(unique_pairs), -counts))][
            : (1 << symbol_bits) - len(lengths)
        ]

        positions, ranks = _find_pair_occurrences(pairs, candidates)
        meets_min_uses = np.bincount(ranks, minlength=len(candidates)) >= MIN_USES
        replace_mask = meets_min_uses[ranks]
        positions = positions[replace_mask]
        new_rules = candidates[meets_min_uses]
        sequence[positions] = (len(lengths) + np.cumsum(meets_min_uses) - 1)[
            ranks[replace_mask]
        ]
        sequence = np.delete(sequence, positions + 1)
        rules = np.append(rules, new_rules)
        lengths = np.append(
            lengths,
            lengths[new_rules >> symbol_bits] + lengths[new_rules % (1 << symbol_bits)],
        )
        if min_count == MIN_USES and len(positions) <= _MIN_GAIN * len(sequence):
            break

    checkpoints = lengths_to_offsets(lengths[sequence])[:-1:CHECKPOINT_INTERVAL]
    return Grammar(
        *map(
            narrowed,
            (
                terminals,
                rules >> symbol_bits,
                rules % (1 << symbol_bits),
                lengths,
                checkpoints,
                sequence,
            ),
        )
    )


def _find_pair_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping candidate pairs and the index in `candidates` of each.

    On an overlap or hash collision, the earlier candidate takes priority and the other is deferred to the next pass.
    Within a run of the same symbol, even positions take priority.
    """
    hash_bits = min(len(candidates).bit_length() + 4, 24)
    candidate_slots, slots = (
        (keys * _HASH_FACTOR) >> (8 * keys.itemsize - hash_bits)
        for keys in (candidates, pairs)
    )
    hash_table = np.full(1 << hash_bits, len(candidates), np.int32)
    np.minimum.at(
        hash_table, candidate_slots, np.arange(len(candidates), dtype=np.int32)
    )
    ranks = hash_table.take(slots.astype(np.int64))
    is_miss = np.append(candidates, pairs[:1]).take(ranks) != pairs
    ranks = np.maximum(ranks, is_miss * np.int32(len(candidates)))

    priority = ranks * 2
    priority[1::2] += 1
    is_selected = ranks < len(candidates)
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions].astype(np.int64)
