"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each task tokenizes its documents and keeps a fixed number of sequences open. A chunk goes into the sequence with
the tightest fit; if it fits in none, the fullest sequence is emitted. Only sequences still open when the tasks end
are shuffled: these leftovers are grouped a few tasks at a time and repacked, longest chunk first.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.corpus import key_to_doc_id, to_keyed
from shopstream.llm.tasks import Columns, map_groups, map_partitions
from shopstream.llm.tokens import ID_TYPE, encode_batches
from shopstream.session import materialize

_PIECE_COLUMNS = ("id", "start", "length", "doc_tokens", "ids")
_PACKED_SCHEMA = "id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"

# Each task assigns sequence ids from the lower half of its range; the upper half is reserved for merged leftovers.
_IDS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Each task keeps up to `open_sequences` sequences of `capacity` tokens open. Each merge repacks the leftovers
    of `merged_tasks` tasks.
    """

    capacity: int = 4096
    open_sequences: int = 128
    merged_tasks: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_sequences, self.merged_tasks) < 1:
            raise ValueError(
                "capacity, open_sequences and merged_tasks must be positive"
            )


class BestFitPacker:
    """Assigns chunks to at most `limit` open sequences, with sequence ids starting at `first_id`."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._limit = limit
        self._ids = itertools.count(first_id)
        self._by_room: list[tuple[int, int]] = []

    def place(self, length: int) -> tuple[int, int, int | None]:
        """Place a chunk and return its sequence id, its offset, and the id of the sequence this closes, if any."""
        best_fit = bisect.bisect_left(self._by_room, (length, 0))
        fits = best_fit < len(self._by_room)
        free_space, sequence_id = (
            self._by_room.pop(best_fit) if fits else (self._capacity, next(self._ids))
        )
        bisect.insort(self._by_room, (free_space - length, sequence_id))
        should_close = free_space == length or len(self._by_room) > self._limit
        return (
            sequence_id,
            self._capacity - free_space,
            self._by_room.pop(0)[1] if should_close else None,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per chunk.

    The columns are `doc_id`, `start` (within the document), `length`, `doc_tokens`, `ids`, `sequence_id` and
    `offset` (within the sequence). `ids` holds little-endian 32-bit integers.

    A document is encoded as its token ids followed by `end_id`, and is split only if it is longer than a sequence.
    Every input row is packed, including duplicates; a null text encodes to just `end_id`. Sequence ids are unique
    but not consecutive, and which chunks share a sequence depends on the input partitioning.
    """
    pack_fn = functools.partial(_pack_partition, packing, tokenizer_file, end_id)
    packed = materialize(
        map_partitions(
            to_keyed(docs).select("id", "text"), pack_fn, f"{_PACKED_SCHEMA}, merge int"
        )
    )
    merged = map_groups(
        packed.filter(F.isnotnull("merge")),
        "merge",
        functools.partial(_pack_leftovers, packing),
        _PACKED_SCHEMA,
    )
    chunks = packed.filter(F.isnull("merge")).drop("merge").unionByName(merged)
    return chunks.select(key_to_doc_id("id").alias("doc_id"), *chunks.columns[1:])


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = PackingConfig.capacity
) -> DataFrame:
    """Concatenate chunks into (`sequence_id`, `n_tokens`, `doc_ids`, `offsets`, `ids`) rows.

    `ids` is padded to `capacity` tokens with `pad_id`.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _pack_partition(
    packing: PackingConfig,
    tokenizer_file: str,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    packer = BestFitPacker(
        packing.capacity, packing.open_sequences, partition_id * _IDS_PER_TASK
    )
    pending_rows: defaultdict[int, list[tuple]] = defaultdict(list)
    for doc_ids, tokens in encode_batches(batches, tokenizer_file, end_id):
        completed_rows: list[tuple] = []
        for row, doc_id in enumerate(doc_ids.tolist()):
            token_ids = tokens[row]
            for start in range(0, len(token_ids), packing.capacity):
                chunk = token_ids[start : start + packing.capacity]
                sequence_id, offset, closed_id = packer.place(len(chunk))
                pending_rows[sequence_id].append(
                    (
                        doc_id,
                        start,
                        len(chunk),
                        len(token_ids),
                        chunk.tobytes(),
                        sequence_id,
                        offset,
                    )
                )
                completed_rows += pending_rows.pop(closed_id, ())
        if completed_rows:
            yield *zip(*completed_rows), pa.nulls(len(completed_rows))
    if leftovers := list(itertools.chain.from_iterable(pending_rows.values())):
        yield *zip(*leftovers), [partition_id // packing.merged_tasks] * len(leftovers)


def _pack_leftovers(packing: PackingConfig, leftovers: pa.RecordBatch) -> Columns:
    chunks = leftovers.sort_by(
        [("length", "descending"), ("id", "ascending"), ("start", "ascending")]
    )
    first_id = chunks["merge"][0].as_py() * _IDS_PER_TASK + _IDS_PER_TASK // 2
    packer = BestFitPacker(
        packing.capacity, packing.open_sequences * packing.merged_tasks, first_id
    )
    sequence_ids, offsets, _ = zip(*map(packer.place, chunks["length"].to_pylist()))
    return *(chunks[name] for name in _PIECE_COLUMNS), sequence_ids, offsets
