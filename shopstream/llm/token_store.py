"""On-disk storage for a tokenized corpus: grammar-compressed shards in `doc_id` order, plus a manifest.

    <location>/shards/<task>-<attempt>.tokens   concatenated shards
    <location>/manifest/                        Parquet, one row per shard

Each shard is serialized by `pack_arrays` and holds document ids, their token counts, and the `Grammar` arrays.
The manifest is written last and lists only files from successful tasks, so task retries do not affect it.
"""

from __future__ import annotations

import functools
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.arrays import (
    RaggedArray,
    narrowed,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from shopstream.llm.corpus import KEY, MAX_ID, key_to_doc_id, to_keyed
from shopstream.llm.grammar import Grammar, build_grammar
from shopstream.llm.tasks import (
    Columns,
    create_file,
    map_partitions,
    map_work_items,
    open_file,
)
from shopstream.llm.tokens import ID_TYPE, encode_batches
from shopstream.operators.relational.ranking import with_position_and_neighbours
from shopstream.session import materialize, qualify_path

_MAGIC = b"REPAIR01"
_MANIFEST_SCHEMA = "task int, file string, byte_offset long, n_bytes long, first_id long, last_id long, n_tokens long"
_TOKENS_PER_READ_TASK = 1 << 24


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Write each row's token ids plus `end_id` to a new `location`, in shards of about `shard_tokens` or more.

    Null text is stored as just `end_id`. Duplicate rows are preserved, and rows that share a `doc_id` are stored
    consecutively in an order determined by their text. Empty input produces an empty but readable store.
    """
    folder = qualify_path(docs.sparkSession, f"{location}/shards")
    sorted_docs = (
        to_keyed(docs)
        .select(*KEY, "text")
        .repartitionByRange(*KEY)
        .sortWithinPartitions(*KEY)
    )
    write_shards = functools.partial(
        _write_shards, folder, tokenizer_file, end_id, shard_tokens
    )
    shards = materialize(map_partitions(sorted_docs, write_shards, _MANIFEST_SCHEMA))
    with_offsets = with_position_and_neighbours(
        shards, [], ["task", "byte_offset"], weight="n_tokens"
    )
    with_offsets.select(
        *shards.columns, F.col("rows_before").alias("start")
    ).write.parquet(f"{location}/manifest")


def read_token_store(
    spark: SparkSession,
    location: str,
    first_id: int = -MAX_ID - 1,
    last_id: int = MAX_ID,
) -> DataFrame:
    """Read the documents from `first_id` to `last_id`, inclusive, as (`doc_id`, `start`, `n_tokens`, `ids`).

    `start` is the document's token offset in the whole store, and `ids` holds little-endian 32-bit integers.
    Only shards that overlap the id range are opened, and only the requested documents are decoded.
    """
    shards = spark.read.parquet(f"{location}/manifest")
    shards = shards.filter(
        (F.col("last_id") >= first_id) & (F.col("first_id") <= last_id)
    )
    n_tokens = shards.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0]
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_tokens / _TOKENS_PER_READ_TASK),
    )
    read_shards = functools.partial(
        _read_shards, qualify_path(spark, f"{location}/shards"), first_id, last_id
    )
    docs = map_work_items(
        shards, n_tasks, read_shards, "id long, start long, n_tokens long, ids binary"
    )
    return docs.select(key_to_doc_id("id").alias("doc_id"), "start", "n_tokens", "ids")


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, RaggedArray]], min_tokens: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Concatenate consecutive batches until they reach `min_tokens` tokens. The last result may be smaller."""
    doc_ids, tokens = [], []
    for batch in batches:
        doc_ids.append(batch[0])
        tokens.append(batch[1])
        if sum(len(ids.values) for ids in tokens) >= min_tokens:
            yield np.concatenate(doc_ids), RaggedArray.concatenate(tokens)
            doc_ids, tokens = [], []
    if doc_ids:
        yield np.concatenate(doc_ids), RaggedArray.concatenate(tokens)


def _write_shards(
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    shards = _coalesce_batches(
        encode_batches(batches, tokenizer_file, end_id), shard_tokens
    )
    first_shard = next(shards, None)
    if first_shard is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.tokens"
    entries = []
    with create_file(f"{folder}/{file_name}") as file:
        for doc_ids, tokens in itertools.chain([first_shard], shards):
            shard = pack_arrays(
                _MAGIC,
                [doc_ids, narrowed(tokens.lengths), *build_grammar(tokens.values)],
            )
            entries.append(
                (
                    partition_id,
                    file_name,
                    file.tell(),
                    len(shard),
                    doc_ids[0],
                    doc_ids[-1],
                    len(tokens.values),
                )
            )
            file.write(shard)
    yield zip(*entries)


def _read_shards(
    folder: str, first_id: int, last_id: int, shards: Iterable[dict]
) -> Iterator[Columns]:
    for shard in shards:
        with open_file(f"{folder}/{shard['file']}") as file:
            doc_ids, lengths, *grammar = unpack_arrays(
                _MAGIC, file.read_at(shard["n_bytes"], shard["byte_offset"])
            )
        start = np.searchsorted(doc_ids, first_id)
        end = np.searchsorted(doc_ids, last_id, "right")
        offsets = lengths_to_offsets(lengths.astype(np.int64))[start : end + 1]
        tokens = RaggedArray(
            Grammar(*grammar).decode(offsets[0], offsets[-1]).astype(ID_TYPE),
            offsets - offsets[0],
        )
        yield doc_ids[start:end], shard["start"] + offsets[
            :-1
        ], tokens.lengths, tokens.to_binary()
