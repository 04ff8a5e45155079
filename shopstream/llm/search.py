"""Exact BM25 top-k search over a sharded inverted index.

    <location>/shards/<name>.index   a `Shard` of bounded size, serialized by `pack_arrays`
    <location>/manifest/             Parquet, one row per shard written by a successful task

The index is built per input partition, without a shuffle, so a frequent term is spread across all shards.
Queries are stored in blocks with the corpus-wide IDF of their terms. Each task runs one block against a few
shards, raising each query's score threshold as it goes. Scores are comparable across shards, so merging the
per-shard top-k hits is exact.
"""

from __future__ import annotations

import functools
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.arrays import RaggedArray, ragged_arange, pack_arrays, unpack_arrays
from shopstream.llm.corpus import KEY, key_to_doc_id, to_keyed
from shopstream.llm.postings import SCORE_UNITS, Bm25Params, Searcher, Shard
from shopstream.llm.tasks import (
    Columns,
    create_file,
    map_groups,
    map_partitions,
    map_work_items,
    open_file,
    slice_batches,
)
from shopstream.operators.relational.joins import join_dimension
from shopstream.operators.relational.ranking import first_per_key, top_n_per_key
from shopstream.session import materialize, passing_steps, qualify_path, scratch_folder

SHARD_POSTINGS = 3_000_000
BLOCK_TERMS = 400_000

_MAGIC = b"BM25IX01"
_SHARDS_PER_TASK = 8


def build_search_index(
    docs: DataFrame, location: str, shard_postings: int = SHARD_POSTINGS
) -> None:
    """Build an index at a new `location`. Duplicate rows are indexed separately; null text is treated as empty."""
    write_shards = functools.partial(
        _write_shards,
        qualify_path(docs.sparkSession, f"{location}/shards"),
        shard_postings,
    )
    shards = map_partitions(
        _valid_texts(to_keyed(docs), "id"),
        write_shards,
        "file string, n_docs long, n_terms long",
    )
    shards.write.parquet(f"{location}/manifest")


def search(
    queries: DataFrame,
    location: str,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, `rank`, `doc_id`, `score`.

    Each distinct query term counts once, weighted by ln(1 + (N - df + 0.5) / (df + 0.5)). Only documents that
    contain a query term match, so a query without terms returns no rows. Ties are broken by ascending `doc_id`.
    Identical query rows are deduplicated; different texts with the same `query_id` are searched separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    folder = qualify_path(spark, f"{location}/shards")
    manifest = spark.read.parquet(f"{location}/manifest")
    totals = (F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_terms"))
    n_shards, n_docs, n_terms = manifest.agg(F.count("*"), *totals).first()
    n_groups = max(math.ceil(n_shards / _SHARDS_PER_TASK), 1)

    with passing_steps(spark) as materialize_temp, scratch_folder(
        spark
    ) as block_folder:
        deduplicated = first_per_key(
            to_keyed(queries.select(F.col("query_id").alias("doc_id"), "text")),
            KEY,
            KEY,
        )
        keyed_queries = materialize_temp(
            deduplicated.select(
                F.monotonically_increasing_id().alias("query"), "id", "text"
            )
        )
        terms = materialize_temp(
            map_partitions(
                _valid_texts(keyed_queries, "query"),
                _query_terms,
                "query long, term long",
            )
        )
        n_blocks = max(math.ceil(terms.count() / block_terms), 1)

        doc_freqs = map_work_items(
            manifest,
            n_shards,
            functools.partial(_posting_list_sizes, folder),
            "term long, size long",
        )
        idf = F.log(1 + (n_docs - F.sum("size") + 0.5) / (F.sum("size") + 0.5))
        weighted_terms = join_dimension(
            terms, doc_freqs.groupBy("term").agg(idf.alias("idf")), ["term"]
        )
        write_block = functools.partial(_write_block, qualify_path(spark, block_folder))
        terms_with_block = weighted_terms.withColumn(
            "block", F.pmod(F.xxhash64("query"), F.lit(n_blocks))
        )
        blocks = materialize_temp(
            map_groups(terms_with_block, "block", write_block, "block string")
        )

        group = F.pmod(F.hash("file"), F.lit(n_groups)).alias("group")
        shard_groups = manifest.groupBy(group).agg(
            F.collect_list("file").alias("files")
        )
        work_items = blocks.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
        ).join(shard_groups, "group")
        search_shards = functools.partial(
            _search_shards, folder, k, n_terms / max(n_docs, 1), bm25
        )
        hits = map_work_items(
            work_items,
            n_blocks * n_groups,
            search_shards,
            "query long, hit long, units long",
        )
        top_hits = top_n_per_key(hits, ["query"], [F.desc("units"), "hit"], k, "rank")
        return materialize(
            top_hits.join(keyed_queries, "query").select(
                key_to_doc_id("id").alias("query_id"),
                F.col("rank").cast("long"),
                key_to_doc_id("hit").alias("doc_id"),
                (F.col("units") / SCORE_UNITS).alias("score"),
            )
        )


def _valid_texts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key, F.make_valid_utf8("text").alias("text"))


def _save_arrays(folder: str, suffix: str, arrays: Sequence[np.ndarray]) -> str:
    file_name = f"{uuid.uuid4().hex}.{suffix}"
    with create_file(f"{folder}/{file_name}") as file:
        file.write(pack_arrays(_MAGIC, arrays))
    return file_name


def _load_arrays(uri: str) -> list[np.ndarray]:
    with open_file(uri) as file:
        return unpack_arrays(_MAGIC, file.read())


def _write_shards(
    folder: str, shard_postings: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer: list[Shard] = []

    def flush() -> Columns:
        shard = Shard.merge(buffer)
        buffer.clear()
        return (
            [_save_arrays(folder, "index", shard)],
            [len(shard.ids)],
            [shard.lengths.sum()],
        )

    for batch in slice_batches(batches):
        buffer.append(Shard.of(batch["id"].to_numpy(), batch["text"]))
        if (
            sum(len(segment.docs) + len(segment.ids) for segment in buffer)
            >= shard_postings
        ):
            yield flush()
    if buffer:
        yield flush()


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        shard = Shard.of(batch["query"].to_numpy(), batch["text"])
        yield shard.ids[shard.docs], np.repeat(shard.terms, shard.sizes)


def _posting_list_sizes(folder: str, entries: Iterable[dict]) -> Iterator[Columns]:
    for entry in entries:
        shard = Shard(*_load_arrays(f"{folder}/{entry['file']}"))
        yield shard.terms, shard.sizes


def _write_block(folder: str, rows: pa.RecordBatch) -> Columns:
    query_keys, query_idx = np.unique(rows["query"].to_numpy(), return_inverse=True)
    terms, first_idx, term_idx = np.unique(
        rows["term"].to_numpy(), return_index=True, return_inverse=True
    )
    queries = RaggedArray.from_rows(term_idx, query_idx, len(query_keys))
    file_name = _save_arrays(
        folder,
        "queries",
        [
            query_keys,
            terms,
            rows["idf"].to_numpy()[first_idx],
            queries.values,
            queries.offsets,
        ],
    )
    return [[f"{folder}/{file_name}"]]


def _search_shards(
    folder: str, k: int, mean_length: float, bm25: Bm25Params, items: Iterable[dict]
) -> Iterator[Columns]:
    for item in items:
        query_keys, terms, idfs, *query_arrays = _load_arrays(item["block"])
        queries, thresholds = RaggedArray(*query_arrays), np.zeros(
            len(query_keys), np.int64
        )
        query_idx = ids = scores = np.empty(0, np.int64)
        for file_name in item["files"]:
            searcher = Searcher(
                Shard(*_load_arrays(f"{folder}/{file_name}")),
                terms,
                idfs,
                mean_length,
                bm25,
            )
            new_ids, new_scores = zip(
                *(
                    searcher.top(queries[i], k, min_score)
                    for i, min_score in enumerate(thresholds)
                )
            )
            query_idx = np.append(
                query_idx,
                np.repeat(np.arange(len(query_keys)), list(map(len, new_ids))),
            )
            ids, scores = np.concatenate([ids, *new_ids]), np.concatenate(
                [scores, *new_scores]
            )

            ranks = ragged_arange(np.bincount(query_idx))
            order = np.lexsort((ids, -scores, query_idx))
            thresholds[query_idx[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
            query_idx, ids, scores = (
                values[order[ranks < k]] for values in (query_idx, ids, scores)
            )
        yield query_keys[query_idx], ids, scores
