"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of candidates (BayesLSH-Lite).

1. Texts with the same words are deduplicated into one node with a MinHash signature.
2. Nodes that share a signature band are candidates. Each node is assigned to a group (`home`) identified by its
   best-connected candidate, the pivot (`host`). Groups are partitioned into cells of bounded size, so every pair
   belongs to exactly one tile (a pair of cells). A node is replicated only to tiles where it can have a candidate.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once its posterior probability of
   reaching the threshold is below the tolerance. Texts are fetched and compared exactly only for the remaining pairs.
4. Each tile emits one row per node rather than per pair, and connected components merge the results across tiles.

In a multi-cell group, the nodes very close to the pivot form its core. The triangle inequality guarantees that they
are all linked, so large clusters of near-duplicates are counted without pairwise comparison.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import minhash
from shopstream.llm.arrays import RaggedArray
from shopstream.llm.corpus import (
    KEY,
    key_to_doc_id,
    to_keyed,
    row_tiebreaker,
    from_keyed,
)
from shopstream.llm.minhash import SIGNATURE_TYPE, Similarity
from shopstream.llm.tasks import Columns, map_groups, map_partitions, slice_batches
from shopstream.operators.relational.graphs import connected_components
from shopstream.operators.relational.joins import (
    filter_by_keys,
    join_dimension,
    union_by_name,
)
from shopstream.operators.relational.ranking import first_per_key
from shopstream.session import Store, materialize, passing_steps

TEXTS_PER_CELL = 400
_SHINGLES_PER_CELL = 400_000

_ASSIGNMENT_COLUMNS = ("home", "in_core", "cells")
_SKETCH_SCHEMA = (
    "id long, version int, content binary, n_shingles long, signature binary"
)
_CANDIDATE_SCHEMA = (
    "tile string, node long, id long, version int, copies long, partners binary"
)
_LINK_SCHEMA = "node long, other long, links long"


def similarity_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_texts: int = TEXTS_PER_CELL,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other similar rows) for each input row.

    A class is a connected component of the similarity graph, identified by its smallest `doc_id`. Duplicate texts
    and rows are linked like any others. A text without words has no links and forms its own class. Links have no
    false positives, and the false negative probability is at most a small multiple of `similarity.tolerance`.
    `cell_texts` only controls task size.
    """
    return _assign_classes(to_keyed(docs), similarity, cell_texts).select(
        key_to_doc_id("id").alias("doc_id"),
        key_to_doc_id("leader.id").alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_texts: int = TEXTS_PER_CELL,
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each class found by `similarity_classes`."""
    keyed_docs = to_keyed(docs)
    representatives = _assign_classes(keyed_docs, similarity, cell_texts).filter(
        F.struct(*KEY) == F.col("leader")
    )
    return from_keyed(
        first_per_key(keyed_docs, KEY, [row_tiebreaker()]).join(
            representatives, list(KEY), "left_semi"
        )
    )


def _assign_classes(
    keyed_docs: DataFrame, similarity: Similarity, cell_texts: int
) -> DataFrame:
    """Return each row's key, `n_links`, and the key of its class representative (`leader`)."""
    texts = keyed_docs.select(*KEY, "text")
    with passing_steps(keyed_docs.sparkSession) as store:
        sketches = store(
            map_partitions(
                texts, functools.partial(_compute_sketches, similarity), _SKETCH_SCHEMA
            )
        )
        nonempty_sketches = sketches.filter(F.col("n_shingles") > 0)
        nodes = store(
            nonempty_sketches.groupBy("content")
            .agg(
                F.min(F.struct(*KEY, "n_shingles", "signature")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select(
                F.monotonically_increasing_id().alias("node"),
                "content",
                "copies",
                "first.*",
            )
        )
        buckets = store(_shared_buckets(nodes, similarity))
        assignments = store(
            _with_cell_count(_assign_groups(buckets, nodes), cell_texts)
        )
        if not (large_group_nodes := assignments.filter(F.col("cells") > 1)).isEmpty():
            core_flags = store(
                _core_membership(large_group_nodes, nodes, texts, similarity, store)
            )
            flagged = (
                assignments.drop("in_core", "cells")
                .join(core_flags, "node", "left")
                .fillna(False, ["in_core"])
            )
            assignments = store(_with_cell_count(flagged, cell_texts))
        tile_nodes = join_dimension(_seats(buckets, assignments), nodes, ["node"])
        candidates = store(
            map_groups(
                tile_nodes,
                "tile",
                functools.partial(_prune_tile_candidates, similarity),
                _CANDIDATE_SCHEMA,
            )
        )
        verify = functools.partial(_verify_tile_candidates, similarity)
        edges = store(
            union_by_name(
                map_groups(_with_text(candidates, texts), "tile", verify, _LINK_SCHEMA),
                _core_links(assignments),
            )
        )

        components = connected_components(
            edges.filter(F.col("node") != F.col("other")).select("node", "other")
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        members = store(
            nodes.join(link_counts.join(components, "node"), "node", "left").select(
                "content",
                F.struct(*KEY).alias("first"),
                F.coalesce("component", "node").alias("component"),
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            )
        )
        representatives = members.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        classified = join_dimension(
            nonempty_sketches,
            join_dimension(members, representatives, ["component"]),
            ["content"],
        )
        empty_docs = sketches.filter(F.col("n_shingles") == 0).withColumns(
            {"n_links": F.lit(0), "leader": F.struct(*KEY)}
        )
        return materialize(
            union_by_name(classified, empty_docs).select(*KEY, "n_links", "leader")
        )


def _compute_sketches(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        shingle_sets = minhash.shingles(batch["text"], similarity.shingle_words)
        content_hashes = [
            xxhash.xxh3_128_digest(shingle_sets[row])
            for row in range(len(shingle_sets))
        ]
        signatures = [
            row.tobytes() for row in minhash.signatures(shingle_sets, similarity.values)
        ]
        yield *(
            batch[name] for name in KEY
        ), content_hashes, shingle_sets.lengths, signatures


def _with_text(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    node_texts = first_per_key(filter_by_keys(texts, nodes, *KEY), KEY, KEY)
    return join_dimension(nodes, node_texts, KEY)


def _shared_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (`node`, `bucket`, `crowd`) for each LSH band a node shares with others. `crowd` is the bucket size."""
    band_bytes = similarity.band_values * SIGNATURE_TYPE.itemsize
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    ).select(
        "node",
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
    )
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("crowd"))
    return join_dimension(banded, bucket_sizes.filter(F.col("crowd") > 1), ["bucket"])


def _cell_id() -> Column:
    return F.pmod(F.xxhash64("node"), "cells")


def _explode_cell_ids(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _assign_groups(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each node with a candidate to a group. `home` is the pivot's node id and `in_core` starts as false."""
    scores = buckets.groupBy("node").agg(F.sum("crowd").alias("standing"))
    pivot = F.max(F.struct("standing", "node")).alias("host")
    pivots = buckets.join(scores, "node").groupBy("bucket").agg(pivot)
    assignments = (
        join_dimension(buckets, pivots, ["bucket"])
        .groupBy("node")
        .agg(F.max("host")["node"].alias("home"))
    )
    return assignments.join(
        nodes.select(
            "node", *KEY, "copies", "n_shingles", F.lit(False).alias("in_core")
        ),
        "node",
    )


def _with_cell_count(residents: DataFrame, cell_texts: int) -> DataFrame:
    """Add the cell count (`cells`), computed separately for each group's core and non-core nodes."""
    total_shingles = F.sum(F.least("n_shingles", F.lit(_SHINGLES_PER_CELL)))
    n_cells = F.ceil(
        F.greatest(F.count("*") / cell_texts, total_shingles / _SHINGLES_PER_CELL)
    )
    return join_dimension(
        residents,
        residents.groupBy("home", "in_core").agg(n_cells.alias("cells")),
        ["home", "in_core"],
    )


def _core_membership(
    large_group_nodes: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    store: Store,
) -> DataFrame:
    """Return (`node`, `in_core`) for large groups, replicating the pivot's text to each cell for comparison."""
    pivots = (
        large_group_nodes.select("home", "cells", F.col("home").alias("node"))
        .distinct()
        .join(nodes, "node")
    )
    cell_nodes = union_by_name(
        large_group_nodes.select(
            "home",
            _cell_id().alias("cell"),
            "node",
            *KEY,
            F.lit(False).alias("is_host"),
        ),
        pivots.select(
            "home",
            _explode_cell_ids("cells").alias("cell"),
            "node",
            *KEY,
            F.lit(True).alias("is_host"),
        ),
    )
    cells = _with_text(
        store(cell_nodes.withColumn("cell", F.concat_ws(" ", "home", "cell"))), texts
    )
    return map_groups(
        cells,
        "cell",
        functools.partial(_find_core, similarity),
        "node long, in_core boolean",
    )


def _find_core(similarity: Similarity, cell: pa.RecordBatch) -> Columns:
    cell = cell.sort_by("is_host")
    shingle_sets = minhash.shingles(cell["text"], similarity.shingle_words)
    return (
        cell["node"][:-1],
        minhash.guaranteed_similar(
            shingle_sets, len(shingle_sets) - 1, similarity.threshold
        )[:-1],
    )


def _core_links(residents: DataFrame) -> DataFrame:
    core_nodes = residents.filter("in_core")
    totals = core_nodes.groupBy("home").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all_copies")
    )
    link_count = (F.col("all_copies") - F.col("copies")).alias("links")
    return join_dimension(core_nodes, totals, ["home"]).select(
        "node", "other", link_count
    )


def _seats(buckets: DataFrame, residents: DataFrame) -> DataFrame:
    """Return tile assignments as (`node`, `tile`, `side`). `side` is 0 when a tile pairs a cell with itself."""
    members = buckets.join(residents, "node")
    bucket_groups = members.groupBy("bucket").agg(
        F.collect_set(F.struct(*_ASSIGNMENT_COLUMNS)).alias("addresses")
    )
    groups = F.array_distinct(F.flatten(F.collect_set("addresses")))
    probes = (
        join_dimension(members, bucket_groups, ["bucket"])
        .groupBy("node", *_ASSIGNMENT_COLUMNS)
        .agg(F.explode(groups).alias("other"))
    )
    same_core = (
        F.col("in_core")
        & F.col("other.in_core")
        & (F.col("home") == F.col("other.home"))
    )
    probes = probes.filter(~same_core).withColumn(
        "other_cell", _explode_cell_ids("other.cells")
    )

    own_cell = F.concat_ws(" ", "home", "in_core", _cell_id())
    other_cell = F.concat_ws(" ", "other.home", "other.in_core", "other_cell")
    tile = F.concat_ws(
        " and ", F.least(own_cell, other_cell), F.greatest(own_cell, other_cell)
    )
    side = F.when(own_cell < other_cell, -1).when(own_cell > other_cell, 1).otherwise(0)
    return probes.select("node", tile.alias("tile"), side.alias("side"))


def _prune_tile_candidates(similarity: Similarity, seats: pa.RecordBatch) -> Columns:
    """Return the nodes that still have a candidate after pruning. `partners` is a bitmap over them, in node order."""
    seats = seats.sort_by("node")
    sides = seats["side"].to_numpy()
    signatures = RaggedArray.from_binary(
        seats["signature"], SIGNATURE_TYPE
    ).values.reshape(len(seats), -1)
    pairs = minhash.prune_candidates(
        signatures, np.triu(sides[:, None] == -sides, 1), similarity
    )
    candidate_idx = np.flatnonzero(pairs.any(axis=0) | pairs.any(axis=1))
    bitmaps = [
        row.tobytes()
        for row in np.packbits(pairs[np.ix_(candidate_idx, candidate_idx)], axis=1)
    ]
    return (
        *seats.select(["tile", "node", *KEY, "copies"]).take(candidate_idx).columns,
        bitmaps,
    )


def _verify_tile_candidates(similarity: Similarity, seats: pa.RecordBatch) -> Columns:
    """Return each linked node, the smallest node of its component within the tile, and its number of linked rows."""
    seats = seats.sort_by("node")
    bitmaps = RaggedArray.from_binary(seats["partners"]).values.reshape(len(seats), -1)
    candidates = np.unpackbits(bitmaps, axis=1, count=len(seats)).view(bool)
    adjacency = minhash.verify_candidates(
        minhash.shingles(seats["text"], similarity.shingle_words),
        candidates,
        similarity.threshold,
    )
    adjacency |= adjacency.T

    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    roots = np.full(len(seats), -1)
    for root in linked_idx:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    nodes = seats["node"].to_numpy()
    return (
        nodes[linked_idx],
        nodes[roots[linked_idx]],
        adjacency[linked_idx] @ seats["copies"].to_numpy(),
    )
