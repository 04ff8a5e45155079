"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import itertools
import zlib
from collections import defaultdict

import numpy as np

from shopstream.llm import queries
from shopstream.llm.packing import (
    BestFitPacker,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from shopstream.llm.tokens import ID_TYPE
from tests.llm.texts import TextGenerator, create_df, sort_rows, make_edge_case_rows


def expected_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 2], ID_TYPE)
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + capacity
            ].tobytes()


def assemble_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = itertools.accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert total_length <= capacity
    return sequences


def test_packer_chooses_best_fit_and_evicts_fullest_sequence():
    packer = BestFitPacker(capacity=10, limit=2)
    assert [packer.place(length) for length in (5, 7, 2, 10, 6, 4, 5)] == [
        (0, 0, None),
        (1, 0, None),
        (1, 7, None),
        (2, 0, 2),
        (3, 0, 1),
        (3, 6, 3),
        (0, 5, 0),
    ]


def test_packs_every_token_into_exactly_one_sequence(spark, tokenizer_file, plain_ids):
    generator = TextGenerator(6)
    config = PackingConfig(capacity=256, open_sequences=4, merged_tasks=2)
    rows = [
        *((doc_id, generator.words(generator.randrange(90))) for doc_id in range(300)),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(create_df(spark, rows), tokenizer_file, 2, config)
    pieces = packed_df.collect()
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected_pieces(rows, plain_ids, 256))

    sequences = assemble_contiguous_sequences(pieces, 256)
    assembled_rows = assemble_sequences(packed_df, pad_id=258, capacity=256).collect()
    assert len(assembled_rows) == len(sequences)
    for row in assembled_rows:
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in sequences[row.sequence_id]), ID_TYPE
        ).tolist()
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == token_ids + [258] * (
            256 - row.n_tokens
        )


def test_merges_partial_sequences_across_partitions(spark, tokenizer_file):
    docs_df = create_df(
        spark, [(doc_id, "a few words") for doc_id in range(12)]
    ).repartition(6)
    assert (
        len(
            {
                piece.sequence_id
                for piece in pack_documents(docs_df, tokenizer_file, 2).collect()
            }
        )
        == 1
    )


def test_query_has_low_padding_overhead(spark, small_dir, small_rows, plain_ids):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_pieces(small_rows, plain_ids, 4096)
    ]
    assert sort_rows(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sort_rows(expected)
    assert (
        len(assemble_contiguous_sequences(pieces, 4096))
        <= sum(piece.length for piece in pieces) / 4096 + 1.5
    )
