"""Tests for token encoding, grammar compression and the token store round trip."""

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstream.llm import queries, tokens
from shopstream.llm.grammar import build_grammar
from shopstream.llm.token_store import read_token_store, write_token_store
from shopstream.llm.tokens import ID_TYPE, Encoder
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    encoder = Encoder(tokenizer_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    edge_cases = st.sampled_from(
        [
            *" \n\u0301\u030c\xa0\x1c\x01ΣİJa7.,",
            "'s",
            "Ab",
            "<|endoftext|>",
            "<|Endoftext|>",
        ]
    )

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(
            st.none() | st.lists(edge_cases | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        ids = encoder.encode(pa.array(texts, pa.string()), 1)
        for row_index, text in enumerate(texts):
            assert ids[row_index].tolist() == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                1,
            ]

    assert_encodings_match()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 90)),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_decodes_any_range_to_original_ids(phrases, data):
    ids = np.array(
        [symbol * 999 for phrase, repeats in phrases for symbol in phrase * repeats],
        ID_TYPE,
    )
    grammar = build_grammar(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_compress_repeated_sequences():
    ids = np.concatenate([np.tile(np.arange(100), 400), np.full(30_000, 7)]).astype(
        ID_TYPE
    )
    grammar = build_grammar(ids)
    assert len(grammar.sequence) + 2 * len(grammar.lefts) < 500
    assert grammar.lengths.max() > 1000


@pytest.mark.parametrize("distinct", [65_530, 70_000])
def test_grammar_handles_symbol_counts_around_16_bit_limit(distinct):
    ids = np.concatenate(
        [np.arange(distinct), np.random.default_rng(0).integers(0, 20, 50_000)]
    ).astype(ID_TYPE)
    grammar = build_grammar(ids)
    assert len(grammar.lefts) > 0
    assert np.array_equal(grammar.decode(12_345, len(ids) - 3), ids[12_345:-3])


def test_token_store_round_trips_in_order_and_supports_range_reads(
    spark, tmp_path, tokenizer_file, plain_ids
):
    generator = TextGenerator(5)
    store_path = str(tmp_path / "a store")
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generator.words(generator.randrange(300)))
            for doc_id in range(90, 0, -1)
        ),
    ]
    write_token_store(
        create_df(spark, rows), store_path, tokenizer_file, 1, shard_tokens=100
    )

    stored_rows = read_token_store(spark, store_path).orderBy("start").collect()
    expected = [
        (doc_id, np.array([*plain_ids(text), 1], ID_TYPE).tobytes())
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]

    # Orphaned shards from failed attempts are not in the manifest, so reads ignore them.
    Path(store_path, "shards", "000000-lost.tokens").write_bytes(b"cut off")
    range_rows = read_token_store(spark, store_path, 20, 33).orderBy("start").collect()
    assert range_rows == [
        row for row in stored_rows if row.doc_id is not None and 20 <= row.doc_id <= 33
    ]


def test_stored_tokens_query_returns_offsets_and_checksums(
    spark, small_dir, small_rows, plain_ids
):
    expected, offset = [], 0
    for doc_id, text in sorted(small_rows):
        ids = np.array([*plain_ids(text), 1], ID_TYPE)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_tuples(queries.stored_tokens(spark, small_dir)) == sort_rows(
        expected
    )
