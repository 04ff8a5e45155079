"""Tests for WARC round trips and the data source's column pruning and filter pushdown."""

import base64
import gzip
import hashlib
import math

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from shopstream.llm import queries
from shopstream.llm.page_archive import archive_inventory, archive_pages
from shopstream.llm.warc import WarcReader, read_warc, register_warc
from shopstream.llm.warc_format import encode_record
from tests.llm.texts import (
    TextGenerator,
    create_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic records that mimic third-party output, with a folded header field and an HTTP block.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n  two\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n"
    b"Content-Length: 25\r\n\r\nHTTP/1.0 200 OK\r\n\r\na\r\n\r\nb\r\n\r\n",
]


def expected_inventory(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: math.inf if page[0] is None else page[0]
    ):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        yield (
            (*metadata, "revisit", first_id_by_payload[payload])
            if is_revisit
            else (*metadata, "response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)


def read_directly(path, schema, *filters):
    reader = WarcReader(str(path), StructType.fromDDL(schema))
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_revisit_bytes
):
    # Synthetic pages; the first has a URL and a body that mimic WARC syntax.
    pages = [
        (
            1,
            "http://example.org/\r\nWARC-Type: revisit",
            THIRD_PARTY_RECORDS[1].decode(),
        ),
        *(
            (page_id, f"http://example.org/{page_id}/é", "<p>same</p>")
            for page_id in range(40, 2, -1)
        ),
        *((page_id, None, html) for page_id, html in make_edge_case_rows()),
    ]
    archive_pages(
        create_df(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes
    )
    inventory_df = archive_inventory(spark, str(tmp_path)).drop("url")
    assert collect_sorted_tuples(inventory_df) == sort_rows(
        expected_inventory(pages, min_revisit_bytes)
    )

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(b"<p>same</p>") == 1
    assert len(
        {row["record_id"] for row in read_directly(tmp_path, "record_id string")}
    ) == len(pages)


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("plain.warc", b"".join(THIRD_PARTY_RECORDS)),
        ("whole.warc.gz", gzip.compress(b"".join(THIRD_PARTY_RECORDS))),
        ("members.warc.gz", b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))),
    ],
    ids=["plain", "whole", "members"],
)
def test_reads_third_party_archives(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    schema = "record_type string, note string, payload binary"
    info, response = read_directly(tmp_path, schema)
    assert info == {"record_type": "warcinfo", "note": "one two", "payload": b"info"}
    assert response == {
        "record_type": "response",
        "note": None,
        "payload": b"a\r\n\r\nb",
    }
    assert read_directly(tmp_path / name, schema, ds.IsNull(("note",))) == [response]


def test_decompresses_only_required_blocks_and_reports_corruption(spark, tmp_path):
    # Simulate corruption by overwriting the end of the first record, which is only detected on decompression.
    corrupt_record = encode_record(
        {"WARC-Type": "resource"}, TextGenerator(1).prose(200).encode(), 6
    )[:-50] + bytes(50)
    valid_record = encode_record({"WARC-Type": "metadata"}, b"fine", 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    schema = "record_type string, payload binary"
    assert len(read_directly(tmp_path, "record_type string")) == 2
    assert (
        read_directly(tmp_path, schema, ds.EqualTo(("record_type",), "metadata"))[0][
            "payload"
        ]
        == b"fine"
    )
    with pytest.raises(ValueError, match="a.warc.gz"):
        read_directly(tmp_path, schema)
    (tmp_path / "a.warc.gz").write_bytes(valid_record[:-5])
    with pytest.raises(ValueError, match="cut off"):
        read_directly(tmp_path, "record_type string")


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    schema = "record_type string, page_id long, payload binary"
    records_df = create_df(
        spark,
        [
            (record_type, page_id, b"x")
            for record_type in ("request", "response", None)
            for page_id in (-1, 20, None)
        ],
        schema,
    )
    register_warc(spark)
    records_df.write.format("warc").option("maxFileBytes", 1).mode("append").save(
        str(tmp_path)
    )
    assert len(list(tmp_path.iterdir())) == 9

    pushed_filter = "record_type LIKE 're%' AND record_type <> 'request' AND page_id < 30 AND page_id NOT IN (20, 21)"
    partly_pushed_filter = "NOT (record_type <=> 'request') AND length(payload) = 1"
    for condition in (pushed_filter, partly_pushed_filter):
        filtered_df = read_warc(spark, str(tmp_path), schema, condition)
        assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
            records_df.filter(condition)
        )
        assert (
            "Filter (" in filtered_df._jdf.queryExecution().executedPlan().toString()
        ) == (condition == partly_pushed_filter)

    for stored_df in (
        read_warc(spark, str(tmp_path), schema),
        spark.read.load(str(tmp_path), "warc", schema),
    ):
        assert collect_sorted_tuples(
            stored_df.union(stored_df.filter(pushed_filter))
        ) == collect_sorted_tuples(records_df.union(records_df.filter(pushed_filter)))


def test_balances_files_across_partitions_by_size(spark, tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc": 50,
        "c.warc.gz": 40,
        "_unfinished.warc.gz": 9,
        "notes.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        str(tmp_path), StructType.fromDDL("date string"), partition_bytes=100
    ).partitions()
    file_names = sorted(
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    )
    assert file_names == [["a.warc"], ["b.warc", "c.warc.gz"]]


def test_archived_pages_query_lists_every_page(spark, small_dir):
    pages = (
        spark.read.parquet(f"{small_dir}/pages.parquet")
        .select("page_id", "url", "html")
        .collect()
    )
    assert collect_sorted_tuples(queries.archived_pages(spark, small_dir)) == sort_rows(
        expected_inventory(pages)
    )
