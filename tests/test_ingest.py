"""Tests for timestamping, routing and decoding. The malformed payloads are synthetic."""

import json

from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from shopstream.operators.changes import quarantine_malformed_entries, route_changes
from shopstream.operators.logs import (
    decode_posts,
    extract_actions,
    quarantine_rejected_posts,
    route_logs,
    stamp_logs,
)
from shopstream.plans import ingest
from shopstream.plans.steps import ingest as steps
from shopstream.schemas import INPUT_SCHEMAS
from tests.comparison import run_sql
from tests.rows import change, line, to_epoch_millis, order, post, user, values

INVALID_PAYLOADS = (
    None,
    "",
    "null",
    '"text"',
    '[{"mid":"a"}]',
    '{"mid":"a"',
    '{"mid":"a"} and more',
    '{"mid":"a"}{"mid":"b"}',
    '{"mid":"a"},"seal":0}',
    '{"mid":"a"},"other":{}',
    '{"mid":"a"},"body":{"mid":"b"}',
    '{"mid":"a",}',
    '{"mid":"a"}}',
    '{"mid":"a}',
    '{"mid":"a","ext":{}',
    '{"mid":"a","list":[}',
    "{'mid':'a'}",
    '{"mid":"a","n":NaN}',
    '{"mid":"a","n":007}',
    '{"mid":"line\nbreak"}',
    '{"mid":"a","list":[1,}',
)

member_names = st.sampled_from(["ts", "type", "mid", "", "新"]) | st.text(max_size=4)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats(-1e20, 1e20)
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(member_names, children, max_size=3),
    max_leaves=6,
)
json_objects = st.builds(
    json.dumps,
    st.dictionaries(member_names, json_values, max_size=4),
    indent=st.sampled_from([None, 1, "\t"]),
    ensure_ascii=st.booleans(),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@for_all(st.lists(json_objects, min_size=15, max_size=25))
def test_stamp_logs_sets_ts_once_and_preserves_other_fields(spark, payloads):
    posts = [post(1.2349, f" \r\n{payload}\t") for payload in payloads]
    stamped_df = stamp_logs(spark.createDataFrame(posts, INPUT_SCHEMAS["raw_logs"]))
    for payload, message in values(stamped_df, "payload", "message"):
        assert json.loads(message) == json.loads(payload) | {"ts": 1234}
        assert [name for name, _ in json.loads(message, object_pairs_hook=list)].count(
            "ts"
        ) == 1
        assert "\n" not in message and "\r" not in message


def test_stamp_logs_overwrites_client_ts_in_any_format(given):
    payloads = (
        '{"ts":5}',
        '{"ts":"soon"}',
        '{"ts":null}',
        '{"ts":{"at":5}}',
        r'{"\u0074s":5}',
        "{}",
    )
    stamped_df = stamp_logs(
        given(raw_logs=[post(2, payload) for payload in payloads]).table("raw_logs")
    )
    assert set(values(stamped_df, "message")) == {'{"ts":2000}'}


def test_stamp_logs_overwrites_only_top_level_ts(given):
    payloads = (
        '{ "ts" : -1.5e3 , "note": "ts" }',
        '{"note": "ts", "at": "a,b}"}',
        '{"ts": "a,b}", "n": 1}',
        '{"ext": {"ts": 1}}',
        '{"ts": [1, 2], "ext": {"ts": 1}}',
        r'{"note": "\"ts\": 1"}',
        '{"ts": 1, "ts": 2, "ext": {}}',
    )
    stamped_df = stamp_logs(
        given(raw_logs=[post(2, payload) for payload in payloads]).table("raw_logs")
    )
    for payload, message in values(stamped_df, "payload", "message"):
        assert json.loads(message) == json.loads(payload) | {"ts": 2000}


def test_stamp_logs_preserves_other_values_verbatim(given):
    fields = r'"far":1e400,"long":123456789012345678901234567890123456789012,"half":"\ud800x","ext":{"ts":[1,"},😀"]}'
    payloads = (f'{{"ts":5,{fields}}}', f'{{{fields},"t\\u0073":{{"a":[]}}}}')
    stamped_df = stamp_logs(
        given(raw_logs=[post(2, payload) for payload in payloads]).table("raw_logs")
    )
    assert values(stamped_df, "message") == [f'{{"ts":2000,{fields}}}'] * 2


def test_startup_topic_requires_exact_type_match(given):
    topics = {
        '{"type":"startup"}': "startup",
        r'{"type":"start\u0075p"}': "startup",
        '{"type":"Startup"}': "event",
        '{"type":["startup"]}': "event",
        '{"ext":{"type":"startup"}}': "event",
        '{"type":null}': "event",
    }
    routed_df = route_logs(
        stamp_logs(
            given(raw_logs=[post(0, payload) for payload in topics]).table("raw_logs")
        )
    )
    assert [topic for _, topic in values(routed_df, "seq", "topic")] == list(
        topics.values()
    )


def test_invalid_payloads_are_rejected_unchanged(given):
    posts = [post(0, payload) for payload in INVALID_PAYLOADS]
    routed_df = route_logs(stamp_logs(given(raw_logs=posts).table("raw_logs")))
    assert values(routed_df, "seq", "topic", "value") == [
        (row["seq"], "rejected", row["payload"]) for row in posts
    ]


def test_decode_posts_reads_numbers_as_strings_and_rejects_missing_device_ids(given):
    payloads = (
        '{"mid":7,"pgid":3,"itemid":"3","ts":"soon"}',
        '{"mid":""}',
        '{"MID":"a"}',
        "[]",
    )
    decoded_df = decode_posts(
        given(raw_logs=[post("2024-01-15 09:30", text) for text in payloads]).table(
            "raw_logs"
        )
    )
    assert values(extract_actions(decoded_df), "mid", "pgid", "itemid", "log_hour") == [
        ("7", "3", "3", "09")
    ]
    assert values(quarantine_rejected_posts(decoded_df), "reason") == [
        "bad_key",
        "bad_key",
        "malformed",
    ]


def test_changes_are_routed_by_table_and_operation(given):
    entries = [
        change(0, "order_info", "INSERT", order("o1", 0), order("o2", 0)),
        change(0, "order_detail", "INSERT", line("l", "o1", 0)),
        change(0, "user_info", "INSERT", user("u", 0)),
        change(0, "user_info", "UPDATE", user("u", 0)),
        change(0, "order_info", "UPDATE", order("o1", 0)),
        change(0, "user_info", "DELETE", user("u", 0)),
        change(0, "ORDER_INFO", "INSERT", order("o3", 0)),
        change(0, "order_info", "INSERT"),
        post(0, '{"entry_type":"TRANSACTIONBEGIN"}'),
    ]
    routed_rows = values(
        route_changes(given(change_log=entries).change_entries()), "topic", "pos"
    )
    assert routed_rows == [
        ("order", 0),
        ("order", 1),
        ("order_detail", 0),
        ("user", 0),
        ("user", 0),
    ]


def test_table_name_supports_unicode_escapes(given):
    entry = change(0, "user_info", "INSERT", user("u", 0))
    inputs = given(
        change_log=[post(0, entry["payload"].replace("user_info", r"user\u005finfo"))]
    )
    assert values(inputs.changed_rows("user_info"), "id") == ["u"]


def test_row_images_must_be_objects_with_string_or_null_values(given):
    valid = (
        "null",
        "[]",
        "[{}]",
        '[{"a": null, "b": "x\\\\\\"y: 1"}]',
        json.dumps([{"long": '"\\' * 20000}]),
    )
    invalid = (
        "7",
        "{}",
        "[7]",
        "[null]",
        '[{"a": 7}]',
        '[{"a" : 7}]',
        '[{"a": "x"}, {"a": {}}]',
    )
    entries_df = given(
        change_log=[post(0, f'{{"data":{data}}}') for data in valid + invalid]
    ).change_entries()
    assert values(quarantine_malformed_entries(entries_df), "record") == sorted(
        f'{{"data":{data}}}' for data in invalid
    )


def test_string_row_images_and_non_string_headers_are_quarantined(given):
    header = '"entry_type":"ROWDATA","table":"order_info","type":"INSERT"'
    invalid = [
        rf'{{{header},"data":["{{\"junk}}"]}}',
        rf'{{{header},"data":[{{"id":"1"}},"{{\"id\":\"2\"}}"]}}',
        rf'{{{header},"data":["\u007b}}"]}}',
        '{"entry_type":7}',
        '{"table":["order_info"]}',
        '{"type":true}',
        '{"type":{}}',
    ]
    valid = [
        f'{{{header},"data":[{{"id":"{{1}}"}}]}}',
        '{"entry_type":"7","table":null,"type":"true"}',
    ]
    entries_df = given(
        change_log=[post(0, payload) for payload in invalid + valid]
    ).change_entries()
    assert values(quarantine_malformed_entries(entries_df), "record") == sorted(invalid)
    assert values(route_changes(entries_df).filter("topic = 'order'"), "value") == [
        '{"id":"{1}"}'
    ]


def parse_json_object_or_none(payload):
    try:
        document = json.loads(payload or "")
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def test_published_logs_match_python_reference_on_sample_data(spark, sample_dir):
    expected = {}
    for row in run_sql(sample_dir, "SELECT * FROM raw_logs").to_pylist():
        log = parse_json_object_or_none(row["payload"])
        ts = to_epoch_millis(row["arrival_ts"])
        if log is None:
            expected[row["seq"]] = ("rejected", None, None)
        else:
            expected[row["seq"]] = (
                "startup" if log.get("type") == "startup" else "event",
                ts,
                log | {"ts": ts},
            )

    published_rows = ingest.log_ingest_job(spark, sample_dir).collect()
    assert len(published_rows) == len(expected)
    assert {
        row.seq: (row.topic, row.ts, parse_json_object_or_none(row.message))
        for row in published_rows
    } == expected
    stamped_rows = sorted(
        (row.seq, row.dt, row.ts, row.message)
        for row in published_rows
        if row.topic != "rejected"
    )
    assert values(steps.stamp_logs(spark, sample_dir)) == stamped_rows


def test_published_changes_match_sample_row_images(spark, sample_dir):
    payloads = {
        row["seq"]: row["payload"]
        for row in run_sql(sample_dir, "SELECT * FROM change_log").to_pylist()
    }
    published_rows = ingest.changelog_job(spark, sample_dir).collect()
    assert published_rows
    for row in published_rows:
        row_image = json.loads(payloads[row.seq])["data"][row.pos]
        assert (json.loads(row.message), row.row_id) == (row_image, row_image.get("id"))
