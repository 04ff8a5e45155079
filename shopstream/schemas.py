"""Explicit schemas for all inputs. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Iterable

LAUNCH_FIELDS = ("log_type", "mid", "uid", "os", "appid", "area", "ch", "vs")
ACTION_FIELDS = (
    "log_type",
    "mid",
    "uid",
    "os",
    "appid",
    "area",
    "evid",
    "pgid",
    "npgid",
    "itemid",
)
ORDER_FIELDS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
LINE_FIELDS = (
    "id",
    "order_id",
    "sku_name",
    "sku_id",
    "order_price",
    "img_url",
    "sku_num",
)
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")
CATEGORY_FIELDS = ("category1_name", "category2_name", "category3_name")
PRODUCT_FIELDS = (
    "sku_id",
    "spu_id",
    "sku_name",
    "price",
    "tm_id",
    "tm_name",
    *CATEGORY_FIELDS,
)

MONEY_TYPE = "decimal(16,2)"


def string_columns_ddl(column_names: Iterable[str]) -> str:
    """Return a DDL schema that declares each of the given columns as a string."""
    return ", ".join(f"{name} string" for name in column_names)


# Every message carries its sequence number within its feed and its arrival timestamp. These are used instead of
# actual arrival order and wall-clock time, which keeps results deterministic.
ENVELOPE_SCHEMA = "seq bigint, arrival_ts timestamp"

INPUT_SCHEMAS = {
    "raw_logs": f"{ENVELOPE_SCHEMA}, payload string",
    "change_log": f"{ENVELOPE_SCHEMA}, payload string",
    "startup_log": f"{ENVELOPE_SCHEMA}, {string_columns_ddl(LAUNCH_FIELDS)}, ts bigint",
    "event_log": f"{ENVELOPE_SCHEMA}, {string_columns_ddl(ACTION_FIELDS)}, ts bigint",
    "order_info": f"{ENVELOPE_SCHEMA}, {string_columns_ddl(ORDER_FIELDS)}",
    "order_detail": f"{ENVELOPE_SCHEMA}, {string_columns_ddl(LINE_FIELDS)}",
    "user_info": f"{ENVELOPE_SCHEMA}, {string_columns_ddl(USER_FIELDS)}",
    "device_reviews": "review_id bigint, mid string, reviewed_at timestamp, is_abuse boolean",
    "sku_info": string_columns_ddl(PRODUCT_FIELDS),
    "province_info": "province_id string, province_name string",
    "search_requests": "request_id bigint, search_date string, keyword string, start_page int, page_size int",
    "search_words": "word string",
}
INPUT_SCHEMAS["overseas_startup_log"] = INPUT_SCHEMAS["startup_log"]
INPUT_SCHEMAS["market_order_detail"] = INPUT_SCHEMAS["order_detail"]

# Topic name for each feed.
TOPICS = {
    "raw_logs": "raw_logs",
    "change_log": "change_log",
    "startup_log": "startup",
    "event_log": "event",
    "order_info": "order",
    "order_detail": "order_detail",
    "user_info": "user",
}

# Dead-letter topics for unparseable payloads from the two raw feeds.
DEAD_LETTER_TOPICS = {"raw_logs": "rejected", "change_log": "rejected_changes"}
