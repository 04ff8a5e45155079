"""Generator for a small synthetic shop dataset with a high proportion of edge cases.

Low-cardinality keys and coarse timestamps produce frequent ties, duplicates and boundary values: window edges,
midnight, the join buffer and inactivity gaps. Values are deliberately corrupted, and rows are out of order.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.rows import (
    action,
    change,
    launch,
    line,
    to_utc_datetime,
    order,
    post,
    time_text,
    user,
)

_PEAK_TIMESTAMPS = (
    "2024-01-14 23:55:00",
    "2024-01-15 11:55:00",
    "2024-01-15 15:55:00",
    "2024-01-15 23:55:00",
)
_ACCOUNTS = ("1", "1", "1", "2", "3", "4", "9", "10", "d1", "É", "😀", "ｚ", "", None)
_DEVICES = ("hot", "hot", "hot", "d1", "d2", "D2", "d10", "", None)
_PRODUCTS = {
    "1": "云岫手机壳 Pro 8GB+128GB 红色",
    "2": "云岫 手机 ＰＲＯ old rose",
    "3": "Gold 机械手表（手机）",
    "9": "机手 CAFÉ 手机 手机",
    "10": "蓝牙耳机 pro✨mini",
    "11": " ,+ ",
}
_KEYWORDS = (
    "手机",
    "手机",
    "机手",
    "手机壳",
    "PRO 云岫",
    "ｐｒｏ",
    "old",
    "café",
    "手 手",
    "耳机",
    "",
    " + ",
    None,
)
_MALFORMED_JSON = (
    None,
    "",
    "null",
    "42",
    "[]",
    '[{"mid":"d1"}]',
    '{"mid":"d1"',
    '{"mid":"d1"} {}',
    "{'mid':'d1'}",
)


class EdgeCaseShopGenerator:
    """Generates input tables deterministically from a seed."""

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *edge_cases):
        return default if self.random.random() < 0.9 else self.pick(*edge_cases)

    def when(self, step_s: int, num_steps: int) -> datetime:
        offset = timedelta(
            seconds=step_s * self.random.randrange(num_steps),
            microseconds=self.pick(0, 0, 0, -1, 1, 1000),
        )
        return to_utc_datetime(self.pick(*_PEAK_TIMESTAMPS)) + offset

    def launch(self) -> dict:
        timestamp = self.when(1800, 6) + timedelta(
            days=self.pick(0, 0, 0, 1, 2, 3, 7, 9, 29, 30, 36)
        )
        dimensions = {
            name: self.pick("a", "a", "A", "unknown", "", None)
            for name in ("os", "appid", "area", "ch", "vs")
        }
        row = launch(
            self.pick(*_DEVICES, f"n{self.random.randrange(20)}"),
            timestamp,
            uid=self.pick(*_ACCOUNTS),
            **dimensions,
        )
        return self.delayed(row)

    def action(self) -> dict:
        timestamp = self.mostly(self.when(5, 150), self.when(1800, 6))
        evid = self.mostly(
            "coupon", "clickItem", "addCart", "addCart", "Coupon", "clickitem", "", None
        )
        page_ids = {
            "pgid": self.pick("1", "2", "3", "02", "", None),
            "npgid": self.pick("1", "2", "end", "", None),
        }
        itemid = self.pick(*_PRODUCTS, "77", "", None)
        return self.delayed(
            action(
                self.pick(*_DEVICES),
                timestamp,
                evid,
                self.pick(*_ACCOUNTS),
                itemid=itemid,
                **page_ids,
            )
        )

    def browsing(self) -> dict:
        evid = self.pick("clickItem", "addCart")
        return action(
            "browser",
            self.when(300, 8),
            evid,
            self.pick(*_ACCOUNTS),
            itemid=self.pick(*_PRODUCTS, "77"),
        )

    def delayed(self, log: dict) -> dict:
        lag = timedelta(
            milliseconds=self.pick(0, 0, -5, 4999, 600_000, 600_001, 90_000_000)
        )
        return log | {
            "arrival_ts": log["arrival_ts"] + lag,
            "ts": self.mostly(log["ts"], None, -1, 4102444800000),
        }

    def linked_actions(self) -> list[dict]:
        """Build a chain of devices linked by shared accounts, with alerts at both ends and a placeholder hub midway."""
        timestamp = "2024-01-16 08:00:00"
        chain_events = [
            action(f"c{n}", timestamp, "coupon", f"link{n + offset}")
            for n in range(9)
            for offset in (0, 1)
        ]
        endpoint_events = [
            action(mid, timestamp, "coupon", f"extra{mid}") for mid in ("c0", "c8")
        ]
        hub_events = [
            action("placeholder", timestamp, "coupon", f"link{n}")
            for n in (4, *range(100, 200))
        ]
        return chain_events + endpoint_events + hub_events

    def order_id(self) -> str | None:
        return self.mostly(
            self.pick("hot", *(str(self.random.randrange(60)) for _ in range(3))),
            "",
            None,
        )

    def amount(self) -> str | None:
        valid_amount = self.pick(
            "10", "10.0", "20.00", "0.10", "0.2", "-10.00", "0", "1234567.89"
        )
        return self.mostly(
            valid_amount,
            "1.234",
            "1e3",
            " 5",
            "5\n",
            "+5",
            "123456789012345",
            "５",
            "",
            None,
        )

    def time_text(self, timestamp: datetime) -> str | None:
        invalid_timestamps = (
            "2024-02-30 10:00:00",
            "2024-01-15 24:00:00",
            "2024-01-15T10:00:00",
            "2024-01-15",
            "",
            None,
        )
        return self.mostly(time_text(timestamp), *invalid_timestamps)

    def order(self) -> dict:
        timestamp = self.when(300, 8)
        return order(
            self.order_id(),
            timestamp,
            user_id=self.pick(*_ACCOUNTS, "stranger"),
            total_amount=self.amount(),
            create_time=self.time_text(
                timestamp + timedelta(days=self.pick(0, 0, 0, 1, -3))
            ),
            expire_time=self.time_text(timestamp + timedelta(minutes=15)),
            operate_time=self.time_text(
                timestamp + timedelta(minutes=self.pick(5, 15))
            ),
            order_status=self.pick(
                "unpaid", "unpaid", "paid", "paid", "Paid", "shipped", "", None
            ),
            province_id=self.pick("1", "2", "99", "", None),
            payment_way=self.pick("card", "Card", "", None),
            consignee_tel=self.pick(
                "10011110000",
                "10022220000",
                "100-1111-0000",
                "😀😀😀😀1234",
                "10",
                "",
                None,
            ),
            parent_order_id=self.pick(self.order_id(), self.order_id(), "missing", ""),
        )

    def line(self) -> dict:
        sku_id = self.pick(*_PRODUCTS, "77", "", None)
        return line(
            self.mostly(str(self.random.randrange(250)), "", None),
            self.mostly(self.order_id(), "orphan"),
            self.when(300, 8),
            sku_id=sku_id,
            sku_name=_PRODUCTS.get(sku_id, sku_id),
            order_price=self.amount(),
            sku_num=self.mostly(
                self.pick("1", "2", "002", "999999"), "0", "-1", "1000000", "two", None
            ),
        )

    def user(self) -> dict:
        birthdays = (
            "2004-01-20",
            "2004-01-21",
            "1994-01-22",
            "1900-01-01",
            "2031-05-06",
            "1999-02-29",
            "1990-1-1",
        )
        return user(
            self.pick(*_ACCOUNTS),
            self.when(300, 8),
            gender=self.pick("M", "F", "F", "m", "", None),
            birthday=self.pick(*birthdays, None),
            user_level=self.pick("1", "2", "", None),
        )

    def post(self) -> dict:
        log = {
            "type": self.pick("startup", "event", "event", "Startup", None),
            "mid": self.pick("hot", "hot", 7, "7", "", None),
            "uid": self.pick(1, "1", "2", "新\n客", None),
            "evid": self.mostly("coupon", "clickItem", "addCart", None),
        } | self.mostly(
            {},
            {"ts": 5},
            {"ts": "soon"},
            {"ts": None},
            {"ext": {"ts": 1, "type": "startup"}},
        )
        return post(
            self.when(5, 30),
            self.mostly(
                json.dumps(log, indent=self.mostly(None, 1)), "{}", *_MALFORMED_JSON
            ),
        )

    def change(self) -> dict:
        table, row_factory = self.pick(
            ("order_info", self.order),
            ("order_info", self.order),
            ("order_detail", self.line),
            ("user_info", self.user),
        )
        change_type = self.pick(
            "INSERT", "INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE", "insert"
        )
        row_images = [row_factory() for _ in range(self.pick(0, 1, 1, 2, 4))]
        entry = change(
            self.when(300, 8),
            self.mostly(table, table.upper()),
            change_type,
            *row_images,
        )
        payload = entry["payload"]
        invalid_payloads = (
            payload.replace("[", "[7, "),
            payload.replace("[{", '[{"n": 7, '),
            '{"entry_type": "ROWDATA", "data": {}}',
        )
        return entry | {
            "payload": self.mostly(
                payload,
                payload.replace("ROWDATA", "HEARTBEAT"),
                *invalid_payloads,
                *_MALFORMED_JSON,
            )
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "mid": self.pick("hot", "d1", "d2", "d10", "c0", "c4", "unseen"),
            "reviewed_at": to_utc_datetime(self.pick("2024-02-01", "2024-02-07")),
            "is_abuse": self.pick(True, False, None),
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "search_date": self.mostly(
                self.pick("2024-01-15", "2024-01-16"), "2024-1-15", None
            ),
            "keyword": self.pick(*_KEYWORDS),
            "start_page": self.mostly(self.pick(1, 1, 2, 3), 0, -1, 2**31 - 1, None),
            "page_size": self.mostly(self.pick(1, 3, 10, 2**31 - 1), 0, None),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def tables(self) -> dict[str, list[dict]]:
        """Generate the rows of every input table, keyed by table name."""

        def generate_rows(row_factory, count: int) -> list[dict]:
            return [row_factory() for _ in range(count)]

        return {
            "raw_logs": generate_rows(self.post, 400),
            "change_log": self.with_repeats(generate_rows(self.change, 500)),
            "startup_log": self.with_repeats(generate_rows(self.launch, 300)),
            "event_log": self.with_repeats(
                generate_rows(self.action, 400)
                + generate_rows(self.browsing, 200)
                + self.linked_actions()
            ),
            "order_info": self.with_repeats(generate_rows(self.order, 300)),
            "order_detail": self.with_repeats(generate_rows(self.line, 500)),
            "user_info": self.with_repeats(generate_rows(self.user, 50)),
            "device_reviews": [self.review(review_id) for review_id in range(20)],
            "search_requests": [self.request(request_id) for request_id in range(60)],
            "search_words": [
                {"word": word}
                for word in (
                    "手机",
                    "手机",
                    "手机壳",
                    "蓝牙耳机",
                    "机",
                    " 云岫",
                    "5G",
                    "",
                )
            ],
            "province_info": [
                {"province_id": province_id, "province_name": f"province {province_id}"}
                for province_id in "123"
            ],
            "sku_info": [
                {
                    "sku_id": sku_id,
                    "category1_name": "goods",
                    "category2_name": sku_id[0],
                    "category3_name": leaf_category,
                }
                | {"tm_id": leaf_category and leaf_category[0]}
                for sku_id, leaf_category in zip(
                    _PRODUCTS, ("cases", "phones", "", None, "unknown", "cases")
                )
            ],
        }
