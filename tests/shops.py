"""Small shop datasets for tests. All rows are synthetic, including the deliberately corrupted text."""

import csv
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopreach.analytics.queries import ORDER_LINE_METRICS
from shopreach.schemas import (
    MESSAGE_TIMESTAMP_COLUMNS,
    DOUBLE,
    SUBJECT_FLAGS,
    TEXT,
    make_schema,
)
from shopreach.sources.exports import EXPORTS

SCHEMAS = {
    **EXPORTS,
    "lineitem": make_schema(
        l_returnflag=TEXT, **dict.fromkeys(ORDER_LINE_METRICS, DOUBLE)
    ),
}

EDGE_CASE_TEXTS = [
    "plain",
    "Plain",
    " outer spaces ",
    "   ",
    'a "quoted" word, and a comma',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "ends in a break\n",
    "lone\rreturn",
    "#not a comment",
    "null",
    "\ttabbed",
    "żółć 青 🎁",
    "\uffee",
    "e\u0301",
    "x" * 5000,
]
INVALID_TIMESTAMPS = [
    "",
    " ",
    "soon",
    "2024",
    "2024-02-30 10:00:00",
    "0000-01-01",
    "2024-05-01 24:00:00",
    "2024-05-01 10:00",
    "2024-05-01Z",
    "2024-05-01 10:00:00.1234567",
    "2024-05-01 10:00:00\n",
    "２０２４-05-01",
]
BOUNDARY_TIMESTAMPS = [
    "0001-01-09",
    "9999-12-20 23:59:59.999999",
    "1969-12-31 23:59:59.5",
    "2024-03-10 02:30:00",
]

A = 500000001
B = 500000002
C = 500000003
STRANGER = 500000009


def client(user_id, device_id=1):
    return int(f"151591562{user_id:09d}{device_id}")


def with_row_order(rows, first=1):
    return [
        {"row_ord": first + 7 * position, **row} for position, row in enumerate(rows)
    ]


def write_parquet(path, export_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[export_name])), path
    )


def write_csv_file(path, columns, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)


def write_shop(data_dir, exports):
    """Write all exports as Parquet, using an empty table for any that are not provided."""
    for name in SCHEMAS:
        write_parquet(Path(data_dir, f"{name}.parquet"), name, exports.get(name, []))
    return str(data_dir)


def _rows_to_dicts(header, *rows):
    return [dict(zip(header.split(), row)) for row in rows]


def make_tiny_exports():
    """Build exports small enough to verify by hand, chosen so that the three data models give different results."""
    return {
        "raw_first_purchase": _rows_to_dicts(
            "client_id first_purchase_date",
            (client(A), "2021-01-05"),
            (client(C), "2021-02-01"),
        ),
        "raw_campaigns": with_row_order(
            _rows_to_dicts(
                "id campaign_type channel",
                (1, "bulk", "email"),
                (1, "trigger", "mobile_push"),
                (2, "bulk", "sms"),
            )
        ),
        "raw_messages": with_row_order(
            _rows_to_dicts(
                "message_id client_id campaign_id message_type platform email_provider stream purchased_at",
                ("m1", client(A), 1, "bulk", None, None, "ios", "2021-05-02 10:00:00"),
                ("m2", client(A), 1, "bulk", "desktop", "mail.example", None, None),
                ("m3", client(A, 2), 1, "bulk", None, None, None, None),
                ("m4", client(B), 1, "bulk", None, None, "android", "oops"),
                (
                    "m5",
                    client(B),
                    1,
                    "trigger",
                    None,
                    None,
                    "android",
                    "2021-05-03 11:00:00",
                ),
                ("m6", client(B), 7, "bulk", None, None, "android", None),
            )
        ),
        "raw_events": with_row_order(
            _rows_to_dicts(
                "event_type product_id category_id category_code brand price user_id",
                ("view", 10, 1, None, None, "5.00", B),
                ("view", 10, 1, "b.x", "acme", "5.00", B),
                ("purchase", 10, 2, "c.z", "acme", "$1,234.50", B),
                ("view", 11, 1, "a.y", None, "oops", B),
                ("view", 12, 3, None, "zed", "7.25", B),
                ("cart", 12, 3, None, "abc", "7.25", B),
                ("view", 12, 3, None, "zed", "7.25", STRANGER),
            )
        ),
        "raw_friends": _rows_to_dicts(
            "friend1 friend2", (B, A), (A, B), (C, C), (A, STRANGER)
        ),
    }


class _EdgeCaseRowGenerator:
    """Samples from few users, products and timestamps, so ties, duplicates and window boundary values are common."""

    USERS = [7, *range(500000001, 500000025)]
    FLAGS = [
        "True",
        "false",
        " t ",
        "F",
        "YES",
        "n",
        "1",
        "0",
        "1.0",
        "maybe",
        "",
        None,
    ]
    SESSIONS = [f"0000000{digit}-aaaa-BBBB-cccc-0123456789ab" for digit in range(2)]

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, common_values, rare_values, common_probability=0.85):
        return self.pick(
            common_values if self.random.random() < common_probability else rare_values
        )

    def user(self):
        return self.mostly(self.USERS, [self.USERS[1]], 0.67)

    def client(self):
        edge_case_ids = [
            None,
            -1,
            0,
            151591562,
            151591562407,
            151591562500000002,
            2400000000000000021,
            -client(A),
        ]
        return self.mostly(
            [client(self.user(), self.pick([0, 1, 2]))], edge_case_ids, 0.9
        )

    def time(self):
        offset = timedelta(
            days=self.pick([-40, -8, -7, -2, -1, 0, 1, 6]),
            minutes=self.pick([0, 0, 15, 30, 60]),
            microseconds=self.pick([0, 0, 0, 1, -1, 250000]),
        )
        text = (datetime(2024, 6, 1) + offset).isoformat(self.pick(" T"))
        return self.mostly(
            [text, f" {text} UTC ", f"{text}Z", f"{text}-03:30"],
            [None, *INVALID_TIMESTAMPS, *BOUNDARY_TIMESTAMPS],
        )

    def campaign_type(self):
        return self.mostly(
            ["bulk", "bulk", "trigger", "transactional"],
            ["Bulk", "bulk ", "bulk_1", "", None],
        )

    def message(self):
        return {
            "message_id": self.mostly(
                [f"m{self.random.randrange(600)}"],
                ["m1", "M1", "", None, *EDGE_CASE_TEXTS],
            ),
            "client_id": self.client(),
            "campaign_id": self.mostly([1, 1, 2, 3, 4], [None, -5, 99, 2**63 - 1]),
            "message_type": self.campaign_type(),
            **{
                name: self.mostly([None, ""], EDGE_CASE_TEXTS, 0.7)
                for name in ("platform", "email_provider", "stream")
            },
            **{
                name: self.mostly([None], [self.time()], 0.9)
                for name in MESSAGE_TIMESTAMP_COLUMNS
            },
            **{
                name: self.mostly([None], [self.time()], 0.7)
                for name in ("clicked_first_time_at", "opened_first_time_at")
            },
            "sent_at": self.time(),
        }

    def campaign(self):
        integer_inputs = [
            "3",
            "3.0",
            " +4 ",
            "-2",
            "2.5",
            "1e3",
            "3000000000",
            "9" * 20,
            "",
            None,
        ]
        return {
            "id": self.mostly([1, 2, 3, 4, 5], [None, -5, 2**63 - 1]),
            "campaign_type": self.campaign_type(),
            "channel": self.mostly(
                ["email", "email", "sms"], ["email ", "Email", "почта", "", None], 0.6
            ),
            "topic": self.pick([None, "", *EDGE_CASE_TEXTS]),
            "started_at": self.time(),
            "finished_at": self.time(),
            "hour_limit": self.pick(
                [
                    "2",
                    "1.5",
                    "-1",
                    "0.0000001",
                    "123456789012",
                    "NaN",
                    ".5",
                    "9" * 400,
                    None,
                ]
            ),
            **{
                name: self.pick(integer_inputs)
                for name in ("position", "total_count", "subject_length")
            },
            **{
                name: self.pick(self.FLAGS)
                for name in ("ab_test", "warmup_mode", "is_test", *SUBJECT_FLAGS)
            },
        }

    def event(self):
        product_id = self.mostly(range(8, 40), [8, 8, 9, 9, -3, None], 0.5)
        prices = [
            "7.125",
            "-7.125",
            "$1,234.50",
            " 3 ",
            "0",
            "0.004" + "9" * 50,
            "9" * 18,
            "1e2",
            "n/a",
            "",
            None,
        ]
        return {
            "event_time": self.time(),
            "event_type": self.mostly(
                ["view", "view", "cart", "purchase"],
                ["remove_from_cart", "View", "", None],
            ),
            "product_id": product_id,
            "category_id": self.mostly(
                [3140000000000000000 + (product_id or 0) % 5], [9, 10, None], 0.95
            ),
            "category_code": self.mostly(
                [None],
                ["a.b.c", "a.b", "A.b", "a..c", "z.", "é.x", "🎁.y", "\uffee", ""],
                0.98,
            ),
            "brand": self.mostly([None, ""], EDGE_CASE_TEXTS, 0.6),
            "price": self.pick(prices),
            "user_id": self.mostly([self.user()], [None, 999], 0.95),
            "client_id": self.client(),
            "user_session": self.mostly(
                self.SESSIONS, [f"{self.SESSIONS[0]} ", "broken", "", None]
            ),
        }

    def friendship(self):
        return {
            column: self.mostly([self.user()], [None, 407, 998, 999])
            for column in ("friend1", "friend2")
        }

    def first_purchase(self):
        return {
            "client_id": self.mostly([self.client()], [client(600000000)]),
            "first_purchase_date": self.time(),
        }

    def delivered_file(self):
        document = {
            "_id": self.pick([None, "0123456789abcdef01234567"]),
            "event_time": self.pick(
                [None, {}, {"$date": self.time()}, {"$date": self.time()}]
            ),
            "event_type": self.pick(EDGE_CASE_TEXTS),
            "product_id": self.pick([None, 2**63 - 1, 4]),
            "price": self.pick([None, 3, 0.1, 1e-7]),
            "Price": {"extra": ["]"]},
        }
        text = json.dumps(
            self.pick([document, [], [document, document, {}]]),
            indent=self.pick([None, 2]),
        )
        return {
            "body": self.mostly(
                [text, f"\n {text} \n"],
                [None, "", text[:-1], text + text, f"{text} x", f"{text}]"],
                0.6,
            )
        }

    def order_line(self):
        values = [None, float("nan"), float("inf"), float("-inf"), 0.5, 2.0, -7.25]
        return {
            "l_returnflag": self.pick(["A", "a", "", None]),
            **{name: self.pick(values) for name in ORDER_LINE_METRICS[1:]},
        }

    def table(self, row_factory, num_rows):
        rows = [row_factory() for _ in range(num_rows)]
        rows = with_row_order(
            rows + self.random.choices(rows, k=num_rows // 10), first=-50
        )
        self.random.shuffle(rows)
        return rows


def make_edge_case_exports(seed=1):
    """Build exports with nulls, conflicts, unparseable values and edge-case text. One user has a third of the rows."""
    generator = _EdgeCaseRowGenerator(seed)
    exports = {
        "raw_messages": generator.table(generator.message, 500),
        "message_updates": generator.table(generator.message, 150),
        "raw_campaigns": generator.table(generator.campaign, 40),
        "campaign_updates": generator.table(generator.campaign, 15),
        "raw_events": generator.table(generator.event, 900),
        "raw_device_events": generator.table(generator.event, 50),
        "raw_first_purchase": generator.table(generator.first_purchase, 40),
        "raw_friends": generator.table(generator.friendship, 50),
        "event_document_files": [
            {"file_id": row["row_ord"], **row}
            for row in generator.table(generator.delivered_file, 80)
        ],
        "lineitem": generator.table(generator.order_line, 20),
    }
    exports["message_updates"] += [
        {**row, "row_ord": row["row_ord"] + 10**15}
        for row in exports["raw_messages"][:30]
    ]
    return exports
