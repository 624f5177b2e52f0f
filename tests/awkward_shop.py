"""Generate a small shop dataset full of edge cases.

All data is synthetic, and much of it is deliberately corrupted. Ids come from small pools to produce
key collisions, timestamp ties and skew: one customer, order and product account for about a third of their rows.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import utc, write_tables
from tillflow import catalog
from tillflow.catalog import TABLES, Field, Table

CITIES = ["lisa", "Lisa", "lisa ", "são", "sa\u0303o", "", None, "\U0001f6d2", "\uff5e"]
TEXTS = [
    'a "b", c',
    "back\\slash",
    "two\nlines",
    '": 1.50, "x"',
    '{"a": 1}',
    "NA",
    "007",
    "",
    None,
    "é" * 255,
]
STATUSES = ["created", "shipped", "delivered", "Delivered", "canceled", "", None]
AMOUNTS = [25.0, 35.0, 5.0, -15.0, 0.0, 0.005, 1.005, 0.285, 19.99, 1234.56, None]
CATEGORIES = ["toys", "Toys", "books", "tools", "", "untranslated", None]
# Boundaries of the marts' window, the return period and the daily run, tested from both sides.
BOUNDARY_TIMESTAMPS = [
    utc(2024, 5, 31),
    utc(2024, 7, 1),
    utc(2024, 6, 20, 12),
    utc(2024, 6, 19, 12),
    utc(2024, 6, 30, 12),
]

# Raw JSON literals, since a value's exact formatting determines whether it is valid for the type.
EDGE_CASE_JSON = {
    "string": [
        "12",
        "1.50",
        "true",
        '{"a":[1,"}"]}',
        '"' + "x" * 256 + '"',
        '"' + "\U0001f600" * 6 + '"',
        '"\\u00e9"',
    ],
    "int": [
        *['"7"', "7.0", "7.00", "7e0", "12345678.0", "2147483648", "-2147483648"],
        *['" 7"', '"7\\n"', '"+7"', '""', "-0"],
    ],
    "double": [
        '"1.5"',
        "1e2",
        "1E-2",
        "1e999",
        '"1."',
        '".5"',
        '"NaN"',
        '"1,5"',
        "-0.0",
        "2.50",
        '"1d"',
        "[1]",
    ],
    "timestamp": [
        '"0000-00-00 00:00:00"',
        '"2023-02-29 10:00:00"',
        '"2024-06-01T10:00:00"',
        '"2024-06-01 10:00:00Z"',
        '"2024-06-01 24:00:00"',
        '"0001-01-01 00:00:00"',
        '"1582-10-10T00:00:00Z"',
        '"9999-12-31T23:59:59Z"',
        "1717236000",
    ],
}
EDGE_CASE_JSON["bigint"] = EDGE_CASE_JSON["int"]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def id(self, prefix: str, pool_size: int) -> str:
        if self.chance(0.04):
            return self.pick(["", f"{prefix}|1", f"{prefix}\\", f"{prefix.upper()}0"])
        return (
            f"{prefix}{0 if self.chance(1 / 3) else self.random.randrange(pool_size)}"
        )

    def moment(self) -> datetime:
        if self.chance(0.4):
            return self.pick(BOUNDARY_TIMESTAMPS) + timedelta(
                seconds=self.pick([-1, 0, 1])
            )
        return utc(2024, 3, 25) + timedelta(hours=self.random.randrange(105 * 24))

    def value(self, field: Field):
        pool_sizes = {
            "customer_id": 25,
            "order_id": 60,
            "product_id": 70,
            "seller_id": 5,
            "review_id": 9,
        }
        if field.name in pool_sizes:
            return self.id(field.name[0], pool_sizes[field.name])
        if field.name == "customer_unique_id":
            return self.pick(
                [None, "", *(f"c{self.random.randrange(900)}" for _ in range(4)), "c1"]
            )
        if field.type == "timestamp":
            return self.moment()
        if field.type in ("int", "bigint"):
            return self.random.randrange(1, 6)
        choices = {
            "city": CITIES,
            "state": ["AB", "ab", "", None],
            "status": STATUSES,
            "name": CATEGORIES,
        }
        return self.pick(
            AMOUNTS
            if field.type == "double"
            else choices.get(field.name.split("_")[-1], TEXTS)
        )

    def row(self, table: Table) -> dict:
        row = {field.name: self.value(field) for field in table.fields}
        return {
            name: None if name not in table.key and self.chance(0.08) else value
            for name, value in row.items()
        }

    def table(self, table: Table, max_rows: int) -> list[dict]:
        rows = [self.row(table) for _ in range(max_rows)]
        return list(
            {tuple(row[name] for name in table.key): row for row in rows}.values()
        )

    def object_text(self, table: Table, row: dict, oddness: float) -> str:
        members = []
        for field in self.random.sample(table.fields, len(table.fields)):
            value = row[field.name]
            if isinstance(value, datetime):
                value = value.strftime(
                    self.pick(["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"])
                )
            text = json.dumps(value, ensure_ascii=self.chance(0.5))
            if self.chance(oddness):
                text = self.pick(["null", None, *EDGE_CASE_JSON[field.type]])
            if text is not None:
                name = field.name.upper() if self.chance(0.1) else field.name
                members.append(f'"{name}"{self.pick([":", " : "])}{text}')
        if self.chance(0.1):
            members.append(
                self.pick(
                    [
                        '"Extra":1',
                        '"extra":null',
                        '"extra":{"n":2}',
                        '"tier":"3"',
                        '"tier":2.5',
                    ]
                )
            )
        return "{" + ",".join(members) + "}"

    def corrupted(self, text: str) -> str:
        truncated = text[: self.random.randrange(len(text))]
        malformed = [
            truncated,
            text + "x",
            text + text,
            f"{text},{text}",
            f"[{text}]",
            text[:-1] + ",}",
            text + "}",
            "null",
            "",
        ]
        invalid_literals = [
            text.replace('"', "'"),
            text.replace("null", "NaN"),
            text.replace("null", "nul"),
        ]
        return self.pick([*malformed, *invalid_literals, f" {text}\n"])

    def stream(self) -> list[dict]:
        records, arrived_at = [], utc(2024, 6, 1, 22)
        for i in range(500):
            table = self.pick(
                [*TABLES, catalog.ORDERS, catalog.PAYMENTS, catalog.ITEMS]
            )
            text = self.object_text(table, self.row(table), oddness=0.04)
            data = (self.corrupted(text) if self.chance(0.06) else text).encode()
            data = base64.b64encode(
                data[:-2] + b'\xff"}' if self.chance(0.01) else data
            ).decode()
            partition_key = (
                self.pick([table.name.upper(), f"{table.name} ", "coupons"])
                if self.chance(0.06)
                else table.name
            )
            arrived_at += timedelta(
                milliseconds=self.pick([0, 1, 2_500, 10_000, 900_000]) if i > 60 else 1
            )
            record = {
                "sequence_number": 7 * i - 70,
                "partition_key": partition_key,
                "arrived_at": arrived_at,
                "data": data,
            }
            records += [record] * self.pick([1] * 12 + [2, 3])
        return records

    def envelope(self, table: Table, before: dict | None, after: dict) -> str:
        op = self.pick(["c", "u", "u", "u", "r", "d", "D", ""])
        ts_ms = (
            int(
                self.pick(
                    [
                        *BOUNDARY_TIMESTAMPS,
                        utc(2024, 6, 1),
                        utc(2024, 7, 2),
                        self.moment(),
                        self.moment(),
                    ]
                ).timestamp()
            )
            * 1000
        )
        source = {
            "gtid": self.pick(["g:1", None, 5]),
            "file": self.pick(["log.9", "log.10", "log.10", None, 7]),
            "pos": self.pick([900, 1000, 1000, None, "5", -1]),
            "ts_ms": self.pick([ts_ms - 5, ts_ms - 400_000, ts_ms + 9, None]),
        }
        transaction = {
            "id": self.pick([f"t{self.random.randrange(40)}", 3]),
            "total_order": self.pick([0, 1, 2, 5, "1"]),
        }
        members = {
            "before": (
                self.object_text(table, before, 0.05)
                if before and self.chance(0.8)
                else "null"
            ),
            "after": self.object_text(table, after, 0.05) if op != "d" else "null",
            "source": json.dumps(source),
            "op": json.dumps(op),
            "ts_ms": str(ts_ms + self.pick([-1, 0, 0, 1])),
            "transaction": json.dumps(transaction),
        }
        for name in members:
            if self.chance(0.03):
                double_encoded = json.dumps('{"order_id":"o1"}')
                members[name] = self.pick(
                    ["null", "[{}]", "1.5", '"1717200000000"', double_encoded, "{}"]
                )
        text = (
            "{"
            + ",".join(
                f'"{name}":{value}'
                for name, value in members.items()
                if not self.chance(0.01)
            )
            + "}"
        )
        if self.chance(0.2):
            return f'{{"op":"x","schema":{{"a":1}},"payload":{text}}}'
        return f'{{"payload":"text",{text[1:]}' if self.chance(0.05) else text

    def change_log(self) -> list[dict]:
        messages, offsets, latest_rows = [], {}, {}
        for _ in range(1_200):
            table = self.pick(
                [
                    *TABLES,
                    *[catalog.ORDERS, catalog.CUSTOMERS] * 3,
                    catalog.PAYMENTS,
                    catalog.ITEMS,
                ]
            )
            row = self.row(table)
            key = json.dumps(
                {
                    name.upper() if table is catalog.CATEGORIES else name: row[name]
                    for name in table.key
                }
            )
            before = latest_rows.get((table.name, key))
            latest_rows[table.name, key] = row = (
                before if before and self.chance(0.3) else row
            )
            content = self.envelope(table, before, row)
            message = {
                "record_key": (
                    self.pick([None, "{}", "no json"]) if self.chance(0.03) else key
                ),
                "topic": (
                    self.pick([table.topic.lower(), f"{table.topic}_OLD"])
                    if self.chance(0.02)
                    else table.topic
                ),
                "topic_partition": self.pick([0, 1]),
                "record_content": (
                    self.pick([None, self.corrupted(content)])
                    if self.chance(0.08)
                    else content
                ),
            }
            for _ in range(self.pick([1] * 9 + [2])):
                partition = message["topic"], message["topic_partition"]
                offsets[partition] = offsets.get(partition, 16_370) + self.pick(
                    [1] * 9 + [2, 40_000]
                )
                arrived_at = self.pick([self.moment(), utc(2024, 6, 24)]) + timedelta(
                    microseconds=self.pick([0, -1, 999])
                )
                record = {
                    **message,
                    "topic_offset": offsets[partition],
                    "arrived_at": arrived_at,
                }
                messages += [record] * self.pick([1] * 9 + [2])
        self.random.shuffle(messages)
        return messages

    def csv_field(self, value) -> str:
        if isinstance(value, datetime):
            value = value.strftime("%Y-%m-%d %H:%M:%S")
        text = (
            self.pick(["", "NA", "N/A", "nan", "NULL"]) if value is None else str(value)
        )
        if self.chance(0.02):
            text = self.pick(["1e3", "7.0", "7.00", " 7", "None", "y" * 256])
        quoted = '"' + text.replace('"', '""') + '"'
        return (
            quoted if self.chance(0.1) or any(char in text for char in '",\n') else text
        )

    def csv_file(self, table: Table) -> list[str]:
        columns = [
            name
            for name in self.random.sample(table.columns, len(table.columns))
            if name != "reward_points"
        ]
        lines = [
            ",".join(
                f'"{name.upper()}"' if self.chance(0.1) else name for name in columns
            )
        ]
        for _ in range(self.pick([0, 10, 10, 40])):
            row = self.row(table)
            line = ",".join(self.csv_field(row[name]) for name in columns)
            bad_lines = [
                "",
                f"{line},",
                f'{line}"',
                f'"a"b{line}',
                lines[-1],
                f'"{line}',
            ]
            lines.append(self.pick(bad_lines) if self.chance(0.12) else line)
        line_ending = self.pick(["", "\r"])
        return [line + line_ending for line in lines]

    def json_files(self) -> list[str]:
        def build_json_array(count: int, indent: str) -> str:
            rows = [
                self.object_text(catalog.PRODUCTS, self.row(catalog.PRODUCTS), 0.2)
                for _ in range(count)
            ]
            elements = [
                *rows,
                "7",
                "null",
                '"],["',
                "[[1,\n2],{}]",
                "{}",
                '{"a":\n{"b":[\n]},\n"PRODUCT_ID":\n"p"}',
            ]
            return f"[{indent}" + f",{indent}".join(elements) + f"{indent}]"

        full_array = build_json_array(30, "\r\n ")
        valid = [full_array, build_json_array(5, ""), "[]", " [\n\n ] ", "[\n1\n]"]
        invalid = ["[,]", "[1,]", "[,1]", "[1,,2]", "[1\n2]", "[1][2]", "[1]]", "[1}"]
        invalid += ['["a\nb"]', '{"a":[1]}', "", "[1] x"]
        return [
            *valid,
            *invalid,
            "[{]}",
            "x[1]",
            "[tru]",
            "[01]",
            full_array[:-1],
            full_array[:900],
            full_array.replace("null", "nul"),
        ]

    def export_lines(self) -> list[dict]:
        files = {
            f"{directory}/{table.export_file}": self.csv_file(table)
            for directory in ("b", "a/x", "B")
            for table in TABLES
        }
        files |= {
            f"json{i}/products.json": text.split("\n")
            for i, text in enumerate(self.json_files())
        }
        files |= {
            "shop_dataset.csv/shop_shop_a_dataset.csv.csv": [
                "n,zip,empty",
                "1,007,",
                "-1.50e3,008,NA",
            ],
            "a/single.csv.bak": ["only", "", "x", "\r"],
            "c/shop_sellers_dataset.csv": ['seller_id,"broken', "s1,x"],
            "a/notes.CSV": ["a,b", "1,2"],
        }
        rows = [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        return [
            *rows,
            {
                "file_path": "headless/shop_sellers_dataset.csv",
                "line_no": 2,
                "line": "s1",
            },
        ]

    def large_baskets(self) -> list[dict]:
        """Generate items for large, overlapping orders, so that some product pairs co-occur only in these orders."""
        items = []
        for order, size in enumerate([33, 34, 40, 45, 90, 120]):
            products = self.random.sample(range(130), size)
            for position, product in enumerate(products):
                items.append(
                    {
                        "order_id": f"bulk{order}",
                        "order_item_id": position,
                        "product_id": f"p{product}",
                    }
                )
        return items


def write(output_dir: Path, seed: int = 0) -> Path:
    generator = EdgeCaseDataGenerator(seed)
    max_rows = dict(
        customers=50,
        sellers=8,
        products=120,
        orders=150,
        items=400,
        payments=300,
        reviews=150,
    )
    tables = {
        table.stored_name: generator.table(table, max_rows[table.name])
        for table in TABLES
        if table.name in max_rows
    }
    tables["shop_items"] += generator.large_baskets()
    translations = [
        ("toys", "Toy"),
        ("toys", "Toy"),
        ("books", "Book"),
        ("books", None),
    ]
    translations += [("tools", "Toy"), ("", "None"), (None, "X")]
    tables["product_categories"] = [
        dict(zip(catalog.CATEGORIES.columns, row)) for row in translations
    ]
    feeds = {
        "stream_records": generator.stream(),
        "change_log": generator.change_log(),
        "export_lines": generator.export_lines(),
    }
    return write_tables(output_dir, tables | feeds)
