"""Marketplace test data as plain Python rows. All names, notes and data quality issues are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from poolbuy.defaults import AS_OF
from poolbuy.schema import (
    ALL_TABLES,
    BASE_TABLES,
    CREATE_REQUEST,
    DELETE_REQUEST,
    FULFILLMENT,
    GROUPBUY,
    MEMBER,
    ORDER,
    ORDER_CHANGE,
    PAYMENT,
    PRODUCT,
    SUPPLIER,
    WRITABLE_TABLES,
    Table,
)

Row = dict[str, object]
Tables = dict[Table, list[Row]]


def make_rows(table: Table, *values: tuple) -> list[Row]:
    """Build rows from tuples in column order. Omitted trailing columns are null."""
    return [
        dict.fromkeys(table.columns) | dict(zip(table.columns, row)) for row in values
    ]


def as_tuples(table: Table, rows: Iterable[Row]) -> list[tuple]:
    return [tuple(row.get(column) for column in table.columns) for row in rows]


def add_file(export: Path | str, table: Table, rows: list[Row]) -> None:
    """Append rows to an exported table as a new Parquet file."""
    table_dir = Path(export, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    filename = f"{uuid.uuid4()}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
        table_dir / f".{filename}",
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_export(export: Path | str, tables: Tables) -> str:
    """Write a Parquet export and return its path. Tables missing from ``tables`` are written empty."""
    for table in ALL_TABLES:
        add_file(export, table, tables.get(table, []))
    return str(export)


def read_export(export: str) -> Tables:
    return {
        table: pq.read_table(Path(export, f"{table.name}.parquet")).to_pylist()
        for table in ALL_TABLES
    }


def january(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def make_sample_tables() -> Tables:
    return {
        MEMBER: make_rows(
            MEMBER,
            (1, "小林", "active"),
            (2, "Bo", "active"),
            (3, "Cy", "inactive"),
            (4, "Di", "inactive"),
        ),
        SUPPLIER: make_rows(
            SUPPLIER,
            (1, "North Farm", "active"),
            (2, "Old Mill", "inactive"),
            (3, "Dry Well", "inactive"),
        ),
        PRODUCT: make_rows(
            PRODUCT,
            (10, 1, "烏龍茶", 100, 50, "active"),
            (11, 1, "Rice", 20, 0, "active"),
            (12, 2, "Flour", 15, 5, "active"),
            (13, 1, "Honey", 30, 9, "inactive"),
            (14, 1, "Salt", 5, 9, "inactive"),
        ),
        GROUPBUY: make_rows(
            GROUPBUY,
            (100, 1, 10, 10, 90, january(1), january(31), "active"),
            (101, 1, 10, 5, 95, january(15), january(31), "active"),
            (102, 2, 10, 4, 80, january(1), january(15), "active"),
            (103, 2, 13, 0, 25, january(1), january(10), "closed"),
        ),
        ORDER: make_rows(
            ORDER,
            (1000, 100, 1, 8, "confirmed", january(2)),
            (1001, 100, 2, 3, "pending", january(4)),
            (1002, 100, 2, 1, "pending", january(4)),
            (1003, 100, 3, 5, "cancelled", january(3)),
            (1004, 102, 2, 1, "completed", january(5)),
        ),
        PAYMENT: make_rows(
            PAYMENT,
            (1, 1000, 400, "paid", january(2)),
            (2, 1000, 320, "paid", january(6)),
            (3, 1001, 270, "failed", january(4)),
            (4, 1004, 80, "paid", january(8)),
        ),
        FULFILLMENT: make_rows(
            FULFILLMENT,
            (1, 1000, january(12), "preparing"),
            (2, 1000, january(12), "shipped"),
            (3, 1004, january(14), "delivered"),
        ),
    }


_SIZES = {
    MEMBER: 90,
    SUPPLIER: 30,
    PRODUCT: 50,
    GROUPBUY: 150,
    ORDER: 1200,
    PAYMENT: 900,
    FULFILLMENT: 900,
}
_TEXTS = [
    "",
    " Bo ",
    "Bo",
    "小林",
    "d'Arc",
    "a\\b",
    'say "hi", then\nleave',
    "é 🎁",
    "x" * 3000,
]
_INVALID_STATUSES = [
    "Active",
    "active ",
    "PAID",
    "Cancelled",
    " pending",
    "on_hold",
    "",
]
_QUANTITIES = [1, 1, 1, 2, 2, 3, 5, 10, 10, 30, 0, -2]
_PRICES = [
    Decimal(price)
    for price in ("9.99", "9.99", "20.00", "35.50", "120.00", "0.00", "-4.00")
]
_TIMESTAMPS = [
    *(
        AS_OF + timedelta(days=days)
        for days in (-75, -45, -14, -14, -2, -2, 0, 0, 6, 6)
    ),
    # DST edge cases: in New York the first timestamp does not exist and the second is ambiguous.
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, -1e-6, 600, 600.5, 6 * 3600, -86_400)
]


def generate_dirty_tables(seed: int) -> Tables:
    """Generate tables with many data quality issues. Each foreign key has a hot key in about a third of rows."""
    generator = _RandomDataGenerator(seed)
    tables = {
        table: [generator.row(table, key) for key in generator.keys[table]]
        for table in BASE_TABLES
    }
    tables[ORDER_CHANGE] = [generator.change(change_id) for change_id in range(-5, 600)]
    tables[CREATE_REQUEST] = [
        generator.create_request(request_id) for request_id in range(1500)
    ]
    tables[DELETE_REQUEST] = [
        generator.delete_request(request_id, tables) for request_id in range(1200)
    ]
    for table, rows in tables.items():
        if table.redelivered:
            rows += generator.choices(rows, k=len(rows) // 10) + rows[:1] * 60
        generator.shuffle(rows)
    return tables


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.keys = {
            table: [*range(1, size - 3), 0, -7, 2**62, -(2**63)]
            for table, size in _SIZES.items()
        }

    def existing_key(self, table: Table) -> int:
        """Return a key that usually exists. A third of the keys are never sampled, so some rows have no children."""
        keys = self.keys[table]
        return self.choices(
            [1, self.choice(keys[len(keys) // 3 :]), self.new_key(table)], [33, 62, 5]
        )[0]

    def new_key(self, table: Table) -> int:
        return 10_000 + self.randrange(4 * _SIZES[table])

    def moment(self) -> datetime:
        return self.choice(_TIMESTAMPS) + self.choice(_TIME_OFFSETS)

    def value(self, table: Table, column: str) -> object:
        if self.random() < 0.03:
            return None
        if column in table.parents:
            return self.existing_key(table.parents[column])
        if column == "status":
            return self.choice(
                _INVALID_STATUSES
                if self.random() < 0.05
                else [table.statuses[0], *table.statuses]
            )
        return {
            "string": self.choice(_TEXTS),
            "int": 2**31 - 1 if self.random() < 0.01 else self.choice(_QUANTITIES),
            "decimal(12,2)": self.choice(_PRICES),
            "timestamp_ntz": (
                datetime(1969, 12, 31, 22) if self.random() < 0.002 else self.moment()
            ),
        }[table.columns[column].simpleString()]

    def row(self, table: Table, key: int | None) -> Row:
        row = {
            column: self.value(table, column) for column in list(table.columns)[1:]
        } | {table.key: key}
        if key == 1:
            # Keep hot-key parent rows valid so their many child rows reach every step of every job.
            row |= make_sample_tables()[table][0] | dict.fromkeys(
                [table.key, *table.parents], 1
            )
        elif (
            table is GROUPBUY
            and row["start_at"]
            and row["end_at"]
            and self.random() < 0.9
        ):
            row["start_at"], row["end_at"] = sorted([row["start_at"], row["end_at"]])
        return row

    def change(self, change_id: int) -> Row:
        op = self.choice(["insert", "update", "update", "delete", "DELETE"])
        order_id = self.existing_key(ORDER)
        order = {} if op == "delete" and self.random() < 0.8 else self.row(ORDER, None)
        return order | {
            "order_id": order_id,
            "change_id": change_id,
            "op": op,
            "changed_at": self.moment(),
        }

    def header(self, request_id: int, table: Table) -> Row:
        return {
            "request_id": request_id,
            "target_table": (
                table.name
                if self.random() < 0.97
                else self.choice(["gb_payment", "GB_ORDER", ""])
            ),
            "actor_role": self.choice(["member", "organizer", "admin", "Admin", None]),
            "requested_at": self.moment(),
        }

    def create_request(self, request_id: int) -> Row:
        table = self.choices(WRITABLE_TABLES, [2, 1, 2, 4, 9])[0]
        row = self.row(table, None)
        row[table.key] = self.choices(
            [self.new_key(table), self.existing_key(table), 9_999, None],
            [70, 10, 18, 2],
        )[0]
        for column, parent in table.parents.items():
            if self.random() < 0.3:
                row[column] = self.new_key(parent)
        if self.random() < 0.7:
            row["status"] = table.statuses[0]
        return self.header(request_id, table) | {
            column: row[column] for column in table.required
        }

    def delete_request(self, request_id: int, tables: Tables) -> Row:
        table = self.choice(WRITABLE_TABLES)
        create_requests = [
            row for row in tables[CREATE_REQUEST] if row["target_table"] == table.name
        ]
        row = self.choice(
            self.choices(
                [tables[table], tables[table][:1], create_requests, [{}]],
                [55, 20, 22, 3],
            )[0]
        )
        owner_id = row.get("member_id", row.get("organizer_id"))
        actor_id = self.choices(
            [owner_id, self.existing_key(MEMBER), None], [75, 20, 5]
        )[0]
        return self.header(request_id, table) | {
            "actor_id": actor_id,
            table.key: row.get(table.key),
        }
