"""The marketplace's table definitions: columns, primary keys, allowed statuses and foreign keys.

Loading, validation, guarded writes and purging all derive their rules from these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
QUANTITY = IntegerType()
PRICE = DecimalType(12, 2)
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """A declared column is missing or has the wrong data type."""


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A table definition. The first column is the primary key.

    ``parents`` maps each foreign-key column to the table it references. ``redelivered`` marks tables with
    at-least-once delivery, whose exports may contain exact duplicates. ``companion`` names an auxiliary table
    that a store may keep alongside this one and that is only meaningful together with it.
    """

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    statuses: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    redelivered: bool = False
    companion: str | None = None

    def __repr__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(column, data_type)
                for column, data_type in self.columns.items()
            ]
        )

    @property
    def children(self) -> list[tuple[Table, str]]:
        """The base tables that reference this one, each paired with its foreign-key column."""
        return [
            (child, column)
            for child in BASE_TABLES
            for column in child.parents
            if child.parents[column] is self
        ]

    def check(self, actual_schema: StructType) -> None:
        """Raise ``SchemaError`` unless ``actual_schema`` has every declared column with its declared type."""
        actual_types = {column.name: column.dataType for column in actual_schema}
        errors = [
            (
                f"{column} is {actual_types[column].simpleString()}, not {expected_type.simpleString()}"
                if column in actual_types
                else f"{column} is missing"
            )
            for column, expected_type in self.columns.items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


MEMBER = Table(
    "gb_member",
    {"member_id": ID, "member_name": TEXT, "status": TEXT},
    statuses=("active", "inactive"),
)
SUPPLIER = Table(
    "gb_supplier",
    {"supplier_id": ID, "supplier_name": TEXT, "status": TEXT},
    statuses=("active", "inactive"),
)
PRODUCT = Table(
    "gb_product",
    {
        "product_id": ID,
        "supplier_id": ID,
        "product_name": TEXT,
        "unit_price": PRICE,
        "stock_qty": QUANTITY,
        "status": TEXT,
    },
    statuses=("active", "inactive"),
    parents={"supplier_id": SUPPLIER},
)
GROUPBUY = Table(
    "gb_groupbuy",
    {
        "groupbuy_id": ID,
        "organizer_id": ID,
        "product_id": ID,
        "target_qty": QUANTITY,
        "group_price": PRICE,
        "start_at": TIME,
        "end_at": TIME,
        "status": TEXT,
    },
    statuses=("active", "closed", "cancelled"),
    parents={"organizer_id": MEMBER, "product_id": PRODUCT},
)
ORDER = Table(
    "gb_order",
    {
        "order_id": ID,
        "groupbuy_id": ID,
        "member_id": ID,
        "quantity": QUANTITY,
        "status": TEXT,
        "ordered_at": TIME,
        "note": TEXT,
    },
    optional=("ordered_at", "note"),
    statuses=("pending", "confirmed", "completed", "cancelled"),
    parents={"groupbuy_id": GROUPBUY, "member_id": MEMBER},
    redelivered=True,
    companion="applied_order_changes",
)
PAYMENT = Table(
    "gb_payment",
    {
        "payment_id": ID,
        "order_id": ID,
        "amount": PRICE,
        "status": TEXT,
        "paid_at": TIME,
    },
    optional=("paid_at",),
    statuses=("paid", "failed"),
    parents={"order_id": ORDER},
    redelivered=True,
)
FULFILLMENT = Table(
    "gb_fulfillment",
    {"fulfillment_id": ID, "order_id": ID, "updated_at": TIME, "status": TEXT},
    statuses=("preparing", "shipped", "delivered"),
    parents={"order_id": ORDER},
    redelivered=True,
)

# Topological order: a table's parents are all in earlier levels.
TABLES_BY_DEPENDENCY_LEVEL = (
    (SUPPLIER,),
    (MEMBER, PRODUCT),
    (GROUPBUY,),
    (ORDER,),
    (PAYMENT, FULFILLMENT),
)
BASE_TABLES = tuple(table for level in TABLES_BY_DEPENDENCY_LEVEL for table in level)

# The tables that users may insert into and delete from.
WRITABLE_TABLES = (MEMBER, SUPPLIER, PRODUCT, GROUPBUY, ORDER)

# Each CDC event contains the order's full after-image; a delete contains only order_id.
ORDER_CHANGE = Table(
    "gb_order_change",
    {"change_id": ID, "op": TEXT, "changed_at": TIME, **ORDER.columns},
    redelivered=True,
)

# Each request table covers all writable tables; only the columns of a request's target table apply.
_REQUEST_HEADER = {
    "request_id": ID,
    "target_table": TEXT,
    "actor_role": TEXT,
    "requested_at": TIME,
}
CREATE_REQUEST = Table(
    "gb_create_request",
    _REQUEST_HEADER
    | {
        column: table.columns[column]
        for table in WRITABLE_TABLES
        for column in table.required
    },
)
DELETE_REQUEST = Table(
    "gb_delete_request",
    _REQUEST_HEADER | {"actor_id": ID} | {table.key: ID for table in WRITABLE_TABLES},
)

SCRIPT_LINE = Table("gb_script_line", {"line_id": ID, "line_text": TEXT})

# Orders placed through a group buy's shared link. Any payment is made at checkout. They appear in no other table.
LINK_ORDER = Table(
    "gb_link_order",
    {
        "link_order_id": ID,
        "groupbuy_id": ID,
        "member_id": ID,
        "quantity": QUANTITY,
        "status": TEXT,
        "ordered_at": TIME,
        "paid_amount": PRICE,
    },
    redelivered=True,
)

ALL_TABLES = (
    *BASE_TABLES,
    ORDER_CHANGE,
    CREATE_REQUEST,
    DELETE_REQUEST,
    SCRIPT_LINE,
    LINK_ORDER,
)
