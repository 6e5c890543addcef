"""Naive row-by-row Python reference implementations of the multi-step jobs, used to verify the Spark results."""

from __future__ import annotations

from collections import Counter

from poolbuy.defaults import AS_OF
from poolbuy.schema import (
    BASE_TABLES,
    CREATE_REQUEST,
    DELETE_REQUEST,
    GROUPBUY,
    MEMBER,
    ORDER,
    PRODUCT,
    SUPPLIER,
    WRITABLE_TABLES,
    Table,
)
from tests.marketplace import Row, as_tuples, read_export


class ReferenceDatabase:
    """An export's base tables in memory, indexed by primary key and mutated in place."""

    def __init__(self, export: str):
        self.exported = read_export(export)
        self.tables = {
            table: {row[table.key]: row for row in self.exported[table]}
            for table in BASE_TABLES
        }

    def tuples(self, table: Table) -> list[tuple]:
        return as_tuples(table, self.tables[table].values())

    def create(self, table: Table) -> dict[int, str]:
        """Apply the create requests for ``table`` and return their outcomes by request id."""
        requests = self._requests(CREATE_REQUEST, table)
        key_counts = Counter(request[table.key] for request in requests)

        def validate_request(request: Row) -> str:
            if any(request[column] is None for column in table.required):
                return "missing_value"
            if request["status"] != ("pending" if table is ORDER else "active"):
                return "bad_status"
            if not _has_valid_values(table, request):
                return "bad_value"
            if (
                request[table.key] in self.tables[table]
                or key_counts[request[table.key]] > 1
            ):
                return "duplicate_key"
            return (
                "ok"
                if self._has_eligible_parents(table, request)
                else "parent_not_eligible"
            )

        outcomes = {
            request["request_id"]: validate_request(request) for request in requests
        }
        for request in requests:
            if outcomes[request["request_id"]] == "ok":
                self.tables[table][request[table.key]] = request | {
                    "ordered_at": request["requested_at"]
                }
        return outcomes

    def delete(self, table: Table) -> dict[int, str]:
        """Apply the delete requests for ``table`` and return their outcomes by request id."""
        requests = self._requests(DELETE_REQUEST, table)
        referenced_keys = self._keys_with_children(table)
        status, owner_column = {
            ORDER: ("pending", "member_id"),
            GROUPBUY: ("active", "organizer_id"),
        }.get(table, ("inactive", None))

        def validate_request(request: Row) -> str:
            row = self.tables[table].get(request[table.key])
            if row is None:
                return "not_found"
            if row["status"] != status:
                return "bad_status"
            if owner_column and (
                request["actor_id"] is None or request["actor_id"] != row[owner_column]
            ):
                return "not_owner"
            return "referenced" if row[table.key] in referenced_keys else "ok"

        outcomes = {
            request["request_id"]: validate_request(request) for request in requests
        }
        for request in requests:
            if outcomes[request["request_id"]] == "ok":
                self.tables[table].pop(request[table.key], None)
        return outcomes

    def quarantine(self) -> list[tuple]:
        """Remove the rows that fail validation and return each one's table, key and rejection reason."""
        original_keys = {table: set(rows) for table, rows in self.tables.items()}

        def get_rejection_reason(table: Table, row: Row) -> str | None:
            if any(row[column] is None for column in table.required):
                return "missing_value"
            if row["status"] not in table.statuses:
                return "unknown_status"
            if any(
                row[column] not in original_keys[parent]
                for column, parent in table.parents.items()
            ):
                return "orphan"
            if any(
                row[column] not in self.tables[parent]
                for column, parent in table.parents.items()
            ):
                return "parent_refused"
            return None

        rejected = []
        for table in BASE_TABLES:
            for key, row in list(self.tables[table].items()):
                if reason := get_rejection_reason(table, row):
                    rejected.append((table.name, key, reason))
                    del self.tables[table][key]
        return rejected

    def purge(self) -> list[tuple]:
        """Delete stale, unreferenced rows until none remain; return each one's table, key and pass number."""
        deleted, pass_no = [], 0
        while True:
            pass_no += 1
            to_delete = [
                (table, key)
                for table in WRITABLE_TABLES
                for key in self.tables[table].keys() - self._keys_with_children(table)
                if self._is_stale(table, self.tables[table][key])
            ]
            if not to_delete:
                return deleted
            for table, key in to_delete:
                deleted.append((table.name, key, pass_no))
                del self.tables[table][key]

    def ordered_qty(self) -> Counter:
        qty_by_groupbuy = Counter()
        for order in self.tables[ORDER].values():
            if order["status"] != "cancelled":
                qty_by_groupbuy[order["groupbuy_id"]] += order["quantity"] or 0
        return qty_by_groupbuy

    def _requests(self, request_table: Table, table: Table) -> list[Row]:
        return [
            request
            for request in self.exported[request_table]
            if request["target_table"] == table.name
        ]

    def _active(self, table: Table, key: int) -> Row | None:
        row = self.tables[table].get(key)
        return row if row and row["status"] == "active" else None

    def _has_eligible_parents(self, table: Table, row: Row) -> bool:
        if table is PRODUCT:
            return bool(self._active(SUPPLIER, row["supplier_id"]))
        if table is GROUPBUY:
            product = self._active(PRODUCT, row["product_id"])
            return bool(
                self._active(MEMBER, row["organizer_id"])
                and product
                and (product["stock_qty"] or 0) > 0
                and self._active(SUPPLIER, product["supplier_id"])
            )
        if table is ORDER:
            groupbuy = self._active(GROUPBUY, row["groupbuy_id"])
            return bool(
                self._active(MEMBER, row["member_id"])
                and groupbuy
                and groupbuy["start_at"]
                and groupbuy["end_at"]
                and groupbuy["start_at"] <= AS_OF < groupbuy["end_at"]
                and groupbuy["product_id"] in self.tables[PRODUCT]
                and groupbuy["organizer_id"] in self.tables[MEMBER]
            )
        return True

    def _keys_with_children(self, table: Table) -> set[int]:
        return {
            row[column]
            for child, column in table.children
            for row in self.tables[child].values()
        }

    def _is_stale(self, table: Table, row: Row) -> bool:
        if table not in (ORDER, GROUPBUY):
            return row["status"] == "inactive"
        end_at = self.tables[GROUPBUY].get(row["groupbuy_id"], {}).get("end_at")
        return (
            row["status"] == ("pending" if table is ORDER else "active")
            and bool(end_at)
            and end_at <= AS_OF
        )


def _has_valid_values(table: Table, row: Row) -> bool:
    if table is PRODUCT:
        return row["unit_price"] >= 0 and row["stock_qty"] >= 0
    if table is GROUPBUY:
        return (
            row["target_qty"] > 0
            and row["group_price"] >= 0
            and row["start_at"] < row["end_at"]
        )
    return table is not ORDER or row["quantity"] > 0
