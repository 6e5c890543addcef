"""Definitions of the ten write operations, with their roles and validation rules."""

from poolbuy.schema import GROUPBUY, MEMBER, ORDER, PRODUCT, SUPPLIER
from poolbuy.views import admin, member
from poolbuy.writes.guards import Create, Delete, Write

CREATE_MEMBER = Create(MEMBER, role="admin", status="active")
CREATE_SUPPLIER = Create(SUPPLIER, role="admin", status="active")
CREATE_PRODUCT = Create(
    PRODUCT,
    role="admin",
    status="active",
    bad_value="unit_price < 0 OR stock_qty < 0",
    parents={"supplier_id": lambda db, _: admin.active_suppliers(db)},
    consults=(SUPPLIER,),
)
CREATE_GROUPBUY = Create(
    GROUPBUY,
    role="member",
    status="active",
    bad_value="target_qty <= 0 OR group_price < 0 OR start_at >= end_at",
    parents={
        "organizer_id": lambda db, _: admin.active_members(db),
        "product_id": lambda db, _: member.available_products(db),
    },
    consults=(MEMBER, PRODUCT, SUPPLIER),
)
CREATE_ORDER = Create(
    ORDER,
    role="member",
    status="pending",
    bad_value="quantity <= 0",
    parents={
        "member_id": lambda db, _: admin.active_members(db),
        "groupbuy_id": member.open_groupbuys,
    },
    consults=(MEMBER, GROUPBUY, PRODUCT),
    derived={"ordered_at": "requested_at"},
)

DELETE_ORDER = Delete(ORDER, role="member", status="pending", owner="member_id")
DELETE_GROUPBUY = Delete(
    GROUPBUY, role="organizer", status="active", owner="organizer_id"
)
DELETE_PRODUCT = Delete(PRODUCT, role="admin", status="inactive")
DELETE_SUPPLIER = Delete(SUPPLIER, role="admin", status="inactive")
DELETE_MEMBER = Delete(MEMBER, role="admin", status="inactive")

# Batch execution order: parents are created before their children and deleted after them.
WRITES = (
    CREATE_MEMBER,
    CREATE_SUPPLIER,
    CREATE_PRODUCT,
    CREATE_GROUPBUY,
    CREATE_ORDER,
    DELETE_ORDER,
    DELETE_GROUPBUY,
    DELETE_PRODUCT,
    DELETE_SUPPLIER,
    DELETE_MEMBER,
)


def get_writes_for_role(role: str) -> list[Write]:
    """Return the writes available to ``role``, in batch execution order."""
    return [write for write in WRITES if write.role == role]
