"""Schemas for the three CSV exports, and schemas and constraints for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Generic, NamedTuple, TypeVar

T = TypeVar("T")


class Datasets(NamedTuple, Generic[T]):
    """One value per dataset, in load order: parent tables before child tables."""

    customers: T
    products: T
    transactions: T


@dataclass(frozen=True)
class Export:
    """The string columns of a CSV export. ``defaults`` fills columns absent from a file."""

    name: str
    columns: tuple[str, ...]
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.defaults)


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table's SQL column types and the constraints that every version must satisfy.

    Each ``unique`` column is independently unique, and the first is the primary key. Only
    ``nullable`` columns may contain nulls. Foreign keys reference the primary keys of ``parents``;
    they are reported on but not enforced. ``money`` is the monetary column summed in reports.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    money: str | None = None

    @property
    def key(self) -> str:
        return self.unique[0]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.nullable)

    @property
    def data_columns(self) -> tuple[str, ...]:
        """The source data columns, excluding the load timestamp."""
        return tuple(column for column in self.columns if column != "created_at")

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )


EXPORTS = Datasets(
    Export("customers", ("customer_id", "name", "email"), defaults={"name": "Unknown"}),
    Export("products", ("product_id", "name", "category", "price")),
    Export(
        "transactions",
        ("transaction_id", "customer_id", "product_id", "amount", "date"),
    ),
)

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "created_at": "timestamp",
    },
    unique=("customer_id", "email"),
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "price": "double",
        "created_at": "timestamp",
    },
    unique=("product_id",),
    money="price",
)

TRANSACTIONS = Table(
    "transactions",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "product_id": "bigint",
        "amount": "double",
        "transaction_date": "date",
        "created_at": "timestamp",
    },
    unique=("transaction_id",),
    parents=(CUSTOMERS, PRODUCTS),
    money="amount",
)

CUSTOMER_REVENUE = Table(
    "customer_revenue",
    {
        "customer_id": "string",
        "customer_name": "string",
        "customer_email": "string",
        "total_transaction_amount": "double",
        "created_at": "timestamp",
    },
    unique=("customer_id",),
    parents=(CUSTOMERS,),
    money="total_transaction_amount",
)

TABLES = Datasets(CUSTOMERS, PRODUCTS, TRANSACTIONS)

# All four tables, keyed by the dataset names used in reports.
STORED_TABLES = {**TABLES._asdict(), "revenue": CUSTOMER_REVENUE}
