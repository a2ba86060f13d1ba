"""SCD Type 2 history of customer names and emails, which a full load would otherwise overwrite."""

from datetime import datetime

from tillworks.operators.merge import merge_scd2
from tillworks.schema import CUSTOMERS, Table
from tillworks.sources.store import Store

CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    nullable=("valid_to",),
)


def record_customer_history(store: Store, effective_at: datetime) -> None:
    """Merge the current customers into the history table. The update is atomic and idempotent."""
    customers = store.read(CUSTOMERS).select(*CUSTOMERS.data_columns)
    store.create(CUSTOMER_HISTORY)
    history = merge_scd2(
        store.read(CUSTOMER_HISTORY), customers, CUSTOMERS.key, effective_at
    )
    store.replace(CUSTOMER_HISTORY, history)
