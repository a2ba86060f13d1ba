"""Apply customer erasure requests to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.missing import is_missing
from tillworks.schema import CUSTOMERS
from tillworks.sources.scratch import materialized
from tillworks.sources.store import Store


def erase_customers(store: Store, requests: DataFrame) -> list[str]:
    """Delete rows with a requested ``customer_id`` from every table that has that column.

    IDs must match exactly. Missing, unknown and duplicate IDs are ignored. Each table is updated
    atomically, with the customers table last, so an interrupted run preserves referential integrity
    and can be completed by rerunning it. Returns the names of the tables processed.

    Earlier table versions retain the rows until the folders listed by ``compact`` are deleted.
    """
    key, tables = CUSTOMERS.key, store.contents()
    table_names = [
        name for name in tables if key in store.read_version(tables[name]).columns
    ]
    table_names.sort(key=lambda name: name == CUSTOMERS.name)
    ids_df = (
        requests.select(F.col(key).cast("string")).filter(~is_missing(key)).distinct()
    )
    with materialized(store.spark, ids_df) as delete_keys_df:
        for name in table_names:
            store.delete(name, delete_keys_df)
    return table_names
