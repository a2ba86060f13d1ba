"""Streaming data cleaning that matches the batch results regardless of micro-batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.emails import is_valid_email
from tillworks.functions.numbers import to_number
from tillworks.operators.skew import make_hot_key_finders
from tillworks.plans import cleaning, rejects
from tillworks.schema import CUSTOMERS, EXPORTS, PRODUCTS, TRANSACTIONS, Table
from tillworks.sources.scratch import materialized
from tillworks.sources.store import Store
from tillworks.streaming.first_rows import CHAINED_DEDUP_SETTINGS, first_rows
from tillworks.streaming.runner import StreamJob, append_batch_to_tables


def _build_arrivals_table(name: str, table: Table, nullable: tuple[str, ...]) -> Table:
    columns = {column: table.columns[column] for column in table.data_columns}
    return Table(name, {"row_no": "bigint", **columns}, nullable=nullable)


ACCEPTED_CUSTOMERS = _build_arrivals_table(
    "admitted_customers", CUSTOMERS, ("customer_id", "name")
)
ACCEPTED_TRANSACTIONS = _build_arrivals_table(
    "accepted_transactions", TRANSACTIONS, ("transaction_id",)
)
QUARANTINED_TRANSACTIONS = Table(
    "quarantined_transactions",
    {
        "row_no": "bigint",
        **dict.fromkeys((*EXPORTS.transactions.columns, "reason"), "string"),
    },
    nullable=EXPORTS.transactions.columns,
)


def admit_customers(store: Store, raw: DataFrame) -> StreamJob:
    """Build a job that appends customers with valid emails, deduplicated by email and then by ID.

    An email stays in the deduplication state even if its first row is dropped as a duplicate ID.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(ACCEPTED_CUSTOMERS, batch_df, batch_id)

    store.create(ACCEPTED_CUSTOMERS)
    updates_df = (
        cleaning.convert_customers(raw)
        .filter(is_valid_email("email"))
        .select(*ACCEPTED_CUSTOMERS.columns)
        .transform(first_rows, "email")
        .transform(first_rows, "customer_id")
    )
    return StreamJob(
        "admit_customers", store, updates_df, write_batch, CHAINED_DEDUP_SETTINGS
    )


def first_transactions(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return ``row_no`` and the converted ``columns`` of each ID's first row with a valid date.

    Later rows with the same ID count as duplicates even if that row fails downstream validation.
    """
    valid_dates_df = cleaning.convert_transactions(raw).filter(
        "transaction_date IS NOT NULL"
    )
    projected_df = valid_dates_df.select("transaction_id", "row_no", *columns)
    return first_rows(projected_df, "transaction_id").drop("transaction_id")


def accept_transactions(store: Store, raw: DataFrame) -> StreamJob:
    """Build a job that appends valid transactions and quarantines all other rows.

    A valid transaction must reference a stored customer and product.

    Each micro-batch contains all of its input rows, plus a ``first_row_no`` marker row for the
    first occurrence of each ID. This allows duplicates to be quarantined without keeping row
    contents in the state store.
    """

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        records_df = batch_df.filter("first_row_no IS NULL").drop("first_row_no")
        markers_df = batch_df.select(
            F.col("first_row_no").alias("row_no"), "first_row_no"
        ).dropna()
        reason = F.coalesce("reason", F.when(F.isnull("first_row_no"), "repeated_id"))
        flagged_df = records_df.join(markers_df, "row_no", "left").withColumn(
            "reason", reason
        )
        parent_dfs = store.read(CUSTOMERS), store.read(PRODUCTS)
        hot_keys = make_hot_key_finders(records_df, *rejects.parent_keys())
        return rejects.screen_amounts_and_parents(
            flagged_df.drop("first_row_no"), *parent_dfs, hot_keys
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(store.spark, validate_batch(batch_df)) as validated_df:
            accepted_df = cleaning.convert_ids(validated_df.filter("reason IS NULL"))
            dfs_by_table = {
                ACCEPTED_TRANSACTIONS: accepted_df.withColumn(
                    "amount", to_number("amount")
                ),
                QUARANTINED_TRANSACTIONS: rejects.rejected_rows(validated_df),
            }
            append_batch_to_tables(store, dfs_by_table, batch_id)

    store.create(ACCEPTED_TRANSACTIONS)
    store.create(QUARANTINED_TRANSACTIONS)
    raw_fields_df = raw.select("row_no", *EXPORTS.transactions.columns)
    markers_df = first_transactions(raw_fields_df).toDF("first_row_no")
    date_checked_df = rejects.screen_dates(raw_fields_df, also=["transaction_date"])
    updates_df = date_checked_df.unionByName(markers_df, allowMissingColumns=True)
    return StreamJob("accept_transactions", store, updates_df, write_batch)
