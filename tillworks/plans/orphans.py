"""Quarantine transactions with an unknown customer or product, and load them once both exist.

The quarantine is a single table, ``ORPHANS``, in either a separate store or the main store.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import first_match
from tillworks.operators.joins import lookup
from tillworks.operators.rows import with_created_at
from tillworks.operators.skew import make_hot_key_finders
from tillworks.plans import cleaning
from tillworks.schema import TRANSACTIONS, Table
from tillworks.sources.scratch import materialize
from tillworks.sources.store import Store

ORPHANS = Table(
    "orphan_transactions",
    {
        "row_no": "bigint",
        **{c: TRANSACTIONS.columns[c] for c in TRANSACTIONS.data_columns},
    },
    unique=("transaction_id",),
    nullable=("transaction_id", "customer_id", "product_id"),
)


def quarantine_orphans(store: Store, quarantine: Store, raw: DataFrame) -> None:
    """Overwrite the quarantine with the cleaned transactions that have an unmatched foreign key."""
    flagged_df = _with_parent_flags(
        store, cleaning.clean_transactions(raw), cleaning.convert_ids(raw)
    )
    quarantine.replace(
        ORPHANS, flagged_df.filter("in_customers IS NULL OR in_products IS NULL")
    )


def readmit_orphans(store: Store, quarantine: Store, run_time: datetime) -> DataFrame:
    """Load the orphans whose parent rows now exist, and return every orphan with its ``outcome``.

    Rows marked ``readmitted`` or ``already_stored`` are removed from the quarantine and returned
    with the stored ``created_at``. Existing transactions are not modified. The store is written
    before the quarantine, so after a failure between the two writes the next run reports those
    rows as ``already_stored``.
    """
    orphans = quarantine.read(ORPHANS)
    join_key = TRANSACTIONS.key
    stored_df = store.read(TRANSACTIONS).select(join_key, "created_at")
    skip_conditions = {
        "missing_id": F.isnull(join_key),
        "unknown_customer": F.isnull("in_customers"),
        "unknown_product": F.isnull("in_products"),
        "already_stored": F.isnotnull("created_at"),
    }
    flagged_df = _with_parent_flags(store, orphans, orphans).join(
        stored_df, join_key, "left"
    )
    outcome = first_match(skip_conditions).otherwise("readmitted").alias("outcome")
    classified_df = materialize(flagged_df.select(*ORPHANS.columns, outcome))

    is_resolved = F.col("outcome").isin("already_stored", "readmitted")
    store.upsert(
        TRANSACTIONS,
        with_created_at(classified_df.filter("outcome = 'readmitted'"), run_time),
    )
    quarantine.replace(ORPHANS, classified_df.filter(~is_resolved))
    return classified_df.join(
        store.read(TRANSACTIONS).select(join_key, "created_at"), join_key, "left"
    ).select(
        *classified_df.columns,
        F.when(is_resolved, F.col("created_at")).alias("created_at"),
    )


def _with_parent_flags(
    store: Store, df: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Add ``in_customers`` and ``in_products``, which are null where the parent row is missing."""
    parents = TRANSACTIONS.parents
    for parent, hot_key_finder in zip(
        parents, make_hot_key_finders(sample_from, *([p.key] for p in parents))
    ):
        parent_keys = store.read(parent).select(
            parent.key, F.lit(True).alias(f"in_{parent.name}")
        )
        df = lookup(
            df,
            parent_keys,
            parent.key,
            "left",
            spread_by="row_no",
            hot_keys=hot_key_finder,
        )
    return df
