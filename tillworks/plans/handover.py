"""Export the store as CSV files that both external tools and the load job can read."""

from tillworks.schema import TABLES, Datasets
from tillworks.sources.csv_files import write_exports
from tillworks.sources.store import Store


def export_store(store: Store, output_dir: str) -> Datasets[str]:
    """Overwrite ``customers.csv``, ``products.csv`` and ``transactions.csv`` in ``output_dir``.

    Each is a directory of CSV files at a stable path. Records are left unsorted to avoid a
    shuffle.
    """
    dfs = (
        store.read(table).withColumnRenamed("transaction_date", "date")
        for table in TABLES
    )
    return write_exports(Datasets(*dfs), output_dir, order=None, suffix=".csv")
