"""Run Spark SQL that references a store's tables by name."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.constraints import check_constraints
from tillworks.schema import Table
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.store import StagedWrite, Store


def run_query(
    store: Store, text: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query against the current version of the stored tables.

    The SQL is wrapped in parentheses so statements that could modify published files fail to parse.
    """
    query = text.strip().removesuffix(";")
    with _temporary_table_views(store, text):
        return store.spark.sql(f"({query}\n)", args=dict(parameters or {}))


def run_script(
    store: Store,
    text: str,
    target: Table,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL script that writes the next version of ``target``, and return its last result.

    The script writes to the path bound to ``:next_location``. The version is published once the
    script has finished and the rows have passed the table's constraint checks.
    """
    versions = store.versions(target.name)
    location = versions.new_location()
    next_version = versions.current().successor([location], target.ddl)
    with _temporary_database(store.spark), _temporary_table_views(store, text):
        result_df = store.spark.sql(
            text, args={**(parameters or {}), "next_location": location}
        )
    store.publish(
        StagedWrite(
            target,
            next_version,
            check_constraints(store.read_version(next_version), target),
        )
    )
    return result_df


@contextmanager
def _temporary_table_views(store: Store, text: str) -> Iterator[None]:
    """Register temp views only for tables named in the SQL, as opening a table lists its files."""
    with ExitStack() as stack:
        for name, version in store.contents().items():
            if name.lower() in text.lower():
                store.read_version(version).createTempView(name)
                stack.callback(store.spark.catalog.dropTempView, name)
        yield


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[None]:
    """Isolate helper tables in a database dropped on exit. External table files are preserved."""
    database = f"tillworks_{uuid4().hex}"
    previous_database = spark.catalog.currentDatabase()
    location = create_scratch_folder(spark, "sql").path
    spark.sql(f"CREATE DATABASE {database} LOCATION :home", args={"home": location})
    try:
        spark.catalog.setCurrentDatabase(database)
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
        spark.sql(f"DROP DATABASE {database} CASCADE")
