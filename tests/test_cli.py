"""End-to-end CLI tests, from generating exports to querying and reporting on the loaded store."""

from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.made_up import EARLIER, write_snapshot
from tillworks.cli import main, get_reports
from tillworks.schema import Datasets


def run(*args) -> str:
    """Run a CLI command, assert that it succeeds and return its stdout."""
    with redirect_stdout(StringIO()) as stdout:
        assert main(list(map(str, args))) == 0
    return stdout.getvalue()


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    assert "duplicate_rows" in run("generate", folder, "--today", "2027-01-01")
    return [folder / dataset for dataset in Datasets._fields]


@pytest.fixture(scope="module")
def loaded(exports, tmp_path_factory):
    store_args = ["--store", tmp_path_factory.mktemp("store")]
    assert run("load", *store_args, *exports, "--keep-history").count("PASS") == 4
    return store_args


@pytest.fixture
def answer(spark, tmp_path):
    def run_and_collect(*args):
        run(*args, "--output", tmp_path / "answer")
        return spark.read.parquet(str(tmp_path / "answer")).collect()

    return run_and_collect


def test_derived_tables_reconcile_with_loaded_tables(loaded, answer):
    assert run("revenue", *loaded).count("$") == 5
    run("details", *loaded)
    query = """SELECT (SELECT sum(amount) FROM transaction_details) AS paid,
                     (SELECT sum(total_transaction_amount) FROM customer_revenue) AS revenue,
                     (SELECT count(*) FROM customer_history) AS recorded,
                     (SELECT sum(loaded_rows) FROM load_log WHERE dataset = 'customers') logged;"""
    (totals,) = answer("sql", *loaded, query)
    assert totals.paid > 0 and totals.revenue == pytest.approx(totals.paid)
    assert totals.recorded == totals.logged > 0


def test_reports_run_on_snapshot_of_exports_and_store(exports, tmp_path, answer):
    store_args = ["--store", tmp_path / "store"]
    run("load", *store_args, *exports)
    run("snapshot", *store_args, *exports, tmp_path / "snapshot")

    # Merge a synthetic upload so the store changes after the snapshot is taken.
    upload = ("new.csv", "customers", EARLIER, "customer_id,email\nc1,new@example.com")
    uploads_path = f"{write_snapshot(tmp_path / 'later', csv_uploads=[upload])}/csv_uploads.parquet"
    assert "revenue of 0 customers" in run("merge", *store_args, uploads_path)
    assert "store/customers/data-" in run("compact", *store_args)

    counts = answer("report", "reconcile_counts", tmp_path / "snapshot")
    assert [row.status for row in counts] == ["PASS"] * 4 and all(
        row.loaded_rows for row in counts
    )


def test_store_maintenance_and_export(spark, exports, tmp_path):
    store_args = ["--store", tmp_path / "store"]
    run("load", *store_args, *exports, "--lenient-dates")
    assert "unknown_customer" in run("readmit", *store_args, "--hold", exports[-1])

    # Upload a synthetic customer, then erase them.
    upload = ("new.csv", "customers", EARLIER, "customer_id,email\nc1,new@example.com")
    snapshot = write_snapshot(
        tmp_path / "later", csv_uploads=[upload], erasure_requests=[(1, "c1")]
    )
    assert "revenue" in run("apply", *store_args, f"{snapshot}/csv_uploads.parquet")
    assert "customer_revenue" in run(
        "erase", *store_args, f"{snapshot}/erasure_requests.parquet"
    )

    export_paths = run("export", *store_args, tmp_path / "out").split()
    assert spark.read.text(export_paths).filter("value LIKE 'c1,%'").isEmpty()
    assert run("drift", *store_args, *export_paths, "--limit", 0).count("PASS") == 3


def test_stream_processes_all_available_input(spark, snapshots, tmp_path, answer):
    store_args = ["--store", tmp_path / "store"]
    input_df = spark.read.parquet(
        str(snapshots / "sf0.001" / "raw_transactions.parquet")
    )
    input_df.write.parquet(str(tmp_path / "inbox"))
    run("stream", *store_args, "defects", tmp_path / "inbox")
    (processed,) = answer(
        "sql", *store_args, "SELECT sum(row_count) AS total FROM daily_defects"
    )
    assert processed.total == input_df.count()


def test_failures_return_nonzero_exit_code(spark, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    assert main(["load", *store_args, *[str(tmp_path / "absent.csv")] * 3]) == 1
    assert "absent.csv" in capsys.readouterr().err
    assert main(["revenue", *store_args]) == 1
    assert "no table customers" in capsys.readouterr().err


def test_reports_have_docstrings_and_run_by_name(spark, snapshots):
    assert all(report.__doc__ for report in get_reports().values())
    assert "customer_revenue" in run("report", "row_counts", snapshots / "sf0.001")
