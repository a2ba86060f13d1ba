"""Tests for the table store: atomic commits, constraint checks and idempotent batch writes."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillworks.operators.constraints import ConstraintResult
from tillworks.schema import Table
from tillworks.session import configured
from tillworks.sources import store as store_module
from tillworks.sources.catalog import run_query, run_script
from tillworks.sources.scratch import create_scratch_folder
from tillworks.sources.store import LoadRefused, MissingTable, Store
from tillworks.sources.versions import ConcurrentChange

ITEMS = Table("items", {"id": "bigint", "code": "string"}, unique=("id", "code"))
EVENTS = Table("events", ITEMS.columns, nullable=("code",))


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(list(rows), ITEMS.ddl).coalesce(1)


def test_create_preserves_existing_rows(store, items):
    with pytest.raises(MissingTable):
        store.read(ITEMS)
    assert store.create(ITEMS)
    assert store.read(ITEMS).dtypes == list(ITEMS.columns.items())
    assert store.read(ITEMS).isEmpty()
    store.replace(ITEMS, items((1, "a")))
    assert not store.create(ITEMS)
    assert_rows_equal(store.read(ITEMS), [(1, "a")])


def test_constraint_violation_preserves_existing_rows(store, items):
    store.replace(ITEMS, items((1, "a")))
    with pytest.raises(LoadRefused) as exc_info:
        store.replace(
            ITEMS, items((2, "b"), (2, "c"), (2, None), (None, None), (3, "C"))
        )
    assert exc_info.value.verdict == ConstraintResult(5, 2, {"id": 1, "code": 0})
    with pytest.raises(LoadRefused):
        store.upsert(ITEMS, items((2, "b"), (3, "b")))
    assert_rows_equal(store.read(ITEMS), [(1, "a")])
    assert len(store.versions("items").unused_locations()) == 2


def test_partial_write_is_not_visible_to_readers(spark, store, items):
    store.replace(ITEMS, items((1, "a")))
    fail_on_last_row_expr = "IF(id = 79, raise_error('x'), string(id)) AS code"
    failing_df = spark.range(0, 80, 1, 8).selectExpr("id", fail_on_last_row_expr)
    with pytest.raises(PySparkException):
        store.replace(ITEMS, failing_df)
    assert_rows_equal(Store(spark, store.folder.path).read(ITEMS), [(1, "a")])


def test_reader_keeps_its_snapshot_when_table_is_replaced(store, items):
    store.replace(ITEMS, items((1, "a")))
    snapshot_df = store.read(ITEMS)
    store.replace(
        ITEMS, snapshot_df.selectExpr("id + 1 AS id", "code", "'ignored' AS extra")
    )
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(store.read(ITEMS), [(2, "a")])


def test_stale_concurrent_write_is_rejected(store, items):
    stale_write = store.stage(ITEMS, items((1, "a")))
    store.replace(ITEMS, items((2, "b")))
    with pytest.raises(ConcurrentChange):
        store.publish(stale_write)
    assert_rows_equal(store.read(ITEMS), [(2, "b")])


def test_duplicate_batch_id_is_ignored(store, items):
    for batch_id in (0, 0, 1, 0, 1):
        store.append(EVENTS, items((batch_id, None)), batch_id)
    assert_rows_equal(store.read(EVENTS), [(0, None), (1, None)])
    store.upsert(ITEMS, items((1, "a")), batch=0)
    store.upsert(ITEMS, items((1, "b")), batch=0)
    assert_rows_equal(store.read(ITEMS), [(1, "a")])


def test_upsert_write_size_is_proportional_to_changed_rows(spark, store, tmp_path):
    def get_stored_bytes() -> int:
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    df = spark.range(0, 64_000, 1, 32).selectExpr(
        "xxhash64(id) AS id", "md5(string(id)) AS code"
    )
    store.replace(ITEMS, df)
    bytes_before = get_stored_bytes()
    store.upsert(
        ITEMS, df.filter("id % 100 = 0").selectExpr("id", "'new' || code AS code")
    )
    assert get_stored_bytes() - bytes_before < 0.05 * bytes_before
    checks_df = store.read(ITEMS).selectExpr(
        "startswith(code, 'new') = (id % 100 = 0) AS right"
    )
    assert_rows_equal(checks_df.groupBy("right").count(), [(True, 64_000)])


@pytest.mark.parametrize(("deltas", "growth"), [(3, 99), (99, 2)])
def test_repeated_upserts_stay_correct_across_delta_merges_and_compaction(
    store, items, monkeypatch, deltas, growth
):
    monkeypatch.setattr(store_module, "MAX_DELTAS", deltas)
    monkeypatch.setattr(store_module, "MAX_DELTA_GROWTH", growth)
    rng, expected = random.Random(3), [(n, str(n)) for n in range(9)]
    store.replace(ITEMS, items(*expected))
    for _ in range(7):
        new = rng.randrange(6), str(rng.randrange(6))
        store.upsert(ITEMS, store.spark.sql("SELECT ? AS id, ? AS code", list(new)))
        expected = [
            new,
            *(old for old in expected if old[0] != new[0] and old[1] != new[1]),
        ]
    assert 0 < len(store.versions(ITEMS.name).current().deltas) <= 3
    assert_rows_equal(store.read(ITEMS), expected)
    store.compact(ITEMS.name)
    assert_rows_equal(store.read(ITEMS), expected)


def test_upsert_into_clone_overwrites_earlier_upserts(spark, store, items, tmp_path):
    for code in "abc":
        store.upsert(ITEMS, items((1, code)))
    clone = Store(spark, str(tmp_path / "copy"))
    clone.adopt(ITEMS, store.versions(ITEMS.name).current())
    clone.upsert(ITEMS, items((1, "d")))
    assert_rows_equal(clone.read(ITEMS), [(1, "d")])
    assert_rows_equal(store.read(ITEMS), [(1, "c")])


def test_compaction_rewrites_only_files_with_superseded_rows(spark, tmp_path, items):
    store = Store(spark, str(tmp_path / "50% off"), small_file_bytes=0)
    store.replace(
        ITEMS, spark.range(0, 40, 1, 4).selectExpr("id", "string(id) AS code")
    )
    first, second, third, fourth = sorted(store.read(ITEMS).inputFiles())

    store.upsert(ITEMS, items((3, "15"), (40, "new")))
    store.compact(ITEMS.name)
    assert {first, second, third, fourth} & set(store.read(ITEMS).inputFiles()) == {
        third,
        fourth,
    }
    unchanged_rows = [(n, str(n)) for n in range(40) if n not in (3, 15)]
    assert_rows_equal(store.read(ITEMS), [*unchanged_rows, (3, "15"), (40, "new")])
    assert store.versions("items").unused_locations() == []

    (tmp_path / "50% off").rename(tmp_path / "moved")
    assert (
        run_query(Store(spark, str(tmp_path / "moved")), "SELECT * FROM items").count()
        == 40
    )


def test_compaction_merges_small_files_and_preserves_last_batch_id(store, items):
    for batch_id in range(20):
        store.append(
            EVENTS, store.spark.sql(f"SELECT {batch_id} AS id, NULL AS code"), batch_id
        )
    with configured(store.spark, {"spark.sql.files.minPartitionNum": "2"}):
        store.compact(EVENTS.name)
    store.append(EVENTS, items((19, "again")), batch=19)
    assert_rows_equal(store.read(EVENTS), [(batch_id, None) for batch_id in range(20)])
    assert len(store.read(EVENTS).inputFiles()) <= 3
    assert len(store.versions(EVENTS.name).unused_locations()) == 20


def test_replace_preserves_last_batch_id(store, items):
    store.append(EVENTS, items((1, "a")), batch=0)
    store.replace(EVENTS, store.read(EVENTS))
    store.append(EVENTS, items((1, "a")), batch=0)
    assert_rows_equal(store.read(EVENTS), [(1, "a")])


def test_sql_reads_all_table_types_and_leaves_catalog_unchanged(spark, tmp_path, items):
    store = Store(spark, str(tmp_path / "my store"))
    store.replace(ITEMS, items((1, "a"), (2, "b")))
    store.create(Table("nothing", ITEMS.columns))
    for batch_id in range(3):
        store.append(EVENTS, items((batch_id, "seen")), batch_id)
    query = """SELECT items.code FROM items JOIN events USING (id) ANTI JOIN nothing USING (id)
              WHERE id > :lowest"""
    assert_rows_equal(run_query(store, query, {"lowest": 1}), [("b",)])
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]
    assert spark.catalog.listTables() == [] and store.read(EVENTS).count() == 3


@pytest.mark.parametrize(
    "text", ["INSERT OVERWRITE items VALUES (9, 'z')", "DROP TABLE items"]
)
def test_query_cannot_modify_table(store, items, text):
    store.replace(ITEMS, items((1, "a")))
    with pytest.raises(PySparkException):
        run_query(store, text)
    assert_rows_equal(store.read(ITEMS), [(1, "a")])


def test_run_script_enforces_constraints(store, items):
    store.replace(ITEMS, items((1, "a")))
    duplicate_rows_sql = """CREATE TABLE doubled USING parquet LOCATION :next_location
                  AS SELECT * FROM items UNION ALL SELECT * FROM items"""
    with pytest.raises(LoadRefused):
        run_script(store, duplicate_rows_sql, ITEMS)
    assert_rows_equal(store.read(ITEMS), [(1, "a")])


def test_scratch_folder_is_created_in_checkpoint_dir_and_removes_only_itself(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with create_scratch_folder(spark, "test") as folder:
        scratch_dir = Path(folder.path.removeprefix("file:"))
        assert scratch_dir.is_dir() and scratch_dir.parent == checkpoint_dir
    assert checkpoint_dir.is_dir() and not scratch_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_uniqueness_check_does_not_shuffle_raw_values(spark, store, items, monkeypatch):
    df_class, key_types = type(spark.range(0)), []
    original_group_by = df_class.groupBy

    def spy_group_by(df, *keys):
        key_types.extend(dtype for _, dtype in df.select(*keys).dtypes)
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    assert store.replace(ITEMS, items((1, "2"), (2, "1"))).passed
    assert key_types == ["bigint"]


def test_hash_collisions_are_not_reported_as_duplicates(store, items, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit("always the same"))
    assert store.replace(ITEMS, items((1, "a"), (2, "b"))) == ConstraintResult(
        2, 0, {"id": 0, "code": 0}
    )


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, ".zstd"), ({"spark.sql.parquet.compression.codec": "snappy"}, ".snappy")],
)
def test_tables_use_zstd_unless_codec_is_configured(
    spark, store, items, tmp_path, settings, codec
):
    with configured(spark, settings):
        store.replace(ITEMS, items((1, "a")))
    assert {file.suffixes[-2] for file in tmp_path.rglob("part-*.parquet")} == {codec}
