"""Tests for table storage under retries and failures, and for the scratch directory."""

from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallygate import filesystem, scratch
from tallygate.session import run_concurrently, create_local_dataframe
from tallygate.sources import table as table_module
from tallygate.sources.table import Table
from tests.support import assert_rows_equal, count_records_read, rows

SCHEMA = "k int, v string"


@pytest.fixture
def pairs(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1]"), SCHEMA)


def test_missing_table_reads_as_empty_with_schema(table):
    assert rows(table.read()) == []
    assert table.read().dtypes == [("k", "int"), ("v", "string")]


def test_replace_accepts_query_on_same_table(table, pairs):
    table.append(pairs((1, "a")))
    table.append(pairs((2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 2"))

    assert rows(table.read()) == [(2, "b")]
    assert_rows_equal(rows(snapshot_df), [(1, "a"), (2, "b")])


def test_retried_append_is_idempotent_and_returns_original_rows(table, pairs):
    table.append(pairs((1, "first")), "batch_1")
    assert rows(table.append(pairs((1, "retry")), "batch_1")) == [(1, "first")]
    assert rows(table.read()) == [(1, "first")]


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.append(pairs((1, "a")))
    fail_on_last_row = when(col("id") == 99, raise_error("made to fail")).otherwise("x")
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(
            spark.range(100).select("id", fail_on_last_row).toDF("k", "v"), "batch_1"
        )

    assert rows(table.read()) == [(1, "a")]
    assert not table.has("batch_1")


def test_upserts_keep_latest_value_across_compactions(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNCOMPACTED_COMMITS", 2)
    table = Table(spark, str(tmp_path), SCHEMA, key=["k"])
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(1, None), (3, "c")], [(3, "d")]]
    for batch_id, batch in enumerate(batches):
        table.upsert(pairs(*batch), f"batch_{batch_id}")
    table.upsert(pairs(*batches[0]), "batch_0")

    assert_rows_equal(rows(table.read()), [(1, None), (2, "b"), (3, "d")])
    assert len(table.folders()) < len(batches)


def test_concurrent_upserts_survive_compaction_with_bounded_read_cost(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UNCOMPACTED_COMMITS", 9)
    monkeypatch.setattr(table_module, "COMMITS_PER_PAGE", 2)
    table = Table(spark, str(tmp_path), SCHEMA, key=["k"])
    run_concurrently(
        spark, *(partial(table.upsert, pairs((k, "v"))) for k in range(48))
    )
    assert_rows_equal(rows(table.read()), [(k, "v") for k in range(48)])

    monkeypatch.setattr(filesystem, "children", Mock(wraps=filesystem.children))
    assert len(table.folders()) < 24
    assert filesystem.children.call_count <= 6


@pytest.mark.parametrize(
    "wanted", [range(5000, 100_000, 30_000), range(70_000, 72_500)]
)
def test_lookup_avoids_full_table_scan(spark, tmp_path, wanted):
    table = Table(spark, str(tmp_path), "id string, v long", key=["id"], lookup_by="id")
    table.upsert(
        spark.range(200_000).selectExpr("format_string('P%07d', id) AS id", "id AS v")
    )
    table.upsert(
        create_local_dataframe(spark, [(f"P{wanted[0]:07}", -1)], table.schema)
    )
    lookup_keys = [None, *(f"P{number:07}" for number in [*wanted, wanted[0], 10**6])]
    keys_df = create_local_dataframe(spark, list(zip(lookup_keys)), "id string")

    matches = []
    assert (
        count_records_read(spark, lambda: matches.extend(rows(table.lookup(keys_df))))
        < 20_000
    )
    assert sorted(row.v for row in matches) == [-1, *wanted[1:]]


def test_free_replaced_deletes_only_directories_written_by_same_instance(
    spark, table, pairs
):
    Table(spark, table.path, SCHEMA).replace(pairs((0, "another's")))
    other_dirs = table.folders()
    table.replace(pairs((1, "old")))
    own_dirs = table.folders()
    table.replace(pairs((2, "new")))

    assert (table.free_replaced(), table.free_replaced()) == (own_dirs, [])
    assert [filesystem.exists(spark, path) for path in other_dirs + own_dirs] == [
        True,
        False,
    ]
    assert rows(table.read()) == [(2, "new")]


def test_schema_evolution_fills_new_columns_with_defaults_or_null(spark, table, pairs):
    table.append(pairs((1, "old")))
    schema = f"{SCHEMA}, flag boolean, note string"
    evolved_table = Table(spark, table.path, schema, defaults={"flag": False})
    evolved_table.append(create_local_dataframe(spark, [(2, "new", True, "n")], schema))
    assert_rows_equal(
        rows(evolved_table.read()), [(1, "old", False, None), (2, "new", True, "n")]
    )


def test_rejects_upsert_without_key_and_invalid_tag(table, pairs):
    with pytest.raises(ValueError, match="no key"):
        table.upsert(pairs())
    with pytest.raises(ValueError, match="tag"):
        table.append(pairs(), "2024-01-01")


def test_materialize_writes_to_shared_scratch_directory(spark):
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files
    assert all(spark.conf.get(scratch.SHARED_FOLDER_SETTING) in path for path in files)


def test_scratch_path_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
