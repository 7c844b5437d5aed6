"""Table writes: which partitions are rewritten, and the table state after a failed write."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from skyledger.operators.merge import MAX_BROADCAST_KEYS
from skyledger.schemas import BIGINT, TIMESTAMP, STRING, SchemaError, build_schema
from skyledger.session import create_local_df
from skyledger.warehouse.table import ConcurrentWriteError, Table
from tests.support import collect_as_set, list_files, hour

SCHEMA = build_schema(id=STRING, at=TIMESTAMP, version=BIGINT)
STORED_ROWS = {
    ("a", hour(0), 2),
    ("b", hour(23), 2),
    ("c", hour(24), 2),
    (None, None, 2),
}


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def new_table(spark, tmp_path):
    return Table(spark, str(tmp_path / "with space" / "table"), SCHEMA, ["id"], "at")


@pytest.fixture
def table(new_table, rows):
    new_table.upsert(rows(*STORED_ROWS))
    return new_table


def test_table_is_empty_until_rows_are_written(new_table, rows):
    assert new_table.append(rows()) == 0
    assert not new_table.exists() and new_table.is_empty()
    assert new_table.read().schema == SCHEMA
    assert list_files(new_table.path) == set()


@pytest.mark.parametrize("max_rows", [None, 3, MAX_BROADCAST_KEYS + 1])
def test_upsert_rewrites_only_affected_partitions(table, rows, max_rows):
    snapshot_df = table.read()
    second_day = [date(2025, 1, 2)]
    unaffected_files = table.read(second_day).inputFiles()
    delta = {("a", hour(0), 1), ("d", hour(50), 1), (None, None, None)}
    table.upsert(rows(*delta), max_rows=max_rows)
    assert collect_as_set(table.read()) == delta | {
        ("b", hour(23), 2),
        ("c", hour(24), 2),
    }
    assert table.read(second_day).inputFiles() == unaffected_files
    assert collect_as_set(snapshot_df) == STORED_ROWS
    assert len(table.unused_folders()) == 2


def test_shuffled_upsert_writes_few_files_per_partition(new_table, rows):
    existing_rows = [(f"{n}", hour(n * 3), 1) for n in range(80)]
    new_table.upsert(rows(*existing_rows))
    new_table.upsert(rows(*existing_rows[::8]), max_rows=MAX_BROADCAST_KEYS + 1)
    assert collect_as_set(new_table.read()) == set(existing_rows)
    assert len(new_table.read().inputFiles()) <= 2 * len(new_table.days())


def test_upsert_latest_ignores_an_older_version(table, rows):
    table.upsert_latest(
        rows(("a", hour(0), 1), ("b", hour(23), 3), ("b", hour(23), 3)), "version"
    )
    assert collect_as_set(table.read()) == STORED_ROWS - {("b", hour(23), 2)} | {
        ("b", hour(23), 3)
    }


def test_upsert_latest_appends_new_keys_and_rewrites_only_updated_folder(table, rows):
    original_files = set(table.read().inputFiles())
    table.upsert_latest(rows(("d", hour(1), 1), ("e", hour(2), 1)), "version")
    assert not table.unused_folders()
    table.upsert_latest(rows(("d", hour(1), 2)), "version")
    assert collect_as_set(table.read()) == STORED_ROWS | {
        ("d", hour(1), 2),
        ("e", hour(2), 1),
    }
    assert (
        original_files < set(table.read().inputFiles())
        and len(table.unused_folders()) == 1
    )


def test_task_failure_rolls_back_write(table, rows):
    original_files = list_files(table.path)
    failing_expr = (
        F.when(F.col("id") == "a", 9)
        .otherwise(F.raise_error("disk on fire"))
        .cast("bigint")
    )
    delta_df = (
        rows(("a", hour(0), 0), ("z", hour(1), 0))
        .repartition(2)
        .withColumn("version", failing_expr)
    )
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        table.upsert(delta_df)
    assert collect_as_set(table.read()) == STORED_ROWS
    assert {
        file for file in list_files(table.path) if "_temporary" not in file
    } == original_files


def test_audit_receives_written_rows_and_can_abort_commit(table, rows):
    def reject_write(written_df):
        raise ValueError(f"saw {sorted(row.id for row in written_df.collect())}")

    original_files = list_files(table.path)
    with pytest.raises(ValueError, match="'a', 'b', 'z'"):
        table.upsert(rows(("z", hour(1), 0)), audit=reject_write)
    assert list_files(table.path) == original_files


def test_concurrent_write_fails_without_overwriting_earlier_commit(table, rows):
    with pytest.raises(ConcurrentWriteError):
        table.upsert(
            rows(("slow", hour(1), 0)),
            audit=lambda _: table.append(rows(("q", None, 0))),
        )
    assert collect_as_set(table.read()) == STORED_ROWS | {("q", None, 0)}


def test_deferred_truncate_requires_success_and_keeps_concurrent_appends(table, rows):
    with pytest.raises(KeyError), table.emptied_afterwards():
        raise KeyError
    assert collect_as_set(table.read()) == STORED_ROWS
    with table.emptied_afterwards():
        table.append(rows(("late", hour(1), 0)))
    assert collect_as_set(table.read()) == {("late", hour(1), 0)}


def test_append_rejects_schema_mismatch(new_table, rows):
    invalid_df = rows().selectExpr(
        "id", "at", "double(version) as version", "1 as extra"
    )
    with pytest.raises(
        SchemaError, match="unexpected column extra; column version is double"
    ):
        new_table.append(invalid_df)
