"""Optimizations that limit shuffle, write and task sizes. All readings are synthetic."""

import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.catalog import all_jobs
from skyledger.functions import keys, utc
from skyledger.operators import grouping, merge, tasks
from skyledger.plans import replay
from skyledger.quality import constraints, revisions, values
from skyledger.schemas import DOUBLE, STRING, build_schema
from skyledger.session import create_local_df
from skyledger.upkeep import flat
from skyledger.warehouse import maintenance, models, transform
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import readings
from skyledger.warehouse.values import STAGING_NAMES, fold_values, unfold_values
from tests.support import (
    collect_as_set,
    hour,
    create_staging_df,
    make_staging_row,
    write_inputs,
)

ROWS = [
    make_staging_row(lat, at=at, t_2m=1.5)
    for lat in (None, 1.0, 2.0)
    for at in (None, 0, 1, 24)
]
NON_NULL_KEY_COUNT = 6


@pytest.fixture
def plan(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def shuffles(plan):
    """Return a function that lists the partition count of each shuffle in a DataFrame's plan."""
    return lambda df: [
        int(n) for n in re.findall(r" Exchange .*, (\d+)\), [A-Z]", plan(df))
    ]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)


@pytest.fixture(scope="module")
def many(spark):
    """Return a staging DataFrame of 150 readings, each loaded twice."""
    rows = [
        make_staging_row(n / 4, loaded=at, t_2m=at / 10)
        for n in range(150)
        for at in (100, 101)
    ]
    return create_staging_df(spark, rows)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("volumes")))
    transform.merge_observations(warehouse, create_staging_df(spark, ROWS))
    return warehouse


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {
        "weather_raw": ROWS,
        "provider_values": [(1.0, 20.0, hour(2), "t_2m:C", 2.5)],
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("inputs"), tables)
    return lambda job_name: all_jobs()[job_name](spark, input_dir)


def get_compression_codecs(df):
    footers = [
        pq.ParquetFile(path.removeprefix("file:")).metadata for path in df.inputFiles()
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def assert_joined_by_location(plan_text):
    assert re.search(r"SortMergeJoin \[location_id.*date_id.*Inner", plan_text)
    assert not re.search(r"Join \[weather_data_id.*Inner", plan_text)


def test_value_packing_round_trips_losslessly(spark):
    typical = [3.1, 0.25, 80.0, 1013.2, -4.7, 12.0, 100.0]
    edge_cases = [
        None,
        0.0,
        -0.0,
        -999.0,
        -90.0,
        -90.01,
        565.34,
        565.35,
        1 / 3,
        5e-324,
        1e308,
        -1e308,
    ]
    edge_cases += [math.nan, math.inf, -math.inf]
    rows = [
        [*typical[:n], value, *typical[n + 1 :]]
        for n in range(7)
        for value in edge_cases
    ] + [[None] * 7]
    schema = build_schema(**dict.fromkeys(STAGING_NAMES, DOUBLE))
    packed_df = fold_values(
        create_local_df(spark, rows, schema).repartition(2)
    ).repartition(3)
    unpacked_rows = [list(row) for row in unfold_values(packed_df).collect()]
    assert sorted(map(repr, unpacked_rows)) == sorted(map(repr, rows))
    assert fold_values(create_local_df(spark, [typical], schema)).first()[-1] is None


def test_key_packing_halves_hex_keys_and_preserves_other_strings(spark):
    key_values = ["0a" * 16, "0A" * 16, "0a" * 16 + "\n", "\n" * 16, "", "é", None]
    df = create_local_df(
        spark, [(key,) for key in key_values], build_schema(key=STRING)
    )
    packed_df = df.select(keys.pack_key("key").alias("key"))
    assert len(packed_df.first().key) == 16
    assert [
        row[0] for row in packed_df.select(keys.unpack_key("key")).collect()
    ] == key_values


def test_hot_key_deduplication_preserves_distinct_rows(spark):
    row_count = tasks.ROWS_PER_TASK + 10
    df = spark.range(row_count).selectExpr(
        "if(id < 10, id, null) as place", "-double(id % 2) as x"
    )
    deduplicated_rows = tasks.deduplicate_hot_keys(df, row_count, ["place"]).collect()
    assert len(deduplicated_rows) == 12
    assert {repr(row.x) for row in deduplicated_rows if row.place is None} == {
        "-0.0",
        "-1.0",
    }


def test_publication_comparison_sizes_shuffles_by_row_count(
    shuffles, built, many, small_tasks
):
    published_df = models.history_rows(many)
    assert shuffles(flat.with_outcome(published_df, built.history.read())) == [150, 150]


def test_merge_changes_are_counted_without_broadcast(plan, built):
    history_df = built.history.read()
    delta_df = history_df.withColumn("temperature", F.coalesce("latitude", F.lit(1.5)))
    counts_df = replay.count_merge_changes(
        history_df.where("validdate is not null"), delta_df
    )
    assert "Broadcast" not in plan(counts_df)
    assert tuple(counts_df.first()) == (3, 9, 6)


def test_get_latest_versions_deduplicates_and_clusters_by_day_in_one_shuffle(
    spark, shuffles
):
    rows = [
        make_staging_row(float(lat), at=day * 24)
        for lat in range(20)
        for day in range(10)
    ]
    latest_df = models.get_latest_versions(create_staging_df(spark, rows * 2))
    (num_partitions,) = shuffles(latest_df)
    groups = (
        latest_df.groupBy(F.spark_partition_id(), utc.date_of("validdate"))
        .count()
        .collect()
    )
    assert (
        len({group[0] for group in groups}) == num_partitions
        and len(groups) < 10 + num_partitions
    )
    assert sum(group[2] for group in groups) == len(rows)


def test_existing_rows_are_merged_in_one_shuffle_and_ties_prefer_staging(
    spark, shuffles
):
    existing_df = create_staging_df(
        spark, [make_staging_row(at=at, loaded=101, t_2m=1.0) for at in range(4)]
    )
    staging_df = create_staging_df(
        spark, [make_staging_row(at=at, loaded=100 + at, t_2m=2.0) for at in range(3)]
    )
    latest_df = models.get_latest_versions(staging_df, existing_df)
    assert len(shuffles(latest_df)) == 1
    expected = {(hour(0), 1.0), (hour(1), 2.0), (hour(2), 2.0), (hour(3), 1.0)}
    assert collect_as_set(latest_df.select("validdate", "t_2m")) == expected


def test_large_delta_rewrites_only_partitions_with_updates(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    transform.upsert_history(warehouse, create_staging_df(spark, ROWS))
    for value, keep_later_loads in ((7.0, False), (8.0, True)):
        delta = [
            make_staging_row(None, at=at, t_2m=value)
            for at in (None, 0, 18 + int(value))
        ]
        change = transform.upsert_history(
            warehouse, create_staging_df(spark, delta), keep_later_loads
        )
        assert change.replaced_days == {None, hour(0).date()}
    counts_df = warehouse.history.read().groupBy("temperature").count()
    assert collect_as_set(counts_df) == {(1.5, 10), (7.0, 1), (8.0, 3)}


def test_drift_audit_shuffles_packed_keys(plan, built):
    plan_text = plan(maintenance.compute_fact_drift(built))
    assert "unhex" in plan_text and "hashpartitioning(weather_data_id" not in plan_text


def test_constraint_checks_on_packed_keys_are_exact(spark, plan):
    key_values = ["ab" * 16, "AB" * 16, "cd" * 16, "cd" * 16, "x", "x", "y", None, None]
    df = create_local_df(spark, [(key,) for key in key_values], build_schema(id=STRING))
    report_df = constraints.check_table(df, "id", [])
    assert "hashpartitioning" not in plan(report_df)
    assert collect_as_set(report_df) == {
        ("id", "not_null", 2, False),
        ("id", "unique", 2, False),
    }


def test_readings_are_sorted_only_after_shuffle_sized_by_row_count(
    plan, shuffles, many, small_tasks
):
    latest_df = readings(many, "t_2m", "t_2m_unit")
    assert shuffles(latest_df) == [150]
    assert not re.search("Sort|Aggregate", plan(latest_df).split("Exchange")[1])


def test_large_upsert_sizes_join_shuffles_by_row_count(shuffles, built, monkeypatch):
    history, written_dfs = built.history, []
    monkeypatch.setattr(
        type(history), "_rewrite", lambda *args: written_dfs.append(args[3])
    )
    delta_df = history.read().where("latitude is null or validdate is null")
    history.upsert(delta_df, set(history.days()), max_rows=12 * tasks.ROWS_PER_TASK)
    expected = tasks.estimate_task_count(built.spark, 12 * tasks.ROWS_PER_TASK)
    assert shuffles(*written_dfs) == [expected, expected] and expected >= 12
    assert collect_as_set(*written_dfs) == collect_as_set(history.read_with_day("day"))
    assert written_dfs[0].count() == len(ROWS)


def test_version_history_uses_one_shuffle(spark, shuffles):
    versions_df = revisions.build_version_history(create_staging_df(spark, ROWS * 2))
    assert len(shuffles(versions_df)) == 1
    assert collect_as_set(versions_df.groupBy("version_no", "loads").count()) == {
        (1, 1, NON_NULL_KEY_COUNT)
    }


def test_find_revisions_uses_one_shuffle_sized_by_row_count(
    shuffles, many, small_tasks
):
    assert shuffles(revisions.find_revisions(many)) == [150]


def test_harmonize_units_uses_one_shuffle_without_aggregation(
    plan, shuffles, many, small_tasks
):
    harmonized_df = values.harmonize_units(many)
    assert shuffles(harmonized_df) == [150] and "Aggregate" not in plan(harmonized_df)


@pytest.mark.parametrize("rows", [10**7, 10**8, 10**10])
def test_rows_per_task_stay_bounded_as_input_grows(spark, rows):
    assert rows / tasks.estimate_task_count(spark, rows) <= (
        500_000 if rows <= 10**8 else 3_000_000
    )


def test_loads_are_written_to_separate_files_and_compacted_without_shuffle(
    spark, warehouse, plan, monkeypatch
):
    rows = [
        make_staging_row(float(n), at=at, loaded=100 + n)
        for n in range(4)
        for at in (None, 0)
    ]
    rows[0]["t_2m_unit"], rows[1]["t_2m_unit"] = "F", None
    history = warehouse.history
    expected_df = models.history_rows(create_staging_df(spark, rows))
    history.replace_apart(expected_df.coalesce(1), "load_timestamp")
    assert collect_as_set(maintenance.count_files_by_day(history)) == {
        (None, 4, 4),
        (hour(0).date(), 4, 4),
    }

    original_write, plans = type(history)._write, []

    def spy_write(table, df, path):
        plans.append(plan(df))
        original_write(table, df, path)

    monkeypatch.setattr(type(history), "_write", spy_write)
    monkeypatch.setattr(maintenance, "_FILES_PER_ROUND", 2)
    maintenance.compact(warehouse, rows_per_file=2)
    assert len(plans) == 2 and "Exchange" not in "".join(plans)
    assert collect_as_set(maintenance.count_files_by_day(history)) == {
        (None, 2, 4),
        (hour(0).date(), 2, 4),
    }
    assert collect_as_set(history.read()) == collect_as_set(expected_df)
