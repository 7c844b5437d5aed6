"""Shuffle behavior when deltas are too large to broadcast. All readings are synthetic."""

import re

import pytest

from skyledger.operators import merge
from skyledger.plans import jobs
from skyledger.schemas import SYMBOL_COLUMN
from skyledger.sources import ingest, landed_json
from skyledger.sources.provider import LoadWindow, TableSource
from skyledger.upkeep import retention
from skyledger.warehouse import models, transform, values
from skyledger.warehouse.table import Table
from tests.support import (
    collect_as_set,
    create_input_df,
    hour,
    create_staging_df,
    make_staging_row,
    to_naive_datetime,
    write_inputs,
)

ROWS = [
    make_staging_row(lat, at=at, t_2m=1.5)
    for lat in (None, 1.0)
    for at in (None, 0, 1, 24, 48)
]


@pytest.fixture(autouse=True)
def two_keys_are_too_many(monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)


@pytest.fixture
def plan(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    original_write, last_writes = Table._write, {}

    def spy_write(table, df, path):
        last_writes[table.name] = df
        original_write(table, df, path)

    monkeypatch.setattr(Table, "_write", spy_write)
    return last_writes


def get_shuffle_columns(plan_text):
    """Return the set of input column names for each shuffle in a plan."""
    inputs = re.findall(r"\) Exchange\nInput .*", plan_text)
    return [set(re.findall(r"(\w+)#", line)) for line in inputs]


def test_messages_are_shuffled_once_as_text_and_once_packed(spark, warehouse, plan):
    template = '{"lat":1.0,"lon":20.0,"validdate":"2025-01-01T00:00:00Z","t_2m:F":%d,"pollen:g":7}'
    landed_rows = [
        (record_id, to_naive_datetime(hour(100)), template % record_id)
        for record_id in (1, 2, 2)
    ]
    records_df = create_input_df(spark, "landed_records", landed_rows)
    warehouse.add_measure("pollen")
    parsed_df = landed_json.parse_records(records_df, warehouse.measures)
    assert len(get_shuffle_columns(plan(parsed_df))) == 1 and parsed_df.count() == 2

    (columns,) = get_shuffle_columns(
        plan(ingest.ingest_latest_records(warehouse, records_df).rows)
    )
    assert "t_2m_unit" not in columns
    staging_df = warehouse.staging.read().select(
        "t_2m", "t_2m_unit", "pollen", "pollen_unit"
    )
    assert list(map(tuple, staging_df.collect())) == [(2.0, "F", 7.0, "g")]


def test_packed_hourly_rows_of_a_location_differ_only_in_value_columns(spark):
    day_df = create_staging_df(
        spark,
        [
            make_staging_row(at=at, t_2m=at / 2, **{SYMBOL_COLUMN: at})
            for at in range(24)
        ],
    )
    packed_df = values.pack_hour_and_symbol(models.folded(day_df))
    assert packed_df.drop("_values_0", "_values_1").distinct().count() == 1


def test_repartition_preserves_edge_case_timestamps_and_symbols(spark):
    hours = (None, 0, 6.5, 23, 23.999999, -500_001.25, 900_007)
    symbols = (None, 0, 254, 255, -1, 2**63 - 1, -(2**63))
    rows = [
        make_staging_row(at=at, total_cloud_cover=655.34, **{SYMBOL_COLUMN: symbol})
        for at in hours
        for symbol in symbols
    ]
    staging_df = create_staging_df(spark, rows)
    expected_df = models.folded(staging_df)
    assert collect_as_set(
        models.repartition_by_day_and_location(staging_df).select(expected_df.columns)
    ) == collect_as_set(expected_df)


@pytest.fixture
def nothing_looks_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fetched_values_are_shuffled_once(spark, plan, nothing_looks_small):
    provider_rows = [(lat, 20.0, hour(0), "t_2m:C", 2.5) for lat in (1.0, 2.0)]
    source = TableSource(create_input_df(spark, "provider_values", provider_rows))
    coordinates_df = create_staging_df(spark, [make_staging_row(1.0)]).select(
        "lat", "lon"
    )
    batch_df = source.batch(coordinates_df, ["t_2m:C"], LoadWindow(hour(0), hour(1)))
    assert len(get_shuffle_columns(plan(batch_df))) == 1
    assert collect_as_set(batch_df) == {(1.0, 20.0, hour(0), 2.5)}


def test_reload_compares_only_history_rows_in_its_time_range(
    spark, warehouse, monkeypatch
):
    day_rows = [make_staging_row(at=at) for at in range(24)]
    transform.upsert_history(warehouse, create_staging_df(spark, day_rows))
    original_with_keys = merge.with_keys
    compared_counts = []

    def spy_with_keys(df, *args, **kwargs):
        compared_counts.append(df.count())
        return original_with_keys(df, *args, **kwargs)

    monkeypatch.setattr(merge, "with_keys", spy_with_keys)
    change = transform.upsert_history(
        warehouse, create_staging_df(spark, day_rows[4:10])
    )
    assert compared_counts == [6]
    assert (
        change.replaced_days == {hour(0).date()}
        and warehouse.history.read().count() == 24
    )


def test_late_rows_are_archived_in_one_shuffle_without_surrogate_key(
    spark, warehouse, plan, written
):
    transform.merge_observations(warehouse, create_staging_df(spark, ROWS))
    retention.archive_before(warehouse, hour(24))
    late_rows = [make_staging_row(None, at=at, loaded=99, t_2m=9.0) for at in (0, 2)]
    transform.merge_observations(warehouse, create_staging_df(spark, late_rows))
    assert retention.archive_before(warehouse, hour(48)) == 4

    archive = retention.get_archive_table(warehouse)
    (columns,) = get_shuffle_columns(plan(written[archive.name]))
    assert "weather_data_id" not in columns
    for run, rows in ((1, [ROWS[2], *ROWS[6:8]]), (2, [ROWS[3], ROWS[8], *late_rows])):
        archived_df = archive.read().where(f"archive_run = {run}").drop("archive_run")
        assert collect_as_set(archived_df) == collect_as_set(
            models.history_rows(create_staging_df(spark, rows))
        )
    assert archive.read().count() == 7


def test_gap_repair_joins_by_location_and_filters_facts_by_load_timestamp(
    spark, tmp_path, plan, written
):
    tables = {
        "weather_raw": [*ROWS, make_staging_row(1.0, at=2, loaded=200)],
        "provider_values": [(1.0, 20.0, hour(at), "t_2m:K", 280.0) for at in range(4)],
        "location_parameters": [(1, "First", "Land", 1.0, 20.0, "Yes")],
        "data_parameters": [(1, "t_2m", None, "K", "Kelvin", "Yes")],
    }
    added_df = jobs.gap_repair_run(spark, write_inputs(tmp_path, tables), hour(200))
    assert (
        len(re.findall(r"PushedFilters.*EqualTo\(load_timestamp", plan(added_df))) == 2
    )
    join_sides = get_shuffle_columns(plan(written["weather_raw"]))
    assert len(join_sides) == 2 and not any(
        "t_2m_unit" in columns for columns in join_sides
    )
    assert collect_as_set(added_df.select("validdate", "temperature")) == {
        (hour(3), 280.0)
    }
