"""End-to-end flow tests. Most start from a copy of a warehouse loaded with hours 6 to 30."""

import shutil
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analytics.jobs import daily_location_summary
from skyledger.functions import utc
from skyledger.plans import flow, replay
from skyledger.plans.window import SettingError
from skyledger.quality.constraints import check_warehouse
from skyledger.schemas import SchemaError
from skyledger.sources.provider import LoadWindow, TableSource
from skyledger.sources.seeds import load_seeds
from skyledger.warehouse import maintenance, transform
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.table import Table
from tests import tiny
from tests.support import (
    collect_as_set,
    list_files,
    create_input_df,
    hour,
    create_staging_df,
    make_staging_row,
)

FIRST_RUN, SECOND_RUN = hour(30.5), hour(34.5)


class SimulatedFailure(Exception):
    pass


class FailOnWriteTable(Table):
    """A table that raises `SimulatedFailure` on any append, replace or upsert."""

    def stop(self, *args, **kwargs):
        raise SimulatedFailure(self.name)

    append = replace = upsert = stop


class FailOnTruncateTable(Table):
    """A staging table that raises `SimulatedFailure` at the final truncate step."""

    @contextmanager
    def emptied_afterwards(self):
        yield
        raise SimulatedFailure(self.name)


@pytest.fixture(scope="module")
def source(spark):
    return TableSource(
        create_input_df(spark, "provider_values", tiny.make_provider_values())
    )


@pytest.fixture(scope="module")
def revised_source(spark):
    return TableSource(
        create_input_df(
            spark, "provider_values", tiny.make_provider_values(temperature=-1.0)
        )
    )


@pytest.fixture(scope="module")
def original(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("original")))
    load_seeds(warehouse, tiny.write_reference_csvs(tmp_path_factory.mktemp("lists")))
    report = flow.run_flow(warehouse, source, FIRST_RUN)
    assert report == flow.RunReport(False, LoadWindow(hour(6), hour(30)), 75)
    return warehouse


@pytest.fixture
def loaded(original, tmp_path):
    return copy_of(original, tmp_path / "copy")


def copy_of(warehouse, folder):
    return Warehouse(warehouse.spark, str(shutil.copytree(warehouse.root, folder)))


def list_data_files(warehouse):
    return {
        *warehouse.history.read().inputFiles(),
        *warehouse.facts.read().inputFiles(),
    }


def test_jobs_can_read_a_warehouse(spark, original):
    summary_df = daily_location_summary(spark, original.root).select(
        "obs_date", "readings"
    )
    assert collect_as_set(summary_df) == {(date(2025, 1, 1), 18), (date(2025, 1, 2), 7)}


def test_backfill_with_invalid_bounds_fails_before_writing(spark, loaded, source):
    loaded.staging.append(create_staging_df(spark, [make_staging_row()]))
    files_before = list_files(loaded.root)
    with pytest.raises(SettingError):
        flow.backfill(
            loaded, source, SECOND_RUN, "2025-01-02 00:00:00", "2025-01-01 00:00:00"
        )
    assert list_files(loaded.root) == files_before


def test_window_ending_in_the_future_is_rejected_not_clipped(loaded, source):
    files_before = list_files(loaded.staging.path) | list_files(loaded.facts.path)
    report = flow.backfill(
        loaded, source, SECOND_RUN, "2025-01-02 00:00:00", "2025-01-02 11:00:00"
    )
    assert report == flow.RunReport(False, None, 0)
    assert (
        list_files(loaded.staging.path) | list_files(loaded.facts.path) == files_before
    )


def test_empty_date_dimension_uses_initial_load_window(loaded):
    loaded.dates.replace(loaded.dates.read().limit(0))
    assert flow.get_next_window(loaded, SECOND_RUN) == LoadWindow(hour(10), hour(34))


@pytest.fixture
def stopped(spark, loaded):
    """Return a warehouse whose merge of one update and one insert was interrupted partway."""
    updated_row, new_row = (
        make_staging_row(*tiny.TOWN_COORDINATES[0], at=hour_offset, t_2m=9.0)
        for hour_offset in (6, 5)
    )
    loaded.staging.append(create_staging_df(spark, [updated_row, new_row]))
    replay.simulate_interrupted_merge(loaded)
    return loaded


def test_uncommitted_write_from_another_process_is_logged_but_not_removed(
    stopped, tmp_path, caplog
):
    warehouse_copy = copy_of(stopped, tmp_path / "elsewhere")
    (uncommitted_dir,) = warehouse_copy.history.unused_folders()
    assert (
        flow.recover_staging(warehouse_copy)
        and warehouse_copy.history.read().count() == 76
    )
    assert (
        uncommitted_dir in caplog.text
        and uncommitted_dir in warehouse_copy.history.unused_folders()
    )


def test_surplus_facts_are_attributed_to_their_stored_date(loaded):
    before_last_hour = F.col("validdate") < utc.literal(hour(30))
    loaded.history.replace(loaded.history.read().where(before_last_hour))
    drift = collect_as_set(maintenance.compute_fact_drift(loaded))
    assert drift == {(date(2025, 1, 1), 54, 0, 0, 0), (date(2025, 1, 2), 18, 0, 0, 3)}


def test_restart_discards_uncommitted_write_and_rebuild_fixes_drift(
    spark, loaded, stopped
):
    (uncommitted_dir,) = stopped.history.unused_folders()
    assert 0 < spark.read.parquet(uncommitted_dir).count() < 55
    assert (stopped.history.read().count(), stopped.staging.read().count()) == (75, 2)

    other_files = {
        file
        for file in list_files(stopped.root)
        if Path(uncommitted_dir).name not in file
    }
    replay.restart_merge(Warehouse(spark, stopped.root))
    assert (stopped.history.read().count(), stopped.staging.read().count()) == (76, 0)
    assert not any(
        Path(uncommitted_dir).name in file for file in list_files(stopped.root)
    )
    assert other_files < list_files(stopped.root)

    drift = collect_as_set(maintenance.compute_fact_drift(loaded))
    assert drift == {(date(2025, 1, 1), 55, 1, 1, 0), (date(2025, 1, 2), 21, 0, 0, 0)}
    maintenance.rebuild_marts(loaded)
    assert (
        maintenance.compute_fact_drift(loaded)
        .where("missing + stale + surplus > 0")
        .isEmpty()
    )


def test_upsert_rejects_delta_with_mismatched_schema(spark, original):
    delta_df = create_staging_df(spark, [make_staging_row()]).withColumnRenamed(
        "validdate", "time"
    )
    with pytest.raises(
        SchemaError, match="unexpected column time; missing column validdate"
    ):
        transform.upsert_history(original, delta_df)
