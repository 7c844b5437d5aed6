"""Jobs that run all or part of the pipeline on a directory of input tables.

Each job creates its warehouse in shared temporary storage, so the inputs are never modified.
"""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.plans import flow, locations, replay
from skyledger.plans.preview import preview_run
from skyledger.plans.window import (
    SettingError,
    resolve_trigger_windows,
    resolve_window,
    with_past_high_water_marks,
)
from skyledger.schemas import SEED_SCHEMAS
from skyledger.session import run_concurrently
from skyledger.sources import provider
from skyledger.sources.inputs import DIMENSION_SEEDS, Inputs
from skyledger.sources.settings import WindowSettings, get_window_settings
from skyledger.warehouse import transform
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.star import stored_observations

log = logging.getLogger(__name__)

# The input directory is a snapshot, so `now` defaults to a fixed time to keep jobs reproducible.
SNAPSHOT_TIME = datetime(2025, 2, 3, 16, 37, tzinfo=UTC)

_ROUTINE_SETTINGS = WindowSettings(default_hours="24")
_FULL_RETENTION_SETTINGS = WindowSettings(default_hours="48")
_FETCH_SEEDS = ("location_parameters", "data_parameters")


def staging_load(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run only the load task, covering the source's 48-hour retention period.

    Returns the staging table: one wide row per active coordinate and source timestamp, with the
    units of the active parameters and `now` as the load timestamp.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_lists(inputs.select(*_FETCH_SEEDS))
    window = resolve_window(spark, _FULL_RETENTION_SETTINGS, None, now)
    flow.load_staging(warehouse, _source(inputs), window, now)
    return warehouse.staging.read()


def first_run(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the initial load on an empty warehouse, looking back the configured default hours.

    Both window bounds are inclusive, so a setting of 24 loads 25 hours. If a setting is invalid,
    its name is logged and nothing is loaded. Returns the stored facts with their location and time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_lists(inputs.select(*SEED_SCHEMAS))
    settings = get_window_settings(warehouse.configuration_parameters.read())
    try:
        flow.run_flow(
            warehouse, _source(inputs), now, replace(settings, start=None, end=None)
        )
    except SettingError as error:
        log.error("Nothing was loaded: %s", error)
    return stored_observations(warehouse)


def incremental_run(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a scheduled incremental load on a warehouse populated from the archive.

    Loads from one hour after the high-water mark through the current hour. Existing facts are not
    rewritten, and a rerun adds nothing. Returns all stored facts with their location and time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _build_loaded_warehouse(inputs, DIMENSION_SEEDS)
    flow.run_flow(warehouse, _source(inputs), now, _ROUTINE_SETTINGS)
    return stored_observations(warehouse)


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    start: str = "2025-02-02 04:45:00",
    end: str = "2025-02-02 09:10:00",
) -> DataFrame:
    """Backfill the hours from `start` to `end` on a warehouse populated from the archive.

    Current source values overwrite the stored values for those hours and get a new load timestamp.
    Returns all stored facts with their location and time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _build_loaded_warehouse(inputs, DIMENSION_SEEDS)
    flow.backfill(warehouse, _source(inputs), now, start, end)
    return stored_observations(warehouse)


def failed_run_recovery(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the pipeline after a failed run left rows in staging.

    Pending rows are merged before the high-water mark is read, so their hours are not fetched
    again. Returns all stored facts with their location and time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _build_loaded_warehouse(inputs, DIMENSION_SEEDS)
    warehouse.staging.append(inputs["weather_pending"])
    flow.run_flow(warehouse, _source(inputs), now, _ROUTINE_SETTINGS)
    return stored_observations(warehouse)


def gap_repair_run(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fetch missing observations that precede the high-water mark.

    Incremental runs do not look back, so they miss late-arriving hours and the history of newly
    activated locations. Existing rows are not modified. Returns only the inserted facts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _build_loaded_warehouse(inputs, _FETCH_SEEDS)
    days = warehouse.facts.days_of(inputs["provider_values"])
    # Only facts with this run's load timestamp can be new, so limit the comparison to those.
    is_current_load = F.col("load_timestamp") == utc.to_timestamp_ntz(utc.literal(now))
    before_df = warehouse.facts.read(days).where(is_current_load)
    flow.repair_gaps(warehouse, _source(inputs), now)
    after_df = stored_observations(warehouse, "weather_data_id", days=days).where(
        is_current_load
    )
    return after_df.join(before_df, "weather_data_id", "left_anti").drop(
        "weather_data_id"
    )


def load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history from the archive in weekly batches, applying each batch twice.

    Returns one row per week and attempt with the inserted, updated and changed key counts and the
    history row count. Second attempts insert and change nothing, so merges are safe to retry.
    """
    archive_df = Inputs(spark, data_dir)["weather_raw"]
    return replay.replay_loads(Warehouse.temporary(spark), archive_df, attempts=2)


def interrupted_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash partway through a merge's write, then restart the merge.

    The restart uses only persisted state. Returns one row per day with the history row count, the
    count from pending loads and the latest load timestamp, all matching an uninterrupted merge.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: transform.upsert_history(warehouse, inputs["weather_raw"]),
        lambda: warehouse.staging.append(inputs["weather_pending"]),
    )
    replay.simulate_interrupted_merge(warehouse)
    replay.restart_merge(Warehouse(spark, warehouse.root))
    return replay.summarize_history_by_day(
        warehouse.history.read(), inputs["weather_pending"]
    )


def location_seed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending edits to the location seed and rebuild the location dimension.

    Only the latest edit per id is applied. Returns one row per old or new id, showing whether it
    was added, removed or changed, and how many facts were orphaned by removing its coordinate.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_lists(inputs.select("location_parameters"))
    return locations.refresh_locations(
        warehouse, inputs["location_edits"], inputs["weather_raw"]
    )


def load_window_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each past trigger's load window, or the reason it loaded nothing.

    Each trigger is evaluated with its own settings and the high-water mark as of its trigger time.
    A window is rejected if it has an invalid setting, is inverted, extends into the future or
    contains nothing new. A trigger's default hours setting is valid if it has one to six digits.
    """
    inputs = Inputs(spark, data_dir)
    triggers_df = with_past_high_water_marks(
        inputs["run_triggers"], inputs["weather_raw"]
    )
    resolved_df = resolve_trigger_windows(triggers_df, max_digits=6)
    window_columns = ("window_start", "window_end", "hours")
    return resolved_df.select("run_id", "mark", "mode", "outcome", *window_columns)


def request_grid(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List what an initial load would request from the source, to estimate billable volume.

    Returns one row per active coordinate, hour in the window and parameter code. The result is
    empty if the settings do not resolve to a window.
    """
    inputs = Inputs(spark, data_dir)
    settings = get_window_settings(inputs["configuration_parameters"])
    try:
        window = resolve_window(spark, settings, None, now)
    except SettingError as error:
        log.error("Nothing would be requested: %s", error)
        window = None
    return provider.build_request_grid(
        inputs["location_parameters"], inputs["data_parameters"], window
    )


def next_run_preview(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview the next run without loading any data.

    Returns one row with the pending row count, the high-water mark before and after merging those
    rows, the window or its rejection reason, the active parameter codes and the expected row count.
    """
    inputs = Inputs(spark, data_dir)
    seeds = inputs.select("configuration_parameters", *_FETCH_SEEDS)
    return preview_run(inputs["weather_raw"], inputs["weather_pending"], now, **seeds)


def _source(inputs: Inputs) -> provider.Source:
    return provider.TableSource(inputs["provider_values"])


def _build_loaded_warehouse(inputs: Inputs, seed_names: tuple[str, ...]) -> Warehouse:
    """Create a temporary warehouse with the given seeds and all of `weather_raw` merged in."""
    warehouse = Warehouse.temporary(inputs.spark)
    run_concurrently(
        inputs.spark,
        lambda: transform.merge_observations(warehouse, inputs["weather_raw"]),
        lambda: warehouse.replace_lists(inputs.select(*seed_names)),
    )
    return warehouse
