"""The transform task: load history and the star schema from staging and the seed tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators import merge
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
    deduplicate_hot_keys,
)
from skyledger.schemas import COORDINATE_COLUMNS, OBSERVATION_KEY, validate_schema
from skyledger.session import run_concurrently, materialize, scratch_tables
from skyledger.warehouse import models
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.table import WriteResult, Days, Table


@dataclass(frozen=True)
class _StagedExtent:
    """Days, row count and time range of staged rows. Not needed until the target table exists."""

    days: Days | None = None
    rows: int | None = None
    first_micros: int | None = None
    last_micros: int | None = None


def transform(warehouse: Warehouse) -> None:
    """Update all six tables idempotently, leaving staging unchanged."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_observations(warehouse, warehouse.staging.read()),
        lambda: rebuild_seed_dimensions(warehouse),
    )


def merge_observations(
    warehouse: Warehouse, staged_df: DataFrame, keep_later_loads: bool = False
) -> None:
    """Upsert staged rows into history, then into the date dimension and the fact table.

    A staged row replaces the existing row with the same key. With `keep_later_loads`, the existing
    row is kept if it was loaded later, which lets loads arrive out of order.
    """
    propagate_history_change(
        warehouse, upsert_history(warehouse, staged_df, keep_later_loads)
    )


def upsert_history(
    warehouse: Warehouse, staged_df: DataFrame, keep_later_loads: bool = False
) -> WriteResult | None:
    """Upsert the latest-loaded staged row per key into history only. Return None for empty input.

    Only day partitions in which an existing row is updated are rewritten. New hours and
    late-arriving rows are appended, so a routine run rewrites nothing.
    """
    history = warehouse.history
    staged_df = _validate_staged(warehouse, staged_df)
    extent = _compute_extent(history, staged_df)
    if extent.rows == 0:
        return None
    revised_days = (
        _find_revised_days(history, staged_df, extent) if extent.days else None
    )
    if revised_days and keep_later_loads:
        existing_df = models.history_to_staging(
            history.read(revised_days), warehouse.staging.schema
        )
        return history.replace(
            models.history_rows(models.get_latest_versions(staged_df, existing_df)),
            revised_days,
        )
    if revised_days and extent.rows > merge.MAX_BROADCAST_KEYS:
        merged_df = models.apply_delta(
            history.read(revised_days), models.history_rows(staged_df)
        )
        return history.replace(merged_df, revised_days)
    return history.upsert(_build_history_rows(staged_df), revised_days, extent.rows)


def propagate_history_change(
    warehouse: Warehouse, write_result: WriteResult | None
) -> None:
    """Apply a history write to the fact table and upsert its dates into the date dimension.

    History has exactly one row for each fact, so upserting facts by `weather_data_id` is the same
    as projecting the history rows just written, which needs neither a join nor a shuffle. If a run
    fails before this step, the retry finds all its keys in history and rewrites all their days.
    """
    if write_result is None:
        return
    written_df = write_result.rows()
    days = write_result.replaced_days
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.facts.replace(
            models.build_facts(written_df, "validdate"), days
        ),
        lambda: warehouse.dates.upsert(models.build_date_dimension(written_df)),
    )


def replace_facts(
    warehouse: Warehouse, staged_df: DataFrame, is_file_backed: bool = False
) -> DataFrame:
    """Rebuild the whole fact table directly from staged rows.

    The input is materialized once in scratch storage unless `is_file_backed` is set.
    Returns the facts with leading coordinate and time columns, which the table does not store.
    """
    staged_df = _validate_staged(warehouse, staged_df)
    with scratch_tables(warehouse.spark) as write_scratch:
        staged_df = staged_df if is_file_backed else write_scratch(staged_df)
        latest_df = materialize(
            models.get_latest_versions(staged_df), compression="zstd"
        )
    facts_df = models.build_facts(
        models.history_rows(latest_df), "latitude", "longitude", "validdate"
    )
    warehouse.facts.replace(facts_df.drop("latitude", "longitude"))
    return facts_df


def upsert_facts(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Upsert facts built from staged rows and report which keys already existed.

    Returns each fact's primary, location and date keys, and its `outcome`: 'inserted' or 'updated'.
    """
    fact_table = warehouse.facts
    staged_df = _validate_staged(warehouse, staged_df)
    extent = _compute_extent(fact_table, staged_df)
    delta_df = materialize(
        models.build_facts(_build_history_rows(staged_df), "validdate")
    )
    existing_df = fact_table.read(extent.days).select(
        "weather_data_id", F.lit("updated").alias("outcome")
    )
    fact_table.upsert(delta_df, extent.days, extent.rows)
    keys_df = delta_df.select("weather_data_id", "location_id", "date_id")
    outcomes_df = keys_df.join(existing_df.hint("merge"), "weather_data_id", "left")
    return outcomes_df.fillna({"outcome": "inserted"})


def rebuild_seed_dimensions(warehouse: Warehouse) -> None:
    """Rebuild the location, unit and condition dimensions from the seed tables."""
    locations_df = models.build_location_dimension(warehouse.location_parameters.read())
    units_df = models.build_unit_dimension(warehouse.data_parameters.read())
    conditions_df = models.build_condition_dimension(
        warehouse.weather_conditions.read()
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.locations.replace(locations_df),
        lambda: warehouse.units.replace(units_df),
        lambda: warehouse.conditions.replace(conditions_df),
    )


def _validate_staged(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    staged_df = warehouse.widened(staged_df)
    validate_schema(staged_df, warehouse.staging.schema)
    return staged_df


def _compute_extent(table: Table, staged_df: DataFrame) -> _StagedExtent:
    if not table.exists():
        return _StagedExtent()
    event_micros = F.unix_micros("validdate")
    daily_stats = (
        staged_df.groupBy(utc.date_of("validdate").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
        )
        .collect()
    )
    return _StagedExtent(
        days={stats.day for stats in daily_stats},
        rows=sum(stats.rows for stats in daily_stats),
        first_micros=min(
            (stats.first for stats in daily_stats if stats.day), default=None
        ),
        last_micros=max(
            (stats.last for stats in daily_stats if stats.day), default=None
        ),
    )


def _find_revised_days(
    history: Table, staged_df: DataFrame, extent: _StagedExtent
) -> Days:
    """Return the days on which history already has a staged key, reading only the staged range."""
    event_time = F.col("validdate")
    bounds = (
        F.lit(micros).cast("bigint")
        for micros in (extent.first_micros, extent.last_micros)
    )
    existing_df = models.history_to_staging(history.read(extent.days))
    candidates_df = existing_df.where(
        event_time.isNull() | event_time.between(*map(F.timestamp_micros, bounds))
    )
    keys_df = staged_df.select(*OBSERVATION_KEY)
    if extent.rows <= merge.MAX_BROADCAST_KEYS:
        keys_df = merge.with_join_hint(keys_df.distinct(), extent.rows)
        return history.days_of(merge.with_keys(candidates_df, keys_df, OBSERVATION_KEY))
    num_tasks = estimate_task_count(
        history.spark, max(existing_df.count(), extent.rows)
    )
    keys_df = repartition_with_task_id(
        deduplicate_hot_keys(keys_df, extent.rows, COORDINATE_COLUMNS),
        num_tasks,
        *COORDINATE_COLUMNS
    )
    candidates_df = repartition_with_task_id(
        candidates_df, num_tasks, *COORDINATE_COLUMNS
    )
    return history.days_of(
        merge.with_keys(candidates_df, keys_df, OBSERVATION_KEY, within=TASK_COLUMN)
    )


def _build_history_rows(staged_df: DataFrame) -> DataFrame:
    """Convert the latest version of each key to a history row, laid out for a partitioned write.

    Keys are hashed after the shuffle, since hashes do not compress.
    """
    return models.history_rows(models.get_latest_versions(staged_df))
