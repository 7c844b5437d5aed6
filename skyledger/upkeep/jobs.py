"""Jobs that build a warehouse from a folder of input tables and then maintain it."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import with_join_hint
from skyledger.operators.tasks import MAX_ROWS_PER_TASK
from skyledger.plans.locations import edit_locations
from skyledger.schemas import MEASURES
from skyledger.session import run_concurrently
from skyledger.sources.ingest import ingest_latest_records
from skyledger.sources.inputs import DIMENSION_SEEDS, Inputs
from skyledger.upkeep import flat, retention, rollback
from skyledger.warehouse import maintenance, models, star
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.star import NATURAL_KEY
from skyledger.warehouse.table import DAY_COLUMN
from skyledger.warehouse.transform import merge_observations, rebuild_seed_dimensions

_VALUE_COLUMNS = (
    "symbol",
    *(m.name for m in MEASURES),
    "temperature_unit",
    "wind_speed_unit",
)


def flat_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema as a flat table, then refresh it after new loads and location edits.

    Returns the stored flat table, one row per fact, with an `outcome` column: 'inserted' for a new
    key, 'updated' if any column differs from the initial snapshot, otherwise 'kept'.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_seeds() -> None:
        warehouse.replace_lists(inputs.select(*DIMENSION_SEEDS))
        rebuild_seed_dimensions(warehouse)

    run_concurrently(
        spark, lambda: merge_observations(warehouse, inputs["weather_raw"]), load_seeds
    )
    flat.publish(warehouse)
    initial_df = flat.get_flat_table(warehouse).read()
    run_concurrently(
        spark,
        lambda: merge_observations(warehouse, inputs["weather_pending"]),
        lambda: edit_locations(warehouse, inputs["location_edits"]),
    )
    flat.publish(warehouse)
    return flat.with_outcome(flat.get_flat_table(warehouse).read(), initial_df)


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history with separate files per load, as incremental runs do, then compact it.

    Returns the compacted history. Each row includes the file count of its UTC day partition before
    and after compaction.
    """
    warehouse = Warehouse.temporary(spark)
    history = warehouse.history
    staged_df = Inputs(spark, data_dir)["weather_raw"]
    latest_df = models.get_latest_versions(staged_df, small_day=MAX_ROWS_PER_TASK)
    history.replace_apart(models.history_rows(latest_df), "load_timestamp")
    file_counts = {"files_before": maintenance.count_files_by_day(history)}
    maintenance.compact(warehouse)
    file_counts["files_after"] = maintenance.count_files_by_day(history)

    result_df = history.read_with_day(DAY_COLUMN)
    num_days = len(history.days())
    for name, counts_df in file_counts.items():
        daily_counts_df = with_join_hint(
            counts_df.selectExpr(f"{DAY_COLUMN} as counted_day", f"files as {name}"),
            num_days,
        )
        result_df = result_df.join(
            daily_counts_df, F.expr(f"{DAY_COLUMN} <=> counted_day")
        ).drop("counted_day")
    return result_df.drop(DAY_COLUMN)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = datetime(2025, 1, 26, tzinfo=UTC),
    second_cutoff: datetime = datetime(2025, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Archive old observations, merge pending loads with late-arriving rows, and archive again.

    Returns one row per observation, with its `tier` ('live' or 'archive') and the `archive_run`
    that moved it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merge_observations(warehouse, inputs["weather_raw"])
    retention.archive_before(warehouse, first_cutoff)
    merge_observations(warehouse, inputs["weather_pending"])
    retention.archive_before(warehouse, second_cutoff)

    live_df = star.stored_observations(warehouse).withColumn("tier", F.lit("live"))
    archived_df = retention.get_archive_table(warehouse).read()
    archived_df = archived_df.selectExpr(
        "*", "weather_condition_id as symbol", "'archive' as tier"
    )
    combined_df = live_df.unionByName(archived_df, allowMissingColumns=True)
    return combined_df.select(
        *NATURAL_KEY, "tier", "archive_run", *_VALUE_COLUMNS, "load_timestamp"
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    load_days: Collection[date] = (date(2025, 1, 16), date(2025, 2, 2)),
) -> DataFrame:
    """Build the warehouse from all loads, then roll back those that arrived on `load_days`.

    Returns one row per observation stored before the rollback, with its `outcome` ('kept',
    'restored' from a remaining load, or 'removed'), its current values, and whether its timestamp
    is still in the date dimension.
    """
    all_loads_df = Inputs(spark, data_dir)["weather_raw"]
    warehouse = Warehouse.temporary(spark)
    merge_observations(warehouse, all_loads_df)
    before_df = warehouse.history.read().selectExpr(
        *NATURAL_KEY, "load_timestamp as former_load"
    )
    load_timestamps = [
        ts for ts in _get_load_timestamps(all_loads_df) if ts.date() in load_days
    ]
    rollback.roll_back_loads(warehouse, load_timestamps, all_loads_df)

    dates_df = warehouse.dates.read().selectExpr("date_id", "true as date_kept")
    outcome = (
        F.when(F.isnull("load_timestamp"), "removed")
        .when(F.col("load_timestamp") == F.col("former_load"), "kept")
        .otherwise("restored")
    )
    return (
        star.stored_observations(warehouse, "date_id", wanted=before_df)
        .withColumn("outcome", outcome)
        .join(with_join_hint(dates_df, dates_df.count()), "date_id", "left")
        .select(*NATURAL_KEY, "outcome", *_VALUE_COLUMNS, "load_timestamp", "date_kept")
        .fillna({"date_kept": False})
    )


def new_measure_rollout(
    spark: SparkSession, data_dir: str, name: str = "pollen_load"
) -> DataFrame:
    """Add a measure to a populated warehouse, then merge landed records that may contain it.

    Returns every stored fact with all eight measures, plus the new measure's unit and unit key.
    Rows that predate the new measure have a null value and unit for it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merge_observations(warehouse, inputs["weather_raw"])
    warehouse.add_measure(name)
    ingest_latest_records(warehouse, inputs["landed_records"])
    with warehouse.staging.emptied_afterwards():
        merge_observations(warehouse, warehouse.staging.read())

    unit_column = f"{name}_unit"
    unit_id_column = f"{name}_unit_id"
    measure_columns = [measure.name for measure in warehouse.measures]
    stored_df = star.stored_observations(warehouse, unit_id_column, units=[unit_column])
    return stored_df.select(
        *NATURAL_KEY,
        "symbol",
        *measure_columns,
        unit_column,
        unit_id_column,
        "load_timestamp",
    )


def _get_load_timestamps(staged_df: DataFrame) -> list[datetime]:
    """Collect the distinct load timestamps, one per run."""
    return [row[0] for row in staged_df.select("load_timestamp").distinct().collect()]
