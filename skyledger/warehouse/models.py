"""DataFrame transformations that build the history, dimension and fact tables."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions import keys, utc
from skyledger.operators.merge import get_latest_per_key_sorted
from skyledger.operators.tasks import (
    MIN_ROWS_PER_TASK,
    TASK_COLUMN,
    estimate_task_count,
    deduplicate_hot_keys,
)
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    DATE,
    DOUBLE,
    MEASURES,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    SYMBOL_COLUMN,
    build_schema,
    history_schema,
    infer_measures,
    validate_schema,
    staging_schema,
)
from skyledger.session import create_local_df
from skyledger.warehouse.units import pack_units, unpack_units
from skyledger.warehouse.values import (
    pack_hour_and_symbol,
    fold_values,
    unpack_hour_and_symbol,
    unfold_values,
)

_BUSINESS_NAMES = {
    "lat": "latitude",
    "lon": "longitude",
    SYMBOL_COLUMN: "weather_condition_id",
    **{m.column: m.name for m in MEASURES},
    **{m.unit_column: f"{m.name}_unit" for m in MEASURES},
}
_STAGING_NAMES = {
    business_name: staging_name
    for staging_name, business_name in _BUSINESS_NAMES.items()
}


def get_latest_versions(
    staged_df: DataFrame,
    stored_df: DataFrame | None = None,
    small_day: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Return the most recently loaded row per coordinate and timestamp, treating nulls as equal.

    If given, `stored_df` must have the same columns and is deduplicated together with the staged
    rows, which win ties. The single shuffle, in `repartition_by_day_and_location`, leaves the result
    ready to write to a date-partitioned table.
    """
    validate_schema(staged_df, staging_schema(infer_measures(staged_df)))
    order_columns = ["load_timestamp"]
    if stored_df is not None:
        staged_df = _union_new_and_stored(staged_df, stored_df)
        order_columns.append("_is_new")
    latest_df = get_latest_per_key_sorted(
        repartition_by_day_and_location(staged_df, small_day),
        [*OBSERVATION_KEY, TASK_COLUMN],
        *order_columns,
    )
    return unpack_rows(latest_df.drop(TASK_COLUMN, "_is_new"))


def apply_delta(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Upsert the most recently loaded row per key from `delta_df` into the history in `stored_df`.

    Extra columns are allowed if both inputs have them. Unlike a join, this needs a single shuffle
    of packed rows without their surrogate keys, and leaves the result ready to write to a
    date-partitioned table.
    """
    combined_df = (
        _union_new_and_stored(delta_df, stored_df)
        .drop("weather_data_id")
        .withColumnsRenamed(_STAGING_NAMES)
    )
    key_columns = [*OBSERVATION_KEY, TASK_COLUMN]
    latest_df = get_latest_per_key_sorted(
        repartition_by_day_and_location(combined_df),
        key_columns,
        "_is_new",
        "load_timestamp",
    )
    return _staging_to_history(unpack_rows(latest_df)).select(stored_df.columns)


def folded(staged_df: DataFrame) -> DataFrame:
    """Pack the units and values of staged rows into a compact form. Reversed by `unpack_rows`."""
    return fold_values(pack_units(staged_df))


def unpack_rows(packed_df: DataFrame) -> DataFrame:
    return unpack_units(unfold_values(packed_df))


def repartition_by_day_and_location(
    staged_df: DataFrame, small_day: int = MIN_ROWS_PER_TASK
) -> DataFrame:
    """Repartition staged rows evenly, giving each task a few days or a subset of a day's locations.

    Output rows are packed (see `folded`) and carry their task ID in `TASK_COLUMN`. Exact duplicates
    may be dropped. A day with at most `small_day` rows is not split, so it produces a single file.
    """
    spark = staged_df.sparkSession
    day = utc.date_of("validdate")
    counts_by_day = dict(
        sorted(staged_df.groupBy(day).count().collect(), key=lambda row: str(row[0]))
    )
    total_rows = sum(counts_by_day.values())
    num_tasks = estimate_task_count(spark, total_rows)
    range_widths = [
        row_count * num_tasks / total_rows for row_count in counts_by_day.values()
    ]
    task_ranges = [
        (date, start, width if counts_by_day[date] > small_day else 0.0)
        for date, start, width in zip(
            counts_by_day, accumulate(range_widths, initial=0.0), range_widths
        )
    ]
    task_ranges_df = create_local_df(
        spark, task_ranges, build_schema(_day=DATE, _first=DOUBLE, _width=DOUBLE)
    )
    hash_fraction = F.pmod(F.xxhash64(*COORDINATE_COLUMNS), F.lit(1 << 20)) / (1 << 20)
    task_id = F.least(
        (F.col("_first") + F.col("_width") * hash_fraction).cast("int"),
        F.lit(num_tasks - 1),
    )
    packed_df = folded(deduplicate_hot_keys(staged_df, total_rows, COORDINATE_COLUMNS))
    joined_df = packed_df.join(
        F.broadcast(task_ranges_df), day.eqNullSafe(F.col("_day")), "left"
    )
    shuffle_input_df = pack_hour_and_symbol(
        joined_df.select(task_id.alias(TASK_COLUMN), *packed_df.columns)
    )
    return unpack_hour_and_symbol(
        shuffle_input_df.repartitionById(num_tasks, TASK_COLUMN)
    )


def history_rows(staged_df: DataFrame) -> DataFrame:
    """Convert staged rows to the history schema, with a surrogate key and business column names."""
    return _staging_to_history(staged_df).selectExpr(
        *history_schema(infer_measures(staged_df)).names
    )


def history_to_staging(
    history_df: DataFrame, schema: StructType = STAGING_SCHEMA
) -> DataFrame:
    """Convert history to a staging schema, by default the standard columns that analyses need."""
    return history_df.withColumnsRenamed(_STAGING_NAMES).selectExpr(*schema.names)


def build_facts(history_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one fact per history row, with `passthrough_columns` first. Needs no join or shuffle."""
    measure_columns = []
    for measure in infer_measures(history_df):
        unit_column = f"{measure.name}_unit"
        measure_columns += [
            measure.name,
            keys.unit_key(unit_column, measure.unit).alias(f"{unit_column}_id"),
        ]
    return history_df.select(
        *passthrough_columns,
        "weather_data_id",
        keys.date_key("validdate").alias("date_id"),
        keys.location_key("latitude", "longitude").alias("location_id"),
        keys.condition_key("weather_condition_id").alias("weather_condition_id"),
        *measure_columns,
        "load_timestamp",
    )


def build_date_dimension(observations_df: DataFrame) -> DataFrame:
    """Build one row per distinct observation timestamp, with its UTC calendar fields."""
    day = utc.date_of("date")
    timestamps_df = observations_df.select(F.col("validdate").alias("date")).distinct()
    return timestamps_df.select(
        keys.date_key("date").alias("date_id"),
        "date",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        utc.day_name(day).alias("day_of_week"),
    )


def build_location_dimension(location_parameters_df: DataFrame) -> DataFrame:
    """Build the location dimension, keeping inactive locations since older facts reference them."""
    surrogate_key = keys.location_key("latitude", "longitude").alias("location_id")
    return location_parameters_df.select(
        surrogate_key, "latitude", "longitude", "city", "country"
    )


def build_unit_dimension(data_parameters_df: DataFrame) -> DataFrame:
    """Build one row per distinct unit and unit name across all data parameters, active or not."""
    return data_parameters_df.select(
        keys.unit_key("dataitem_unit").alias("unit_id"),
        F.col("dataitem_unit").alias("unit"),
        F.col("unit_name").alias("unit_description"),
    ).distinct()


def build_condition_dimension(weather_conditions_df: DataFrame) -> DataFrame:
    """Build the weather condition dimension, replacing each symbol ID with its surrogate key."""
    surrogate_key = keys.condition_key("id").alias("weather_condition_id")
    return weather_conditions_df.select(
        surrogate_key, "condition_description", "time_of_day"
    )


def _staging_to_history(staged_df: DataFrame) -> DataFrame:
    keyed_df = staged_df.withColumn(
        "weather_data_id", keys.observation_key(*OBSERVATION_KEY)
    )
    return keyed_df.withColumnsRenamed(_BUSINESS_NAMES)


def _union_new_and_stored(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    flagged_df = new_df.withColumn("_is_new", F.lit(True))
    return flagged_df.unionByName(stored_df.withColumn("_is_new", F.lit(False)))
