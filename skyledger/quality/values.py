"""Data quality checks for measured values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import (
    to_standard_unit,
    is_usable,
    magnus_dew_point,
    valid,
)
from skyledger.operators.percentiles import (
    build_percentile_aggregates,
    with_cumulative_counts,
)
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    DEW_POINT,
    DOUBLE,
    HUMIDITY,
    INT,
    MEASURES,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    TEMPERATURE,
    build_schema,
)
from skyledger.session import materialize
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import (
    get_hourly_readings,
    lag_by_hours,
    build_hourly_series,
    readings,
    temperatures,
)
from skyledger.warehouse.table import Table
from skyledger.warehouse.units import NONSTANDARD_UNITS_COLUMN, pack_units, unpack_units

PROFILE_PERCENTILES = {"p01": 1, "p50": 50, "p99": 99}


def profile_measures(staged_df: DataFrame) -> DataFrame:
    """Profile each measure and unit: null count, range, standard deviation and exact percentiles.

    Readings are aggregated into a histogram of distinct values, from which all statistics derive.
    """
    measure_structs = [
        F.struct(
            F.lit(m.name).alias("measure"),
            F.col(m.unit_column).alias("unit"),
            F.col(m.column).alias("value"),
        )
        for m in MEASURES
    ]
    histogram_df = materialize(
        unpack_units(
            readings(
                pack_units(staged_df),
                *(m.column for m in MEASURES),
                NONSTANDARD_UNITS_COLUMN,
            )
        )
        .select(F.inline(F.array(*measure_structs)))
        .groupBy("measure", "unit", "value")
        .agg(F.count("*").alias("frequency"))
        .select(F.struct("measure", "unit").alias("group"), "value", "frequency")
    )
    value = F.col("value")
    frequency = F.col("frequency")
    usable_frequency = F.when(is_usable(value), frequency)
    counts_df = histogram_df.groupBy("group").agg(
        F.sum(frequency).alias("readings"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_values"),
        F.sum(F.when(~is_usable(value), frequency).otherwise(0)).alias("unusable"),
        F.count(usable_frequency).alias("distinct_values"),
        (F.sum(usable_frequency * value) / F.sum(usable_frequency)).alias("mean"),
    )
    variance = F.try_divide(
        F.sum(frequency * (value - F.col("mean")) ** 2), F.sum(frequency) - 1
    )
    distribution_df = (
        with_cumulative_counts(histogram_df.where(is_usable(value)), ["group"])
        .join(counts_df.select("group", "mean"), "group")
        .groupBy("group")
        .agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sqrt(variance).alias("stddev"),
            *build_percentile_aggregates(PROFILE_PERCENTILES),
        )
    )
    count_columns = ("readings", "null_values", "unusable", "distinct_values")
    stat_columns = ("min_value", "max_value", "mean", "stddev", *PROFILE_PERCENTILES)
    return counts_df.join(distribution_df, "group", "left").select(
        "group.*", *count_columns, *stat_columns
    )


def harmonize_units(staged_df: DataFrame) -> DataFrame:
    """Convert each reading's measures to standard units, counting conversions in `converted`."""
    standard_values = {m: to_standard_unit(m) for m in MEASURES}
    converted_count = sum(
        F.when((F.col(m.unit_column) != m.unit) & value.isNotNull(), 1).otherwise(0)
        for m, value in standard_values.items()
    )
    measure_columns = [value.alias(m.name) for m, value in standard_values.items()]
    return readings(staged_df, *measure_columns, converted_count.alias("converted"))


def get_harmonized_table(warehouse: Warehouse) -> Table:
    key_fields = [STAGING_SCHEMA[name] for name in OBSERVATION_KEY]
    schema = build_schema(
        *key_fields, **{m.name: DOUBLE for m in MEASURES}, converted=INT
    )
    return warehouse.table("marts/weather_harmonized", schema, OBSERVATION_KEY)


def find_stuck_runs(staged_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of consecutive hours in which a coordinate reports exactly the same temperature."""
    group_columns = [*COORDINATE_COLUMNS, "temperature"]
    time_window = Window.partitionBy(*group_columns).orderBy("validdate")
    # Gaps and islands: the hour index minus the row number is constant within a run.
    run_id = utc.slot("validdate", utc.HOUR) - F.row_number().over(time_window)
    return (
        get_hourly_readings(staged_df, valid(TEMPERATURE))
        .where("temperature is not null")
        .withColumn("run", run_id)
        .groupBy(*group_columns, "run")
        .agg(
            F.min("validdate").alias("run_start"),
            F.max("validdate").alias("run_end"),
            F.count("*").alias("hours"),
        )
        .where(F.col("hours") >= min_hours)
        .select(*COORDINATE_COLUMNS, "run_start", "run_end", "hours", "temperature")
    )


def find_spikes(staged_df: DataFrame, max_step: float = 8.0) -> DataFrame:
    """Find temperatures more than `max_step` degrees above both adjacent hours, or below both."""
    hourly_df, series_window = build_hourly_series(temperatures(staged_df))
    adjacent_columns = {
        "hour_before": lag_by_hours("temperature", 1, series_window),
        "hour_after": lag_by_hours("temperature", -1, series_window),
    }
    raw_rise, raw_fall = (
        F.col("temperature") - F.col(name) for name in adjacent_columns
    )
    # Round off floating-point error: otherwise 16.1 - 8.1 would slightly exceed 8.
    rise = F.round(raw_rise, 9)
    fall = F.round(raw_fall, 9)
    is_spike = ((rise > max_step) & (fall > max_step)) | (
        (rise < -max_step) & (fall < -max_step)
    )
    return (
        hourly_df.withColumns(adjacent_columns)
        .where(is_spike)
        .select(
            *OBSERVATION_KEY,
            "temperature",
            *adjacent_columns,
            ((raw_rise + raw_fall) / 2).alias("deviation"),
        )
    )


def find_dew_point_conflicts(
    staged_df: DataFrame, tolerance: float = 2.25
) -> DataFrame:
    """Find readings whose dew point differs from the Magnus estimate by more than `tolerance`."""
    expected_dew_point = magnus_dew_point(F.col("temperature"), F.col("humidity"))
    return (
        readings(staged_df, valid(TEMPERATURE), valid(HUMIDITY), valid(DEW_POINT))
        .where("humidity > 0")
        .withColumn("expected_dew_point", expected_dew_point)
        .withColumn("deviation", F.col("dew_point") - F.col("expected_dew_point"))
        .where(F.abs("deviation") > tolerance)
    )
