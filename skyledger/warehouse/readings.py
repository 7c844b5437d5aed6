"""Base views over staged rows and the location seed table, shared by checks and analyses."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import valid
from skyledger.operators.merge import get_latest_per_key_sorted
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
    deduplicate_hot_keys,
)
from skyledger.schemas import COORDINATE_COLUMNS, OBSERVATION_KEY, TEMPERATURE


def drop_null_keys(staged_df: DataFrame) -> DataFrame:
    """Drop staged rows with a null coordinate or observation timestamp."""
    return staged_df.where(
        "lat is not null and lon is not null and validdate is not null"
    )


def repartition_by_location(staged_df: DataFrame) -> DataFrame:
    """Repartition staged rows by coordinate and add a task ID. Exact duplicates may be dropped."""
    row_count = staged_df.count()
    deduplicated_df = deduplicate_hot_keys(staged_df, row_count, COORDINATE_COLUMNS)
    return repartition_with_task_id(
        deduplicated_df,
        estimate_task_count(staged_df.sparkSession, row_count),
        *COORDINATE_COLUMNS
    )


def readings(staged_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the key and given columns for the most recently loaded version of each observation.

    The columns are computed before deduplication, so only a few numbers are shuffled instead of
    raw values and unit strings. The latest version is used even if its value is null.
    """
    versions_df = drop_null_keys(staged_df).select(
        *OBSERVATION_KEY, "load_timestamp", *columns
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    versions_df = repartition_by_location(
        versions_df.withColumns(
            {name: F.col(name) + 0.0 for name in COORDINATE_COLUMNS}
        )
    )
    latest_df = get_latest_per_key_sorted(
        versions_df, [*OBSERVATION_KEY, TASK_COLUMN], "load_timestamp"
    )
    return latest_df.drop("load_timestamp", TASK_COLUMN)


def get_hourly_readings(staged_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return on-the-hour `readings`: at most 8,784 per coordinate per year, even for a hot key."""
    return readings(staged_df.where(utc.on_the_hour("validdate")), *columns)


def temperatures(staged_df: DataFrame) -> DataFrame:
    """Return the `readings` that have a valid `temperature`."""
    return readings(staged_df, valid(TEMPERATURE)).where("temperature is not null")


def build_hourly_series(observations_df: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the readings with `phase` and `hour` columns, and a window over each hourly series.

    The window is partitioned by coordinate and `phase` (offset past the hour) and ordered by `hour`.
    Off-the-hour readings form separate series, so a series has at most one row per hour.
    """
    series_df = observations_df.withColumns(
        {
            "phase": utc.micros_past_hour("validdate"),
            "hour": utc.slot("validdate", utc.HOUR),
        }
    )
    return series_df, Window.partitionBy(*COORDINATE_COLUMNS, "phase").orderBy("hour")


def lag_by_hours(column: str, hours: int, window: WindowSpec) -> Column:
    """Return the value exactly `hours` earlier in an hourly series, or null if there is none."""
    return F.first(column).over(window.rangeBetween(-hours, -hours))


def active(seed_df: DataFrame) -> DataFrame:
    """Filter a seed table to its active rows."""
    return seed_df.where(F.col("active") == "Yes")


def get_geocoded_locations(location_parameters_df: DataFrame) -> DataFrame:
    """Return the locations with non-null coordinates, renamed to `lat` and `lon`."""
    renamed_df = location_parameters_df.withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon"}
    )
    return renamed_df.where("lat is not null and lon is not null")


def places(location_parameters_df: DataFrame) -> DataFrame:
    """Deduplicate locations to one row per coordinate, so joins to observations never fan out.

    `location_id`, `city` and `country` come from the row with the lowest ID. `listings` counts all
    rows at the coordinate.
    """
    return (
        get_geocoded_locations(location_parameters_df)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.min("id").alias("location_id"),
            F.min_by("city", "id").alias("city"),
            F.min_by("country", "id").alias("country"),
            F.count("*").alias("listings"),
        )
    )


def with_country(df: DataFrame, location_parameters_df: DataFrame) -> DataFrame:
    """Add each coordinate's `country`, or null if it is not in the location seed table."""
    countries_df = places(location_parameters_df).select(*COORDINATE_COLUMNS, "country")
    return df.join(countries_df, list(COORDINATE_COLUMNS), "left")
