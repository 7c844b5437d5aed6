"""Completeness and freshness checks for the active locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.keys import fingerprint
from skyledger.functions.measures import MISSING_VALUE_SENTINEL
from skyledger.operators.running import with_exclusive_running_max
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    OBSERVATION_KEY,
    UNIT_COLUMNS,
    VALUE_COLUMNS,
)
from skyledger.session import materialize
from skyledger.warehouse.readings import (
    active,
    get_hourly_readings,
    drop_null_keys,
    places,
)

_HOURS_PER_BLOCK = 10_000


def get_location_high_water_marks(
    staged_df: DataFrame, location_parameters: DataFrame
) -> DataFrame:
    """Return each active coordinate's high-water mark and its lag behind the global one."""
    location_stats_df = materialize(
        staged_df.select(*COORDINATE_COLUMNS, "validdate")
        .distinct()
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.count("validdate").alias("stored_times"),
            F.min("validdate").alias("first_time"),
            F.max("validdate").alias("mark"),
        )
    )
    return (
        places(active(location_parameters))
        .select(*COORDINATE_COLUMNS, "listings")
        .join(location_stats_df, list(COORDINATE_COLUMNS), "left")
        .fillna({"stored_times": 0})
        .withColumn("global_mark", location_stats_df.agg(F.max("mark")).scalar())
        .withColumn(
            "hours_behind", F.floor(utc.elapsed("mark", "global_mark", utc.HOUR))
        )
    )


def find_hourly_gaps(staged_df: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Return each maximal range of missing hours per active coordinate in the loaded period."""
    hours_df = _get_loaded_hours(staged_df)
    bounds = hours_df.agg(F.min("hour"), F.max("hour")).first()
    first_hour, last_hour = (F.lit(hour).cast("bigint") for hour in bounds)
    coordinates_df = places(active(location_parameters)).select(*COORDINATE_COLUMNS)
    # A sentinel hour just past the period closes trailing gaps and covers never-loaded coordinates.
    padded_df = hours_df.unionByName(
        coordinates_df.withColumn("hour", last_hour + 1)
    ).distinct()

    start, end = F.col("start"), F.col("hour") - 1
    expected_hour = (
        F.lag("hour").over(Window.partitionBy(*COORDINATE_COLUMNS).orderBy("hour")) + 1
    )
    gap_kind = (
        F.when((start == first_hour) & (end == last_hour), "never_loaded")
        .when(start == first_hour, "leading")
        .when(end == last_hour, "trailing")
        .otherwise("inner")
    )
    return (
        padded_df.withColumn("start", F.coalesce(expected_hour, first_hour))
        .where(start <= end)
        .join(coordinates_df, list(COORDINATE_COLUMNS))
        .select(
            *COORDINATE_COLUMNS,
            utc.slot_start(start, utc.HOUR).alias("gap_start"),
            utc.slot_start(end, utc.HOUR).alias("gap_end"),
            (end - start + 1).alias("hours"),
            gap_kind.alias("kind"),
        )
    )


def find_outages(
    staged_df: DataFrame, location_parameters: DataFrame, min_coverage: float = 0.5
) -> DataFrame:
    """Return each range of hours in which coverage of active coordinates is below `min_coverage`.

    The bounds are formatted for use as an explicit load window. The search covers the first through
    the last hour loaded for any active coordinate.
    """
    coordinates_df = places(active(location_parameters)).select(*COORDINATE_COLUMNS)
    coordinate_count = coordinates_df.count()
    hour = F.col("hour")
    present_count = F.col("count")
    covered_hour = F.when(present_count >= coordinate_count * min_coverage, hour)
    hourly_counts_df = materialize(
        _get_loaded_hours(staged_df)
        .distinct()
        .join(coordinates_df, list(COORDINATE_COLUMNS))
        .groupBy("hour")
        .count()
        .withColumns(
            {"covered": covered_hour, "block": F.floor(hour / _HOURS_PER_BLOCK)}
        )
    )
    start, end = F.col("start"), F.col("end")

    def format_bound(bound: Column) -> Column:
        return utc.to_timestamp_ntz(utc.slot_start(bound, utc.HOUR)).cast("string")

    # Each group holds the low-coverage hours after a covered hour, plus the next covered hour.
    return (
        with_exclusive_running_max(
            hourly_counts_df, "last_covered", "covered", ["hour"]
        )
        .groupBy("last_covered")
        .agg(
            F.coalesce(F.col("last_covered") + 1, F.min(hour)).alias("start"),
            F.coalesce(F.max("covered") - 1, F.max(hour)).alias("end"),
            F.sum(F.when(F.isnull("covered"), present_count).otherwise(0)).alias(
                "present"
            ),
        )
        .where(start <= end)
        .select(
            format_bound(start).alias("start_datetime_utc"),
            format_bound(end).alias("end_datetime_utc"),
            (end - start + 1).alias("hours"),
            ((end - start + 1) * coordinate_count - F.col("present")).alias(
                "missing_observations"
            ),
        )
    )


def compute_freshness(staged_df: DataFrame, sla_hours: float = 12.0) -> DataFrame:
    """Return first-load latency metrics and the last revision time for each UTC day.

    A revision is a load that added an observation or changed a value or unit. Unchanged reloads are
    ignored.
    """
    latency_hours = utc.elapsed(
        "validdate", utc.to_instant(F.col("first_load")), utc.HOUR
    )
    load_bounds = (
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last"),
    )
    previous_hash = F.lag("content").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("load_timestamp")
    )
    return (
        drop_null_keys(staged_df)
        .groupBy(*OBSERVATION_KEY, "load_timestamp")
        .agg(F.max(fingerprint(*VALUE_COLUMNS, *UNIT_COLUMNS)).alias("content"))
        .withColumn("previous", previous_hash)
        .where("content is distinct from previous")
        .groupBy(*OBSERVATION_KEY)
        .agg(*load_bounds)
        .withColumn("wait", latency_hours)
        .groupBy(utc.date_of("validdate").alias("obs_date"))
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("wait") > sla_hours).alias("overdue"),
            F.avg("wait").alias("mean_wait_hours"),
            F.max("wait").alias("max_wait_hours"),
            F.max("last").alias("settled_at"),
        )
    )


def compute_completeness(
    staged_df: DataFrame, location_parameters: DataFrame
) -> DataFrame:
    """Count the `expected`, `present` and `complete` hourly observations per country and day.

    Includes days on which a country has no data.
    """
    has_value = [
        F.coalesce(F.col(name) != MISSING_VALUE_SENTINEL, F.lit(False))
        for name in VALUE_COLUMNS
    ]
    locations_df = places(active(location_parameters)).select(
        *COORDINATE_COLUMNS, "country", "listings"
    )
    counts_df = materialize(
        get_hourly_readings(staged_df, F.least(*has_value).alias("whole"))
        .groupBy(*COORDINATE_COLUMNS, utc.date_of("validdate").alias("obs_date"))
        .agg(F.count("*").alias("present"), F.count_if("whole").alias("complete"))
        .join(locations_df, list(COORDINATE_COLUMNS), "left")
        .groupBy("country", "obs_date", F.isnotnull("listings").alias("is_active"))
        .agg(F.sum("present").alias("present"), F.sum("complete").alias("complete"))
    )
    date_range = counts_df.agg(
        F.sequence(F.min("obs_date"), F.max("obs_date"))
    ).scalar()
    expected_df = (
        locations_df.groupBy("country")
        .agg((F.count("*") * 24).alias("expected"))
        .withColumn("days", date_range)
        .select("country", F.explode("days").alias("obs_date"), "expected")
    )
    return (
        expected_df.unionByName(counts_df.where("is_active"), allowMissingColumns=True)
        .groupBy("country", "obs_date")
        .agg(
            *(
                F.zeroifnull(F.sum(c)).alias(c)
                for c in ("expected", "present", "complete")
            )
        )
        .withColumn("coverage", F.col("present") / F.col("expected"))
    )


def _get_loaded_hours(staged_df: DataFrame) -> DataFrame:
    """Return the coordinate and `hour` index of each on-the-hour staged row, keeping duplicates."""
    hourly_df = drop_null_keys(staged_df).where(utc.on_the_hour("validdate"))
    return hourly_df.select(
        *COORDINATE_COLUMNS, utc.slot("validdate", utc.HOUR).alias("hour")
    )
