"""Aggregates per country.

Readings are aggregated per coordinate before the join to the location list, and grouping by country
always uses partial aggregation, so one dominant country does not cause task skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.daily import group_by_coordinate_day
from skyledger.functions.measures import valid
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    PRECIPITATION,
    SYMBOL_COLUMN,
    TEMPERATURE,
)
from skyledger.warehouse.readings import readings, with_country

_GRAINS = ("day", "month", "year", "country", "all")


def calendar_rollup(staged: DataFrame, location_parameters: DataFrame) -> DataFrame:
    """Roll up weather metrics by country, year, month and day, with subtotals and a grand total."""
    daily = group_by_coordinate_day(
        readings(staged, valid(TEMPERATURE), valid(PRECIPITATION))
    ).agg(
        F.count("*").alias("readings"),
        F.sum("temperature").alias("temperature_sum"),
        F.count("temperature").alias("temperatures"),
        F.count_if(F.col("precipitation") > 0).alias("wet"),
        F.count("precipitation").alias("gauged"),
    )
    date_parts = {
        "year": F.year("obs_date"),
        "month": F.month("obs_date"),
        "day": F.day("obs_date"),
    }
    metrics = {
        "readings": F.sum("readings"),
        "coordinates": F.count_distinct(*COORDINATE_COLUMNS),
        "mean_temperature": F.try_divide(
            F.sum("temperature_sum"), F.sum("temperatures")
        ),
        "wet_share": F.try_divide(F.sum("wet"), F.sum("gauged")),
    }
    grain = F.get(F.lit(list(_GRAINS)), F.bit_count(F.grouping_id()))
    return (
        with_country(daily, location_parameters)
        .withColumns(date_parts)
        .rollup("country", *date_parts)
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("grain", "country", *date_parts, *metrics)
    )


def condition_shares(
    staged: DataFrame, location_parameters: DataFrame, weather_conditions: DataFrame
) -> DataFrame:
    """Count each condition per country, split by day and night, with its share of the readings."""
    counts = (
        readings(staged, SYMBOL_COLUMN)
        .groupBy(*COORDINATE_COLUMNS, SYMBOL_COLUMN)
        .count()
    )
    time_of_day_aggs = [
        F.sum(
            F.when(F.col("time_of_day") == time_of_day, F.col("count")).otherwise(0)
        ).alias(name)
        for time_of_day, name in (("Day", "day_readings"), ("Night", "night_readings"))
    ]
    country_total = F.sum("readings").over(Window.partitionBy("country"))
    return (
        with_country(counts, location_parameters)
        .groupBy("country", SYMBOL_COLUMN)
        .agg(F.sum("count").alias("count"))
        .join(
            weather_conditions.withColumnRenamed("id", SYMBOL_COLUMN),
            SYMBOL_COLUMN,
            "left",
        )
        .groupBy("country", "condition_description")
        .agg(F.sum("count").alias("readings"), *time_of_day_aggs)
        .withColumn("share", F.col("readings") / country_total)
    )
