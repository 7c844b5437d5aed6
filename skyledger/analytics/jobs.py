"""Analytics jobs that run on a directory of input tables.

A reading is the most recently loaded row for a coordinate and timestamp. A value is valid only if
it is in its measure's expected unit and plausible range; see `schemas.MEASURES`.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    clusters,
    consensus,
    daily,
    neighbours,
    regional,
    series,
    sketches,
)
from skyledger.sources.inputs import Inputs
from skyledger.warehouse.layout import Warehouse


def daily_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings per coordinate and UTC day.

    Returns min, max and mean temperature, total precipitation, peak wind and the most frequent
    symbol. Ties go to the smallest symbol.
    """
    return daily.summarize_days(Inputs(spark, data_dir)["weather_raw"])


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily summary, then refresh only the days affected by pending loads.

    Returns one row per affected coordinate and day, with its reading count, max temperature and
    precipitation before and after. The refreshed summary matches a full rebuild.
    """
    inputs = Inputs(spark, data_dir)
    table = daily.totals_table(Warehouse.temporary(spark))
    daily.store_totals(table, inputs["weather_raw"])
    return daily.refresh_totals(table, inputs["weather_raw"], inputs["weather_pending"])


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days from daily means, with an 18-degree base.

    Returns one row per coordinate and day with at least 18 hourly temperatures, with running totals
    that never reset.
    """
    return daily.compute_degree_days(Inputs(spark, data_dir)["weather_raw"])


def daily_extreme_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three warmest and three coldest listed locations per country and day.

    Each row includes the extreme temperature and the first time it was reached. Ties go to the
    smaller location id.
    """
    inputs = Inputs(spark, data_dir)
    return daily.rank_extreme_locations(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def country_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weather metrics per country by day, month and year, with all subtotals.

    Returns reading count, distinct coordinates, mean temperature and the share of wet readings.
    `grain` distinguishes subtotals from the null country of unlisted coordinates.
    """
    inputs = Inputs(spark, data_dir)
    return regional.calendar_rollup(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weather condition per country, split by day and night.

    `share` is the condition's fraction of the country's readings. Missing and unknown symbols are
    grouped under a null condition, so shares sum to 1.
    """
    inputs = Inputs(spark, data_dir)
    return regional.condition_shares(
        inputs["weather_raw"],
        inputs["location_parameters"],
        inputs["weather_conditions"],
    )


def rolling_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour metrics for each reading.

    Returns mean and max temperature, total precipitation and the three-hour pressure change.
    The window is time-based, so gaps in the data do not extend it.
    """
    return series.compute_rolling_metrics(Inputs(spark, data_dir)["weather_raw"])


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than three standard deviations from the baseline mean.

    The baseline is computed per coordinate and hour of day, so an ordinary cold night is not
    flagged. It requires at least 14 values and nonzero variance.
    """
    return series.detect_anomalies(Inputs(spark, data_dir)["weather_raw"])


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coordinate's wet readings into events, allowing gaps of up to three hours.

    Returns one row per event, with its start, end, total precipitation and earliest peak.
    """
    return series.sessionize_precipitation(Inputs(spark, data_dir)["weather_raw"])


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hour-to-hour transitions between weather conditions, as a Markov chain.

    Day and night symbols with the same description count as one condition. Each condition's
    outgoing probabilities sum to 1.
    """
    inputs = Inputs(spark, data_dir)
    return series.transitions(inputs["weather_raw"], inputs["weather_conditions"])


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each coordinate's hourly temperatures between its first and last reading.

    Gaps between values at most six hours apart are interpolated; longer gaps stay null.
    `origin` marks each row as observed, interpolated or missing.
    """
    return series.fill_hourly_gaps(Inputs(spark, data_dir)["weather_raw"])


def temperature_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a six-hour half-life to each coordinate's temperatures.

    Weights decay by elapsed time rather than row count, so a value from before a long gap has
    little influence. Later readings never affect earlier ones.
    """
    return series.smooth_temperatures(Inputs(spark, data_dir)["weather_raw"])


def unlisted_coordinate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a listed location for each stored coordinate missing from the location list.

    Correcting a coordinate in the list orphans the fact rows at the old one. The nearest location
    within 100 km is the most likely match.
    """
    inputs = Inputs(spark, data_dir)
    return neighbours.match_unlisted(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperatures more than eight degrees from the median of their neighbours.

    Neighbours are the other coordinates within 25 km with a reading at the same timestamp. At least
    three are required.
    """
    return consensus.find_spatial_outliers(Inputs(spark, data_dir)["weather_raw"])


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the temperatures of coordinates within 25 km of each other.

    Returns one row per pair with at least 48 shared timestamps. If a pair has a high correlation
    and a small difference, one of the two could be dropped from the location list.
    """
    return neighbours.compute_correlations(Inputs(spark, data_dir)["weather_raw"])


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures onto a quarter-degree grid.

    Each node averages the coordinates within 30 km, weighted by inverse squared distance. Nodes
    with no coordinates in range are omitted.
    """
    return neighbours.interpolate_grid(Inputs(spark, data_dir)["weather_raw"])


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed locations into connected components, linking those at most 2 km apart.

    A cluster is effectively one location and only needs to be fetched once. Returns one row per
    location, with its cluster's smallest id and size.
    """
    return clusters.cluster_locations(Inputs(spark, data_dir)["location_parameters"])


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precipitation systems across space and time.

    Wet readings are connected if they are within 25 km at the same time, or an hour apart at the
    same coordinate. Returns one row per system, with its origin, end, extent and total.
    """
    return clusters.precipitation_systems(Inputs(spark, data_dir)["weather_raw"])


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of temperature and wind speed per country.

    These are useful as alert thresholds, and a sketch avoids sorting the full history. The rank
    error is at most 0.05 percent.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_country_quantiles(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct coordinates and observations loaded.

    A small sketch is stored per load date. Weekly and overall estimates merge those sketches, so a
    reloaded key counts once and no rows are rescanned.
    """
    table = sketches.coverage_table(Warehouse.temporary(spark))
    table.upsert(
        sketches.build_coverage_sketches(Inputs(spark, data_dir)["weather_raw"])
    )
    return sketches.estimate_coverage(table.read())


def approx_hot_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that account for about 2 percent or more of a day's staged rows.

    Such a hot key indicates a coordinate listed many times, typically as a geocoder's fallback.
    Counts are estimated to within 0.1 percent of the day's rows.
    """
    return sketches.find_hot_coordinates(Inputs(spark, data_dir)["weather_raw"])
