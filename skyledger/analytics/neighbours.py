"""Spatial comparisons between nearby coordinates. Out-of-range coordinates are excluded."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.daily import group_by_coordinate_day
from skyledger.functions import geo, utc
from skyledger.operators import proximity
from skyledger.schemas import COORDINATE_COLUMNS
from skyledger.session import materialize, spread
from skyledger.warehouse.readings import places, temperatures

_MILLIMETRE_KM = 1e-6


def match_unlisted(
    staged: DataFrame, location_parameters: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Return each unlisted coordinate with its nearest listed location within `radius_km`, if any.

    Distances within a millimetre of the minimum are treated as ties, and the smallest id wins.
    """
    coordinate_cols = list(COORDINATE_COLUMNS)
    listed = materialize(places(location_parameters).where(geo.on_globe()))
    unlisted = materialize(
        staged.where(geo.on_globe())
        .groupBy(coordinate_cols)
        .agg(F.count_distinct("validdate").alias("stored_times"))
        .join(listed, coordinate_cols, "left_anti")
    )
    sites = listed.withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})
    tiebreak_aggs = [
        F.min_by(name, "location_id").alias(name) for name in ("city", "distance_km")
    ]
    nearest = (
        proximity.nearest_sites(unlisted, listed, radius_km, _MILLIMETRE_KM)
        .join(sites, ["site_lat", "site_lon"])
        .groupBy(coordinate_cols)
        .agg(F.min("location_id").alias("location_id"), *tiebreak_aggs)
    )
    return unlisted.join(nearest, coordinate_cols, "left")


def compute_correlations(
    staged: DataFrame, radius_km: float = 25.0, min_shared_times: int = 48
) -> DataFrame:
    """Compute the temperature correlation of each nearby coordinate pair over shared timestamps.

    Pairs are built once from the distinct coordinates, then joined to daily temperature arrays, so
    the shuffle moves one row per pair and day rather than per hour.
    """
    daily_arrays = materialize(
        _collect_daily_arrays(temperatures(staged.where(geo.on_globe())))
    )
    pairs = proximity.neighbour_pairs(
        daily_arrays.select(*COORDINATE_COLUMNS).distinct(), radius_km
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    # Force a sort-merge join: the arrays compress so well that they look small enough to broadcast.
    daily_arrays = daily_arrays.hint("merge")
    a, b = (
        daily_arrays.toDF(f"lat_{side}", f"lon_{side}", "day", "phase", side)
        for side in "ab"
    )
    return (
        spread(pairs, "lat_a", "lon_a")
        .join(a, ["lat_a", "lon_a"])
        .join(b, ["lat_b", "lon_b", "day", "phase"])
        .select(*pairs.columns, F.inline(F.arrays_zip("a", "b")))
        .where("a is not null and b is not null")
        .groupBy(pairs.columns)
        .agg(
            F.count("*").alias("shared_times"),
            F.when(has_variance, pearson).alias("correlation"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_difference"),
        )
        .where(F.col("shared_times") >= min_shared_times)
    )


def interpolate_grid(
    staged: DataFrame, step: float = 0.25, radius_km: float = 30.0
) -> DataFrame:
    """Interpolate daily mean temperatures onto a regular grid by inverse squared distance.

    Each coordinate is exploded to the nodes in its radius, so no full grid is built or joined.
    """
    daily = group_by_coordinate_day(temperatures(staged.where(geo.on_globe())))
    weight = F.pow(F.greatest("distance_km", F.lit(1.0)), -2)
    return (
        _explode_grid_nodes(
            daily.agg(F.avg("temperature").alias("mean")), step, radius_km
        )
        .groupBy("node_lat", "node_lon", "obs_date")
        .agg(
            F.count("*").alias("sources"),
            (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("temperature"),
        )
    )


def _collect_daily_arrays(observations: DataFrame) -> DataFrame:
    """Collect 24 hourly temperatures per coordinate, `day` and `phase` (offset past the hour)."""
    group_keys = [*COORDINATE_COLUMNS, "day", "phase"]
    time_cols = {
        "day": utc.slot("validdate", utc.DAY),
        "hour": utc.hour_of_day("validdate"),
        "phase": utc.micros_past_hour("validdate"),
    }
    hourly_aggs = [
        F.expr(f"max(if(hour = {hour}, temperature, null))") for hour in range(24)
    ]
    # Repartition first: a group has at most 24 rows, cheaper to shuffle than 24 partial aggregates.
    grouped = (
        observations.withColumns(time_cols).repartition(*group_keys).groupBy(group_keys)
    )
    return grouped.agg(F.array(*hourly_aggs).alias("temperatures"))


def _explode_grid_nodes(points: DataFrame, step: float, radius_km: float) -> DataFrame:
    angular_radius = radius_km / geo.EARTH_RADIUS_KM * (1 + 1e-9)
    num_columns = round(360 / step)
    last_row = math.ceil(90 / step) - 1

    def get_index_bounds(centre: str, degrees: Column | float) -> tuple[Column, Column]:
        return F.ceil((F.col(centre) - degrees) / step), F.floor(
            (F.col(centre) + degrees) / step
        )

    def explode_range(first: Column, last: Column) -> Column:
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    # A circle that contains a pole spans all longitudes.
    sin_delta_lon = math.sin(angular_radius) / F.cos(F.radians("lat"))
    south, north = get_index_bounds("lat", math.degrees(angular_radius))
    south = F.greatest(south, F.lit(-last_row))
    north = F.least(north, F.lit(last_row))
    west, east = get_index_bounds(
        "lon",
        F.when(sin_delta_lon < 1, F.degrees(F.asin(sin_delta_lon))).otherwise(180.0),
    )
    wrapped_index = (
        F.pmod(F.col("column") + num_columns // 2, F.lit(num_columns))
        - num_columns // 2
    )
    return (
        points.withColumn(
            "column", explode_range(west, F.least(east, west + num_columns - 1))
        )
        .withColumn("row", explode_range(south, north))
        .withColumns(
            {"node_lat": F.col("row") * step, "node_lon": wrapped_index * step}
        )
        .withColumn(
            "distance_km", geo.distance_km("lat", "lon", "node_lat", "node_lon")
        )
        .where(F.col("distance_km") <= radius_km)
    )
