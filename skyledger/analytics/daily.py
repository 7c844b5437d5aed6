"""Aggregates per coordinate and UTC day."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import valid
from skyledger.operators.merge import upsert
from skyledger.schemas import (
    BIGINT,
    COORDINATE_COLUMNS,
    DATE,
    DOUBLE,
    OBSERVATION_KEY,
    PRECIPITATION,
    SYMBOL_COLUMN,
    TEMPERATURE,
    WIND_SPEED,
    build_schema,
)
from skyledger.session import materialize
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import (
    get_hourly_readings,
    drop_null_keys,
    places,
    readings,
    temperatures,
)
from skyledger.warehouse.table import Table

COORDINATE_DAY = (*COORDINATE_COLUMNS, "obs_date")

_TOTALS_COLUMNS = dict(readings=BIGINT, max_temperature=DOUBLE, precipitation=DOUBLE)


def group_by_coordinate_day(observations: DataFrame) -> GroupedData:
    return observations.groupBy(
        *COORDINATE_COLUMNS, utc.date_of("validdate").alias("obs_date")
    )


def summarize_days(staged: DataFrame) -> DataFrame:
    """Compute daily temperature statistics, precipitation, peak wind and most frequent symbol.

    Pre-aggregating by symbol keeps the largest stage a plain hash aggregate, whereas `mode` would
    build and serialize a map for every coordinate and day.
    """
    observations = readings(
        staged,
        valid(TEMPERATURE),
        valid(PRECIPITATION),
        valid(WIND_SPEED),
        SYMBOL_COLUMN,
    )
    day = utc.date_of("validdate").alias("obs_date")
    per_symbol = observations.groupBy(*COORDINATE_COLUMNS, day, SYMBOL_COLUMN).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("coldest"),
        F.max("temperature").alias("warmest"),
        F.sum("temperature").alias("degrees"),
        F.count("temperature").alias("temperatures"),
        F.sum("precipitation").alias("precipitation"),
        F.max("wind_speed").alias("wind_speed"),
    )
    most_frequent_first = F.when(
        F.isnotnull(SYMBOL_COLUMN), F.struct(-F.col("readings"), SYMBOL_COLUMN)
    )
    return per_symbol.groupBy(*COORDINATE_DAY).agg(
        F.sum("readings").alias("readings"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        F.try_divide(F.sum("degrees"), F.sum("temperatures")).alias("mean_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min_by(SYMBOL_COLUMN, most_frequent_first).alias("prevailing_symbol"),
    )


def totals_table(warehouse: Warehouse) -> Table:
    """Return the daily summary table: reading count, max temperature and total precipitation."""
    schema = build_schema(lat=DOUBLE, lon=DOUBLE, obs_date=DATE, **_TOTALS_COLUMNS)
    return warehouse.table("marts/daily_summary", schema, COORDINATE_DAY, "obs_date")


def store_totals(table: Table, staged: DataFrame) -> None:
    table.replace(table.clustered(_totals(_select_readings_for_totals(staged))))


def refresh_totals(table: Table, staged: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply `delta` to the summary of `staged` and return old and new metrics side by side.

    A revision can lower a maximum, so the aggregates cannot be adjusted in place. The affected
    coordinate-days are recomputed instead, and no other day is read or rewritten.
    """
    join_keys = list(COORDINATE_DAY)
    affected_keys = group_by_coordinate_day(drop_null_keys(delta)).count()
    days = table.days_of(affected_keys)
    existing = _select_readings_for_totals(
        staged.where(utc.is_on_dates("validdate", days))
    )
    merged = upsert(existing, _select_readings_for_totals(delta), OBSERVATION_KEY)
    old = table.read(days)
    new = materialize(_totals(merged).join(affected_keys, join_keys, "left_semi"))
    table.upsert(new, days)
    metrics = [
        f"{side}.{name} as {side}_{name}"
        for name in _TOTALS_COLUMNS
        for side in ("old", "new")
    ]
    comparison = new.alias("new").join(old.alias("old"), join_keys, "left")
    return comparison.selectExpr(*join_keys, *metrics).fillna({"old_readings": 0})


def compute_degree_days(
    staged: DataFrame, base: float = 18.0, min_hours: int = 18
) -> DataFrame:
    """Compute daily and cumulative heating and cooling degree days for days with enough hours."""
    mean = F.col("mean_temperature")
    cumulative_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy("obs_date")
    base_diffs = {"heating": base - mean, "cooling": mean - base}
    return (
        group_by_coordinate_day(get_hourly_readings(staged, valid(TEMPERATURE)))
        .agg(
            F.avg("temperature").alias("mean_temperature"),
            F.count("temperature").alias("hours"),
        )
        .where(F.col("hours") >= min_hours)
        .drop("hours")
        .withColumns(
            {name: F.greatest(diff, F.lit(0.0)) for name, diff in base_diffs.items()}
        )
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(cumulative_window)
                for name in base_diffs
            }
        )
    )


def rank_extreme_locations(
    staged: DataFrame, location_parameters: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the warmest and coldest listed locations per country and day; the smaller id wins ties.

    Spark keeps only `top_n` rows per partition before the ranking shuffle, so a country with most
    of the locations does not cause skew.
    """
    # Sign the score so that the most extreme temperature sorts first for both kinds.
    signs = {"warmest": -1, "coldest": 1}
    extremes = [
        F.min(
            F.struct(
                (F.col("temperature") * sign).alias("score"),
                F.col("validdate").alias("reached_at"),
                "temperature",
                F.lit(kind).alias("kind"),
            )
        )
        for kind, sign in signs.items()
    ]
    rank_window = Window.partitionBy("country", "obs_date", "kind").orderBy(
        "score", "location_id"
    )
    output_cols = ("place", "location_id", "city", "temperature", "reached_at")
    return (
        group_by_coordinate_day(temperatures(staged))
        .agg(F.array(*extremes).alias("extremes"))
        .join(places(location_parameters), list(COORDINATE_COLUMNS))
        .select("country", "obs_date", "location_id", "city", F.inline("extremes"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("country", "obs_date", "kind", *output_cols)
    )


def _select_readings_for_totals(staged: DataFrame) -> DataFrame:
    return readings(staged, valid(TEMPERATURE), valid(PRECIPITATION))


def _totals(observations: DataFrame) -> DataFrame:
    return group_by_coordinate_day(observations).agg(
        F.count("*").alias("readings"),
        F.max("temperature").alias("max_temperature"),
        F.sum("precipitation").alias("precipitation"),
    )
