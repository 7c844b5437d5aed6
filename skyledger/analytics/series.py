"""Time-series analytics per coordinate."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import valid
from skyledger.operators.blocks import split_into_time_blocks, drop_lookback_rows
from skyledger.operators.smoothing import with_exponential_average
from skyledger.operators.spells import instant_to_interval, merge_intervals
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    OBSERVATION_KEY,
    PRECIPITATION,
    PRESSURE,
    SYMBOL_COLUMN,
    TEMPERATURE,
)
from skyledger.warehouse.readings import (
    lag_by_hours,
    build_hourly_series,
    readings,
    temperatures,
)


def compute_rolling_metrics(staged: DataFrame) -> DataFrame:
    """Compute trailing 24-hour metrics and the three-hour pressure change for each reading."""
    observations = readings(
        staged, valid(TEMPERATURE), valid(PRECIPITATION), valid(PRESSURE)
    )
    time_blocks, block_window = split_into_time_blocks(
        observations, COORDINATE_COLUMNS, "validdate", 8 * utc.WEEK, utc.DAY
    )
    rolling_window = block_window.rangeBetween(1 - utc.to_micros(utc.DAY), 0)
    three_hours_ago = block_window.rangeBetween(*[-3 * utc.to_micros(utc.HOUR)] * 2)
    metrics = {
        "temperatures": F.count("temperature").over(rolling_window),
        "mean_temperature": F.avg("temperature").over(rolling_window),
        "max_temperature": F.max("temperature").over(rolling_window),
        "total_precipitation": F.sum("precipitation").over(rolling_window),
        "pressure_change": F.col("pressure")
        - F.first("pressure").over(three_hours_ago),
    }
    return drop_lookback_rows(time_blocks.withColumns(metrics)).select(
        *OBSERVATION_KEY, *metrics
    )


def detect_anomalies(
    staged: DataFrame, threshold: float = 3.0, min_values: int = 14
) -> DataFrame:
    """Return temperatures whose absolute z-score per coordinate and hour exceeds `threshold`."""
    baseline_window = Window.partitionBy(*COORDINATE_COLUMNS, "hour_of_day")
    has_variance = F.min("temperature").over(baseline_window) < F.max(
        "temperature"
    ).over(baseline_window)
    baseline = {
        "baseline_mean": F.avg("temperature").over(baseline_window),
        "baseline_stddev": F.stddev_samp("temperature").over(baseline_window),
        "has_baseline": (F.count("*").over(baseline_window) >= min_values)
        & has_variance,
    }
    z_score = F.try_divide(
        F.col("temperature") - F.col("baseline_mean"), "baseline_stddev"
    )
    return (
        temperatures(staged)
        .withColumn("hour_of_day", utc.hour_of_day("validdate"))
        .withColumns(baseline)
        .withColumn("z_score", z_score)
        .where(F.col("has_baseline") & (F.abs("z_score") > threshold))
        .drop("hour_of_day", "has_baseline")
    )


def sessionize_precipitation(
    staged: DataFrame, max_gap: timedelta = 3 * utc.HOUR
) -> DataFrame:
    """Group wet readings into events, with their start, end, total and earliest peak."""
    peak = F.struct("precipitation", (-F.unix_micros("validdate")).alias("earliness"))
    wet_readings = readings(staged, valid(PRECIPITATION)).where("precipitation > 0")
    intervals = wet_readings.select(
        *COORDINATE_COLUMNS,
        *instant_to_interval(F.col("validdate")),
        F.lit(1).alias("wet_readings"),
        F.col("precipitation").alias("total_precipitation"),
        peak.alias("peak"),
    )
    sums = [F.sum(name).alias(name) for name in ("wet_readings", "total_precipitation")]
    return merge_intervals(
        intervals, COORDINATE_COLUMNS, max_gap, *sums, F.max("peak").alias("peak")
    ).select(
        *COORDINATE_COLUMNS,
        F.col("start").alias("event_start"),
        F.col("end").alias("event_end"),
        "wet_readings",
        "total_precipitation",
        F.col("peak.precipitation").alias("peak_precipitation"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_time"),
    )


def transitions(staged: DataFrame, weather_conditions: DataFrame) -> DataFrame:
    """Compute hour-to-hour transition counts and probabilities between weather conditions."""
    symbols, series_window = build_hourly_series(
        readings(staged, F.col(SYMBOL_COLUMN).alias("to_symbol"))
    )
    condition_lookup = weather_conditions.select("id", "condition_description").dropna()
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_condition"))
    return (
        symbols.withColumn("from_symbol", lag_by_hours("to_symbol", 1, series_window))
        .groupBy("from_symbol", "to_symbol")
        .count()
        .join(condition_lookup.toDF("from_symbol", "from_condition"), "from_symbol")
        .join(condition_lookup.toDF("to_symbol", "to_condition"), "to_symbol")
        .groupBy("from_condition", "to_condition")
        .agg(F.sum("count").alias("transitions"))
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def fill_hourly_gaps(staged: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Build a continuous hourly temperature series per coordinate, interpolating short gaps.

    Each observed hour generates the missing hours up to the next one, avoiding a calendar join.
    """
    hourly, series_window = build_hourly_series(
        temperatures(staged.where(utc.on_the_hour("validdate")))
    )
    step = F.col("step")
    gap_hours = F.col("span")
    start_value = F.col("temperature")
    is_observed = step == 0
    can_interpolate = gap_hours <= max_gap_hours
    deltas_to_next = {
        "span": F.coalesce(
            F.lead("hour").over(series_window) - F.col("hour"), F.lit(1)
        ),
        "rise": F.lead("temperature").over(series_window) - start_value,
    }
    temperature = F.when(is_observed, start_value).when(
        can_interpolate, start_value + F.col("rise") * step / gap_hours
    )
    origin = (
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return (
        hourly.withColumns(deltas_to_next)
        .withColumn("step", F.explode(F.sequence(F.lit(0), gap_hours - 1)))
        .select(
            *COORDINATE_COLUMNS,
            utc.slot_start(F.col("hour") + step, utc.HOUR).alias("validdate"),
            temperature.alias("temperature"),
            origin.alias("origin"),
        )
    )


def smooth_temperatures(
    staged: DataFrame, half_life: timedelta = 6 * utc.HOUR
) -> DataFrame:
    """Return each valid temperature with its time-decayed exponential moving average."""
    return with_exponential_average(
        temperatures(staged),
        "smoothed",
        "temperature",
        COORDINATE_COLUMNS,
        "validdate",
        half_life,
    )
