"""Jobs that fit models to the observations in a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import conditions, cycles, forecasts, patterns, unusual, zones
from skyledger.sources.inputs import Inputs
from skyledger.warehouse.layout import Warehouse

# Models are trained on data before this time and evaluated on data after it.
TRAINING_CUTOFF = datetime(2025, 1, 27, tzinfo=UTC)


def temperature_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each coordinate's temperatures into an intercept, a trend and a daily cycle.

    Runs one least-squares fit per coordinate with at least 72 hourly values covering every hour of
    the day. `trend` is in degrees per day, and `rmse` is the root mean square of the residuals.
    """
    return cycles.fit_cycles(Inputs(spark, data_dir)["weather_raw"])


def temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five leading spatiotemporal temperature patterns.

    Returns each pattern's singular value and explained variance ratio. Its weights per coordinate
    and per hour are written to the marts.
    """
    staged = Inputs(spark, data_dir)["weather_raw"]
    return patterns.extract_patterns(Warehouse.temporary(spark), staged)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coordinates into six zones by temperature, humidity and precipitation.

    Returns one row per coordinate with at least 48 values of each measure. Zones are numbered from
    coldest to warmest and are deterministic across runs.
    """
    return zones.with_zones(
        zones.build_climate_features(Inputs(spark, data_dir)["weather_raw"])
    )


def condition_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the weather condition from the measures where the symbol is unusable.

    Returns the unlabelled readings plus all readings from `cutoff` on, whose labels can be used to
    evaluate model accuracy.
    """
    inputs = Inputs(spark, data_dir)
    return conditions.classify(
        inputs["weather_raw"], inputs["weather_conditions"], cutoff
    )


def temperature_forecast_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Backtest six-hour-ahead temperature forecasts against the actual values.

    The model is trained on data before `cutoff`. Each test row includes a persistence (no-change)
    `baseline` to benchmark the forecast against.
    """
    return forecasts.forecast_temperature(
        Inputs(spark, data_dir)["weather_raw"], cutoff
    )


def rain_probability(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast precipitation probability three hours ahead, alongside the observed outcome.

    A logistic regression is trained on data before `cutoff`, using precipitation, cloud cover,
    humidity, pressure and recent changes as features.
    """
    return forecasts.forecast_rain(Inputs(spark, data_dir)["weather_raw"], cutoff)


def unusual_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading, relative to its location.

    Typical weather scores about 1. Scores above 3 set `needs_review`, and `leading_measure` names
    the measure that contributes most.
    """
    return unusual.score_observations(Inputs(spark, data_dir)["weather_raw"])
