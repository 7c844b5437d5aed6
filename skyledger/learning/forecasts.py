"""Short-range forecasts, trained before a cutoff and tested after it.

To avoid leakage, features only use readings at least one forecast horizon older than the target.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import cleaned, valid
from skyledger.schemas import (
    CLOUD_COVER,
    COORDINATE_COLUMNS,
    HUMIDITY,
    OBSERVATION_KEY,
    PRECIPITATION,
    PRESSURE,
)
from skyledger.session import materialize
from skyledger.warehouse.readings import (
    lag_by_hours,
    build_hourly_series,
    readings,
    temperatures,
)

TEMPERATURE_HORIZON_HOURS = 6
RAIN_HORIZON_HOURS = 3

# Maximum temperature change over six hours and one hour. Larger changes count as sensor spikes.
_MAX_PLAUSIBLE_CHANGE = 15.0
_MAX_PLAUSIBLE_STEP = 8.0
_STANDARD_PRESSURE_HPA = 1013.25


def forecast_temperature(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `actual`, `baseline` (six hours earlier) and `predicted` temperatures.

    A linear regression predicts the change from the baseline. Its features are the location's mean
    change at that hour of day and the deviations from that mean yesterday and in recent hours.
    Baselines that look like sensor spikes are corrected first.
    """
    examples_df = materialize(_build_temperature_examples(staged, cutoff))
    train_df, test_df = _split(examples_df, cutoff, TEMPERATURE_HORIZON_HOURS)
    train_df = train_df.withColumn("label", F.col("actual") - F.col("anchor"))
    train_df = train_df.where(F.abs("label") <= _MAX_PLAUSIBLE_CHANGE)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        test_df = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(test_df)
        )
    predicted = F.col("anchor") + F.col("prediction")
    return test_df.select(
        *OBSERVATION_KEY, "actual", "baseline", predicted.alias("predicted")
    )


def forecast_rain(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each reading's `wet` flag and the rain `probability` forecast three hours earlier."""
    examples_df = materialize(_build_rain_examples(staged))
    train_df, test_df = _split(examples_df, cutoff, RAIN_HORIZON_HOURS)
    train_df = train_df.withColumn("label", F.col("wet").cast("double"))
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return test_df.select(
            *OBSERVATION_KEY, "wet", F.lit(base_rate).alias("probability")
        )
    model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(train_df)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(test_df).select(*OBSERVATION_KEY, "wet", probability)


def _build_temperature_examples(staged: DataFrame, cutoff: datetime) -> DataFrame:
    horizon = TEMPERATURE_HORIZON_HOURS
    actuals_df = temperatures(staged).withColumnRenamed("temperature", "actual")
    hourly_df, window = build_hourly_series(actuals_df)
    prior_days_window = (
        Window.partitionBy(*COORDINATE_COLUMNS, "phase", utc.hour_of_day("validdate"))
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change = F.col("actual") - F.col("baseline")
    train_change = F.when(F.col("validdate") < utc.literal(cutoff), F.col("change"))
    # If the baseline spikes after two consistent hourly readings, use the later of those instead.
    is_spike = (F.abs(F.col("baseline") - F.col("before")) > _MAX_PLAUSIBLE_STEP) & (
        F.abs(F.col("before") - F.col("twice_before")) <= _MAX_PLAUSIBLE_STEP
    )
    lags = {"baseline": horizon, "before": horizon + 1, "twice_before": horizon + 2}
    residuals = [
        lag_by_hours("surprise", hours, window) for hours in (horizon, 2 * horizon, 24)
    ]
    return (
        hourly_df.withColumns(
            {name: lag_by_hours("actual", n, window) for name, n in lags.items()}
        )
        .withColumn("change", F.when(F.abs(change) <= _MAX_PLAUSIBLE_CHANGE, change))
        .withColumn("usual", F.avg(train_change).over(prior_days_window))
        .withColumn("surprise", F.col("change") - F.col("usual"))
        .withColumn("signals", _impute_zeros([F.col("usual"), *residuals]))
        .withColumn(
            "anchor", F.when(is_spike, F.col("before")).otherwise(F.col("baseline"))
        )
        .where("baseline is not null")
        .select(*OBSERVATION_KEY, "actual", "baseline", "anchor", "signals")
    )


def _build_rain_examples(staged: DataFrame) -> DataFrame:
    covariates = map(cleaned, (HUMIDITY, CLOUD_COVER, PRESSURE))
    hourly_df, window = build_hourly_series(
        readings(staged, valid(PRECIPITATION), *covariates)
    )
    state = F.struct(
        F.log1p("precipitation").alias("rain"),
        (F.col("humidity") / 100 - 0.7).alias("humidity"),
        (F.col("cloud_cover") / 100 - 0.5).alias("cloud"),
        (F.col("pressure") - _STANDARD_PRESSURE_HPA).alias("pressure"),
    )
    latest = F.col("latest")
    earlier = F.col("earlier")
    features = [
        (latest["rain"] > 0).cast("double"),
        *(latest[name] for name in ("rain", "humidity", "cloud", "pressure")),
        *(latest[name] - earlier[name] for name in ("rain", "cloud", "pressure")),
    ]
    lags = {"latest": RAIN_HORIZON_HOURS, "earlier": RAIN_HORIZON_HOURS + 1}
    return (
        hourly_df.withColumn("state", state)
        .withColumns(
            {name: lag_by_hours("state", n, window) for name, n in lags.items()}
        )
        .where("precipitation is not null and latest.rain is not null")
        .withColumns(
            {"wet": F.col("precipitation") > 0, "signals": _impute_zeros(features)}
        )
        .select(*OBSERVATION_KEY, "wet", "signals")
    )


def _impute_zeros(features: Sequence[Column]) -> Column:
    """Build a feature array with nulls set to zero, since features are deviations from normal."""
    return F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))


def _split(
    df: DataFrame, cutoff: datetime, horizon_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before `cutoff` and test rows forecast at or after it."""
    df = df.withColumn("features", array_to_vector("signals"))
    time = F.col("validdate")
    test_start = cutoff + horizon_hours * utc.HOUR
    return df.where(time < utc.literal(cutoff)), df.where(
        time >= utc.literal(test_start)
    )
