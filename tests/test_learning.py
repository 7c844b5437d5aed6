"""Check models against NumPy where an exact solution exists, and on held-out data otherwise."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.learning import (
    conditions,
    cycles,
    forecasts,
    jobs,
    patterns,
    unusual,
    zones,
)
from skyledger.schemas import MEASURES
from skyledger.session import run_concurrently
from skyledger.sources.inputs import Inputs
from tests import awkward
from tests.support import (
    to_pandas_utc,
    collect_as_set,
    from_pandas,
    hour,
    compute_expected_readings,
    create_staging_df,
    make_staging_row,
)

KEY_COLUMNS = ["lat", "lon", "validdate"]
EDGE_CASE_CUTOFF = awkward.START + timedelta(hours=60)


def read_hourly_temperatures(folder):
    return (
        compute_expected_readings(folder)
        .query("on_the_hour")
        .dropna(subset="temperature")
    )


def with_lagged_value(readings, column, lag_hours):
    """Join each non-null `column` value to the one `lag_hours` earlier, dropping unmatched rows."""
    non_null = readings[[*KEY_COLUMNS, column]].dropna()
    shifted = non_null.assign(
        validdate=non_null.validdate + pd.Timedelta(hours=lag_hours)
    )
    return non_null.merge(shifted.rename(columns={column: "earlier"}))


def test_cycle_fits_match_least_squares(spark, inputs):
    expected = []
    for coordinate, series in read_hourly_temperatures(inputs).groupby(["lat", "lon"]):
        if len(series) >= 72 and series.utc.dt.hour.nunique() == 24:
            x = (series.validdate - cycles.ORIGIN) / pd.Timedelta(days=1)
            design_matrix = np.column_stack(
                [x**0, x, np.sin(2 * np.pi * x), np.cos(2 * np.pi * x)]
            )
            coefficients, (sse,), *_ = np.linalg.lstsq(
                design_matrix, series.temperature
            )
            expected.append([*coordinate, len(x), *coefficients, np.sqrt(sse / len(x))])
    actual = to_pandas_utc(jobs.temperature_cycle_fit(spark, inputs)).sort_values(
        ["lat", "lon"]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8, atol=1e-7)


def test_patterns_match_numpy_svd(spark, warehouse, inputs):
    matrix = read_hourly_temperatures(inputs).pivot_table(
        "temperature", ["lat", "lon"], "validdate"
    )
    u, singular_values, vt = np.linalg.svd(
        matrix.sub(matrix.mean(axis=1), axis=0).fillna(0)
    )
    staging_df = Inputs(spark, inputs)["weather_raw"]
    actual = to_pandas_utc(patterns.extract_patterns(warehouse, staging_df))
    np.testing.assert_allclose(actual.singular_value, singular_values[:5])
    np.testing.assert_allclose(
        actual.variance_share, singular_values[:5] ** 2 / (singular_values**2).sum()
    )

    location_weights, hour_weights = (
        to_pandas_utc(table.read()) for table in patterns.weight_tables(warehouse)
    )
    location_weights = location_weights.pivot_table(
        "weight", ["lat", "lon"], "pattern_no"
    ).to_numpy()
    hour_weights = hour_weights.pivot_table(
        "weight", "pattern_no", "validdate"
    ).to_numpy()
    np.testing.assert_allclose(
        location_weights @ hour_weights, u[:, :5] @ vt[:5], atol=1e-6
    )


def test_zones_are_compact_and_independent_of_partitioning(spark, sample_inputs):
    staging_df = Inputs(spark, sample_inputs)["weather_raw"].repartition(5)
    actual, repartitioned = run_concurrently(
        spark,
        lambda: to_pandas_utc(
            jobs.climate_zones(spark, sample_inputs).orderBy("lat", "lon")
        ),
        lambda: to_pandas_utc(
            zones.with_zones(zones.build_climate_features(staging_df)).orderBy(
                "lat", "lon"
            )
        ),
    )
    assert actual.zone_no.tolist() == repartitioned.zone_no.tolist()

    measures = ["temperature", "humidity", "precipitation"]
    by_location = compute_expected_readings(sample_inputs).groupby(["lat", "lon"])[
        measures
    ]
    has_min_readings = by_location.count().min(axis=1) >= 48
    expected = by_location.mean().assign(spread=by_location.std().temperature)[
        has_min_readings
    ]
    features = actual[list(zones.FEATURES)]
    np.testing.assert_allclose(
        features, expected[["temperature", "spread", *measures[1:]]]
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(actual.zone_no).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (squared_distances.argmin(axis=1) == actual.zone_no).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.5 * scaled.size


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_distinct_climates_get_separate_zones_up_to_zone_limit(spark, distinct):
    temperatures = [0.0] * 40 + [0.001, 0.002, 0.003, 10.0, 50.0][: distinct - 1]
    features = pd.DataFrame(
        {**dict.fromkeys(zones.FEATURES, 1.0), "mean_temperature": temperatures}
    )
    actual = to_pandas_utc(zones.with_zones(from_pandas(spark, features)))
    assert (
        actual.zone_no.tolist()
        == (actual.mean_temperature.rank(method="dense") - 1).tolist()
    )


def test_condition_classifier_is_accurate_on_held_out_week(spark, sample_inputs):
    predictions = to_pandas_utc(jobs.condition_classifier(spark, sample_inputs))
    condition_lookup = pd.read_parquet(
        f"{sample_inputs}/weather_conditions.parquet"
    ).set_index("id")
    readings = compute_expected_readings(sample_inputs)
    readings["label"] = readings.weather_symbol_1h.map(
        condition_lookup.condition_description
    )
    expected = readings[
        readings.label.isna() | (readings.validdate >= jobs.TRAINING_CUTOFF)
    ]
    assert (
        len(predictions)
        == len(expected)
        == len(predictions.merge(expected, on=[*KEY_COLUMNS, "label"]))
    )
    assert predictions.predicted.notna().all()
    assert predictions.dropna().eval("label == predicted").mean() >= 0.85


@pytest.mark.parametrize("symbols, predicted", [([], None), ([1, 101], "Clear")])
def test_condition_classifier_handles_minimal_training_data(
    spark, awkward_inputs, symbols, predicted
):
    conditions_df = Inputs(spark, awkward_inputs)["weather_conditions"]
    rows = [
        make_staging_row(at=hour_offset, weather_symbol_1h=s)
        for hour_offset, s in enumerate([None, *symbols])
    ]
    predictions_df = conditions.classify(
        create_staging_df(spark, rows), conditions_df, hour(5)
    )
    assert collect_as_set(predictions_df) == {(10.0, 20.0, hour(0), None, predicted)}


def test_temperature_forecasts_halve_persistence_baseline_error(spark, sample_inputs):
    predictions = to_pandas_utc(
        jobs.temperature_forecast_backtest(spark, sample_inputs)
    )
    examples = with_lagged_value(
        compute_expected_readings(sample_inputs), "temperature", 6
    )
    examples = examples[examples.validdate >= jobs.TRAINING_CUTOFF + timedelta(hours=6)]
    examples = examples.rename(columns={"temperature": "actual", "earlier": "baseline"})
    assert len(predictions) == len(examples) == len(predictions.merge(examples))
    assert np.isfinite(predictions.predicted).all()
    mae = (
        predictions[["predicted", "baseline"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted <= mae.baseline / 2


def test_rain_probabilities_outperform_base_rate(spark, sample_inputs):
    predictions = to_pandas_utc(jobs.rain_probability(spark, sample_inputs))
    examples = with_lagged_value(
        compute_expected_readings(sample_inputs), "precipitation", 3
    )
    examples["wet"] = examples.precipitation > 0
    test_set = examples[examples.validdate >= jobs.TRAINING_CUTOFF + timedelta(hours=3)]
    assert len(predictions) == len(test_set) == len(predictions.merge(test_set))
    assert predictions.probability.between(0, 1).all()
    base_rate = examples.wet[examples.validdate < jobs.TRAINING_CUTOFF].mean()
    brier_score = ((predictions.probability - predictions.wet) ** 2).mean()
    assert brier_score <= 0.85 * ((base_rate - predictions.wet) ** 2).mean()


@pytest.mark.parametrize(
    "forecast, horizon, column",
    [
        (forecasts.forecast_temperature, 6, "predicted"),
        (forecasts.forecast_rain, 3, "probability"),
    ],
)
def test_forecasts_do_not_leak_future_data(
    spark, awkward_inputs, forecast, horizon, column
):
    staging_df = Inputs(spark, awkward_inputs)["weather_raw"]
    issue_time = EDGE_CASE_CUTOFF + timedelta(hours=10)
    is_future = (F.col("validdate") > utc.literal(issue_time)).cast("int")
    perturbed_df = staging_df.withColumns(
        {m.column: F.col(m.column) + 3 * is_future for m in MEASURES}
    )

    def run_forecast(df):
        predictions = to_pandas_utc(forecast(df, EDGE_CASE_CUTOFF)).sort_values(
            KEY_COLUMNS
        )
        return predictions[column][
            predictions.validdate <= issue_time + timedelta(hours=horizon)
        ]

    original_forecast, perturbed_forecast = run_concurrently(
        spark, lambda: run_forecast(staging_df), lambda: run_forecast(perturbed_df)
    )
    assert len(original_forecast) > 50 and np.isfinite(original_forecast).all()
    np.testing.assert_allclose(original_forecast, perturbed_forecast, atol=1e-6)


def test_flags_multivariate_outliers(spark):
    rng = np.random.default_rng(5)
    rows = [
        make_staging_row(
            at=hour_offset,
            t_2m=temperature,
            dew_point_2m=temperature - 3 + noise,
            msl_pressure=1010 + pressure_delta,
        )
        for hour_offset, (temperature, noise, pressure_delta) in enumerate(
            rng.normal(0, [6, 0.5, 5], (400, 3))
        )
    ]
    rows += [
        make_staging_row(at=400, t_2m=-7.0, dew_point_2m=4.0, msl_pressure=1010.0),
        make_staging_row(at=401, t_2m=32.0, t_2m_unit="F", msl_pressure=5000.0),
        make_staging_row(at=402),
        make_staging_row(lat=50.0, at=403, t_2m=1.0),
    ]
    scores = to_pandas_utc(
        unusual.score_observations(create_staging_df(spark, rows)).orderBy("validdate")
    )
    assert scores.score[:400].median() == pytest.approx(0.9, abs=0.2)
    assert scores.index[scores.needs_review].tolist() == [400, 401]
    assert scores.leading_measure[401] == "pressure"
    assert scores.measures[400:].tolist() == [3, 2, 0, 0]
    assert scores.score[402:].isna().all()
