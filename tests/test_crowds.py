"""Check the spatial neighbour jobs against their reference SQL on unusually dense coordinates."""

import numpy as np
import pytest

from skyledger.analytics import jobs
from skyledger.catalog import get_job_sql
from skyledger.operators import components
from tests.support import assert_same_rows, run_sql, make_staging_row, write_inputs


@pytest.fixture(scope="module")
def crowded_inputs(tmp_path_factory):
    """Write four hours of dense readings: a baseline, spikes, a weather front and pure noise."""
    rng, count = np.random.default_rng(2), 900
    stddev = np.repeat([0.002, 0.05, 0.3], count // 3)[:, None]
    coordinates = (np.array([50.0, 8.0]) + rng.normal(0, stddev, (count, 2))).round(5)
    # Move half of the densest cluster far away from all other points.
    coordinates[: count // 6] += 3
    baseline = rng.normal(5, 1, count)
    hourly_temperatures = [
        baseline,
        baseline + rng.choice([0, 8, -20], count, p=[0.9, 0.07, 0.03]),
        baseline + np.where(coordinates[:, 1] > 8.001, 9, 0),
        rng.uniform(-20, 30, count),
    ]
    staging_rows = [
        make_staging_row(*coordinate, at=hour_offset, t_2m=temperature)
        for hour_offset, temperatures in enumerate(hourly_temperatures)
        for coordinate, temperature in zip(coordinates, temperatures.round(1))
    ]
    location_rows = [
        (n, f"Town {n}", "Aland", *coordinate, "Yes")
        for n, coordinate in enumerate(coordinates)
        if n % 9
    ]
    tables = {"weather_raw": staging_rows, "location_parameters": location_rows}
    return write_inputs(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "job",
    [
        jobs.neighbour_temperature_check,
        jobs.unlisted_coordinate_match,
        jobs.temperature_grid,
    ],
)
def test_dense_cluster_optimizations_match_reference_sql(spark, crowded_inputs, job):
    expected = run_sql(crowded_inputs, get_job_sql(job))
    assert expected.num_rows > 50
    assert_same_rows(job(spark, crowded_inputs).toArrow(), expected)


def test_multi_pass_rain_systems_match_single_pass(spark, sample_inputs, monkeypatch):
    single_pass = jobs.rain_systems(spark, sample_inputs).toArrow()
    assert sum(single_pass["readings"].to_pylist()) - len(single_pass) > 2000
    monkeypatch.setattr(components, "EDGES_PER_TASK", 500)
    assert_same_rows(jobs.rain_systems(spark, sample_inputs).toArrow(), single_pass)
