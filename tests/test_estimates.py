"""Check sketches against exact counts, and rain systems against a reference graph search."""

import numpy as np
import pandas as pd
import pytest

from skyledger.analytics import jobs, sketches
from skyledger.catalog import with_shared_ctes
from tests.support import (
    to_pandas_utc,
    pairwise_distances_km,
    find_connected_components,
    compute_expected_readings,
    run_sql,
)


def run_exact_query(folder, query):
    return run_sql(folder, with_shared_ctes(query)).to_pandas()


def test_quantile_estimates_are_within_rank_tolerance(spark, inputs):
    exact_values = run_exact_query(
        inputs,
        """SELECT country, measure, list(value) AS all_values
        FROM (SELECT country, temperature, wind_speed
              FROM readings LEFT JOIN places USING (lat, lon))
        UNPIVOT (value FOR measure IN (temperature, wind_speed)) GROUP BY ALL""",
    )
    actual = to_pandas_utc(jobs.approx_measure_quantiles(spark, inputs))
    assert len(actual) == len(actual.merge(exact_values)) == 5 * len(exact_values)
    for row in actual.merge(exact_values).itertuples():
        count = len(row.all_values)
        rank = row.pct * count / 100
        tolerance = 0.0005 * count + 1
        assert row.value_count == count and row.estimate in row.all_values
        assert (row.all_values < row.estimate).sum() <= rank + tolerance
        assert (row.all_values <= row.estimate).sum() >= rank - tolerance


def test_distinct_estimates_count_reloads_once(spark, inputs):
    exact_counts = run_exact_query(
        inputs,
        """SELECT ['day', 'week', 'all'][grouping(day) + grouping(week) + 1] AS grain,
            coalesce(day, week) AS period_start, count(*) AS staged_rows,
            count(DISTINCT (lat, lon)) AS places, count(DISTINCT (lat, lon, validdate)) AS keys
        FROM (SELECT *, load_timestamp::DATE AS day, date_trunc('week', day)::DATE AS week
              FROM keyed)
        GROUP BY ROLLUP (week, day)""",
    )
    actual = to_pandas_utc(jobs.approx_distinct_coverage(spark, inputs))
    joined = actual.merge(exact_counts)
    assert len(joined) == len(actual) == len(exact_counts)
    for estimate, count in (
        (joined.coordinates, joined.places),
        (joined.observations, joined["keys"]),
    ):
        assert (abs(estimate - count) <= np.maximum(0.03 * count, 1)).all()


def test_hot_coordinates_are_daily_heavy_hitters(spark, inputs):
    exact_counts = run_exact_query(
        inputs,
        """SELECT load_timestamp::DATE AS load_date, lat, lon, count(*) AS true_rows,
            (sum(count(*)) OVER (PARTITION BY load_date))::BIGINT AS day_rows
        FROM weather_raw WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY load_date, lat, lon""",
    )
    joined = exact_counts.merge(
        to_pandas_utc(jobs.approx_hot_coordinates(spark, inputs)), how="outer"
    )
    assert len(joined) == len(exact_counts)
    share = joined.true_rows / joined.day_rows
    is_reported = joined.estimated_rows.notna()
    assert is_reported[share > 0.019].all() and not is_reported[share < 0.016].any()
    assert (abs(joined.estimated_rows - joined.true_rows) <= 0.001 * joined.day_rows)[
        is_reported
    ].all()


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    # Coordinates 0, 1 and 2 account for 30%, 2% and 1.5% of the rows; all others occur once.
    lat_expr = "case when id % 200 < 60 then 0 when id % 200 < 64 then 1 when id % 200 < 67 then 2"
    staging_df = spark.range(200_000).selectExpr(
        f"double({lat_expr} else id end) as lat",
        "0d as lon",
        "timestamp_seconds(0) as validdate",
        "timestamp_ntz '2025-01-01' as load_timestamp",
    )
    hot_counts = dict(
        sketches.find_hot_coordinates(staging_df)
        .select("lat", "estimated_rows")
        .collect()
    )
    assert hot_counts == pytest.approx({0: 60_000, 1: 4_000}, abs=200)
    estimates = to_pandas_utc(
        sketches.estimate_coverage(sketches.build_coverage_sketches(staging_df))
    )
    np.testing.assert_allclose(estimates.coordinates, 133_003, rtol=0.03)


def test_rain_systems_match_brute_force_connected_components(spark, inputs):
    wet = compute_expected_readings(inputs).query("on_globe and precipitation > 0")
    wet = wet.sort_values(["validdate", "lat", "lon"], ignore_index=True).reset_index(
        names="n"
    )
    next_hour = wet.assign(validdate=wet.validdate + pd.Timedelta(hours=1))
    edges = [
        wet.merge(next_hour, on=["lat", "lon", "validdate"])[["n_x", "n_y"]].to_numpy()
    ]
    for _, snapshot in wet.groupby("validdate"):
        edges.append(
            snapshot.n.to_numpy()[
                np.argwhere(pairwise_distances_km(snapshot, snapshot) <= 25)
            ]
        )
    wet["place"] = wet.groupby(["lat", "lon"]).ngroup()
    expected = wet.groupby(
        find_connected_components(len(wet), np.concatenate(edges))
    ).agg(
        start_time=("validdate", "first"),
        start_lat=("lat", "first"),
        start_lon=("lon", "first"),
        end_time=("validdate", "max"),
        readings=("n", "size"),
        coordinates=("place", "nunique"),
        total_precipitation=("precipitation", "sum"),
    )
    actual = to_pandas_utc(jobs.rain_systems(spark, inputs))
    actual = actual.sort_values(
        ["start_time", "start_lat", "start_lon"], ignore_index=True
    )
    pd.testing.assert_frame_equal(actual, expected.reset_index(drop=True))
