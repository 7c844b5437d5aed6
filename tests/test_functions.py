"""Tests for surrogate keys, UTC arithmetic and unit conversion."""

import hashlib
import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.functions import keys, measures, utc
from skyledger.schemas import TEMPERATURE, WIND_SPEED
from tests.support import from_pandas, create_staging_df, make_staging_row


def evaluate(spark, expression, **columns):
    df = from_pandas(spark, pd.DataFrame(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_location_keys_map_one_to_one_to_coordinates(spark):
    distinct_coordinates = [
        (1.0, 2.0),
        (2.0, 1.0),
        (1.0, -2.0),
        (1.0, None),
        (None, 1.0),
        (None, None),
        (math.nextafter(1.0, 2.0), 2.0),
        (1e300, math.inf),
        (0.0, 0.0),
    ]
    lat, lon = zip(*distinct_coordinates, (-0.0, 0.0))
    actual = evaluate(spark, keys.location_key("lat", "lon"), lat=lat, lon=lon)
    assert all(re.fullmatch("[0-9a-f]{32}", key) for key in actual)
    assert len(set(actual)) == len(distinct_coordinates)
    assert actual[-1] == actual[-2]


def test_keys_are_independent_of_numeric_type(spark):
    key_expr = keys.location_key("x", "x")
    assert evaluate(spark, key_expr, x=[Decimal("13.4050")]) == evaluate(
        spark, key_expr, x=[13.405]
    )
    assert evaluate(spark, keys.condition_key("x"), x=[23.0, None]) == [
        md5("23"),
        md5("_null_"),
    ]


def test_standard_unit_key_matches_computed_hash(spark):
    actual = evaluate(spark, keys.unit_key("unit", "C"), unit=["C", "c", "°F", None])
    assert actual == [md5("C"), md5("c"), md5("°F"), md5("_null_")]


def test_fingerprint_depends_on_null_position(spark):
    first, second = evaluate(
        spark, keys.fingerprint("a", "b"), a=[1.0, None], b=[None, 1.0]
    )
    assert first != second


def test_utc_functions_ignore_session_time_zone_dst_transitions(spark):
    instants = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2024, 11, 3, 4, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    timestamp_ntz = utc.to_timestamp_ntz("at")
    assert evaluate(spark, timestamp_ntz, at=instants) == [
        t.replace(tzinfo=None) for t in instants
    ]
    assert evaluate(spark, utc.to_instant(timestamp_ntz), at=instants) == instants
    assert evaluate(spark, utc.date_of("at"), at=instants) == [
        t.date() for t in instants
    ]
    assert evaluate(spark, utc.hour_of_day("at"), at=instants) == [2, 4, 23]
    assert evaluate(spark, utc.on_the_hour("at"), at=instants) == [False, True, False]


def test_weeks_start_on_monday(spark):
    days = [date(2024, 12, 29), date(2024, 12, 30), None]
    assert evaluate(spark, utc.day_name(F.col("day")), day=days) == [
        "Sunday",
        "Monday",
        None,
    ]
    mondays = [date(2024, 12, 23), date(2024, 12, 30), None]
    assert evaluate(spark, utc.week_start(F.col("day")), day=days) == mondays


def test_iso_timestamps_are_parsed_strictly(spark):
    invalid = [
        "2025-02-03T05:00:00",
        "2025-02-30T05:00:00Z",
        "2025-2-3T05:00:00Z",
        "now",
        "",
    ]
    texts = ["2025-02-03T05:00:00Z", "2025-02-03T10:30:00+05:30", *invalid]
    expected = [datetime(2025, 2, 3, 5, tzinfo=UTC)] * 2 + [None] * len(invalid)
    assert evaluate(spark, utc.parse_iso(F.col("text")), text=texts) == expected


@pytest.mark.parametrize(
    "measure, value, unit, as_is, converted",
    [
        (TEMPERATURE, 60.0, "C", 60.0, 60.0),
        (TEMPERATURE, 60.1, "C", None, 60.1),
        (TEMPERATURE, 50.0, "F", None, 10.0),
        (TEMPERATURE, -999.0, "K", None, None),
        (TEMPERATURE, 5.0, "c", None, None),
        (WIND_SPEED, 10.0, "ms", None, 36.0),
        (WIND_SPEED, math.nan, "kmh", None, None),
    ],
)
def test_values_are_validated_and_converted_by_unit(
    spark, measure, value, unit, as_is, converted
):
    df = create_staging_df(
        spark, [make_staging_row(**{measure.column: value, measure.unit_column: unit})]
    )
    actual = df.select(
        measures.valid(measure), measures.to_standard_unit(measure)
    ).first()
    assert tuple(actual) == pytest.approx((as_is, converted))
