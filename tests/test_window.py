"""Load window resolution, with the current time fixed at 10:37 on the first test day."""

from datetime import timedelta, timezone

import pytest

from skyledger.plans.window import SettingError, resolve_window
from skyledger.sources.provider import LoadWindow
from skyledger.sources.settings import (
    WindowSettings,
    get_parameter_codes,
    get_window_settings,
)
from tests.support import create_input_df, hour, to_naive_datetime

NOW = hour(10) + timedelta(minutes=37)


def make_window_settings(start=None, end=None, default_hours="24"):
    bounds = (time and f"2025-01-01 {time}:00" for time in (start, end))
    return WindowSettings(*bounds, default_hours)


@pytest.mark.parametrize(
    "chosen, mark, expected",
    [
        (make_window_settings(), None, (-14, 10)),
        (make_window_settings(default_hours="1000000"), None, (-999_990, 10)),
        (make_window_settings(), 7, (8, 10)),
        (make_window_settings(), 9, None),
        (make_window_settings(default_hours=None), 7, (8, 10)),
        (make_window_settings("04:00"), 7, (8, 10)),
        (make_window_settings("04:00", "06:00"), 7, (4, 6)),
        (make_window_settings("04:45", "06:10"), None, (4, 6)),
        (make_window_settings("06:00", "06:00"), None, (6, 6)),
        (make_window_settings("08:00", "11:00"), None, None),
        (make_window_settings("08:00", "10:00"), None, (8, 10)),
        (make_window_settings("10:00", "10:00"), None, None),
    ],
)
def test_resolves_window_from_settings_and_watermark(spark, chosen, mark, expected):
    window = resolve_window(spark, chosen, mark and hour(mark), NOW)
    assert window == (expected and LoadWindow(*map(hour, expected)))


@pytest.mark.parametrize(
    "chosen, message",
    [
        (
            make_window_settings("06:00", "04:00"),
            "start_datetime_UTC is after end_datetime_UTC",
        ),
        (
            make_window_settings("04:00", "25:00"),
            "end_datetime_UTC is missing or unreadable",
        ),
        (
            make_window_settings(default_hours=None),
            "default_time_interval_hours is missing or unreadable",
        ),
        (
            make_window_settings(default_hours="0"),
            "default_time_interval_hours must be positive",
        ),
    ],
)
def test_error_names_invalid_setting(spark, chosen, message):
    with pytest.raises(SettingError, match=message):
        resolve_window(spark, chosen, None, NOW)


@pytest.mark.parametrize(
    "now", [to_naive_datetime(NOW), NOW.astimezone(timezone(timedelta(hours=5.5)))]
)
def test_accepts_current_time_in_any_timezone(spark, now):
    assert resolve_window(spark, make_window_settings(), hour(7), now) == LoadWindow(
        hour(8), hour(10)
    )


def test_oversized_default_hours_clamps_start_to_min_year(spark):
    window = resolve_window(
        spark, make_window_settings(default_hours="9" * 30), None, NOW
    )
    assert (window.start.year, window.end) == (1, hour(10))


def test_uses_last_active_row_per_setting(spark):
    name = "default_time_interval_hours"
    config_rows = [(2, name, "6", "Yes"), (1, name, "5", "Yes"), (3, name, "7", "yes")]
    config_rows += [(4, name.upper(), "8", "Yes"), (5, "end_datetime_UTC", None, "Yes")]
    actual = get_window_settings(
        create_input_df(spark, "configuration_parameters", config_rows)
    )
    assert actual == WindowSettings(start=None, end="", default_hours="6")


def test_parameter_codes_are_ordered_and_deduplicated_by_column(spark):
    parameter_rows = [
        (1, "t", "2m", "C", "Celsius", "Yes"),
        (2, "msl_pressure", None, "hPa", "hectopascal", "Yes"),
        (3, "t", "2m", "F", "Fahrenheit", "Yes"),
        (4, "precip", "1h", "mm", "millimetres", "No"),
        (5, "pollen", None, "p", "percent", "Yes"),
    ]
    assert get_parameter_codes(
        create_input_df(spark, "data_parameters", parameter_rows)
    ) == ["msl_pressure:hPa", "t_2m:F"]
