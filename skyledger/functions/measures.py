"""Validation and unit conversion for staged measure values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import (
    CLOUD_COVER,
    DEW_POINT,
    PRESSURE,
    TEMPERATURE,
    WIND_SPEED,
    Measure,
)

# What the weather source sends when it has no value.
MISSING_VALUE_SENTINEL = -999.0

_TO_CELSIUS = {"F": lambda x: (x - 32) / 1.8, "K": lambda x: x - 273.15}
_CONVERSIONS = {
    TEMPERATURE: _TO_CELSIUS,
    DEW_POINT: _TO_CELSIUS,
    PRESSURE: {"Pa": lambda x: x / 100},
    WIND_SPEED: {"ms": lambda x: x * 3.6, "kn": lambda x: x * 1.852},
    CLOUD_COVER: {"octas": lambda x: x * 12.5},
}

# Coefficients of the Magnus formula for saturation vapour pressure over water.
_MAGNUS_SLOPE = 17.62
_MAGNUS_CELSIUS = 243.12


def valid(measure: Measure) -> Column:
    """Return the staged value as `measure.name`; null unless in the standard unit and in range."""
    value = F.col(measure.column)
    is_valid = (F.col(measure.unit_column) == measure.unit) & is_plausible(
        value, measure
    )
    return F.when(is_valid, value).alias(measure.name)


def is_plausible(value: Column, measure: Measure) -> Column:
    return value.between(measure.low, measure.high)


def is_usable(value: Column) -> Column:
    """Return false for the missing-value sentinel, NaN and infinities, and null for null."""
    return (value != MISSING_VALUE_SENTINEL) & (F.abs(value) < math.inf)


def to_standard_unit(measure: Measure) -> Column:
    """Convert the staged value to the standard unit; null if unusable or in an unknown unit."""
    value = F.col(measure.column)
    unit = F.col(measure.unit_column)
    converted = F.when(unit == measure.unit, value)
    for source_unit, convert in _CONVERSIONS.get(measure, {}).items():
        converted = converted.when(unit == source_unit, convert(value))
    return F.when(is_usable(value), converted)


def cleaned(measure: Measure) -> Column:
    """Like `valid`, but values in other known units are converted instead of ignored."""
    value = to_standard_unit(measure)
    return F.when(is_plausible(value, measure), value).alias(measure.name)


def whole_number(value: Column) -> Column:
    """Cast a number to bigint, returning null if it has a fractional part or overflows."""
    return F.when(value % 1 == 0, value.try_cast("bigint"))


def magnus_dew_point(celsius: Column, percent_humidity: Column) -> Column:
    gamma = F.log(percent_humidity / 100) + _MAGNUS_SLOPE * celsius / (
        _MAGNUS_CELSIUS + celsius
    )
    return _MAGNUS_CELSIUS * gamma / (_MAGNUS_SLOPE - gamma)
