"""Measure definitions and the schemas of all input and warehouse tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


@dataclass(frozen=True)
class Measure:
    """A measured quantity: staging column, business name, standard unit and valid range."""

    column: str
    name: str
    unit: str | None = None
    low: float = -math.inf
    high: float = math.inf

    @property
    def unit_column(self) -> str:
        return f"{self.column}_unit"

    @property
    def code(self) -> str:
        """The weather source's parameter code for this measure in its standard unit."""
        return f"{self.column}:{self.unit}"


TEMPERATURE = Measure("t_2m", "temperature", "C", -90, 60)
PRECIPITATION = Measure("precip_1h", "precipitation", "mm", 0, 500)
HUMIDITY = Measure("relative_humidity_2m", "humidity", "p", 0, 100)
PRESSURE = Measure("msl_pressure", "pressure", "hPa", 850, 1100)
DEW_POINT = Measure("dew_point_2m", "dew_point", "C", -90, 60)
WIND_SPEED = Measure("wind_speed_2m", "wind_speed", "kmh", 0, 400)
CLOUD_COVER = Measure("total_cloud_cover", "cloud_cover", "p", 0, 100)
MEASURES = (
    TEMPERATURE,
    PRECIPITATION,
    HUMIDITY,
    PRESSURE,
    DEW_POINT,
    WIND_SPEED,
    CLOUD_COVER,
)

SYMBOL_COLUMN = "weather_symbol_1h"
COORDINATE_COLUMNS = ("lat", "lon")
OBSERVATION_KEY = (*COORDINATE_COLUMNS, "validdate")
VALUE_COLUMNS = (*(m.column for m in MEASURES), SYMBOL_COLUMN)
UNIT_COLUMNS = tuple(m.unit_column for m in MEASURES)


class SchemaError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target schema."""


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the named columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


def validate_schema(df: DataFrame, schema: StructType) -> None:
    """Raise a `SchemaError` listing any missing columns, unexpected columns or type mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"unexpected column {name}"
        for name in actual_types
        if name not in expected_types
    ]
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            errors.append(f"missing column {name}")
        elif actual_types[name] != expected_type:
            errors.append(f"column {name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise SchemaError("; ".join(errors))


def get_value_columns(measures: Sequence[Measure]) -> list[str]:
    """Return the names of the value columns that a source may provide."""
    return [*(m.column for m in measures), SYMBOL_COLUMN]


def infer_measures(df: DataFrame) -> list[Measure]:
    """Return the standard measures, then one per extra staging or history column with a unit."""
    columns = df.columns
    standard_names = {name for m in MEASURES for name in (m.column, m.name)}
    extra_names = [
        name
        for name in columns
        if f"{name}_unit" in columns and name not in standard_names
    ]
    return [*MEASURES, *(Measure(name, name) for name in extra_names)]


def staging_schema(measures: Sequence[Measure]) -> StructType:
    return build_schema(
        lat=DOUBLE,
        lon=DOUBLE,
        validdate=TIMESTAMP,
        **{m.column: DOUBLE for m in measures},
        **{SYMBOL_COLUMN: BIGINT},
        **{m.unit_column: STRING for m in measures},
        load_timestamp=TIMESTAMP_NTZ,
    )


def history_schema(measures: Sequence[Measure]) -> StructType:
    return build_schema(
        weather_data_id=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        validdate=TIMESTAMP,
        weather_condition_id=BIGINT,
        **_build_measure_fields(measures, "_unit"),
        load_timestamp=TIMESTAMP_NTZ,
    )


def fact_schema(measures: Sequence[Measure]) -> StructType:
    return build_schema(
        weather_data_id=STRING,
        date_id=STRING,
        location_id=STRING,
        weather_condition_id=STRING,
        **_build_measure_fields(measures, "_unit_id"),
        load_timestamp=TIMESTAMP_NTZ,
    )


def flat_schema(measures: Sequence[Measure]) -> StructType:
    return build_schema(
        latitude=DOUBLE,
        longitude=DOUBLE,
        validdate=TIMESTAMP,
        **dict(year=INT, month=INT, day=INT, day_of_week=STRING),
        **dict(
            city=STRING,
            country=STRING,
            condition_description=STRING,
            time_of_day=STRING,
        ),
        **_build_measure_fields(measures, "_unit_name"),
        load_timestamp=TIMESTAMP_NTZ,
    )


def _build_measure_fields(
    measures: Sequence[Measure], unit_suffix: str
) -> dict[str, DataType]:
    columns = {}
    for measure in measures:
        columns[measure.name] = DOUBLE
        columns[measure.name + unit_suffix] = STRING
    return columns


STAGING_SCHEMA = staging_schema(MEASURES)
HISTORY_SCHEMA = history_schema(MEASURES)
DATE_DIM_SCHEMA = build_schema(
    date_id=STRING, date=TIMESTAMP, year=INT, month=INT, day=INT, day_of_week=STRING
)
LOCATION_DIM_SCHEMA = build_schema(
    location_id=STRING, latitude=DOUBLE, longitude=DOUBLE, city=STRING, country=STRING
)
UNIT_DIM_SCHEMA = build_schema(unit_id=STRING, unit=STRING, unit_description=STRING)
CONDITION_DIM_SCHEMA = build_schema(
    weather_condition_id=STRING, condition_description=STRING, time_of_day=STRING
)

LOCATION_FIELDS = dict(
    city=STRING, country=STRING, latitude=DOUBLE, longitude=DOUBLE, active=STRING
)

# The four manually maintained seed tables that configure the warehouse.
SEED_SCHEMAS = {
    "configuration_parameters": build_schema(
        id=BIGINT, parameter_name=STRING, parameter_value=STRING, active=STRING
    ),
    "location_parameters": build_schema(id=BIGINT, **LOCATION_FIELDS),
    "data_parameters": build_schema(
        id=BIGINT,
        dataitem_name=STRING,
        dataitem_frequency=STRING,
        dataitem_unit=STRING,
        unit_name=STRING,
        active=STRING,
    ),
    "weather_conditions": build_schema(
        id=BIGINT, condition_description=STRING, time_of_day=STRING
    ),
}

INPUT_SCHEMAS = {
    **SEED_SCHEMAS,
    "weather_raw": STAGING_SCHEMA,
    "weather_pending": STAGING_SCHEMA,
    "provider_values": build_schema(
        lat=DOUBLE,
        lon=DOUBLE,
        validdate=TIMESTAMP,
        parameter_code=STRING,
        reading=DOUBLE,
    ),
    "landed_files": build_schema(
        file_id=BIGINT, file_name=STRING, landed_at=TIMESTAMP_NTZ, csv_text=STRING
    ),
    "landed_records": build_schema(
        record_id=BIGINT, landed_at=TIMESTAMP_NTZ, payload=STRING
    ),
    "location_edits": build_schema(
        edit_id=BIGINT,
        location_id=BIGINT,
        edited_at=TIMESTAMP_NTZ,
        removed=BOOLEAN,
        **LOCATION_FIELDS,
    ),
    "run_triggers": build_schema(
        run_id=BIGINT,
        triggered_at=TIMESTAMP_NTZ,
        start_datetime_utc=STRING,
        end_datetime_utc=STRING,
        default_time_interval_hours=STRING,
    ),
}
