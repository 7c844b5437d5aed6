"""Parse wide batches: `lat`, `lon`, `validdate` and one `name:unit` column per parameter.

The weather source, landed files and landed messages all use this format. The staging schema stores
each value under its base name, with the unit in a separate column.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import whole_number
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    MEASURES,
    OBSERVATION_KEY,
    SYMBOL_COLUMN,
    TIMESTAMP_NTZ,
    Measure,
    SchemaError,
    staging_schema,
    get_value_columns,
)


@dataclass(frozen=True)
class ValueParsers:
    """Format-specific value parsers. Each parses a string column and returns null if invalid."""

    number: Callable[[Column], Column]
    whole_number: Callable[[Column], Column]
    instant: Callable[[Column], Column]


def to_staging_rows(
    batch: DataFrame, loaded_at: datetime, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Convert a batch with `name:unit` columns to the staging schema, with one load timestamp.

    Names are case-insensitive and may be in any order. Missing parameters and non-integer symbols
    become null. Raises a `SchemaError` naming an unknown or duplicate column, or a missing key.
    """
    units = _parse_header_units(batch.columns, get_value_columns(measures))
    batch = batch.toDF(*units)
    columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in staging_schema(measures)
    }
    columns |= {name: F.col(name).cast("double") for name in units}
    columns[SYMBOL_COLUMN] = whole_number(columns[SYMBOL_COLUMN])
    columns |= {
        m.unit_column: F.lit(units[m.column]) for m in measures if m.column in units
    }
    columns["load_timestamp"] = utc.to_timestamp_ntz(utc.literal(loaded_at))
    columns["validdate"] = F.col("validdate")
    if batch.schema["validdate"].dataType == TIMESTAMP_NTZ:
        columns["validdate"] = utc.to_instant(F.col("validdate"))
    return batch.select(*(column.alias(name) for name, column in columns.items()))


def with_header_check(
    df: DataFrame, measures: Sequence[Measure], ignore_case: bool
) -> DataFrame:
    """Validate each row's `header`, an array of field names.

    Adds `names` (the field names without units), `status` ('ok' or the first error code found)
    and `culprit` (the leftmost field with that error).
    """

    def normalize_name(field: Column) -> Column:
        base_name = F.substring_index(field, ":", 1)
        return F.lower(base_name) if ignore_case else base_name

    def is_unknown(field: Column, index: Column) -> Column:
        base_name = F.col("names")[index]
        is_known = F.when(
            field.contains(":"), base_name.isin(get_value_columns(measures))
        )
        return ~is_known.otherwise(base_name.isin(*OBSERVATION_KEY))

    def is_duplicate(field: Column, index: Column) -> Column:
        return F.array_position("names", F.col("names")[index]) <= index

    error_checks = {
        "extra_colon": lambda field: F.substring_index(field, ":", 2) != field,
        "unknown_column": is_unknown,
        "repeated_column": is_duplicate,
    }
    has_key = F.least(*(F.array_contains("names", name) for name in OBSERVATION_KEY))
    status = F.coalesce(
        *(F.when(F.col(error).isNotNull(), error) for error in error_checks),
        F.when(has_key, "ok").otherwise("missing_key"),
    )
    return (
        df.withColumn("names", F.transform("header", normalize_name))
        .withColumns(
            {
                error: F.get(F.filter("header", check), 0)
                for error, check in error_checks.items()
            }
        )
        .withColumns({"status": status, "culprit": F.coalesce(*error_checks)})
        .drop(*error_checks)
    )


def with_staging_columns(
    df: DataFrame, measures: Sequence[Measure], parsers: ValueParsers, text_column: str
) -> DataFrame:
    """Parse `cells` from the output of `with_header_check`, treating nulls as omitted values.

    Adds the staging columns, using `landed_at` as the load timestamp. Invalid rows also get a
    rejection `reason` and a copy of `text_column` in `text`.
    """

    def select_by_name(names: Sequence[str], array_column: str) -> Column:
        def get_element(name: Column) -> Column:
            return F.get(array_column, F.array_position("names", name).cast("int") - 1)

        return F.transform(F.lit(list(names)), get_element)

    def count_non_null(array_column: str) -> Column:
        return F.size(F.array_compact(array_column))

    measure_columns = [m.column for m in measures]
    numeric_columns = [*COORDINATE_COLUMNS, *measure_columns]
    time_text = F.col("other_texts")[0]
    symbol_text = F.col("other_texts")[1]
    extracted = {
        "number_texts": select_by_name(numeric_columns, "cells"),
        "other_texts": select_by_name(["validdate", SYMBOL_COLUMN], "cells"),
        "units": F.transform(
            select_by_name(measure_columns, "header"),
            lambda h: F.substring_index(h, ":", -1),
        ),
    }
    parsed = {
        "numbers": F.transform("number_texts", parsers.number),
        "validdate": parsers.instant(time_text),
        SYMBOL_COLUMN: parsers.whole_number(symbol_text),
        "load_timestamp": F.col("landed_at"),
    }
    unpacked = {
        name: F.col("numbers")[index] for index, name in enumerate(numeric_columns)
    }
    unpacked |= {
        m.unit_column: F.col("units")[index] for index, m in enumerate(measures)
    }
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(unpacked["lat"].isNull() | unpacked["lon"].isNull(), "bad_coordinate")
        .when(F.isnull("validdate"), "bad_time")
        .when(count_non_null("numbers") < count_non_null("number_texts"), "bad_value")
        .when(F.isnull(SYMBOL_COLUMN) & symbol_text.isNotNull(), "bad_symbol")
    )
    return (
        df.withColumns(extracted)
        .withColumns(parsed)
        .withColumns({**unpacked, "reason": reason})
        .withColumn("text", F.when(F.isnotnull("reason"), F.col(text_column)))
    )


def _parse_header_units(
    header: list[str], value_columns: Sequence[str]
) -> dict[str, str]:
    units = {}
    for field in header:
        name, colon, unit = field.partition(":")
        name = name.lower()
        if ":" in unit or name not in (value_columns if colon else OBSERVATION_KEY):
            raise SchemaError(f"unexpected column {field}")
        if name in units:
            raise SchemaError(f"repeated column {field}")
        units[name] = unit
    for name in OBSERVATION_KEY:
        if name not in units:
            raise SchemaError(f"missing column {name}")
    return units
