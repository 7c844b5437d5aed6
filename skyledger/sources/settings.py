"""Read load settings and parameter codes from the configuration tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import MEASURES, Measure, get_value_columns
from skyledger.warehouse.readings import active

# Setting names in the configuration table.
START_SETTING = "start_datetime_UTC"
END_SETTING = "end_datetime_UTC"
DEFAULT_HOURS_SETTING = "default_time_interval_hours"


@dataclass(frozen=True)
class WindowSettings:
    """Unparsed load window settings. None means the setting is not active."""

    start: str | None = None
    end: str | None = None
    default_hours: str | None = None

    @property
    def explicit(self) -> bool:
        return self.start is not None and self.end is not None


def get_active_settings(configuration_parameters: DataFrame) -> DataFrame:
    """Return the value of each active setting, resolving duplicate names by highest id."""
    value = F.max_by("parameter_value", "id").alias("parameter_value")
    return active(configuration_parameters).groupBy("parameter_name").agg(value)


def get_window_settings(configuration_parameters: DataFrame) -> WindowSettings:
    """Return the three window settings. An active but empty setting counts as set but invalid."""
    names = (START_SETTING, END_SETTING, DEFAULT_HOURS_SETTING)
    settings = get_active_settings(configuration_parameters).where(
        F.col("parameter_name").isin(*names)
    )
    values = {name: value or "" for name, value in settings.collect()}
    return WindowSettings(*map(values.get, names))


def parameter_codes(data_parameters: DataFrame) -> list[str]:
    """Return the codes of active parameters that have a unit, ordered by id.

    The table is manually maintained, so it is small enough to collect.
    """
    parameters = _get_active_parameters_with_code(data_parameters).where(
        "parameter_code is not null"
    )
    return [
        code for _, code in sorted(parameters.select("id", "parameter_code").collect())
    ]


def get_parameter_codes(
    data_parameters: DataFrame, measures: Sequence[Measure] = MEASURES
) -> list[str]:
    """Return the code of the active parameter with the highest id for each value column."""
    latest_parameters = (
        _get_active_parameters_with_code(data_parameters)
        .where(F.col("value_column").isin(get_value_columns(measures)))
        .groupBy("value_column")
        .agg(F.max_by("parameter_code", "id").alias("code"), F.max("id").alias("id"))
        .where("code is not null")
    )
    return [
        row.code for row in sorted(latest_parameters.collect(), key=lambda row: row.id)
    ]


def _get_active_parameters_with_code(data_parameters: DataFrame) -> DataFrame:
    """Return active parameters with their `name_frequency:unit` code, omitting null name parts."""
    value_column = F.concat_ws("_", "dataitem_name", "dataitem_frequency")
    code = F.concat(value_column, F.lit(":"), "dataitem_unit")
    return active(data_parameters).withColumns(
        {"value_column": value_column, "parameter_code": code}
    )
