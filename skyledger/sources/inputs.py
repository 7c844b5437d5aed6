"""Readers for job input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_SCHEMAS
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.models import history_to_staging

DIMENSION_SEEDS = ("location_parameters", "data_parameters", "weather_conditions")


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet files at `path` using the declared schema of the input table `name`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """Reader for tables at `<folder>/<name>.parquet` (file or directory), using declared schemas.

    If the folder is a warehouse, its seed tables are read directly, `weather_raw` maps to its
    history table and `weather_pending` maps to its staging table.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        if self._warehouse:
            tables = {
                **self._warehouse.lists,
                "weather_pending": self._warehouse.staging,
            }
            if name in tables:
                return tables[name].read().select(INPUT_SCHEMAS[name].names)
            if name == "weather_raw":
                return history_to_staging(self._warehouse.history.read())
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")

    def select(self, *names: str) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.folder)
        return warehouse if warehouse.staging.exists() else None
