"""Warehouse table definitions, organized by layer."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.folders import Folder
from skyledger.functions.keys import NULL_KEY
from skyledger.session import run_concurrently, create_scratch_folder
from skyledger.warehouse.table import Table

LAYERS = ("config", "staging", "pstaging", "marts")

# Column names used alongside the measures when rows are parsed, merged, archived or read back.
_RESERVED_COLUMNS = (
    "archive_run date file_id key line line_no odd_units payload reason record_id stored_at symbol "
    "text utc_day write"
).split()


class Warehouse:
    """The warehouse tables stored under one root folder.

    `config` defines what to load, `staging` holds the delta being processed, `pstaging` the
    persistent history and `marts` the star schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        self.configuration_parameters = self._list("config", "configuration_parameters")
        self.location_parameters = self._list("config", "location_parameters")
        self.data_parameters = self._list("config", "data_parameters")
        self.weather_conditions = self._list("staging", "weather_conditions")

        self._open_observations()
        self.dates = self.table("marts/d_date", schemas.DATE_DIM_SCHEMA, ["date_id"])
        self.locations = self.table(
            "marts/d_location", schemas.LOCATION_DIM_SCHEMA, ["location_id"]
        )
        self.units = self.table("marts/d_unit", schemas.UNIT_DIM_SCHEMA, ["unit_id"])
        self.conditions = self.table(
            "marts/d_weather_condition",
            schemas.CONDITION_DIM_SCHEMA,
            ["weather_condition_id"],
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def lists(self) -> dict[str, Table]:
        """The manually maintained seed tables, keyed by name."""
        return {name: getattr(self, name) for name in schemas.SEED_SCHEMAS}

    @property
    def models(self) -> list[Table]:
        """The six tables that the transform builds."""
        return [
            self.history,
            self.dates,
            self.locations,
            self.units,
            self.conditions,
            self.facts,
        ]

    @property
    def tables(self) -> list[Table]:
        """All pipeline tables: seeds, staging and models."""
        return [*self.lists.values(), self.staging, *self.models]

    def table(
        self,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> Table:
        """Return the table at `path`, given as `<layer>/<name>`."""
        return Table(self.spark, f"{self.root}/{path}", schema, key, dated_by)

    def create(self) -> None:
        """Create the layer folders and an empty staging table if they do not exist."""
        for layer in LAYERS:
            Folder(self.spark, f"{self.root}/{layer}").create()
        if not self.staging.exists():
            self.staging.replace(self.staging.read())

    def create_views(self) -> None:
        """Register each table's current snapshot as a Spark SQL temporary view of the same name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.name)

    def replace_lists(self, seeds: Mapping[str, DataFrame]) -> None:
        steps = [
            partial(self.lists[name].replace, seed_df)
            for name, seed_df in seeds.items()
        ]
        run_concurrently(self.spark, *steps)

    def add_measure(self, name: str) -> bool:
        """Add a measure to the staging, history and fact schemas. Return False if it already exists.

        A single marker file evolves all three schemas at once without rewriting data: existing rows
        read back with a null value and unit. Raises `SchemaError` if the name is invalid or in use.
        Other processes must reopen the warehouse before writing to it again.
        """
        if name in (measure.column for measure in self.measures):
            return False
        table_schemas = (self.staging.schema, self.history.schema, self.facts.schema)
        used_columns = {field.name for schema in table_schemas for field in schema}
        used_columns.update(schemas.flat_schema(self.measures).names, _RESERVED_COLUMNS)
        new_columns = {
            name + suffix for suffix in ("", "_unit", "_unit_id", "_unit_name")
        }
        if new_columns & used_columns or not re.fullmatch(
            r"[a-z][a-z0-9_]*(?<!_unit)", name
        ):
            raise schemas.SchemaError(
                f"{name!r} is not a free, lower-case name for a measure"
            )
        self._added_measures().write_text(f"{len(self.measures):04}-{name}", "")
        self._open_observations()
        return True

    def widened(self, staged_df: DataFrame) -> DataFrame:
        """Add null value and unit columns for each added measure missing from `staged_df`."""
        for measure in self.measures[len(schemas.MEASURES) :]:
            if measure.column not in staged_df.columns:
                missing_columns = {
                    measure.column: schemas.DOUBLE,
                    measure.unit_column: schemas.STRING,
                }
                null_columns = {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in missing_columns.items()
                }
                staged_df = staged_df.withColumns(null_columns)
        return staged_df

    def _added_measures(self) -> Folder:
        return Folder(self.spark, f"{self.root}/config/added_measures")

    def _open_observations(self) -> None:
        """Initialize the staging, history and fact tables, whose schemas depend on the measures."""
        added_names = [
            entry.partition("-")[2] for entry in self._added_measures().names("[0-9]*")
        ]
        self.measures = measures = (
            *schemas.MEASURES,
            *(schemas.Measure(name, name) for name in added_names),
        )
        open_observation_table = partial(
            self.table, key=["weather_data_id"], dated_by="validdate"
        )
        self.staging = self.table(
            "staging/weather_raw", schemas.staging_schema(measures)
        )
        history = open_observation_table(
            "pstaging/weather_raw_p", schemas.history_schema(measures)
        )
        self.history = replace(
            history, natural_key=("latitude", "longitude", "validdate")
        )
        facts = open_observation_table(
            "marts/f_weather_data", schemas.fact_schema(measures)
        )
        self.facts = replace(
            facts, defaults={f"{name}_unit_id": NULL_KEY for name in added_names}
        )

    def _list(self, layer: str, name: str) -> Table:
        return self.table(f"{layer}/{name}", schemas.SEED_SCHEMAS[name], ["id"])
