"""Validate staged rows against the warehouse's data quality rules and seed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo, utc
from skyledger.operators.merge import get_latest_per_key, anti_join_keys
from skyledger.operators.merge import with_join_hint
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    MEASURES,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    SYMBOL_COLUMN,
    STRING,
    UNIT_COLUMNS,
    build_schema,
)
from skyledger.session import run_concurrently
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.table import Table

_REFERENCED_FIELD_TYPES = {
    "lat": "double",
    "lon": "double",
    "symbol": "bigint",
    "unit": "string",
}


def find_duplicate_keys(staged_df: DataFrame) -> DataFrame:
    """Return the keys duplicated within a load, with their row count in `copies`."""
    counts_df = staged_df.groupBy("load_timestamp", *OBSERVATION_KEY).agg(
        F.count("*").alias("copies")
    )
    return counts_df.where("copies > 1")


def with_rule_violations(
    staged_df: DataFrame, data_parameters: DataFrame, weather_conditions: DataFrame
) -> DataFrame:
    """Add `reasons`, a comma-separated list of the rules each row violates (empty if none)."""
    # Avoid shuffling in these joins: the key is skewed, as nearly all rows have the same unit.
    units_df = with_join_hint(
        data_parameters.select("dataitem_unit").distinct(), data_parameters.count()
    )
    symbols_df = with_join_hint(
        weather_conditions.select("id"), weather_conditions.count()
    )
    joined_df = staged_df
    lookups = {**dict.fromkeys(UNIT_COLUMNS, units_df), SYMBOL_COLUMN: symbols_df}
    for column, lookup_df in lookups.items():
        lookup_column = f"listed_{column}"
        joined_df = joined_df.join(
            lookup_df.toDF(lookup_column), F.col(column) == F.col(lookup_column), "left"
        )

    def is_unmatched(column: str) -> Column:
        return F.col(column).isNotNull() & F.col(f"listed_{column}").isNull()

    rules = {
        "null_key": F.greatest(*map(F.isnull, OBSERVATION_KEY)),
        "off_globe": ~geo.on_globe(),
        "off_hour": ~utc.on_the_hour("validdate"),
        "future": utc.to_timestamp_ntz("validdate") > F.col("load_timestamp"),
        "unknown_unit": F.greatest(*map(is_unmatched, UNIT_COLUMNS)),
        "unknown_symbol": is_unmatched(SYMBOL_COLUMN),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return joined_df.select(*staged_df.columns, reasons.alias("reasons"))


def get_quarantine_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the table for valid rows and the quarantine table."""
    return (
        warehouse.table("staging/weather_clean", STAGING_SCHEMA),
        warehouse.table(
            "staging/weather_quarantine", build_schema(*STAGING_SCHEMA, reasons=STRING)
        ),
    )


def quarantine_invalid_rows(warehouse: Warehouse, checked_df: DataFrame) -> DataFrame:
    """Split `with_rule_violations` output into clean and quarantine tables; return invalid rows."""
    clean_table, quarantine_table = get_quarantine_tables(warehouse)
    is_valid = F.col("reasons") == ""
    run_concurrently(
        warehouse.spark,
        lambda: clean_table.replace(checked_df.where(is_valid).drop("reasons")),
        lambda: quarantine_table.replace(checked_df.where(~is_valid)),
    )
    return quarantine_table.read()


def find_orphan_keys(
    staged_df: DataFrame,
    location_parameters: DataFrame,
    data_parameters: DataFrame,
    weather_conditions: DataFrame,
) -> DataFrame:
    """Return the coordinates, symbols and units referenced by facts but missing from seed tables.

    Foreign keys are hashed rather than looked up, so no other step detects orphans. Facts are first
    counted per coordinate and per combination of codes; only those counts are joined to the seeds.
    """
    code_columns = [SYMBOL_COLUMN, *UNIT_COLUMNS]
    versions_df = staged_df.select(*OBSERVATION_KEY, *code_columns, "load_timestamp")
    usage_df = (
        get_latest_per_key(versions_df, OBSERVATION_KEY, "load_timestamp")
        .groupingSets(
            [COORDINATE_COLUMNS, code_columns], *COORDINATE_COLUMNS, *code_columns
        )
        .agg(
            (F.grouping("lat") == 0).alias("is_location"),
            F.count("*").alias("facts"),
            F.min("validdate").alias("first_seen"),
            F.max("validdate").alias("last_seen"),
        )
    )
    location_keys = F.array(_build_foreign_key_target("location", lat="lat", lon="lon"))
    code_keys = F.array(
        _build_foreign_key_target("condition", symbol=SYMBOL_COLUMN),
        *(_build_foreign_key_target(m.name, unit=m.unit_column) for m in MEASURES),
    )
    foreign_keys_df = usage_df.select(
        F.inline(F.when(F.col("is_location"), location_keys).otherwise(code_keys)),
        "facts",
        "first_seen",
        "last_seen",
    )
    unit_keys = F.array(
        *(_build_foreign_key_target(m.name, unit="dataitem_unit") for m in MEASURES)
    )
    seed_keys_df = (
        location_parameters.select(
            _build_foreign_key_target("location", lat="latitude", lon="longitude")
        )
        .union(
            weather_conditions.select(
                _build_foreign_key_target("condition", symbol="id")
            )
        )
        .union(data_parameters.select(F.explode(unit_keys)))
        .toDF("target")
        .select("target.*")
        .distinct()
    )
    return (
        anti_join_keys(foreign_keys_df, seed_keys_df, seed_keys_df.columns)
        .groupBy(seed_keys_df.columns)
        .agg(
            F.sum("facts").alias("facts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _build_foreign_key_target(reference_type: str, **columns: str) -> Column:
    """Build a struct identifying a foreign key's target, with unused fields set to null."""
    fields = [
        (
            F.col(columns[name]) if name in columns else F.lit(None).cast(type_name)
        ).alias(name)
        for name, type_name in _REFERENCED_FIELD_TYPES.items()
    ]
    return F.struct(F.lit(reference_type).alias("reference"), *fields)
