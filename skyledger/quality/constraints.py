"""The test task: validate the not-null and unique constraints of the six model tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.grouping import group_by_packed_key
from skyledger.warehouse.layout import Warehouse

# Columns that must be non-null, in addition to each table's key, which must also be unique.
REQUIRED_COLUMNS = {
    "weather_raw_p": ("latitude", "longitude", "validdate", "load_timestamp"),
    "d_date": ("date", "year", "month", "day", "day_of_week"),
    "d_location": ("latitude", "longitude"),
    "d_unit": ("unit",),
    "d_weather_condition": ("condition_description",),
    "f_weather_data": ("date_id", "location_id"),
}


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run every constraint check and return one row per check. No tables are modified."""
    reports = [
        check_table(table.read(), *table.key, REQUIRED_COLUMNS[table.name]).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in warehouse.models
    ]
    return reduce(DataFrame.union, reports)


def check_table(df: DataFrame, key: str, required_columns: Sequence[str]) -> DataFrame:
    """Run all constraint checks for one table in a single scan.

    `failures` counts rows for a 'not_null' check, and duplicated key values for the 'unique' check.
    """
    not_null_columns = [key, *required_columns]
    null_flags_df = df.select(
        key, *(F.isnull(name).alias(f"null_{name}") for name in not_null_columns)
    )
    null_counts = [
        F.count_if(f"null_{name}").alias(f"null_{name}") for name in not_null_columns
    ]
    key_counts_df = group_by_packed_key(null_flags_df, key).agg(
        F.count(key).alias("copies"), *null_counts
    )
    failures = {
        (name, "not_null"): F.zeroifnull(F.sum(f"null_{name}"))
        for name in not_null_columns
    }
    failures[key, "unique"] = F.count_if(F.col("copies") > 1)
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(check).alias("check_name"),
            n.alias("failures"),
        )
        for (name, check), n in failures.items()
    ]
    report_df = key_counts_df.agg(F.array(*checks).alias("checks")).select(
        F.inline("checks")
    )
    return report_df.withColumn("passed", F.col("failures") == 0)
