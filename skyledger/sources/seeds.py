"""Load and export manually maintained seed tables as CSV, and apply location edits."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import get_latest_per_key, anti_join_keys
from skyledger.schemas import DOUBLE, SEED_SCHEMAS, SchemaError
from skyledger.session import run_concurrently, materialize
from skyledger.warehouse.layout import Warehouse

# RFC 4180: quotes are doubled, quoted fields may contain line breaks, whitespace is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.csv` with its declared schema. Empty fields become null.

    The read fails on a missing or mismatched header, a wrong field count or a type mismatch.
    A header-only file yields an empty DataFrame.
    """
    path = f"{folder}/{name}.csv"
    if spark.read.text(path).where(F.col("value").rlike(r"[^\s\uFEFF]")).isEmpty():
        raise SchemaError(f"{path} has no header")
    # With the default charToEscapeQuoteEscaping, the reader drops NUL characters.
    return spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"').csv(
        path, SEED_SCHEMAS[name], multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def load_seeds(warehouse: Warehouse, folder: str) -> None:
    """Initialize the warehouse and overwrite its four seed tables from the CSV files in `folder`.

    All files are materialized first, so a malformed file leaves every table unchanged.
    """

    def materialize_seed(name: str) -> DataFrame:
        return materialize(read_seed(warehouse.spark, folder, name))

    seeds = dict(
        zip(
            SEED_SCHEMAS,
            run_concurrently(
                warehouse.spark, *(partial(materialize_seed, n) for n in SEED_SCHEMAS)
            ),
        )
    )
    warehouse.create()
    warehouse.replace_lists(seeds)


def export_seeds(
    spark: SparkSession, seeds: Mapping[str, DataFrame], folder: str
) -> None:
    """Export seed tables for editing, in the CSV format `load_seeds` reads. Never overwrites."""

    def export_seed(name: str, df: DataFrame) -> None:
        df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}.csv", quoteAll=True)

    run_concurrently(
        spark, *(partial(export_seed, name, df) for name, df in seeds.items())
    )


def unpivot_seeds(seeds: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the seed tables into long format, with one row per table, id and column."""

    def unpivot_seed(name: str, df: DataFrame) -> DataFrame:
        column_structs = []
        for field in df.drop("id").schema:
            value, null_value = F.col(field.name), F.lit(None)
            text, number = (
                (null_value, value) if field.dataType == DOUBLE else (value, null_value)
            )
            column_structs.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    text.cast("string").alias("text_value"),
                    number.cast("double").alias("number_value"),
                )
            )
        return df.select(
            F.lit(name).alias("table_name"), "id", F.inline(F.array(*column_structs))
        )

    return reduce(
        DataFrame.union, (unpivot_seed(name, df) for name, df in seeds.items())
    )


def apply_location_edits(locations: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edit for each location id as an upsert or a delete."""
    latest_edits = get_latest_per_key(edits, ["location_id"], "edited_at", "edit_id")
    latest_edits = latest_edits.withColumnRenamed("location_id", "id")
    upserts = latest_edits.where(~F.col("removed")).select(locations.columns)
    return anti_join_keys(locations, latest_edits, ["id"]).unionByName(upserts)
