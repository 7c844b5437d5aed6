"""Publish the star schema as a denormalized table that analysts can query without joins."""

import hashlib
import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import fingerprint
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.schemas import DATE, STRING, build_schema, flat_schema
from skyledger.session import MAX_OPEN_FILES, create_local_df
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.star import NATURAL_KEY, read_star
from skyledger.warehouse.table import Days, Table
from skyledger.warehouse.values import BUSINESS_NAMES, fold_values, unfold_values

log = logging.getLogger(__name__)

_SIGNATURES_SCHEMA = build_schema(day=DATE, signature=STRING)


def get_flat_table(warehouse: Warehouse) -> Table:
    """Return the published flat table: one row per fact, with dimension keys resolved to names."""
    schema = flat_schema(warehouse.measures)
    return warehouse.table("published/flat_weather", schema, NATURAL_KEY, "validdate")


def publish(warehouse: Warehouse) -> Days:
    """Incrementally refresh the flat table from the star schema and return the refreshed days.

    The star schema is not modified. Each published day has a signature of its source data, so a
    routine run reads and writes only days with new or changed facts. Editing a seed table triggers
    a full refresh.
    """
    flat_table = get_flat_table(warehouse)
    signatures_table = warehouse.table("published/signatures", _SIGNATURES_SCHEMA)
    published_signatures = set(map(tuple, signatures_table.read().collect()))
    current_signatures = _compute_day_signatures(warehouse)
    changed_days = {day for day, _ in published_signatures ^ current_signatures}
    if changed_days:
        # Delete stale signatures first, so an interrupted run never leaves one that mismatches the data.
        if published_signatures - current_signatures:
            signatures_table.replace(
                create_local_df(
                    warehouse.spark,
                    list(published_signatures & current_signatures),
                    _SIGNATURES_SCHEMA,
                )
            )
        flat_df = read_star(warehouse, "load_timestamp", days=changed_days)
        # Reshuffle the wide rows only if a task cannot keep a file open for every day.
        flat_table.replace(
            (
                flat_df
                if len(changed_days) < MAX_OPEN_FILES
                else flat_table.clustered(flat_df, changed_days)
            ),
            changed_days,
        )
        signatures_table.replace(
            create_local_df(
                warehouse.spark, list(current_signatures), _SIGNATURES_SCHEMA
            )
        )
    log.info("Published %d days to %s", len(changed_days), flat_table.name)
    return changed_days


def with_outcome(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'inserted', 'updated' or 'kept' relative to `previous_df`."""
    join_key = F.struct(*NATURAL_KEY).alias("_key")
    row_hash = fingerprint(*current_df.columns)
    num_tasks = estimate_task_count(
        current_df.sparkSession, max(current_df.count(), previous_df.count())
    )
    partition_columns = ("latitude", "longitude")
    previous_hashes_df = repartition_with_task_id(
        previous_df.select(*NATURAL_KEY, row_hash.alias("_content")),
        num_tasks,
        *partition_columns
    )
    previous_hashes_df = previous_hashes_df.select(
        join_key, "_content", TASK_COLUMN
    ).hint("merge")
    outcome = (
        F.when(F.isnull("_content"), "inserted")
        .when(F.col("_content") == row_hash, "kept")
        .otherwise("updated")
    )
    partitioned_df = repartition_with_task_id(
        fold_values(current_df, BUSINESS_NAMES), num_tasks, *partition_columns
    ).select("*", join_key)
    joined_df = unfold_values(
        partitioned_df.join(previous_hashes_df, ["_key", TASK_COLUMN], "left"),
        BUSINESS_NAMES,
    )
    return joined_df.select(*current_df.columns, outcome.alias("outcome"))


def _compute_day_signatures(warehouse: Warehouse) -> set[tuple[date | None, str]]:
    """Hash each fact partition's folder names together with the seed table checksums."""
    seed_checksums = _compute_seed_checksums(warehouse)
    return {
        (
            day,
            hashlib.sha256(" ".join([*seed_checksums, *folders]).encode()).hexdigest(),
        )
        for day, folders in warehouse.facts.folders_by_day().items()
    }


def _compute_seed_checksums(warehouse: Warehouse) -> list[str]:
    # Hash the contents: every run rewrites the seed dimensions, so their folders always change.
    dimensions = (warehouse.locations, warehouse.units, warehouse.conditions)
    location_parameters_df = warehouse.location_parameters.read().drop("active")
    checksum_dfs = [
        df.agg(F.sum(fingerprint(*df.columns).cast("decimal(38)")))
        for df in (location_parameters_df, *(table.read() for table in dimensions))
    ]
    return sorted(
        str(row[0]) for row in reduce(DataFrame.union, checksum_dfs).collect()
    )
