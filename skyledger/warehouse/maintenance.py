"""Warehouse maintenance: drift detection, mart rebuilds and small-file compaction."""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.keys import fingerprint, pack_key, unpack_key
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.schemas import DATE, MEASURES
from skyledger.session import run_concurrently
from skyledger.warehouse import models
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.table import DAY_COLUMN, Days, Table
from skyledger.warehouse.transform import rebuild_seed_dimensions
from skyledger.warehouse.values import BUSINESS_NAMES, fold_values, unfold_values

log = logging.getLogger(__name__)

# About 100 MB of history or facts.
ROWS_PER_FILE = 2_000_000

# Each output file needs its own scan, so this bounds the number of scans in one query plan.
_FILES_PER_ROUND = 256


def compute_fact_drift(warehouse: Warehouse, days: Days | None = None) -> DataFrame:
    """Count differences per UTC day between the stored facts and facts rebuilt from history.

    A fact is `missing`, `stale` (any column differs) or `surplus` (no matching history row). Facts
    have no observation timestamp, so surplus facts are counted under their partition day.
    """
    row_hash = fingerprint(*warehouse.facts.schema.names)
    history_df = warehouse.history.read(days)
    join_key = pack_key("weather_data_id").alias("key")
    rebuilt_df = models.build_facts(history_df, "validdate").select(
        join_key, utc.date_of("validdate").alias("observed"), row_hash.alias("rebuilt")
    )
    stored_df = warehouse.facts.read_with_day("filed_under", days)
    stored_df = stored_df.select(join_key, "filed_under", row_hash.alias("stored"))
    num_tasks = estimate_task_count(
        warehouse.spark, max(history_df.count(), stored_df.count())
    )
    rebuilt_df, stored_df = (
        repartition_with_task_id(df, num_tasks, "key").hint("merge")
        for df in (rebuilt_df, stored_df)
    )
    day = F.when(F.isnull("rebuilt"), F.col("filed_under")).otherwise(F.col("observed"))
    return (
        rebuilt_df.join(stored_df, ["key", TASK_COLUMN], "full")
        .groupBy(day.alias("obs_date"))
        .agg(
            F.count("rebuilt").alias("history_rows"),
            F.count_if(F.isnull("stored")).alias("missing"),
            F.count_if(F.col("stored") != F.col("rebuilt")).alias("stale"),
            F.count_if(F.isnull("rebuilt")).alias("surplus"),
        )
    )


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild the fact table and all four dimensions from history and the seed tables."""
    history_df = warehouse.history.read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.facts.replace(models.build_facts(history_df, "validdate")),
        lambda: warehouse.dates.replace(models.build_date_dimension(history_df)),
        lambda: rebuild_seed_dimensions(warehouse),
    )


def count_files_by_day(table: Table) -> DataFrame:
    """Count the non-empty `files` and the `rows` per day partition without reading data columns."""
    files_df = table.read_with_day(DAY_COLUMN).select(
        DAY_COLUMN, F.input_file_name().alias("file")
    )
    return files_df.groupBy(DAY_COLUMN).agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("rows")
    )


def compact(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> Days:
    """Compact history and fact partitions that have too many files, and return the affected days.

    Row contents are unchanged, and each day switches to its new files atomically. Each task merges
    a subset of a day's files into one, which avoids a shuffle and spreads large days across tasks.
    History is sorted by timestamp and location, which keeps files small and lets timestamp filters
    skip most of each file.
    """
    history_sort_columns = ("validdate", "latitude", "longitude")
    history_days, fact_days = run_concurrently(
        warehouse.spark,
        lambda: _compact_table(warehouse.history, history_sort_columns, rows_per_file),
        lambda: _compact_table(
            warehouse.facts, ("date_id", "location_id"), rows_per_file
        ),
    )
    log.info(
        "Compacted %d days of history and %d of facts",
        len(history_days),
        len(fact_days),
    )
    return history_days | fact_days


def _compact_table(
    table: Table, sort_columns: Sequence[str], rows_per_file: int
) -> set:
    target_file_counts = {
        day: target_count
        for day, file_count, row_count in count_files_by_day(table).collect()
        if file_count > (target_count := math.ceil(row_count / rows_per_file))
    }
    batches = defaultdict(list)
    for day, file_offset in zip(
        target_file_counts, accumulate(target_file_counts.values(), initial=0)
    ):
        batches[file_offset // _FILES_PER_ROUND].append(day)
    for days in batches.values():
        table.rearrange(
            days,
            lambda rows: _sort_within_partitions(
                _read_in_day_partitions(rows, target_file_counts),
                table.key,
                sort_columns,
            ),
        )
    return set(target_file_counts)


def _read_in_day_partitions(
    rows: DataFrame, wanted: Mapping[date | None, int]
) -> DataFrame:
    """Bin-pack each day's files into `wanted[day]` partitions, each scanning only its own files."""
    file_path = F.col("_metadata.file_path")
    paths_by_bin = defaultdict(list)
    bin_sizes = Counter()
    for day, path, row_count in sorted(
        rows.groupBy(DAY_COLUMN, file_path).count().collect(), key=lambda row: -row[2]
    ):
        smallest_bin = min(
            ((day, index) for index in range(wanted[day])), key=bin_sizes.__getitem__
        )
        paths_by_bin[smallest_bin].append(path)
        bin_sizes[smallest_bin] += row_count
    bin_dfs = [
        rows.where(
            F.col(DAY_COLUMN).eqNullSafe(F.lit(day and str(day)).cast(DATE))
            & file_path.isin(paths)
        )
        for (day, _), paths in paths_by_bin.items()
    ]
    # The outer `coalesce` merges no partitions. It stops Spark from compiling later steps once per bin.
    return reduce(DataFrame.union, (bin_df.coalesce(1) for bin_df in bin_dfs)).coalesce(
        len(bin_dfs)
    )


def _sort_within_partitions(
    rows: DataFrame, key: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Sort history or fact rows within partitions, packing them during the sort to reduce size."""
    default_units = {f"{m.name}_unit": f"'{m.unit}'" for m in MEASURES}
    if not default_units.keys() <= set(rows.columns):
        default_units = {
            f"{name}_id": f"md5({unit})" for name, unit in default_units.items()
        }
    has_default_units = " and ".join(
        f"{name} = {unit}" for name, unit in default_units.items()
    )
    unpacked_units = {
        name: F.expr(f"if(_units is null, {default_units[name]}, _units.{name})")
        for name in default_units
    }
    return (
        rows.withColumns({name: pack_key(name) for name in key})
        .withColumn(
            "_units",
            F.expr(
                f"if({has_default_units}, null, struct({', '.join(default_units)}))"
            ),
        )
        .drop(*default_units)
        .transform(fold_values, BUSINESS_NAMES)
        .sortWithinPartitions(*sort_columns)
        .transform(unfold_values, BUSINESS_NAMES)
        .withColumns({name: unpack_key(name) for name in key} | unpacked_units)
    )
