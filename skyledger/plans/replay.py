"""Rebuild history from archived loads, and verify merge idempotency and crash recovery."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.keys import fingerprint
from skyledger.operators.merge import get_latest_per_key_sorted
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.schemas import (
    BIGINT,
    DATE,
    HISTORY_SCHEMA,
    INT,
    OBSERVATION_KEY,
    build_schema,
)
from skyledger.session import run_concurrently, materialize, create_local_df
from skyledger.warehouse import models
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.star import NATURAL_KEY
from skyledger.warehouse.table import Table
from skyledger.warehouse.transform import upsert_history

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("inserted", "updated", "changed", "history_rows")
_REPORT_SCHEMA = build_schema(
    week_start=DATE, attempt=INT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)
_NON_CONTENT_COLUMNS = ("weather_data_id", *NATURAL_KEY, "load_timestamp")


class _SimulatedCrash(BaseException):
    """An injected failure that, like a process kill, bypasses `except Exception` cleanup."""


class _CrashingTable(Table):
    """A table whose writer crashes after writing about half of the rows."""

    def _write(self, df: DataFrame, path: str) -> None:
        super()._write(df.where(F.xxhash64(*self.key) < 0), path)
        raise _SimulatedCrash(f"stopped while writing {path}")


def replay_loads(
    warehouse: Warehouse, archive_df: DataFrame, attempts: int = 1
) -> DataFrame:
    """Upsert archived staging rows into history, batched by load week, oldest first.

    Returns merge metrics per week and attempt. Each batch is applied `attempts` times, which shows
    idempotency: only the first attempt inserts or changes anything.
    """
    history, week = warehouse.history, F.col("week")
    load_week = utc.week_start(F.col("load_timestamp").cast("date"))
    partitioned_df = models.repartition_by_day_and_location(archive_df).withColumn(
        "week", load_week
    )
    latest_df = get_latest_per_key_sorted(
        partitioned_df, ["week", *OBSERVATION_KEY, TASK_COLUMN], "load_timestamp"
    )
    deltas_df = materialize(
        models.unpack_rows(latest_df.drop(TASK_COLUMN)), "week", compression="zstd"
    )
    daily_counts = deltas_df.groupBy(week, utc.date_of("validdate")).count().collect()

    # Reads are pinned to a table version, so the counts can be deferred until after the upserts.
    report_tasks = []
    for monday in sorted({monday for monday, _, _ in daily_counts}):
        counts_by_day = {
            day: count
            for week_start, day, count in daily_counts
            if week_start == monday
        }
        delta_df = models.history_rows(deltas_df.where(week == monday).drop("week"))
        for attempt in range(1, attempts + 1):
            before_df = history.read(counts_by_day)
            history.upsert(delta_df, counts_by_day, sum(counts_by_day.values()))
            report_tasks.append(
                partial(
                    _build_report_row,
                    monday,
                    attempt,
                    delta_df,
                    before_df,
                    history.read(),
                )
            )
    return create_local_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, *report_tasks),
        _REPORT_SCHEMA,
    )


def count_merge_changes(stored_df: DataFrame, delta: DataFrame) -> DataFrame:
    """Count the `inserted` and `updated` rows in `delta`, and the updates that `changed` content."""
    content_hash = fingerprint(
        *(name for name in HISTORY_SCHEMA.names if name not in _NON_CONTENT_COLUMNS)
    )
    task_count = estimate_task_count(
        delta.sparkSession, max(stored_df.count(), delta.count())
    )

    def hash_rows(df: DataFrame, alias: str) -> DataFrame:
        partitioned_df = repartition_with_task_id(
            df.select(*NATURAL_KEY, content_hash.alias(alias)),
            task_count,
            *NATURAL_KEY[:2],
        )
        # Force a sort-merge join: estimated from file size, a few columns of millions of rows
        # would look small enough to broadcast.
        return partitioned_df.select(
            F.struct(*NATURAL_KEY).alias("key"), alias, TASK_COLUMN
        ).hint("merge")

    joined_df = hash_rows(delta, "new").join(
        hash_rows(stored_df, "old"), ["key", TASK_COLUMN], "left"
    )
    return joined_df.selectExpr(
        "count_if(old is null) as inserted",
        "count(old) as updated",
        "count_if(old != new) as changed",
    )


def simulate_interrupted_merge(warehouse: Warehouse) -> None:
    """Simulate a crash during a merge into history, leaving a partial write to recover from."""
    crashing_warehouse = Warehouse(warehouse.spark, warehouse.root)
    crashing_warehouse.history = _CrashingTable(**vars(warehouse.history))
    try:
        restart_merge(crashing_warehouse)
    except _SimulatedCrash as error:
        log.info("Restart drill: %s", error)


def restart_merge(warehouse: Warehouse) -> None:
    """Discard uncommitted writes from earlier attempts, then merge staging into history."""
    warehouse.history.discard_drafts()
    with warehouse.staging.emptied_afterwards():
        upsert_history(warehouse, warehouse.staging.read())


def summarize_history_by_day(history_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the history row count, the count from `staged_df` and the latest load per UTC day."""
    version_key = ["weather_data_id", "load_timestamp"]
    pending_df = models.history_rows(models.get_latest_versions(staged_df))
    return (
        history_df.join(
            pending_df.select(*version_key, F.lit(True).alias("pending")),
            version_key,
            "left",
        )
        .groupBy(utc.date_of("validdate").alias("obs_date"))
        .agg(
            F.count("*").alias("history_rows"),
            F.count("pending").alias("pending_rows"),
            F.max("load_timestamp").alias("latest_load"),
        )
    )


def _build_report_row(
    monday: date, attempt: int, delta: DataFrame, before: DataFrame, after: DataFrame
) -> tuple:
    return monday, attempt, *count_merge_changes(before, delta).first(), after.count()
