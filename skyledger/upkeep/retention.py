"""Move old observations from the live tables to an archive."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators import merge
from skyledger.plans.window import get_high_water_mark
from skyledger.schemas import TIMESTAMP, INT, build_schema
from skyledger.session import run_concurrently, create_local_df
from skyledger.warehouse import models
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.table import Days, Table

log = logging.getLogger(__name__)

_ARCHIVE_RUNS_SCHEMA = build_schema(archive_run=INT, cutoff=TIMESTAMP)


def get_archive_table(warehouse: Warehouse) -> Table:
    """Return the table of archived history rows, each tagged with its `archive_run` number."""
    history = warehouse.history
    schema = build_schema(*history.schema, archive_run=INT)
    return warehouse.table(
        "archive/weather_archive", schema, history.key, history.dated_by
    )


def archive_before(warehouse: Warehouse, cutoff: datetime) -> int:
    """Archive observations older than `cutoff` and return the number of rows moved.

    Rows are upserted by key, so late-arriving revisions replace their archived versions. Rows with
    a null timestamp stay live, as do rows at the high-water mark, so the mark never changes.
    Idempotent: rerun after an interruption; repeating a completed run is a no-op.
    """
    cutoff = utc.as_utc(cutoff)
    runs_table = warehouse.table("archive/runs", _ARCHIVE_RUNS_SCHEMA)
    last_run = (
        runs_table.read()
        .agg(F.max(F.struct("archive_run", F.unix_micros("cutoff"))))
        .first()[0]
    )
    last_run_id, last_cutoff_micros = last_run or (0, None)
    high_water_mark = get_high_water_mark(warehouse)
    archived_count = (
        _move_to_archive(warehouse, min(cutoff, high_water_mark), last_run_id + 1)
        if high_water_mark
        else 0
    )
    if archived_count or cutoff != utc.from_micros(last_cutoff_micros):
        runs_table.append(
            create_local_df(
                warehouse.spark, [(last_run_id + 1, cutoff)], _ARCHIVE_RUNS_SCHEMA
            )
        )
    log.info("Archived %d observations before %s", archived_count, cutoff)
    return archived_count


def _move_to_archive(warehouse: Warehouse, cutoff: datetime, run_id: int) -> int:
    """Copy expired rows to the archive, delete them from the live tables, and return their count.

    History is updated last, so a retry still finds any rows that were not fully moved. Fully
    expired day partitions are dropped without a rewrite. Only the day containing `cutoff` is
    filtered, and only days already in the archive are ever shuffled.
    """
    history = warehouse.history
    dates = warehouse.dates
    cutoff_lit = utc.literal(cutoff)
    candidate_days = [day for day in history.days() if day and day <= cutoff.date()]

    def read_expired_rows(days: Days) -> DataFrame:
        expired_df = history.read(days).where(F.col("validdate") < cutoff_lit)
        return expired_df.withColumn("archive_run", F.lit(run_id))

    counts_by_day = history.rows_per_day(read_expired_rows(candidate_days))
    if not counts_by_day:
        return 0
    archive = get_archive_table(warehouse)
    expired_count = sum(counts_by_day.values())
    overlapping_days = counts_by_day.keys() & archive.days()
    if overlapping_days and expired_count > merge.MAX_BROADCAST_KEYS:
        merged_df = models.apply_delta(
            archive.read(overlapping_days), read_expired_rows(overlapping_days)
        )
        archive.replace(
            merged_df.unionByName(
                read_expired_rows(counts_by_day.keys() - overlapping_days)
            ),
            overlapping_days,
        )
    else:
        archive.upsert(read_expired_rows(counts_by_day), counts_by_day, expired_count)
    retained_df = history.read(counts_by_day.keys() & {cutoff.date()}).where(
        F.col("validdate") >= cutoff_lit
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.facts.replace(
            models.build_facts(retained_df, "validdate"), counts_by_day
        ),
        lambda: dates.replace(
            dates.read().where(F.isnull("date") | (F.col("date") >= cutoff_lit))
        ),
    )
    history.replace(retained_df, counts_by_day)
    return expired_count
