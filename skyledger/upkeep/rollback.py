"""Roll back bad loads from a warehouse as if they had never been ingested."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators import merge
from skyledger.schemas import OBSERVATION_KEY, TIMESTAMP_NTZ, build_schema
from skyledger.session import run_concurrently, scratch_tables, create_local_df
from skyledger.warehouse import models
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

_ROLLED_BACK_LOADS_SCHEMA = build_schema(load_timestamp=TIMESTAMP_NTZ)


def roll_back_loads(
    warehouse: Warehouse, load_timestamps: Collection[datetime], all_loads_df: DataFrame
) -> int:
    """Roll back the loads with the given UTC timestamps and return the number of affected rows.

    `all_loads_df` holds the staged rows of every load. Each stored row from a rolled-back load is
    replaced by the latest row for its key from a remaining load, or deleted if there is none.
    Timestamps with no facts left are removed from the date dimension, which rewinds the high-water
    mark. Rolled-back loads are recorded so a later rollback does not restore their rows. Archived
    rows are not corrected.

    Only affected day partitions are rewritten. History is updated last, so retrying an interrupted
    call repeats every step.
    """
    history = warehouse.history
    dates = warehouse.dates
    is_rolled_back = _record_rolled_back_loads(warehouse, load_timestamps)
    counts_by_day = history.rows_per_day(history.read().where(is_rolled_back))
    if not counts_by_day:
        return 0
    stored_df = history.read(counts_by_day)
    affected_count = sum(counts_by_day.values())
    rolled_back_df = stored_df.where(is_rolled_back)
    affected_keys_df = merge.with_join_hint(
        models.history_to_staging(rolled_back_df).select(*OBSERVATION_KEY),
        affected_count,
    )
    is_candidate_day = F.isnull("validdate") | utc.date_of("validdate").isin(
        [day for day in counts_by_day if day]
    )
    remaining_df = warehouse.widened(all_loads_df).where(
        is_candidate_day & ~is_rolled_back
    )
    with scratch_tables(warehouse.spark) as write_scratch:
        candidates_df = write_scratch(
            merge.with_keys(remaining_df, affected_keys_df, OBSERVATION_KEY)
        )
        restored_df = models.history_rows(
            write_scratch(models.get_latest_versions(candidates_df))
        )
        corrected_df = stored_df.where(~is_rolled_back).unionByName(restored_df)
        unaffected_dates_df = merge.anti_join_keys(
            dates.read(), models.build_date_dimension(rolled_back_df), dates.key
        )
        updated_dates_df = merge.upsert(
            unaffected_dates_df, models.build_date_dimension(corrected_df), dates.key
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.facts.replace(
                models.build_facts(corrected_df, "validdate"), counts_by_day
            ),
            lambda: dates.replace(updated_dates_df),
        )
        history.replace(corrected_df, counts_by_day)
    log.info("Withdrew %d rows on %d days", affected_count, len(counts_by_day))
    return affected_count


def _record_rolled_back_loads(
    warehouse: Warehouse, load_timestamps: Collection[datetime]
) -> Column:
    """Record the loads as rolled back and return a predicate matching all rolled-back loads.

    The table holds at most one timestamp per run.
    """
    table = warehouse.table("pstaging/withdrawn_loads", _ROLLED_BACK_LOADS_SCHEMA)
    recorded_timestamps = {row.load_timestamp for row in table.read().collect()}
    if (
        new_timestamps := {
            utc.as_utc(ts).replace(tzinfo=None) for ts in load_timestamps
        }
        - recorded_timestamps
    ):
        table.append(
            create_local_df(
                warehouse.spark,
                [(ts,) for ts in new_timestamps],
                _ROLLED_BACK_LOADS_SCHEMA,
            )
        )
    timestamp_literals = [
        F.lit(ts.isoformat()).cast(TIMESTAMP_NTZ)
        for ts in sorted(recorded_timestamps | new_timestamps)
    ]
    return F.isnotnull("load_timestamp") & F.col("load_timestamp").isin(
        timestamp_literals
    )
