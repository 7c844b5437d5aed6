"""The load pipeline: recover if needed, load new hours into staging, transform, truncate staging.

Staging is truncated last, so staged rows always indicate unfinished work. Every step is atomic and
safe to retry. A run can therefore be interrupted at any point, and the next run still produces the
same tables.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from skyledger.functions import utc
from skyledger.operators.merge import anti_join_keys
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.plans.holes import find_history_gaps, count_gap_hours_before
from skyledger.plans.window import get_high_water_mark, resolve_window
from skyledger.schemas import COORDINATE_COLUMNS, OBSERVATION_KEY
from skyledger.session import materialize, create_local_df
from skyledger.sources import wide
from skyledger.sources.provider import LoadWindow, Source
from skyledger.sources.settings import (
    WindowSettings,
    get_parameter_codes,
    get_window_settings,
)
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.models import history_to_staging, folded, unpack_rows
from skyledger.warehouse.readings import active, places
from skyledger.warehouse.transform import transform

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Run summary: whether an earlier run was recovered, the load window and the staged row count.

    `skipped` counts the missing observations a repair skipped as beyond the source's retention.
    """

    recovered: bool
    window: LoadWindow | None
    rows_loaded: int
    skipped: int = 0

    def __str__(self) -> str:
        recovery = "Finished an earlier run. " if self.recovered else ""
        if self.window is None:
            return f"{recovery}Nothing to load."
        loaded = (
            f"Loaded {self.rows_loaded} rows up to {self.window.end:%Y-%m-%d %H:%M}."
        )
        skipped = (
            f" Skipped {self.skipped} missing hours as too old." if self.skipped else ""
        )
        return recovery + loaded + skipped


def run_flow(
    warehouse: Warehouse,
    source: Source,
    now: datetime,
    settings: WindowSettings | None = None,
) -> RunReport:
    """Run the full pipeline once. `settings` defaults to the warehouse's stored settings."""
    settings = settings or get_window_settings(
        warehouse.configuration_parameters.read()
    )
    if settings.explicit:
        # Invalid bounds must fail before anything is written.
        window = get_next_window(warehouse, now, settings)
        recovered = recover_staging(warehouse)
    else:
        # Recover first, since leftover staging rows may advance the high-water mark.
        recovered = recover_staging(warehouse)
        window = get_next_window(warehouse, now, settings)
    rows_loaded = load_staging(warehouse, source, window, now) if window else 0
    process_staging(warehouse)
    return RunReport(recovered, window, rows_loaded)


def backfill(
    warehouse: Warehouse, source: Source, now: datetime, start: str, end: str
) -> RunReport:
    """Reload and upsert the hours from `start` to `end` (`yyyy-MM-dd HH:mm:ss`, UTC)."""
    return run_flow(warehouse, source, now, WindowSettings(start, end))


def repair_gaps(
    warehouse: Warehouse,
    source: Source,
    now: datetime,
    retention: timedelta | None = None,
) -> RunReport:
    """Load missing observations up to the high-water mark that are available from the source.

    The mark is shared by all locations, so incremental runs never backfill late-arriving hours or
    newly activated locations. Existing rows and the high-water mark are left unchanged.

    Gaps of any age are requested by default. If the source has a `retention` period, hours older
    than that relative to `now` are skipped, counted and reported.
    """
    recovered = recover_staging(warehouse)
    high_water_mark = get_high_water_mark(warehouse)
    if high_water_mark is None:
        return RunReport(recovered, None, 0)
    current_hour = utc.as_utc(now).replace(minute=0, second=0, microsecond=0)
    window = LoadWindow(
        None if retention is None else current_hour - retention,
        min(high_water_mark, current_hour),
    )
    gaps_df = find_history_gaps(warehouse, window.end)
    if skipped := count_gap_hours_before(gaps_df, window.start) if window.start else 0:
        log.warning("Skipping %d missing hours before %s", skipped, window.start)
    fetched_df = materialize(
        fetch_observations(warehouse, source, window, now, gaps_df)
    )
    rows_loaded = warehouse.staging.append(
        _filter_new_observations(warehouse, fetched_df)
    )
    log.info("Staged %d missing observations up to %s", rows_loaded, window.end)
    process_staging(warehouse)
    return RunReport(recovered, window, rows_loaded, skipped)


def get_next_window(
    warehouse: Warehouse, now: datetime, settings: WindowSettings | None = None
) -> LoadWindow | None:
    """Return the next load window as of `now`, or None if there is nothing to load."""
    settings = settings or get_window_settings(
        warehouse.configuration_parameters.read()
    )
    high_water_mark = None if settings.explicit else get_high_water_mark(warehouse)
    return resolve_window(warehouse.spark, settings, high_water_mark, now)


def fetch_observations(
    warehouse: Warehouse,
    source: Source,
    window: LoadWindow,
    now: datetime,
    gaps_df: DataFrame | None = None,
) -> DataFrame:
    """Fetch staging rows for the active locations and parameters, with `now` as the load time."""
    codes = get_parameter_codes(warehouse.data_parameters.read(), warehouse.measures)
    if not codes:
        log.warning(
            "Nothing to fetch: no data parameter for a staging column is active"
        )
        return create_local_df(warehouse.spark, [], warehouse.staging.schema)
    coordinates = places(active(warehouse.location_parameters.read()))
    batch = source.batch(coordinates, codes, window, gaps_df)
    return wide.to_staging_rows(batch, now, warehouse.measures)


def load_staging(
    warehouse: Warehouse, source: Source, window: LoadWindow, now: datetime
) -> int:
    """Append the window's observations to staging and return the row count."""
    rows_loaded = warehouse.staging.append(
        fetch_observations(warehouse, source, window, now)
    )
    log.info(
        "Appended %d rows for %s to %s to staging",
        rows_loaded,
        window.start,
        window.end,
    )
    return rows_loaded


def process_staging(warehouse: Warehouse) -> None:
    """Transform the staged rows, truncating staging only after every table has been written."""
    with warehouse.staging.emptied_afterwards():
        transform(warehouse)


def recover_staging(warehouse: Warehouse) -> bool:
    """Process rows left in staging by an interrupted run. Return True if there were any."""
    for table in warehouse.tables:
        table.discard_drafts()
    if warehouse.staging.is_empty():
        return False
    log.warning("Staging is not empty; processing what an earlier run left behind")
    process_staging(warehouse)
    return True


def _filter_new_observations(warehouse: Warehouse, fetched_df: DataFrame) -> DataFrame:
    """Return the fetched rows whose key is not in history.

    Both sides are co-partitioned by location, with the partition count based on row counts.
    """
    history = warehouse.history
    existing_keys_df = history_to_staging(
        history.read(history.days_of(fetched_df))
    ).select(*OBSERVATION_KEY)
    num_tasks = estimate_task_count(
        warehouse.spark, max(existing_keys_df.count(), fetched_df.count())
    )
    left_df, right_df = (
        repartition_with_task_id(df, num_tasks, *COORDINATE_COLUMNS)
        for df in (folded(fetched_df), existing_keys_df)
    )
    return unpack_rows(
        anti_join_keys(left_df, right_df, OBSERVATION_KEY, within=TASK_COLUMN).drop(
            TASK_COLUMN
        )
    )
