"""Resolve the load window of a run.

If both bounds are active, they define an explicit window. Otherwise a run resumes one hour after
the high-water mark or, for an empty warehouse, looks back the default number of hours. Future hours
are never loaded.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.running import with_exclusive_running_max
from skyledger.schemas import TIMESTAMP, build_schema
from skyledger.session import materialize, create_local_df
from skyledger.sources.provider import LoadWindow
from skyledger.sources.settings import (
    DEFAULT_HOURS_SETTING,
    END_SETTING,
    START_SETTING,
    WindowSettings,
)
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

_SETTING_COLUMNS = [
    name.lower() for name in (START_SETTING, END_SETTING, DEFAULT_HOURS_SETTING)
]
_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


class SettingError(ValueError):
    """The settings do not define a valid load window. The message names the invalid setting."""


def get_high_water_mark(warehouse: Warehouse) -> datetime | None:
    """Return the latest stored timestamp.

    Returns None if the date dimension is missing or empty, which indicates an initial load.
    """
    return utc.from_micros(
        warehouse.dates.read().agg(F.max(F.unix_micros("date"))).first()[0]
    )


def resolve_window(
    spark: SparkSession,
    settings: WindowSettings,
    high_water_mark: datetime | None,
    now: datetime,
) -> LoadWindow | None:
    """Return the load window for one run, or None if there is nothing to load."""
    high_water_mark_df = create_local_df(
        spark, [(high_water_mark,)], build_schema(mark=TIMESTAMP)
    )
    trigger_df = with_trigger_columns(high_water_mark_df, settings, now)
    bounds = map(F.unix_micros, ("window_start", "window_end"))
    resolved_df = resolve_trigger_windows(trigger_df).select(
        "mode", "outcome", "unreadable", *bounds
    )
    mode, outcome, invalid_setting, start, end = resolved_df.first()
    if outcome == "bad_setting":
        raise SettingError(f"{invalid_setting} is missing or unreadable in {settings}")
    if outcome == "inverted":
        raise SettingError(f"{START_SETTING} is after {END_SETTING} in {settings}")
    if (mode, outcome) == ("initial", "nothing_new"):
        raise SettingError(f"{DEFAULT_HOURS_SETTING} must be positive in {settings}")
    if outcome != "load":
        log.warning("Nothing to load: the %s window was refused as '%s'", mode, outcome)
        return None
    return LoadWindow(utc.from_micros(start), utc.from_micros(end))


def with_trigger_columns(
    df: DataFrame, settings: WindowSettings, now: datetime
) -> DataFrame:
    """Add a column for each window setting and a `triggered_at` column set to `now`."""
    values = (settings.start, settings.end, settings.default_hours)
    columns = {
        name: F.lit(value).cast("string")
        for name, value in zip(_SETTING_COLUMNS, values)
    }
    return df.withColumns(
        {**columns, "triggered_at": utc.to_timestamp_ntz(utc.literal(now))}
    )


def resolve_trigger_windows(
    triggers_df: DataFrame, max_digits: int | None = None
) -> DataFrame:
    """Resolve each trigger's load window from its timestamp, its `mark` and its three settings.

    Adds `mode`, `outcome` and `unreadable` (the name of an invalid setting). For outcome 'load', it
    also populates the inclusive `window_start` and `window_end` and the number of `hours`. Default
    hours may be any whole number unless `max_digits` is given; the lookback is clamped to the
    minimum supported timestamp.
    """
    start_text, end_text, hours_text = map(F.col, _SETTING_COLUMNS)
    mode, start, end, now = map(F.col, ("mode", "start", "end", "now"))
    is_explicit = mode == "explicit"
    should_load = F.col("outcome") == "load"
    has_valid_hours = hours_text.rlike(
        rf"\A\d{{1,{max_digits}}}\z" if max_digits else r"\A\+?\d+\z"
    )
    max_lookback = utc.slot(now, utc.HOUR) - utc.slot(
        utc.literal(_MIN_TIMESTAMP), utc.HOUR
    )
    default_hours = F.when(
        has_valid_hours, F.least(hours_text.try_cast("bigint"), max_lookback)
    )

    resolved_mode = (
        F.when(start_text.isNotNull() & end_text.isNotNull(), "explicit")
        .when(F.col("mark").isNotNull(), "incremental")
        .otherwise("initial")
    )
    resolved_start = (
        F.when(
            is_explicit, utc.floor_to(utc.parse_plain_timestamp(start_text), utc.HOUR)
        )
        .when(
            mode == "initial",
            utc.slot_start(utc.slot(now, utc.HOUR) - default_hours, utc.HOUR),
        )
        .otherwise(F.timestamp_micros(F.unix_micros("mark") + utc.to_micros(utc.HOUR)))
    )
    resolved_end = F.when(
        is_explicit, utc.floor_to(utc.parse_plain_timestamp(end_text), utc.HOUR)
    ).otherwise(now)
    invalid_setting = (
        F.when(start.isNull() & is_explicit, START_SETTING)
        .when(start.isNull(), DEFAULT_HOURS_SETTING)
        .when(end.isNull(), END_SETTING)
    )
    outcome = (
        F.when(invalid_setting.isNotNull(), "bad_setting")
        .when(is_explicit & (start > end), "inverted")
        .when(end > now, "future")
        .when(start >= now, "nothing_new")
        .otherwise("load")
    )
    window_columns = {
        "window_start": F.when(should_load, start),
        "window_end": F.when(should_load, end),
        "hours": F.when(
            should_load, F.floor(utc.elapsed(start, end, utc.HOUR)) + 1
        ).otherwise(0),
    }
    trigger_hour = utc.floor_to(utc.to_instant(F.col("triggered_at")), utc.HOUR)
    return (
        triggers_df.withColumns({"mode": resolved_mode, "now": trigger_hour})
        .withColumns({"start": resolved_start, "end": resolved_end})
        .withColumns({"unreadable": invalid_setting, "outcome": outcome})
        .withColumns(window_columns)
        .drop("now", "start", "end")
    )


def with_past_high_water_marks(
    triggers_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Add `mark`, the latest observation timestamp loaded before each trigger.

    This as-of join uses a union and a running maximum instead of pairing triggers with loads.
    """
    loads_df = staged_df.groupBy(F.col("load_timestamp").alias("at")).agg(
        F.max("validdate").alias("reached"), F.lit(True).alias("is_load")
    )
    timeline_df = (
        triggers_df.withColumns({"at": F.col("triggered_at"), "is_load": F.lit(False)})
        .unionByName(materialize(loads_df), allowMissingColumns=True)
        .withColumn("block", F.col("at").cast("date"))
    )
    running_max_df = with_exclusive_running_max(
        timeline_df, "mark", "reached", ["at", "is_load"]
    )
    return running_max_df.where("not is_load").select(*triggers_df.columns, "mark")
