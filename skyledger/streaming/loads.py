"""Streaming views over staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import valid
from skyledger.operators import merge
from skyledger.operators.spells import instant_to_interval, merge_intervals
from skyledger.schemas import (
    BIGINT,
    COORDINATE_COLUMNS,
    DOUBLE,
    TIMESTAMP,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    SYMBOL_COLUMN,
    TEMPERATURE,
    STRING,
    TIMESTAMP_NTZ,
    WIND_SPEED,
    build_schema,
)
from skyledger.session import cached
from skyledger.streaming.periods import get_affected_periods
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import drop_null_keys, places, with_country
from skyledger.warehouse.star import stored_observations
from skyledger.warehouse.table import Days
from skyledger.warehouse.transform import merge_observations

_OBSERVATION_KEY_FIELDS = [STAGING_SCHEMA[name] for name in OBSERVATION_KEY]
_COORDINATE_KEY = list(COORDINATE_COLUMNS)


class StarSchema:
    """History, date dimension and fact tables. Out-of-order loads never overwrite newer data."""

    columns = STAGING_SCHEMA.names

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_observations(self.warehouse, batch, keep_later_loads=True)

    def read(self) -> DataFrame:
        weekdays = self.warehouse.dates.read().select("date_id", "day_of_week")
        weekdays = merge.with_join_hint(weekdays, weekdays.count())
        facts = stored_observations(self.warehouse, "date_id")
        return facts.join(weekdays, "date_id", "left").drop("date_id")


class CurrentConditions:
    """Latest observation per coordinate. Revisions replace it; backfills and forecasts do not.

    Names are joined at read time, so edits to the seed tables take effect immediately.
    """

    columns = (*OBSERVATION_KEY, "t_2m", "t_2m_unit", SYMBOL_COLUMN, "load_timestamp")

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        schema = build_schema(*(STAGING_SCHEMA[name] for name in self.columns))
        self.board = warehouse.table(
            "marts/current_conditions", schema, COORDINATE_COLUMNS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        observations = drop_null_keys(batch).where(
            utc.to_timestamp_ntz("validdate") <= F.col("load_timestamp")
        )
        self.board.upsert_latest(observations, "validdate", "load_timestamp")

    def read(self) -> DataFrame:
        conditions = self.warehouse.weather_conditions.read().withColumnRenamed(
            "id", SYMBOL_COLUMN
        )
        return (
            self.board.read()
            .join(
                places(self.warehouse.location_parameters.read()),
                list(COORDINATE_COLUMNS),
                "left",
            )
            .join(conditions, SYMBOL_COLUMN, "left")
            .selectExpr(
                *OBSERVATION_KEY,
                "city",
                "t_2m as temperature",
                "t_2m_unit as temperature_unit",
                "condition_description",
                "load_timestamp",
            )
        )


class CountryWindows:
    """Temperature aggregates per country over six-hour tumbling windows.

    A revision retracts the previous value, which a running maximum cannot handle. The latest
    temperature of every observation is therefore stored, and each batch recomputes only the
    windows it affects.
    """

    columns = (*OBSERVATION_KEY, "t_2m", "t_2m_unit", "load_timestamp")
    width = 6 * utc.HOUR

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        latest_schema = build_schema(
            *_OBSERVATION_KEY_FIELDS, temperature=DOUBLE, load_timestamp=TIMESTAMP_NTZ
        )
        windows_schema = build_schema(
            country=STRING,
            window_start=TIMESTAMP,
            temperatures=BIGINT,
            mean_temperature=DOUBLE,
            max_temperature=DOUBLE,
        )
        self.latest = warehouse.table(
            "pstaging/temperatures", latest_schema, OBSERVATION_KEY, "validdate"
        )
        self.windows = warehouse.table(
            "marts/country_windows", windows_schema, dated_by="window_start"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delta = drop_null_keys(batch).select(
            *OBSERVATION_KEY, valid(TEMPERATURE), "load_timestamp"
        )
        if not (days := self.latest.upsert_latest(delta, "load_timestamp")):
            return
        window_starts, is_affected = get_affected_periods(
            delta, "validdate", self.width
        )
        temperatures = (
            self.latest.read(days).where(is_affected).where("temperature is not null")
        )
        aggregates = (
            with_country(temperatures, self.warehouse.location_parameters.read())
            .groupBy(
                "country", utc.floor_to("validdate", self.width).alias("window_start")
            )
            .agg(
                F.count("*").alias("temperatures"),
                F.avg("temperature").alias("mean_temperature"),
                F.max("temperature").alias("max_temperature"),
            )
        )
        self.windows.swap(window_starts.toDF("window_start"), aggregates, days)

    def read(self) -> DataFrame:
        return self.windows.read()


class WindAlerts:
    """High-wind intervals per coordinate. Late rows can merge alerts; revisions never retract them.

    Alerts are partitioned by end date. Each batch recomputes only the alerts for its coordinates
    that are within `max_lull` of its time range.
    """

    columns = (*OBSERVATION_KEY, WIND_SPEED.column, WIND_SPEED.unit_column)
    strong_kmh = 40
    max_lull = 2 * utc.HOUR

    def __init__(self, warehouse: Warehouse):
        high_wind_schema = build_schema(*_OBSERVATION_KEY_FIELDS, wind_speed=DOUBLE)
        alerts_schema = build_schema(
            lat=DOUBLE,
            lon=DOUBLE,
            alert_start=TIMESTAMP,
            alert_end=TIMESTAMP,
            windy_times=BIGINT,
            peak_wind_speed=DOUBLE,
        )
        self.windy = warehouse.table(
            "pstaging/windy_times", high_wind_schema, OBSERVATION_KEY, "validdate"
        )
        self.alerts = warehouse.table(
            "marts/wind_alerts", alerts_schema, dated_by="alert_end"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        speeds = drop_null_keys(batch).select(*OBSERVATION_KEY, valid(WIND_SPEED))
        delta = speeds.where(F.col("wind_speed") >= self.strong_kmh)
        if not (days := self.windy.upsert_latest(delta, "wind_speed")):
            return
        batch_ranges = delta.groupBy(*COORDINATE_COLUMNS).agg(
            F.min("validdate").alias("first"), F.max("validdate").alias("last")
        )
        alert_days = {day for day in self.alerts.days() if day >= min(days) - utc.DAY}
        gap_after = utc.elapsed("alert_end", "first", self.max_lull)
        gap_before = utc.elapsed("last", "alert_start", self.max_lull)
        with cached(batch_ranges):
            candidates = self.alerts.read(alert_days).join(
                merge.with_join_hint(batch_ranges, batch_ranges.count()),
                _COORDINATE_KEY,
            )
            with cached(
                candidates.where((gap_after <= 1) & (gap_before <= 1))
            ) as affected:
                stale_keys = merge.with_join_hint(
                    affected.select(*_COORDINATE_KEY, "alert_end"), affected.count()
                )
                periods = batch_ranges.union(
                    affected.select(*_COORDINATE_KEY, "alert_start", "alert_end")
                )
                self._derive_within(periods, stale_keys, alert_days)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _derive_within(
        self, periods: DataFrame, stale_keys: DataFrame, alert_days: Days
    ) -> None:
        """Recompute alerts from high-wind readings in `periods`, replacing `stale_keys` rows."""
        bound_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
        summary = periods.agg(*bound_aggs, F.count("*").alias("count"))
        first_day, last_day, period_count = summary.select(
            *map(utc.date_of, ("first", "last")), "count"
        ).first()
        point_intervals = (
            self.windy.read(
                {day for day in self.windy.days() if first_day <= day <= last_day}
            )
            .join(
                merge.with_join_hint(
                    periods.groupBy(_COORDINATE_KEY).agg(*bound_aggs), period_count
                ),
                _COORDINATE_KEY,
            )
            .where("validdate between first and last")
            .select(
                *_COORDINATE_KEY,
                *instant_to_interval(F.col("validdate")),
                F.lit(1).alias("windy_times"),
                F.col("wind_speed").alias("peak_wind_speed"),
            )
        )
        alert_aggs = (
            F.sum("windy_times").alias("windy_times"),
            F.max("peak_wind_speed").alias("peak_wind_speed"),
        )
        alerts = merge_intervals(
            point_intervals, COORDINATE_COLUMNS, self.max_lull, *alert_aggs
        )
        alerts = alerts.withColumnsRenamed({"start": "alert_start", "end": "alert_end"})
        self.alerts.swap(stale_keys, alerts, alert_days)
