"""Streaming views over landed JSON messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators import merge
from skyledger.operators.spells import instant_to_interval, merge_intervals
from skyledger.schemas import (
    BIGINT,
    COORDINATE_COLUMNS,
    DOUBLE,
    INPUT_SCHEMAS,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from skyledger.session import cached, run_concurrently
from skyledger.sources import landed_json
from skyledger.sources.ingest import rejected_records, split_parsed
from skyledger.streaming.periods import get_affected_periods
from skyledger.warehouse.layout import Warehouse

_MESSAGE_COLUMNS = INPUT_SCHEMAS["landed_records"].names


class FeedHistory:
    """Latest valid message per observation. Rejected messages are quarantined."""

    columns = _MESSAGE_COLUMNS

    def __init__(self, warehouse: Warehouse):
        schema = build_schema(*STAGING_SCHEMA, record_id=BIGINT)
        self.current = warehouse.table(
            "pstaging/feed_history", schema, OBSERVATION_KEY, "validdate"
        )
        self.rejects = rejected_records(warehouse)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(landed_json.parse_records(batch)) as parsed:
            accepted, rejected = split_parsed(parsed, self.rejects)
            run_concurrently(
                self.current.spark,
                lambda: self.current.upsert_latest(
                    accepted, "load_timestamp", "record_id"
                ),
                lambda: self.rejects.upsert_latest(rejected, "load_timestamp"),
            )

    def read(self) -> DataFrame:
        return self.current.read()


class ArrivalMonitor:
    """Feed health metrics per arrival hour: volume, redeliveries, undated messages and delay.

    Deliveries are keyed by message and batch. A redelivered message is therefore counted again,
    while a batch that Spark replays after a restart only overwrites its own rows.
    """

    columns = _MESSAGE_COLUMNS
    late_after_seconds = 7200

    def __init__(self, warehouse: Warehouse):
        arrivals_schema = build_schema(
            record_id=BIGINT,
            batch_id=BIGINT,
            landed_at=TIMESTAMP_NTZ,
            deliveries=BIGINT,
            delay=BIGINT,
        )
        metric_columns = (
            "deliveries",
            "records",
            "undated",
            "late",
            "max_delay_seconds",
        )
        metrics_schema = build_schema(
            hour_start=TIMESTAMP_NTZ, **dict.fromkeys(metric_columns, BIGINT)
        )
        self.arrivals = warehouse.table(
            "pstaging/feed_arrivals",
            arrivals_schema,
            ["record_id", "batch_id"],
            "landed_at",
        )
        self.hours = warehouse.table(
            "marts/feed_health", metrics_schema, dated_by="hour_start"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        landed_at = utc.to_instant(F.col("landed_at"))
        # Payload timestamps have second precision, so this difference is the delay rounded down.
        delay = F.unix_seconds(landed_at) - F.unix_seconds(
            landed_json.instant("validdate")
        )
        delta = (
            landed_json.with_members(batch, "validdate")
            .groupBy("record_id", "landed_at", delay.alias("delay"))
            .agg(
                F.count("*").alias("deliveries"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        if not (days := self.arrivals.upsert_latest(delta, "deliveries")):
            return
        hour_starts, is_affected = get_affected_periods(batch, "landed_at", utc.HOUR)
        metrics = (
            self.arrivals.read(days)
            .where(is_affected)
            .groupBy("record_id", "landed_at", "delay")
            .agg(F.sum("deliveries").alias("deliveries"))
            .groupBy(
                utc.to_timestamp_ntz(utc.floor_to(landed_at, utc.HOUR)).alias(
                    "hour_start"
                )
            )
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.count("*").alias("records"),
                F.count_if(F.isnull("delay")).alias("undated"),
                F.count_if(F.col("delay") > self.late_after_seconds).alias("late"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        self.hours.swap(hour_starts.toDF("hour_start"), metrics, days)

    def read(self) -> DataFrame:
        return self.hours.read()


class SilenceAlerts:
    """Alerts for gaps in a coordinate's messages, closed or retracted as messages arrive.

    The table is partitioned by gap end date. It stores each coordinate's gaps longer than
    `max_silence`, plus the two unbounded gaps before its first and after its last message. For each
    coordinate in a batch, stored gaps that end after its earliest message are replaced by their
    intersection with the batch's gaps. Messages without a coordinate are tracked under a null
    coordinate, since they also advance the feed's high-water mark.
    """

    columns = ("landed_at", "payload")
    max_silence = 2 * utc.HOUR

    def __init__(self, warehouse: Warehouse):
        schema = build_schema(
            lat=DOUBLE, lon=DOUBLE, silent_from=TIMESTAMP_NTZ, resumed_at=TIMESTAMP_NTZ
        )
        self.silences = warehouse.table("marts/silences", schema, dated_by="resumed_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._silences_within(batch)) as batch_gaps:
            first_arrivals = batch_gaps.where("start is null").select(
                "place", F.col("end").alias("first_heard")
            )
            coordinate_count, first_day = first_arrivals.agg(
                F.count("*"), F.min("first_heard").cast("date")
            ).first()
            if not coordinate_count:
                return
            days = {
                day for day in self.silences.days() if day is None or day >= first_day
            }
            affected = (
                self.silences.read(days)
                .select("*", F.struct(*COORDINATE_COLUMNS).alias("place"))
                .join(merge.with_join_hint(first_arrivals, coordinate_count), "place")
                .where("resumed_at is null or resumed_at > first_heard")
            )
            with cached(affected):
                # A null bound means unbounded, and both greatest and least ignore nulls.
                overlaps = batch_gaps.join(affected, "place", "left").select(
                    "place.*",
                    F.greatest("silent_from", "start").alias("silent_from"),
                    F.least("resumed_at", "end").alias("resumed_at"),
                )
                long_gaps = overlaps.where(
                    F.coalesce(self._lasts("resumed_at"), F.lit(True))
                )
                stale_keys = merge.with_join_hint(
                    affected.select(*COORDINATE_COLUMNS, "resumed_at"), affected.count()
                )
                self.silences.swap(stale_keys, long_gaps, days)

    def read(self) -> DataFrame:
        """Return the alerts, measuring ongoing gaps up to the feed's high-water mark."""
        high_water_mark = self.silences.read([None]).agg(F.max("silent_from")).scalar()
        return (
            self.silences.read()
            .where("lat is not null and lon is not null")
            .withColumn("until", F.coalesce("resumed_at", high_water_mark))
            .where(self._lasts("until"))
            .drop("until")
        )

    def _lasts(self, end_column: str) -> Column:
        bounds = (utc.to_instant(F.col(name)) for name in ("silent_from", end_column))
        return utc.elapsed(*bounds, self.max_silence) > 1

    def _silences_within(self, batch: DataFrame) -> DataFrame:
        """Return the `start` and `end` of each gap per `place`, based on this batch alone."""
        point_intervals = landed_json.with_members(batch, *COORDINATE_COLUMNS).select(
            F.struct(
                *(landed_json.number(name).alias(name) for name in COORDINATE_COLUMNS)
            ).alias("place"),
            *instant_to_interval(utc.to_instant(F.col("landed_at"))),
        )
        sessions = merge_intervals(point_intervals, ["place"], self.max_silence).select(
            "place",
            *(utc.to_timestamp_ntz(name).alias(name) for name in ("start", "end")),
        )
        previous_end = F.lag("end").over(Window.partitionBy("place").orderBy("start"))
        trailing_gaps = sessions.groupBy("place").agg(F.max("end"), F.lit(None))
        return (
            sessions.select("place", previous_end, "start")
            .union(trailing_gaps)
            .toDF(*sessions.columns)
        )
