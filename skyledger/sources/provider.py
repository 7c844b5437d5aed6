"""Weather data sources, backed by a table of readings or an external service."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.merge import with_join_hint
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    DOUBLE,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    build_schema,
)
from skyledger.session import spread
from skyledger.sources.settings import parameter_codes
from skyledger.warehouse.readings import active, places

Client = Callable[
    [list[tuple[float, float]], datetime, datetime, list[str]], pd.DataFrame
]


@dataclass(frozen=True)
class LoadWindow:
    """Inclusive time range to request from a source. A `start` of None means no lower bound."""

    start: datetime | None
    end: datetime

    def contains(self, timestamp: Column) -> Column:
        at_or_before_end = timestamp <= utc.literal(self.end)
        return (
            at_or_before_end
            if self.start is None
            else at_or_before_end & (timestamp >= utc.literal(self.start))
        )


class Source(Protocol):
    def batch(
        self,
        coordinates: DataFrame,
        codes: Sequence[str],
        window: LoadWindow,
        gaps: DataFrame | None = None,
    ) -> DataFrame:
        """Fetch a wide batch for distinct coordinates: a row per observation, a column per code.

        `gaps` (`lat`, `lon`, `start`, `end`) holds the time ranges missing from the warehouse. If
        provided, a source with a per-request cost may return only those ranges.
        """


@dataclass(frozen=True)
class TableSource:
    """Source backed by a table of `lat`, `lon`, `validdate`, `parameter_code` and `reading`.

    Window and code filters are pushed down to the scan. The coordinates are counted and broadcast
    if small enough, so the readings are shuffled only once. Otherwise, pivoting before the join
    limits skew by reducing a heavily duplicated coordinate to one row per timestamp.
    """

    values: DataFrame

    def batch(
        self,
        coordinates: DataFrame,
        codes: Sequence[str],
        window: LoadWindow,
        gaps: DataFrame | None = None,
    ) -> DataFrame:
        code_col = F.col("parameter_code")
        reading_col = F.col("reading")
        return (
            self.values.where(
                window.contains(F.col("validdate")) & code_col.isin(*codes)
            )
            .groupBy(*OBSERVATION_KEY)
            .agg(
                *(
                    F.max(F.when(code_col == code, reading_col)).alias(code)
                    for code in codes
                )
            )
            .join(
                with_join_hint(coordinates, coordinates.count()),
                list(COORDINATE_COLUMNS),
                "left_semi",
            )
        )


@dataclass(frozen=True)
class ServiceSource:
    """Source that calls a weather service from up to `connections` concurrent tasks.

    `client(coordinates, start, end, codes)` returns a pandas DataFrame of hourly rows from start
    to end, with `lat`, `lon` and `validdate` as columns or index, and one column per code. Naive
    timestamps are treated as UTC. Failed tasks are retried, so a request may be sent more than
    once. Long time ranges are requested in chunks, regardless of their age.
    """

    client: Client
    connections: int = 8
    coordinates_per_call: int = 100
    hours_per_call: int = 24 * 31

    def batch(
        self,
        coordinates: DataFrame,
        codes: Sequence[str],
        window: LoadWindow,
        gaps: DataFrame | None = None,
    ) -> DataFrame:
        key_columns, codes = list(OBSERVATION_KEY), list(codes)
        schema = build_schema(
            *(STAGING_SCHEMA[name] for name in key_columns),
            **dict.fromkeys(codes, DOUBLE)
        )
        client = self.client
        batch_size = self.coordinates_per_call
        epoch = utc.EPOCH

        def fetch_partition(
            request_batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for request_batch in request_batches:
                for bounds, group in request_batch.groupby(["start", "end"]):
                    start, end = (
                        epoch + timedelta(microseconds=int(bound)) for bound in bounds
                    )
                    coordinate_pairs = list(zip(group.lat, group.lon))
                    for offset in range(0, len(coordinate_pairs), batch_size):
                        response = client(
                            coordinate_pairs[offset : offset + batch_size],
                            start,
                            end,
                            codes,
                        )
                        response = response.reset_index()
                        response = response[key_columns].join(
                            response.reindex(columns=codes)
                        )
                        yield response.assign(
                            validdate=pd.to_datetime(response.validdate, utc=True)
                        )

        request_ranges = self._stretches(coordinates, window, gaps)
        partitioned = request_ranges.repartition(self.connections, *COORDINATE_COLUMNS)
        readings = partitioned.sortWithinPartitions("start", "end").mapInPandas(
            fetch_partition, schema
        )
        return readings.where(window.contains(F.col("validdate")))

    def _stretches(
        self, coordinates: DataFrame, window: LoadWindow, gaps: DataFrame | None
    ) -> DataFrame:
        """Build chunked request ranges per coordinate, with bounds in epoch microseconds."""
        start = utc.literal(window.start)
        end = utc.literal(window.end)
        if gaps is not None:
            coordinates = gaps
            start = F.greatest("start", start)
            end = F.least("end", end)
        elif window.start is None:
            raise ValueError(
                "a service needs a window with a start, or the holes to fill"
            )
        start = F.unix_micros(start)
        end = F.unix_micros(end)
        step = utc.to_micros(self.hours_per_call * utc.HOUR)
        chunk_end = F.least(F.col("part") + (step - utc.to_micros(utc.HOUR)), end)
        return (
            coordinates.where(start <= end)
            .withColumn("part", F.explode(F.sequence(start, end, F.lit(step))))
            .select(
                *COORDINATE_COLUMNS,
                F.col("part").alias("start"),
                chunk_end.alias("end")
            )
        )


def build_request_grid(
    location_parameters: DataFrame,
    data_parameters: DataFrame,
    window: LoadWindow | None,
) -> DataFrame:
    """Return one row per active coordinate, hour and parameter code; empty if `window` is None.

    Each coordinate is requested once, regardless of its `listings` count. Coordinates are
    repartitioned across all tasks and then exploded, which avoids a cross join.
    """
    start, end = (window.start, window.end) if window else (None, None)
    hours = F.sequence(
        utc.slot(utc.literal(start), utc.HOUR), utc.slot(utc.literal(end), utc.HOUR)
    )
    codes = F.lit(parameter_codes(data_parameters)).cast("array<string>")
    parameter_no = (F.col("position") + 1).alias("parameter_no")
    return (
        places(active(location_parameters))
        .transform(spread, F.xxhash64(*COORDINATE_COLUMNS))
        .withColumn("hour", F.explode(hours))
        .withColumn("validdate", utc.slot_start(F.col("hour"), utc.HOUR))
        .select("*", F.posexplode(codes).alias("position", "parameter_code"))
        .select(*OBSERVATION_KEY, parameter_no, "parameter_code", "listings")
    )
