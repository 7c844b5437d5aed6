"""Detect the missing hours that a repair run must request for each active coordinate."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.schemas import COORDINATE_COLUMNS
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.models import history_to_staging
from skyledger.warehouse.readings import active, places


def find_history_gaps(warehouse: Warehouse, end: datetime) -> DataFrame:
    """Return the `start` and `end` of every gap in each active coordinate's hourly history.

    The search range runs from the earliest time stored for any coordinate up to `end`.
    """
    active_coords_df = places(active(warehouse.location_parameters.read())).select(
        *COORDINATE_COLUMNS
    )
    earliest_hour = (
        warehouse.dates.read().agg(F.min(utc.slot("date", utc.HOUR))).scalar()
    )
    stored_hours_df = (
        history_to_staging(warehouse.history.read())
        .where(utc.on_the_hour("validdate") & (F.col("validdate") <= utc.literal(end)))
        .select(*COORDINATE_COLUMNS, utc.slot("validdate", utc.HOUR).alias("hour"))
        .join(active_coords_df, list(COORDINATE_COLUMNS), "left_semi")
    )
    # Add sentinel hours just outside the range so that every gap lies between two rows.
    sentinel_hours = F.array(
        earliest_hour - 1, utc.slot(utc.literal(end), utc.HOUR) + 1
    )
    sentinels_df = active_coords_df.withColumn("outside", sentinel_hours).select(
        *COORDINATE_COLUMNS, F.explode("outside")
    )
    next_hour = F.lead("hour").over(
        Window.partitionBy(*COORDINATE_COLUMNS).orderBy("hour")
    )
    return (
        stored_hours_df.union(sentinels_df)
        .withColumn("following", next_hour)
        .where("following > hour + 1")
        .select(
            *COORDINATE_COLUMNS,
            utc.slot_start(F.col("hour") + 1, utc.HOUR).alias("start"),
            utc.slot_start(F.col("following") - 1, utc.HOUR).alias("end"),
        )
    )


def count_gap_hours_before(gaps_df: DataFrame, cutoff: datetime) -> int:
    """Count the missing hours before `cutoff`, summed over all coordinates."""
    gap_hours = utc.elapsed("start", "end", utc.HOUR) + 1
    hours = F.ceil(
        F.least(gap_hours, utc.elapsed("start", utc.literal(cutoff), utc.HOUR))
    )
    return gaps_df.where(hours > 0).agg(F.zeroifnull(F.sum(hours))).first()[0]
