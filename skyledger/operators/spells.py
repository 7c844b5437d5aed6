"""Sessionize timestamps or intervals that are close together in time (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc


def merge_intervals(
    intervals_df: DataFrame, by: Sequence[str], max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each group's intervals (`start`, `end`) that overlap or are at most `max_gap` apart.

    `aggregates` must support re-aggregating their own output, such as a sum or a maximum aliased
    to its input column.

    Intervals that start in the same `max_gap`-wide time bucket always merge, so they are
    pre-aggregated before the shuffle. The window then processes at most one row per bucket and
    group, regardless of group size.
    """
    agg_exprs = [F.min("start").alias("start"), F.max("end").alias("end"), *aggregates]
    buckets_df = intervals_df.groupBy(
        *by, utc.slot("start", max_gap).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*by).orderBy("_slot")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.unix_micros("start") - F.unix_micros(
        prev_max_end
    ) > utc.to_micros(max_gap)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets_df.withColumn("_opens", is_new_session)
        .withColumn("_spell", F.count_if("_opens").over(running_window))
        .groupBy(*by, "_spell")
        .agg(*agg_exprs)
        .drop("_spell")
    )


def instant_to_interval(instant: Column) -> list[Column]:
    """Return the `start` and `end` columns of a zero-length interval at `instant`."""
    return [instant.alias("start"), instant.alias("end")]
