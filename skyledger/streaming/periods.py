"""Find the time periods of a stored table that a micro-batch invalidates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators import merge
from skyledger.schemas import BIGINT, TIMESTAMP_NTZ, build_schema
from skyledger.session import create_local_df


def get_affected_periods(
    batch: DataFrame, time_column: str, duration: timedelta
) -> tuple[DataFrame, Column]:
    """Return the start times of the periods a non-empty batch affects, and a filter for them.

    The filter includes a simple range predicate so Parquet scans can skip files for other periods.
    """
    is_ntz = batch.schema[time_column].dataType == TIMESTAMP_NTZ
    period_index = utc.slot(
        utc.to_instant(F.col(time_column)) if is_ntz else time_column, duration
    )

    def get_period_start(index: Column) -> Column:
        start = utc.slot_start(index.cast("long"), duration)
        return utc.to_timestamp_ntz(start) if is_ntz else start

    period_rows = batch.select(period_index).distinct().collect()
    indices = [index for (index,) in period_rows]
    periods = create_local_df(
        batch.sparkSession, period_rows, build_schema(number=BIGINT)
    )
    bounds = (
        get_period_start(F.lit(index)) for index in (min(indices), max(indices) + 1)
    )
    return (
        merge.with_join_hint(
            periods.select(get_period_start(F.col("number"))), len(indices)
        ),
        F.col(time_column).between(*bounds) & period_index.isin(indices),
    )
