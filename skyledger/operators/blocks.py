"""Time-partitioned windows for bounded-lookback metrics over time series of any length."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import utc


def split_into_time_blocks(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    width: timedelta,
    lookback: timedelta,
) -> tuple[DataFrame, WindowSpec]:
    """Split each series into time blocks that can be processed independently.

    Each block also gets copies of the rows in the preceding `lookback` period. Returns the rows
    and a per-block window spec whose range is in microseconds. Call `drop_lookback_rows` afterwards
    to remove the copies.
    """
    first_block = utc.slot(time_col, width)
    last_block = utc.slot(
        F.timestamp_micros(F.unix_micros(time_col) + utc.to_micros(lookback)), width
    )
    blocks_df = df.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    ).withColumns(
        {"_micros": F.unix_micros(time_col), "_is_copy": F.col("_block") != first_block}
    )
    return blocks_df, Window.partitionBy(*by, "_block").orderBy("_micros")


def drop_lookback_rows(df: DataFrame) -> DataFrame:
    """Drop the lookback copies and helper columns added by `split_into_time_blocks`."""
    return df.where("not _is_copy").drop("_block", "_micros", "_is_copy")
