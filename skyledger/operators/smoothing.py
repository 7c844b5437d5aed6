"""Exponential smoothing of irregular time series, without a row-by-row loop."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.operators.blocks import split_into_time_blocks, drop_lookback_rows

# After this many half-lives, a value's weight is negligible at double precision.
_LOOKBACK_HALF_LIVES = 64
# Weights double with each half-life within a block, so stay well below 1024 to avoid overflow.
_HALF_LIVES_PER_BLOCK = 512


def with_exponential_average(
    df: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str],
    time_col: str,
    half_life: timedelta,
) -> DataFrame:
    """Add `output_col` = w * previous average + (1 - w) * value, where w halves every `half_life`.

    The average is initialized to the first value of each series. `time_col` and `value_col` must
    not be null. The recurrence unrolls into a weighted running sum, so one window computes it.
    """
    blocks_df, block_window = split_into_time_blocks(
        df,
        by,
        time_col,
        half_life * _HALF_LIVES_PER_BLOCK,
        half_life * _LOOKBACK_HALF_LIVES,
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_decay(start: Column) -> Column:
        return F.pow(0.5, utc.elapsed(start, time_col, half_life))

    gain = 1 - F.zeroifnull(compute_decay(F.lag(time_col).over(block_window)))
    decay = compute_decay(F.first(time_col).over(running_window))
    ema = F.sum(F.col("_gain") * F.col(value_col) / F.col("_decay")).over(
        running_window
    ) * F.col("_decay")
    ema_df = blocks_df.withColumns({"_gain": gain, "_decay": decay}).withColumn(
        output_col, ema
    )
    return drop_lookback_rows(ema_df).drop("_gain", "_decay")
