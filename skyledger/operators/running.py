"""Running aggregates over groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`: the sum of `value_col` over the group's preceding rows, or 0 if none.

    `df` must have a non-null `block` column that is non-decreasing when sorted by `order_by`.
    """
    return _with_prefix_aggregate(
        df,
        output_col,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        value_col,
        order_by,
        by,
    )


def with_exclusive_running_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`: the max of `value_col` over the group's preceding rows, or null if none.

    `df` must have a non-null `block` column that is non-decreasing when sorted by `order_by`.
    """
    return _with_prefix_aggregate(
        df, output_col, F.max, F.greatest, value_col, order_by, by
    )


def _with_prefix_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value_col: str,
    order_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Run a prefix scan over the blocks in parallel, sorting only their totals across blocks."""
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = Window.partitionBy(*by).orderBy("block").rowsBetween(*frame)
    preceding_rows = Window.partitionBy("_block").orderBy(*order_by).rowsBetween(*frame)
    # Structs compare null fields as equal, so this join key is null-safe for the `by` columns.
    block_key = F.struct(*by, "block").alias("_block")
    block_prefixes_df = (
        df.groupBy(*by, "block")
        .agg(aggregate(value_col).alias("_total"))
        .select(block_key, aggregate("_total").over(preceding_blocks).alias("_carried"))
    )
    return (
        df.select("*", block_key)
        .join(block_prefixes_df, "_block")
        .withColumn(
            output_col,
            combine(F.col("_carried"), aggregate(value_col).over(preceding_rows)),
        )
        .drop("_block", "_carried")
    )
