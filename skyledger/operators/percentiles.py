"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.running import with_exclusive_running_sum
from skyledger.session import materialize


def with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `below` and `total` to a histogram with one `frequency` row per group and `value`.

    `below` counts the group's smaller values and `total` counts all of them. Distinct values are
    range-partitioned, so the work stays balanced regardless of skew in groups or values.
    """
    partitioned_df = histogram.repartitionByRange(*by, "value")
    # Range bounds are sampled, so materialize the rows to keep their partition IDs stable.
    blocks_df = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    group_key = F.struct(*by).alias("_group")
    totals_df = blocks_df.groupBy(group_key).agg(F.sum("frequency").alias("total"))
    cumulative_df = with_exclusive_running_sum(
        blocks_df, "below", "frequency", ["value"], by
    )
    return (
        cumulative_df.select("*", group_key)
        .join(totals_df, "_group")
        .drop("_group", "block")
    )


def build_percentile_aggregates(percentiles: Mapping[str, int]) -> list[Column]:
    """Build one aggregate per entry in `percentiles` for the output of `with_cumulative_counts`.

    Each returns the nearest-rank percentile: the smallest value with at least that percentage of
    the values at or below it.
    """
    scaled_rank = (F.col("below") + F.col("frequency")) * 100
    return [
        F.min(F.when(scaled_rank >= F.col("total") * percent, F.col("value"))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
