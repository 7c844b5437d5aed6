"""Repartitioning helpers that size shuffles by row count and colocate each location's rows.

Readings compress so well that Spark's size-based partitioning gives a task more rows than it can
sort in memory. Hashing by location rather than by observation also improves shuffle compression.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_COLUMN = "_task"
ROWS_PER_TASK = 400_000

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 3_000_000
# Up to this many partitions, Spark streams shuffle output without buffering the rows in memory.
_STREAMING_PARTITIONS = 200

_HOT_KEY_MIN_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 10_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of tasks for the given row count."""
    target_tasks = min(math.ceil(rows / ROWS_PER_TASK), _STREAMING_PARTITIONS)
    min_parallelism = min(
        rows // MIN_ROWS_PER_TASK + 2, spark.sparkContext.defaultParallelism
    )
    return max(target_tasks, min_parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


def repartition_with_task_id(
    rows: DataFrame, num_tasks: int, *columns: Column | str
) -> DataFrame:
    """Hash-partition rows by `columns` and add each row's partition ID as `TASK_COLUMN`.

    A later window, aggregation or join with `TASK_COLUMN` among its keys needs no extra shuffle.
    """
    # The coalesce marks the ID as non-nullable; otherwise a join recomputes it to filter out nulls.
    task_id = F.coalesce(
        F.pmod(F.xxhash64(*columns), F.lit(num_tasks)).cast("int"), F.lit(0)
    )
    return rows.withColumn(TASK_COLUMN, task_id).repartitionById(num_tasks, TASK_COLUMN)


def deduplicate_hot_keys(
    rows: DataFrame, row_count: int, group: Sequence[str]
) -> DataFrame:
    """Drop exact duplicates for hot `group` keys, given the total `row_count` of `rows`.

    Duplicates are removed map-side, so these groups can be repartitioned like any other. Sampling
    only detects the hot keys: every distinct row is kept, and duplicates of other keys may remain.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    key_hash = F.xxhash64(*group).alias("label")
    sample_df = rows.select(key_hash).sample(
        _SAMPLES_PER_HOT_KEY / _HOT_KEY_MIN_ROWS, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("label").count().where(F.col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_key_hashes = [
        row.label for row in hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_key_hashes:
        return rows
    is_hot_key = F.xxhash64(*group).isin(hot_key_hashes)
    return rows.where(~is_hot_key).union(_distinct(rows.where(is_hot_key)))


def _distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows like `DataFrame.distinct`, but without normalizing -0.0 to 0.0."""
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    group_cols = [
        F.col(name).alias(f"_{name}_") if name in double_cols else name
        for name in rows.columns
    ]
    original_values = [F.first(name).alias(name) for name in double_cols]
    return (
        rows.groupBy(*group_cols)
        .agg(F.count("*"), *original_values)
        .select(rows.columns)
    )
