"""Utilities for reproducible seeded training."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

_MAX_ROWS_PER_PARTITION = 500_000
# Small inputs are still parallelized, as long as each task has enough rows to justify its overhead.
_MIN_ROWS_PER_PARTITION = 5_000
_MIN_PARTITIONS = 8


@contextmanager
def in_fixed_layout(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` cached with deterministic partitioning and sort order based only on the data.

    Spark ML samples per partition, so a seed alone does not reproduce the same model on
    another cluster or with different input splits.
    """
    row_count = rows.count()
    min_partitions = min(row_count // _MIN_ROWS_PER_PARTITION + 1, _MIN_PARTITIONS)
    num_partitions = max(math.ceil(row_count / _MAX_ROWS_PER_PARTITION), min_partitions)
    cached_df = (
        rows.repartition(num_partitions, *rows.columns)
        .sortWithinPartitions(rows.columns)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
