"""Grouping and duplicate detection for nearly unique surrogate keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.functions.keys import pack_key
from skyledger.operators.merge import with_join_hint
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.schemas import STRING
from skyledger.session import cached

# At this hash width, about a hundred out of ten million distinct keys collide.
HASH_BITS = 40


def group_by_packed_key(rows: DataFrame, key: str, *others: str) -> GroupedData:
    """Group rows by `key` and any `others`, applying `pack_key` to a string `key`.

    Rows are shuffled first: map-side aggregation would fill the input tasks' memory without
    reducing the data.
    """
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())
    if rows.schema[key].dataType == STRING:
        rows = rows.withColumn(key, pack_key(key))
    return repartition_with_task_id(rows, num_tasks, key).groupBy(
        key, *others, TASK_COLUMN
    )


@contextmanager
def possible_repeats(rows: DataFrame, key: str, *others: str) -> Iterator[DataFrame]:
    """Yield a DataFrame of all rows whose `key` is null or duplicated with the same `others`.

    Hash collisions may add a few false positives. A key with a unique truncated hash is guaranteed
    to be unique, so only the hashes are shuffled. Use the result inside the `with` block.
    """
    short_hash = F.xxhash64(key).bitwiseAND((1 << HASH_BITS) - 1)
    hashed_df = rows.withColumn(
        "_hash", F.when(F.isnull(key), -1).otherwise(short_hash)
    )
    num_tasks = estimate_task_count(rows.sparkSession, rows.count())
    grouped = repartition_with_task_id(
        hashed_df.select("_hash", *others), num_tasks, "_hash"
    ).groupBy("_hash", *others, TASK_COLUMN)
    with cached(
        grouped.count().where("count > 1 or _hash = -1").select("_hash")
    ) as candidates:
        if count := candidates.count():
            yield hashed_df.join(
                with_join_hint(candidates, count), "_hash", "semi"
            ).drop("_hash")
        else:
            yield rows.limit(0)
