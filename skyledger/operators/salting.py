"""Salted lookup joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import merge

_NUM_SALTS = 4096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df`, which has one row per key, salting by `row_id` to spread out hot keys.

    Lookup rows are replicated only for salts that occur with their key, so rare keys stay cheap.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(_NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(*key, "_salt").distinct().join(lookup_df, list(key))
    )
    return salted_df.join(salted_lookup_df, [*key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small enough, otherwise fall back to `salted_join`.

    `lookup_df` must be materialized and have only a few narrow columns. Its size is measured as
    rows times columns, so a wider table must have fewer rows to be broadcast.
    """
    if lookup_df.count() * len(lookup_df.columns) <= merge.MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, key, row_id, how)
