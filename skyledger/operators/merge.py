"""Key-based deduplication, semi and anti joins, and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A million surrogate keys take about 100 MB as a broadcast hash table.
MAX_BROADCAST_KEYS = 1_000_000

_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], *order_by: str
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, treating null keys as equal.

    The `order_by` columns must not be null. Rows are deduplicated within each input partition
    first, so even a hot key shuffles only one row per partition.
    """
    payload_types = {name: dtype for name, dtype in rows.dtypes if name not in key}
    if len(order_by) == 1 and set(payload_types.values()) <= _FIXED_WIDTH_TYPES:
        latest_values = [
            F.max_by(name, order_by[0]).alias(name) for name in payload_types
        ]
        return rows.groupBy(*key).agg(*latest_values).select(rows.columns)
    # Strings cannot be hash-aggregated. A top-1 window is about twice as fast as the sort-based
    # aggregate, and Spark applies its limit before the shuffle as well.
    return get_latest_per_key_sorted(rows, key, *order_by)


def get_latest_per_key_sorted(
    rows: DataFrame, key: Sequence[str], *order_by: str
) -> DataFrame:
    """Like `get_latest_per_key`, but always sort-based, leaving each partition sorted by key."""
    recency_window = Window.partitionBy(*key).orderBy(*map(F.desc, order_by))
    ranked_df = rows.withColumn("_recency", F.row_number().over(recency_window))
    return ranked_df.where("_recency = 1").drop("_recency")


def with_keys(
    rows: DataFrame, known: DataFrame, key: Sequence[str], within: str | None = None
) -> DataFrame:
    """Return the rows whose key is in `known` (null-safe). See `anti_join_keys` for `within`."""
    return _filter_by_keys(rows, known, key, "left_semi", within)


def anti_join_keys(
    rows: DataFrame, known: DataFrame, key: Sequence[str], within: str | None = None
) -> DataFrame:
    """Return the rows whose key is not in `known` (null-safe).

    `within` names a non-null column, derived from the key, that already partitions both sides.
    """
    return _filter_by_keys(rows, known, key, "left_anti", within)


def with_join_hint(known: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the row count bound `max_rows` is small, else a sort-merge join.

    Without a hint, Spark relies on file sizes, which greatly underestimate compressed readings.
    """
    return known.hint("broadcast" if max_rows <= MAX_BROADCAST_KEYS else "merge")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge `updates_df` into `target_df`, replacing matched rows in full and inserting the rest.

    `updates_df` must have one row per key; use `get_latest_per_key` to deduplicate it.
    """
    return anti_join_keys(target_df, updates_df, key).unionByName(updates_df)


def _filter_by_keys(
    rows: DataFrame,
    known: DataFrame,
    key: Sequence[str],
    how: str,
    within: str | None = None,
) -> DataFrame:
    key_aliases = [f"{name} as _known_{name}" for name in key]
    conditions = [F.expr(f"{name} <=> _known_{name}") for name in key]
    if within is None:
        return rows.join(known.selectExpr(*key_aliases), conditions, how)
    # Spark would push a semi or anti join below the repartition, causing a second shuffle.
    marker_col = f"_known_{within}"
    keys_df = (
        known.selectExpr(*key_aliases, f"{within} as {marker_col}")
        .distinct()
        .hint("merge")
    )
    joined_df = rows.join(
        keys_df, [F.col(within) == F.col(marker_col), *conditions], "left"
    )
    return joined_df.where(F.isnull(marker_col) == F.lit(how == "left_anti")).select(
        rows.columns
    )
