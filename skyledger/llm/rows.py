"""Helpers for selecting documents by fold, label or filter result without shuffling their texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators import merge

# Composite key that identifies a document in narrow tables, even if ids are duplicated or null.
ROW_KEY = ("doc_id", "text_hash")


def text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a value strictly between 0 and 1 that is deterministic across retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join `docs` to the narrow, materialized table `lookup` on `ROW_KEY`.

    Non-key columns of `lookup` replace columns of the same name in `docs`. The table is counted
    first and broadcast if it is small, to avoid shuffling the texts.
    """
    value_cols = [name for name in lookup.columns if name not in ROW_KEY]
    keyed = lookup.select(F.struct(*ROW_KEY).alias("row_key"), *value_cols)
    keyed = merge.with_join_hint(keyed, lookup.count())
    join_key = F.struct("doc_id", text_hash())
    return (
        docs.drop(*value_cols)
        .join(keyed, join_key == keyed["row_key"], how)
        .drop(keyed["row_key"])
    )


def anti_join_on_row_key(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is not in the materialized table `lookup`."""
    return join_on_row_key(docs, lookup.select(*ROW_KEY), "left_anti")


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean `label` per `doc_id` in `docs`, true if its 0/1 `label_col` is 1.

    Ids with conflicting labels or only null labels are excluded.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label_col).alias("low"), F.max(label_col).alias("high"))
        .where("low = high")
        .select("doc_id", (F.col("low").cast("int") == 1).alias("label"))
    )
    return consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_rows` ids from `get_valid_labels`.

    The ids with the smallest hashes are selected, so the sample does not depend on partitioning.
    The result is deduplicated by id.
    """
    sample_key = uniform("doc_id")
    # Pre-filter so that each partition does not send `max_rows` rows to the final top-k.
    candidates = labels.where(sample_key * labels.count() < 2 * max_rows + 100)
    sample = candidates.orderBy(sample_key).limit(max_rows)
    texts = docs.select("doc_id", text_hash(), "text").join(
        F.broadcast(sample), "doc_id"
    )
    return merge.get_latest_per_key(texts, ["doc_id"], "text_hash").select(
        "doc_id", "label", "text"
    )
