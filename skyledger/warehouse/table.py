"""Parquet tables with atomic commits.

Plain Parquet has no MERGE, and overwriting a partition in place loses rows if the job fails
midway. So each commit is an ordinary Spark write to a new folder, followed by a small manifest
that lists the folders in the new table version:

    <table>/data/write=<id>/[utc_day=<date>/]part-*.parquet
    <table>/versions/0000000042.json

Readers use the latest manifest. A DataFrame is a snapshot of the version it was read from.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.folders import Folder
from skyledger.functions import utc
from skyledger.operators import merge
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.schemas import DATE, TIMESTAMP, build_schema, validate_schema
from skyledger.session import cached, rebalance_by, create_local_df, write_parquet

log = logging.getLogger(__name__)

Days = Collection[date | None]
Audit = Callable[[DataFrame], None]

DAY_COLUMN = "utc_day"

_FEW_DAYS = 7
_PART_COLUMN = "_part"
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first; this change was not applied."""


class _EmptyAppendError(Exception):
    """Raised to abort an append that wrote no rows."""


@dataclass(frozen=True)
class _TableVersion:
    number: int
    folders: list[str]

    def of(self, days: Days | None) -> list[str]:
        """Return the partition folders for `days`, or all folders if `days` is None."""
        if days is None:
            return self.folders
        suffixes = tuple(f"/{DAY_COLUMN}={day or _NULL_DAY_PARTITION}" for day in days)
        return [folder for folder in self.folders if folder.endswith(suffixes)]


@dataclass(frozen=True)
class WriteResult:
    """The days that a write replaced (None for all) and a reader for the rows it wrote."""

    replaced_days: Days | None
    rows: Callable[[], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table with a declared schema. It reads as empty until its first write creates it.

    With `dated_by`, rows are partitioned by the UTC day of that column and a change rewrites only
    the affected partitions; a key must then always fall on the same day. Input rows must include
    the column, but it is stored only if it is part of the schema.

    A column that is missing from older files reads as null, or as its entry in `defaults`.

    A partitioned table may declare a `natural_key`: location columns followed by a time column,
    which map one-to-one to `key`. They compress well, so they are the join key for large deltas.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    dated_by: str | None = None
    defaults: Mapping[str, str] | None = None
    natural_key: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.path.split("/")[-1]

    @property
    def layer(self) -> str:
        return self.path.split("/")[-2]

    def exists(self) -> bool:
        return self._current().number > 0

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current version. With `days`, only those partitions are listed and scanned."""
        return self._rows(self._current().of(days))

    def read_with_day(self, column_name: str, days: Days | None = None) -> DataFrame:
        """Like `read`, but include each row's partition day as `column_name`."""
        return self._scan(self._current().of(days)).withColumnRenamed(
            DAY_COLUMN, column_name
        )

    def days(self) -> Counter[date | None]:
        """Return the folder count for each day that has rows in a partitioned table."""
        return Counter(
            {day: len(folders) for day, folders in self.folders_by_day().items()}
        )

    def folders_by_day(self) -> dict[date | None, list[str]]:
        """Return each day's folders. Folders are immutable, so equal names imply equal rows."""
        day_folders = {}
        for folder in self._current().folders:
            partition_value = folder.rpartition("=")[2]
            day = (
                None
                if partition_value == _NULL_DAY_PARTITION
                else date.fromisoformat(partition_value)
            )
            day_folders.setdefault(day, []).append(folder)
        return day_folders

    def rows_per_day(self, df: DataFrame) -> dict[date | None, int]:
        """Count the rows of `df` by partition day."""
        return dict(df.groupBy(self._day(df)).count().collect())

    def days_of(self, df: DataFrame) -> set[date | None] | None:
        """Return the distinct partition days in `df`, or None if the table is unpartitioned."""
        if self.dated_by is None:
            return None
        return {row[0] for row in df.select(self._day(df)).distinct().collect()}

    def clustered(self, df: DataFrame, days: Days | None = None) -> DataFrame:
        """Cluster `df`, which spans `days` (None if unknown), to avoid writing small files.

        Every task writes one file per day it holds. That is acceptable for a few days, so the
        shuffle is skipped; otherwise rows are rebalanced by day, splitting large days across tasks.
        """
        if not self._spans_many(days):
            return df
        return rebalance_by(df.withColumn("_day", self._day(df)), "_day").drop("_day")

    def append(self, df: DataFrame) -> int:
        """Append `df` by column name and return the row count. Empty input commits nothing."""
        row_count = 0

        def count_written_rows(written_df: DataFrame) -> None:
            nonlocal row_count
            if not (row_count := written_df.count()):
                raise _EmptyAppendError

        with suppress(_EmptyAppendError):
            self.replace(df, days=(), audit=count_written_rows)
        return row_count

    def replace(
        self, df: DataFrame, days: Days | None = None, audit: Audit | None = None
    ) -> WriteResult:
        """Overwrite the whole table, or just `days`, with `df`. Rows for other days are appended.

        `audit` receives the written rows before they are published and can raise to abort.
        """
        return self._rewrite(self._current(), days, self._conform(df), audit)

    def replace_apart(self, df: DataFrame, split_column: str) -> None:
        """Overwrite a partitioned table, with a separate write folder per `split_column` value."""
        self._rewrite(
            self._current(),
            None,
            self._conform(df).withColumn(_PART_COLUMN, F.col(split_column)),
        )

    def rearrange(
        self, days: Days, apply_layout: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite `days`, partitioned and sorted by `apply_layout`, whose input has `DAY_COLUMN`."""
        current = self._current()
        df = apply_layout(self._scan(current.of(days)))
        self._rewrite(current, days, df.select(*self.schema.names, DAY_COLUMN))

    @contextmanager
    def emptied_afterwards(self) -> Iterator[None]:
        """Delete the existing rows if the block succeeds. Rows appended meanwhile are kept."""
        existing_folders = self._current().folders
        yield
        if existing_folders:
            self._commit(self._current(), existing_folders, [])

    def upsert(
        self,
        delta_df: DataFrame,
        days: Days | None = None,
        max_rows: int | None = None,
        audit: Audit | None = None,
    ) -> WriteResult:
        """Update or insert one row per key, keeping existing rows whose key is not in the delta.

        Only `days` are rewritten. They must include each day on which a delta key is stored, and
        default to all the delta's days. `max_rows` is a guaranteed upper bound on the delta's row
        count: the keys of a small delta are broadcast to avoid shuffling existing rows.
        """
        current = self._current()
        merged_df = self._conform(delta_df)
        if days is None and current.folders:
            days = self.days_of(delta_df)
        if affected_folders := current.of(days):
            merged_df = self._unmatched(
                affected_folders, merged_df, days, max_rows
            ).unionByName(merged_df)
        return self._rewrite(current, days, merged_df, audit)

    def upsert_latest(self, delta_df: DataFrame, *order_by: str) -> Days | None:
        """Upsert, keeping the row with the greatest `order_by` per key; return the delta's days.

        This is idempotent and independent of the order in which deltas arrive. In a partitioned
        table new keys are appended, and only the folders containing an updated key are rewritten.
        """
        current = self._current()
        if self.dated_by is None:
            versions_df = self._rows(current.folders).unionByName(
                self._conform(delta_df)
            )
            self._rewrite(
                current,
                None,
                merge.get_latest_per_key(versions_df, self.key, *order_by),
            )
            return None
        with cached(
            merge.get_latest_per_key(delta_df, self.key, *order_by)
        ) as latest_df:
            day_counts = self.rows_per_day(latest_df)
            keys_df = merge.with_join_hint(
                latest_df.select(*self.key), sum(day_counts.values())
            )
            if matched_folders := self._folders_holding(
                keys_df, current.of(day_counts)
            ):
                versions_df = merge.with_keys(
                    self._rows(matched_folders), keys_df, self.key
                ).unionByName(latest_df)
                latest_df = merge.get_latest_per_key(versions_df, self.key, *order_by)
            if day_counts:
                self._swap(current, matched_folders, keys_df, self.clustered(latest_df))
        return set(day_counts)

    def swap(self, keys_df: DataFrame, new_df: DataFrame, days: Days) -> None:
        """Delete the rows in `days` that match `keys_df` on all its columns, and insert `new_df`.

        Only folders with a match are rewritten. Pass `keys_df` through `merge.with_join_hint` first.
        """
        current = self._current()
        self._swap(
            current, self._folders_holding(keys_df, current.of(days)), keys_df, new_df
        )

    def discard_drafts(self) -> None:
        """Delete unfinished writes. Those owned by another process are only logged.

        Readers never see them, and `unused_folders` lists them for the retention job.
        """
        data_dir = Folder(self.spark, f"{self.path}/data")
        for name in data_dir.unfinished_drafts():
            if not data_dir.discard_draft(name):
                log.warning(
                    "%s/%s was never finished and can be expired", data_dir.path, name
                )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention job to expire."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        drafts = data_dir.unfinished_drafts()
        referenced = set(self._current().folders)
        leaves_per_write = (
            [write_dir] if write_dir in drafts else self._leaves(write_dir)
            for write_dir in data_dir.names("write=*")
        )
        return [
            f"{data_dir.path}/{leaf}"
            for leaves in leaves_per_write
            for leaf in leaves
            if leaf not in referenced
        ]

    def _current(self) -> _TableVersion:
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        latest_manifest = versions_dir.last_name("*.json")
        if latest_manifest is None:
            return _TableVersion(0, [])
        return _TableVersion(
            int(latest_manifest.removesuffix(".json")),
            json.loads(versions_dir.read_text(latest_manifest)),
        )

    def _unmatched(
        self,
        folders: Sequence[str],
        delta_df: DataFrame,
        days: Days | None,
        max_rows: int | None,
    ) -> DataFrame:
        """Return the rows in `folders` whose key is not in the delta."""
        existing_df = self._scan(folders)
        if max_rows is None:
            return merge.anti_join_keys(existing_df, delta_df, self.key)
        if max_rows <= merge.MAX_BROADCAST_KEYS:
            return merge.anti_join_keys(
                existing_df, merge.with_join_hint(delta_df, max_rows), self.key
            )
        num_tasks, join_key = (
            estimate_task_count(self.spark, max(existing_df.count(), max_rows)),
            self.key,
        )
        join_key, partition_key = (
            (self.natural_key, self.natural_key[:-1])
            if self.natural_key
            else (join_key, join_key)
        )

        def anti_join_delta(days: Days | None) -> DataFrame:
            left_df, right_df = (
                repartition_with_task_id(self._on(df, days), num_tasks, *partition_key)
                for df in (existing_df, delta_df)
            )
            return merge.anti_join_keys(
                left_df, right_df, join_key, within=TASK_COLUMN
            ).drop(TASK_COLUMN)

        if self.natural_key:
            # Run a key-only pass first to avoid shuffling full rows for fully replaced days.
            days = {
                row[DAY_COLUMN]
                for row in anti_join_delta(days).select(DAY_COLUMN).distinct().collect()
            }
        return (
            rebalance_by(anti_join_delta(days), DAY_COLUMN)
            if self._spans_many(days)
            else anti_join_delta(days)
        )

    def _on(self, df: DataFrame, days: Days | None) -> DataFrame:
        if self.dated_by is None or days is None:
            return df
        day_filter = F.col(DAY_COLUMN).isin([day for day in days if day])
        return df.where(
            day_filter | F.isnull(DAY_COLUMN) if None in days else day_filter
        )

    def _folders_holding(self, keys_df: DataFrame, folders: Sequence[str]) -> list[str]:
        if not folders:
            return []
        matched_df = merge.with_keys(
            self._scan_with_write(folders), keys_df, keys_df.columns
        )
        partitions = matched_df.select("write", DAY_COLUMN).distinct().collect()
        return [
            f"write={write_id}/{DAY_COLUMN}={day or _NULL_DAY_PARTITION}"
            for write_id, day in partitions
        ]

    def _swap(
        self,
        base_version: _TableVersion,
        matched_folders: list[str],
        keys_df: DataFrame,
        new_df: DataFrame,
    ) -> None:
        # Write retained rows separately so they do not accumulate in the folders updated next.
        retained_dfs = (
            [
                merge.anti_join_keys(
                    self._scan(matched_folders), keys_df, keys_df.columns
                )
            ]
            if matched_folders
            else []
        )
        self._commit(
            base_version, matched_folders, [*retained_dfs, self._conform(new_df)]
        )

    def _spans_many(self, days: Days | None) -> bool:
        return self.dated_by is not None and (days is None or len(days) > _FEW_DAYS)

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders).drop(DAY_COLUMN)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._scan_with_write(folders).drop("write")

    def _scan_with_write(self, folders: Sequence[str]) -> DataFrame:
        read_schema = (
            build_schema(*self.schema, **{DAY_COLUMN: DATE})
            if self.dated_by
            else self.schema
        )
        if not folders:
            return create_local_df(self.spark, [], read_schema)
        data_path = f"{self.path}/data"
        reader = self.spark.read.schema(read_schema).option("basePath", data_path)
        df = reader.parquet(*(f"{data_path}/{folder}" for folder in folders))
        return df.fillna(dict(self.defaults)) if self.defaults else df

    def _day(self, df: DataFrame) -> Column:
        if df.schema[self.dated_by].dataType == TIMESTAMP:
            return utc.date_of(self.dated_by)
        return F.col(self.dated_by).cast("date")

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = self.schema.names
        if self.dated_by is None:
            validate_schema(df, self.schema)
            return df.selectExpr(*columns)
        validate_schema(
            df if self.dated_by in columns else df.drop(self.dated_by), self.schema
        )
        return df.withColumn(DAY_COLUMN, self._day(df)).selectExpr(*columns, DAY_COLUMN)

    def _leaves(self, write_dir: str) -> list[str]:
        if self.dated_by is None:
            return [write_dir]
        partitions = Folder(self.spark, f"{self.path}/data/{write_dir}").names(
            f"{DAY_COLUMN}=*"
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _rewrite(
        self,
        base_version: _TableVersion,
        days: Days | None,
        df: DataFrame,
        audit: Audit | None = None,
    ) -> WriteResult:
        new_folders = self._commit(base_version, base_version.of(days), [df], audit)
        return WriteResult(days, partial(self._rows, new_folders))

    def _commit(
        self,
        base_version: _TableVersion,
        removed_folders: Collection[str],
        dfs: Sequence[DataFrame],
        audit: Audit | None = None,
    ) -> list[str]:
        """Commit `base_version` minus `removed_folders` plus `dfs`, and return the new folders."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        new_folders = []
        with ExitStack() as stack:
            drafts = [
                stack.enter_context(data_dir.draft("write=w")) for _ in dfs or [None]
            ]
            for draft, df in zip(drafts, dfs):
                self._write(df, draft.path)
                for write_dir in (
                    _promote_draft_partitions(draft)
                    if _PART_COLUMN in df.columns
                    else [draft.name]
                ):
                    new_folders += self._leaves(write_dir)
            if audit:
                audit(self._rows(new_folders))
            folders = sorted(
                {*base_version.folders, *new_folders}.difference(removed_folders)
            )
            drafts[0].write_text("_version.json", json.dumps(folders, indent=0))
        manifest_path = f"{self.path}/versions/{base_version.number + 1:010}.json"
        if not drafts[0].publish("_version.json", manifest_path):
            raise ConcurrentWriteError(
                f"{self.path} changed while it was being written"
            )
        return new_folders

    def _write(self, df: DataFrame, path: str) -> None:
        partition_by = (
            [_PART_COLUMN, DAY_COLUMN] if _PART_COLUMN in df.columns else DAY_COLUMN
        )
        write_parquet(self.spark, df, path, partition_by if self.dated_by else None)


def _promote_draft_partitions(draft: Folder) -> Iterator[str]:
    """Move each partition of a draft to its own sibling write folder and yield the folder names."""
    for index, partition in enumerate(draft.names(f"{_PART_COLUMN}=*")):
        if not draft.publish(partition, f"{draft.path}-{index}"):
            raise OSError(f"{draft.path}/{partition} could not be renamed")
        yield f"{draft.name}-{index}"
