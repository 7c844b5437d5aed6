"""Append landed files and messages to staging, routing invalid records to reject tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.merge import get_latest_per_key
from skyledger.schemas import (
    BIGINT,
    INT,
    OBSERVATION_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from skyledger.session import run_concurrently, materialize
from skyledger.sources.landed_csv import parse_files
from skyledger.sources.landed_json import parse_records
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.models import folded, unpack_rows
from skyledger.warehouse.table import Table

log = logging.getLogger(__name__)

_REJECT_FIELDS = dict(load_timestamp=TIMESTAMP_NTZ, reason=STRING, text=STRING)


@dataclass(frozen=True)
class IngestResult:
    """The accepted `rows` with their source identifiers, and the accepted and rejected counts."""

    rows: DataFrame
    accepted: int
    rejected: int


def rejected_lines(warehouse: Warehouse) -> Table:
    """Return the table of rejected CSV lines; a null `line_no` marks a whole-file rejection."""
    schema = build_schema(file_id=BIGINT, line_no=INT, **_REJECT_FIELDS)
    key_columns = ["file_id", "line_no"]
    return warehouse.table(
        "staging/rejected_lines", schema, key_columns, "load_timestamp"
    )


def rejected_records(warehouse: Warehouse) -> Table:
    """Return the table of rejected messages, with one row per `record_id`."""
    schema = build_schema(record_id=BIGINT, **_REJECT_FIELDS)
    return warehouse.table(
        "staging/rejected_records", schema, ["record_id"], "load_timestamp"
    )


def ingest_files(warehouse: Warehouse, files_df: DataFrame) -> IngestResult:
    return _ingest(
        warehouse, parse_files(files_df, warehouse.measures), rejected_lines(warehouse)
    )


def ingest_records(warehouse: Warehouse, records_df: DataFrame) -> IngestResult:
    parsed_df = parse_records(records_df, warehouse.measures)
    return _ingest(warehouse, parsed_df, rejected_records(warehouse))


def ingest_latest_records(warehouse: Warehouse, records_df: DataFrame) -> IngestResult:
    """Stage only the latest valid message per observation, by arrival time and then `record_id`."""
    parsed_df = parse_records(records_df, warehouse.measures)
    return _ingest(
        warehouse, parsed_df, rejected_records(warehouse), "load_timestamp", "record_id"
    )


def split_parsed(
    parsed_df: DataFrame, reject_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows, and the rejected rows projected to the schema of `reject_table`."""
    accepted_df = parsed_df.where("reason is null").drop("reason", "text")
    return accepted_df, parsed_df.where("reason is not null").select(
        reject_table.schema.names
    )


def _ingest(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    reject_table: Table,
    *dedup_order_by: str
) -> IngestResult:
    accepted_df, rejected_df = split_parsed(materialize(parsed_df), reject_table)
    if dedup_order_by:
        latest_df = get_latest_per_key(
            folded(accepted_df), OBSERVATION_KEY, *dedup_order_by
        )
        accepted_df = unpack_rows(latest_df).select(accepted_df.columns)
    appended_count, rejected_count, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.append(
            accepted_df.select(warehouse.staging.schema.names)
        ),
        rejected_df.count,
        lambda: reject_table.upsert(rejected_df),
    )
    log.info(
        "Appended %d rows to staging; %d went to %s",
        appended_count,
        rejected_count,
        reject_table.name,
    )
    return IngestResult(accepted_df, appended_count, rejected_count)
