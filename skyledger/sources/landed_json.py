"""Parse landed JSON records (`record_id`, `landed_at`, `payload`); each payload is a wide row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import whole_number
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
    deduplicate_hot_keys,
)
from skyledger.schemas import MEASURES, Measure, staging_schema
from skyledger.sources import wide

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end_mark"

# Parse values from their JSON text to distinguish the number 5 from the string "5".
_VALUE_PARSERS = wide.ValueParsers(
    number=lambda text: text.try_cast("double"),
    whole_number=lambda text: F.coalesce(
        text.try_cast("bigint"), whole_number(text.try_cast("double"))
    ),
    instant=lambda text: utc.parse_iso(F.btrim(text, F.lit('"'))),
)


def parse_records(
    records: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Deduplicate and parse records, returning one row per `record_id`.

    Valid records have the staging columns. Rejected records have a `reason` and keep their raw
    payload in `text`.
    """

    def to_json_text(value: Column) -> Column:
        return F.when(~F.is_variant_null(value), F.to_json(value))

    objects = _with_all_members(_deduplicate_records(records)).withColumns(
        {
            "header": F.map_keys("members"),
            "cells": F.transform(F.map_values("members"), to_json_text),
        }
    )
    status = F.when(F.isnull("header"), "not_an_object").otherwise(F.col("status"))
    validated = wide.with_header_check(objects, measures, ignore_case=False)
    validated = validated.withColumn("status", status)
    parsed = wide.with_staging_columns(validated, measures, _VALUE_PARSERS, "payload")
    return parsed.selectExpr(
        "record_id", *staging_schema(measures).names, "reason", "text"
    )


def with_members(records: DataFrame, *names: str) -> DataFrame:
    """Add a `members` struct of only the named fields, if the payload is a single JSON object."""
    fields = ", ".join(f"{name} variant" for name in (*names, _END_SENTINEL))
    return _with_parsed_object(records, f"struct<{fields}>")


def number(name: str) -> Column:
    """Return a `members` field as a double, or null if it is not a JSON number."""
    return _VALUE_PARSERS.number(_get_member_json(name))


def instant(name: str) -> Column:
    """Return a `members` field as a timestamp, or null if it is not a valid ISO time string."""
    return _VALUE_PARSERS.instant(_get_member_json(name))


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, using the same shuffle to distribute parsing across all cores."""
    spark = records.sparkSession
    row_count = records.count()
    num_tasks = max(
        estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    partially_deduplicated = deduplicate_hot_keys(records, row_count, ["record_id"])
    return (
        repartition_with_task_id(partially_deduplicated, num_tasks, "record_id")
        .distinct()
        .drop(TASK_COLUMN)
    )


def _get_member_json(name: str) -> Column:
    return F.to_json(F.col("members")[name])


def _with_all_members(records: DataFrame) -> DataFrame:
    """Add a `members` map, keeping duplicate keys, if the payload is a single JSON object."""
    return _with_parsed_object(records, "map<string, variant>")


def _with_parsed_object(records: DataFrame, object_type: str) -> DataFrame:
    # Spark ignores text after a complete JSON value. Wrap the payload in an array ending with a
    # sentinel that the payload cannot predict, so trailing text becomes a parse error.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(f',{{"{_END_SENTINEL}":'), sentinel, F.lit("}]")
    )
    is_complete = F.to_json(F.get("parts", 1)[_END_SENTINEL]) == sentinel
    return (
        records.withColumn(
            "parts", F.from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("members", F.when(is_complete, F.get("parts", 0)))
        .drop("parts")
    )
