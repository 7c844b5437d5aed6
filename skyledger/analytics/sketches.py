"""Approximate aggregates using mergeable sketches, whose size is independent of the row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import valid
from skyledger.schemas import (
    BIGINT,
    BINARY,
    COORDINATE_COLUMNS,
    DATE,
    OBSERVATION_KEY,
    TEMPERATURE,
    WIND_SPEED,
    build_schema,
)
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import drop_null_keys, readings, with_country
from skyledger.warehouse.table import Table

PERCENTS = (1, 5, 50, 95, 99)

# The quantile rank error is at most 1 / 2,000 of the value count.
_QUANTILE_ACCURACY = 2_000
# 2^15 registers give a standard error of 0.6 percent in at most 32 KB.
_HLL_LOG2_REGISTERS = 15
# The frequency error is at most 3.5 / 4,096 of the day's rows, regardless of row order.
_TRACKED_COORDINATES = 3_000


def estimate_country_quantiles(
    staged: DataFrame, location_parameters: DataFrame
) -> DataFrame:
    """Estimate temperature and wind speed percentiles per country, with exact value counts."""
    measures = [TEMPERATURE, WIND_SPEED]
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        with_country(readings(staged, *map(valid, measures)), location_parameters)
        .unpivot("country", [measure.name for measure in measures], "measure", "value")
        .where("value is not null")
        .groupBy("country", "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(PERCENTS)))
        .select(
            "country",
            "measure",
            "value_count",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("country", "measure", "pct", "value_count", "estimate")
    )


def coverage_table(warehouse: Warehouse) -> Table:
    """Return the table of row counts and HyperLogLog coverage sketches per load date."""
    schema = build_schema(
        load_date=DATE, staged_rows=BIGINT, coordinates=BINARY, observations=BINARY
    )
    return warehouse.table("marts/load_coverage", schema, ["load_date"])


def build_coverage_sketches(staged: DataFrame) -> DataFrame:
    """Build the `coverage_table` rows for the load dates in `staged`."""

    def build_hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LOG2_REGISTERS)

    return (
        drop_null_keys(staged)
        .groupBy(_load_date())
        .agg(
            F.count("*").alias("staged_rows"),
            build_hll_sketch(*COORDINATE_COLUMNS).alias("coordinates"),
            build_hll_sketch(*OBSERVATION_KEY).alias("observations"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct coordinates and observations from sketches."""
    load_date = F.col("load_date")
    period_starts = {
        "day": load_date,
        "week": utc.week_start(load_date),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("coordinates", "observations")
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("staged_rows").alias("staged_rows"), *estimates)
    )


def find_hot_coordinates(staged: DataFrame, min_share: float = 0.0175) -> DataFrame:
    """Return the coordinates estimated to account for more than `min_share` of a load date's rows.

    Estimates are within 0.1 percent of the day's rows. One frequent-items sketch per day and task
    is shuffled, instead of a count for every coordinate.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.concat_ws(" ", F.col("lat") + 0.0, F.col("lon") + 0.0),
        F.lit(math.ceil(2 / min_share)),
        F.lit(_TRACKED_COORDINATES),
    )
    coordinate = F.split("item", " ").cast("array<double>")
    return (
        staged.where("lat is not null and lon is not null")
        .groupBy(_load_date())
        .agg(F.count("*").alias("day_rows"), top_k.alias("top"))
        .select("load_date", "day_rows", F.inline("top"))
        .where(F.col("count") > F.col("day_rows") * min_share)
        .select(
            "load_date",
            coordinate[0].alias("lat"),
            coordinate[1].alias("lon"),
            "day_rows",
            F.col("count").alias("estimated_rows"),
        )
    )


def _load_date() -> Column:
    return F.col("load_timestamp").cast("date").alias("load_date")
