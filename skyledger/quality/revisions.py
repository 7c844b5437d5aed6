"""Track how observations change across loads and reconcile them against the source.

Each load is deduplicated before loads are compared, so a key has one row per load that
contains it.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.keys import fingerprint
from skyledger.operators.running import with_exclusive_running_max
from skyledger.operators.tasks import TASK_COLUMN
from skyledger.schemas import (
    BIGINT,
    INT,
    MEASURES,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    UNIT_COLUMNS,
    VALUE_COLUMNS,
    TIMESTAMP_NTZ,
    build_schema,
)
from skyledger.session import run_concurrently, materialize
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import (
    repartition_by_location,
    drop_null_keys,
    readings,
)
from skyledger.warehouse.table import Table
from skyledger.warehouse.units import (
    NONSTANDARD_UNITS_COLUMN,
    pack_units,
    unpack_units,
    extract_unit,
)

_CONTENT_COLUMNS = (*VALUE_COLUMNS, *UNIT_COLUMNS)


def audit_loads(staged_df: DataFrame) -> DataFrame:
    """Count the inserted, changed, unchanged and late-arriving keys in each load.

    A new key is late if its timestamp is at or before the high-water mark of earlier loads.
    Versions are compared by a 64-bit fingerprint, so only numbers are shuffled.
    """
    is_new = F.col("previous").isNull()
    counts_df = materialize(
        staged_df.groupBy(*OBSERVATION_KEY, "load_timestamp")
        .agg(
            F.count("*").alias("copies"),
            F.max(fingerprint(*_CONTENT_COLUMNS)).alias("content"),
        )
        .withColumn("previous", F.lag("content").over(_load_order_window()))
        .groupBy("load_timestamp", "validdate")
        .agg(
            F.sum("copies").alias("staged_rows"),
            F.count("*").alias("key_count"),
            F.count_if(is_new).alias("inserted"),
            F.count_if(F.col("previous") != F.col("content")).alias("changed"),
            F.count_if(F.col("previous") == F.col("content")).alias("unchanged"),
        )
    )
    loads_df = (
        counts_df.groupBy("load_timestamp")
        .agg(F.max("validdate").alias("reached"))
        .withColumn("block", F.col("load_timestamp").cast("date"))
    )
    watermarks_df = with_exclusive_running_max(
        loads_df, "mark", "reached", ["load_timestamp"]
    )
    late_count = F.when(
        F.col("validdate") <= F.col("mark"), F.col("inserted")
    ).otherwise(0)
    return (
        counts_df.join(watermarks_df, "load_timestamp")
        .groupBy("load_timestamp")
        .agg(
            *(F.sum(name).alias(name) for name in ("staged_rows", "key_count")),
            F.min("validdate").alias("first_time"),
            F.max("validdate").alias("last_time"),
            *(F.sum(name).alias(name) for name in ("inserted", "changed", "unchanged")),
            F.sum(late_count).alias("late"),
        )
    )


def find_revisions(staged_df: DataFrame) -> DataFrame:
    """Return one row per measure changed by a reload, with its old and new value and unit."""
    measure_columns = [*(m.column for m in MEASURES), NONSTANDARD_UNITS_COLUMN]
    old, new = F.col("old"), F.col("new")
    change_structs = [
        F.struct(
            F.lit(m.name).alias("measure"),
            "previous_load",
            old[m.column].alias("old_value"),
            new[m.column].alias("new_value"),
            extract_unit(f"old.{NONSTANDARD_UNITS_COLUMN}", m).alias("old_unit"),
            extract_unit(f"new.{NONSTANDARD_UNITS_COLUMN}", m).alias("new_unit"),
        )
        for m in MEASURES
    ]
    version_key = [*OBSERVATION_KEY, "load_timestamp"]
    load_window = _load_order_window(TASK_COLUMN)
    previous_load = F.lag("load_timestamp").over(load_window)
    return (
        _deduplicate_per_load(
            pack_units(drop_null_keys(staged_df)).select(*version_key, *measure_columns)
        )
        .select(*version_key, TASK_COLUMN, F.struct(*measure_columns).alias("new"))
        .withColumns(
            {"old": F.lag("new").over(load_window), "previous_load": previous_load}
        )
        .where(old != new)
        .select(*version_key, F.inline(F.array(*change_structs)))
        .where("not (old_value <=> new_value and old_unit <=> new_unit)")
    )


def build_version_history(staged_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each version of an observation with its effective period."""
    load_window = _load_order_window(TASK_COLUMN)
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = F.col("content")
    version_starts_df = (
        _deduplicate_per_load(pack_units(drop_null_keys(staged_df)))
        .withColumn("content", F.struct(*VALUE_COLUMNS, NONSTANDARD_UNITS_COLUMN))
        .withColumns(
            {
                "opens": ~content.eqNullSafe(F.lag(content).over(load_window)),
                "load_no": F.row_number().over(load_window),
                "all_loads": F.count("*").over(unbounded_window),
            }
        )
        .where("opens")
    )
    next_version_load_no = F.coalesce(
        F.lead("load_no").over(load_window), F.col("all_loads") + 1
    )
    version_columns = {
        "version_no": F.row_number().over(load_window),
        "known_from": F.col("load_timestamp"),
        "known_until": F.lead("load_timestamp").over(load_window),
        "loads": next_version_load_no - F.col("load_no"),
    }
    versions_df = version_starts_df.withColumns(version_columns).select(
        *OBSERVATION_KEY, "content.*", *version_columns
    )
    return unpack_units(versions_df).select(
        *OBSERVATION_KEY, *_CONTENT_COLUMNS, *version_columns
    )


def get_versions_table(warehouse: Warehouse) -> Table:
    schema = build_schema(
        *(STAGING_SCHEMA[name] for name in (*OBSERVATION_KEY, *_CONTENT_COLUMNS)),
        version_no=INT,
        known_from=TIMESTAMP_NTZ,
        known_until=TIMESTAMP_NTZ,
        loads=BIGINT,
    )
    return warehouse.table(
        "pstaging/weather_versions", schema, [*OBSERVATION_KEY, "version_no"]
    )


def reconcile(staged_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the mismatches between stored readings and the source over the period both cover.

    The period filter is pushed down to both scans. The source is pivoted first, so the join
    matches one row per observation instead of one per value.
    """
    epoch_micros = F.unix_micros("validdate")
    start_micros, end_micros = run_concurrently(
        staged_df.sparkSession,
        lambda: source_df.agg(F.min(epoch_micros)).first()[0],
        lambda: drop_null_keys(staged_df).agg(F.max(epoch_micros)).first()[0],
    )
    in_period = F.col("validdate").between(
        utc.literal(utc.from_micros(start_micros)),
        utc.literal(utc.from_micros(end_micros)),
    )
    measure_columns = [name for m in MEASURES for name in (m.column, m.unit_column)]
    stored_df = readings(staged_df.where(in_period), *measure_columns).withColumn(
        "stored", F.lit(True)
    )

    code = F.col("parameter_code")
    pivot_aggregates, comparison_structs = [], []
    for m in MEASURES:
        in_source_column = f"{m.name}_served"
        source_value_column = f"{m.name}_source"
        pivot_aggregates.append(
            F.max(F.when(code == m.code, True)).alias(in_source_column)
        )
        pivot_aggregates.append(
            F.max(F.when(code == m.code, F.col("reading"))).alias(source_value_column)
        )
        status = (
            F.when(F.isnull("stored"), F.when(F.col(in_source_column), "not_stored"))
            .when(F.isnull(in_source_column), "not_served")
            .when(~F.col(m.unit_column).eqNullSafe(m.unit), "other_unit")
            .when(~F.col(m.column).eqNullSafe(F.col(source_value_column)), "differs")
        )
        comparison_structs.append(
            F.struct(
                F.lit(m.code).alias("parameter_code"),
                status.alias("status"),
                F.col(m.column).alias("stored_value"),
                F.col(source_value_column).alias("source_value"),
            )
        )
    filtered_source_df = source_df.where(
        in_period & code.isin(*(m.code for m in MEASURES))
    )
    return (
        stored_df.join(
            filtered_source_df.groupBy(*OBSERVATION_KEY).agg(*pivot_aggregates),
            list(OBSERVATION_KEY),
            "full",
        )
        .select(*OBSERVATION_KEY, F.inline(F.array(*comparison_structs)))
        .where("status is not null")
    )


def _deduplicate_per_load(staged_df: DataFrame) -> DataFrame:
    """Keep one row per key and load, partitioned by location and sorted for load-order windows."""
    # Adding zero normalizes -0.0 to 0.0.
    double_columns = [name for name, dtype in staged_df.dtypes if dtype == "double"]
    staged_df = staged_df.withColumns(
        {name: F.col(name) + 0.0 for name in double_columns}
    )
    previous_load = F.lag(F.struct("load_timestamp")).over(
        _load_order_window(TASK_COLUMN)
    )
    flagged_df = repartition_by_location(staged_df).withColumn(
        "_copy", previous_load.eqNullSafe(F.struct("load_timestamp"))
    )
    return flagged_df.where("not _copy").drop("_copy")


def _load_order_window(*extra_partition_columns: str) -> WindowSpec:
    return Window.partitionBy(*OBSERVATION_KEY, *extra_partition_columns).orderBy(
        "load_timestamp"
    )
