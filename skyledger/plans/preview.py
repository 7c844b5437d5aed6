"""A dry run of the pipeline."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.window import with_trigger_columns, resolve_trigger_windows
from skyledger.schemas import MEASURES, Measure
from skyledger.sources.settings import get_parameter_codes, get_window_settings
from skyledger.warehouse.readings import active, places


def preview_run(
    stored_df: DataFrame,
    pending_df: DataFrame,
    now: datetime,
    configuration_parameters: DataFrame,
    location_parameters: DataFrame,
    data_parameters: DataFrame,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Return a one-row summary of what a run started at `now` would recover and fetch.

    Only `validdate` is read from `stored_df` and `pending_df`. Pending staging rows are merged
    before the window is resolved, so they can advance `mark` past `stored_mark`. If no parameter
    is active, nothing is fetched and the expected row count is zero.
    """
    timestamps_df = stored_df.select("validdate", F.lit(False).alias("pending")).union(
        pending_df.select("validdate", F.lit(True))
    )
    state_df = timestamps_df.agg(
        F.count_if("pending").alias("pending_rows"),
        F.max(F.when(~F.col("pending"), F.col("validdate"))).alias("stored_mark"),
        F.max("validdate").alias("mark"),
    )
    trigger_df = with_trigger_columns(
        state_df, get_window_settings(configuration_parameters), now
    )
    coordinate_count = places(active(location_parameters)).agg(F.count("*")).scalar()
    codes = get_parameter_codes(data_parameters, measures)
    return (
        resolve_trigger_windows(trigger_df)
        .select(
            *state_df.columns, "mode", "outcome", "window_start", "window_end", "hours"
        )
        .withColumn("coordinates", coordinate_count)
        .withColumn("parameter_codes", F.lit(",".join(codes)))
        .withColumn(
            "expected_rows", F.col("hours") * F.col("coordinates") * int(bool(codes))
        )
    )
