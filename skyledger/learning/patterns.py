"""The leading spatiotemporal temperature patterns (empirical orthogonal functions).

The matrix has a row per coordinate and a column per hour. Each entry is the temperature minus the
coordinate's mean, or 0 if missing. Rows stay distributed; the driver only holds per-hour values,
whose count is bounded by the date range.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.arrays import dense
from skyledger.schemas import (
    BIGINT,
    COORDINATE_COLUMNS,
    DOUBLE,
    TIMESTAMP,
    INT,
    build_schema,
)
from skyledger.session import run_concurrently, materialize, create_local_df
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import temperatures
from skyledger.warehouse.table import Table

_NEGLIGIBLE_THRESHOLD = 1e-3
_PATTERNS_SCHEMA = build_schema(
    pattern_no=INT, singular_value=DOUBLE, variance_share=DOUBLE
)
_HOUR_WEIGHTS_SCHEMA = build_schema(
    pattern_no=INT, hour=BIGINT, weight=DOUBLE, singular_value=DOUBLE
)


def weight_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the per-coordinate and per-hour weight tables. Each weight vector has unit norm."""
    location_schema = build_schema(
        pattern_no=INT, lat=DOUBLE, lon=DOUBLE, weight=DOUBLE
    )
    hour_schema = build_schema(pattern_no=INT, validdate=TIMESTAMP, weight=DOUBLE)
    return (
        warehouse.table(
            "marts/pattern_places", location_schema, ["pattern_no", *COORDINATE_COLUMNS]
        ),
        warehouse.table(
            "marts/pattern_hours", hour_schema, ["pattern_no", "validdate"]
        ),
    )


def extract_patterns(
    warehouse: Warehouse, staged: DataFrame, num_patterns: int = 5
) -> DataFrame:
    """Write the patterns to the `weight_tables` and return the explained variance of each."""
    spark = warehouse.spark
    series_df = materialize(_build_centred_series(staged))
    anomalies_df = series_df.select(
        *COORDINATE_COLUMNS, F.inline("entries").alias("hour", "anomaly")
    )
    sum_squares_by_hour = dict(
        anomalies_df.groupBy("hour").agg(F.sum(F.col("anomaly") ** 2)).collect()
    )
    hours = sorted(sum_squares_by_hour)
    total_sum_squares = sum(sum_squares_by_hour.values())

    patterns = []
    if total_sum_squares >= _NEGLIGIBLE_THRESHOLD**2:
        matrix = RowMatrix(materialize(_to_dense_vectors(series_df, hours)))
        svd = matrix.computeSVD(min(num_patterns, len(hours)))
        values, vectors = svd.s.toArray(), svd.V.toArray()
        threshold = _NEGLIGIBLE_THRESHOLD * max(values[0], 1.0)
        patterns = [
            (v, vector)
            for v, vector in zip(values.tolist(), vectors.T)
            if v >= threshold
        ]

    hour_weights = [
        (pattern_no, hour, weight, value)
        for pattern_no, (value, vector) in enumerate(patterns, 1)
        for hour, weight in zip(hours, _normalize_sign(vector).tolist())
    ]
    _store_weights(
        warehouse,
        anomalies_df,
        create_local_df(spark, hour_weights, _HOUR_WEIGHTS_SCHEMA),
    )
    variance_rows = [
        (pattern_no, value, value**2 / total_sum_squares)
        for pattern_no, (value, _) in enumerate(patterns, 1)
    ]
    return create_local_df(spark, variance_rows, _PATTERNS_SCHEMA)


def _build_centred_series(staged: DataFrame) -> DataFrame:
    """Aggregate each coordinate's mean-centred temperatures as `entries`, at most one per hour."""

    def subtract_mean(entry: Column) -> Column:
        anomaly = entry["temperature"] - F.col("mean")
        return F.struct(entry["hour"].alias("slot"), anomaly.alias("value"))

    entry = F.struct(utc.slot("validdate", utc.HOUR).alias("hour"), "temperature")
    return (
        temperatures(staged.where(utc.on_the_hour("validdate")))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.avg("temperature").alias("mean"), F.collect_list(entry).alias("raw"))
        .select(*COORDINATE_COLUMNS, F.transform("raw", subtract_mean).alias("entries"))
    )


def _to_dense_vectors(series_df: DataFrame, hours: list[int]) -> DataFrame:
    """Convert each series to a dense vector over all `hours`."""
    all_hours = F.split(F.lit(",".join(map(str, hours))), ",").cast("array<bigint>")
    row = dense(F.col("entries"), all_hours, 0.0)
    return MLUtils.convertVectorColumnsFromML(
        series_df.select(array_to_vector(row).alias("row"))
    )


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Resolve the SVD sign ambiguity by making the largest-magnitude weight positive."""
    return vector * np.sign(vector[np.abs(vector).argmax()])


def _store_weights(
    warehouse: Warehouse, anomalies_df: DataFrame, hour_weights_df: DataFrame
) -> None:
    projection = F.sum(F.col("anomaly") * F.col("weight") / F.col("singular_value"))
    by_location = anomalies_df.join(hour_weights_df, "hour").groupBy(
        "pattern_no", *COORDINATE_COLUMNS
    )
    validdate = utc.slot_start(F.col("hour"), utc.HOUR).alias("validdate")
    location_table, hour_table = weight_tables(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: location_table.replace(by_location.agg(projection.alias("weight"))),
        lambda: hour_table.replace(
            hour_weights_df.select("pattern_no", validdate, "weight")
        ),
    )
