"""A least-squares model per coordinate that separates the trend from the daily cycle."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.schemas import COORDINATE_COLUMNS
from skyledger.warehouse.readings import temperatures

ORIGIN = datetime(2025, 1, 1, tzinfo=UTC)

_TERMS = ("trend", "sine", "cosine")
_VARIABLES = (*_TERMS, "temperature")


def fit_cycles(
    staged: DataFrame, origin: datetime = ORIGIN, min_samples: int = 72
) -> DataFrame:
    """Fit intercept + trend * x + sine * sin(2 pi x) + cosine * cos(2 pi x), x in days from origin.

    Only coordinates whose hourly temperatures cover every hour of the day are fitted. A single
    aggregation computes means and covariances, which are numerically stable for any origin, and
    the three normal equations are solved in closed form. No time series is ever collected.
    """
    angle = utc.hour_of_day("validdate") * (2 * math.pi / 24)
    terms = (
        utc.elapsed(utc.literal(origin), "validdate", utc.DAY),
        F.sin(angle),
        F.cos(angle),
    )
    moments_df = (
        temperatures(staged.where(utc.on_the_hour("validdate")))
        .withColumns({**dict(zip(_TERMS, terms)), "hour": utc.hour_of_day("validdate")})
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.count("*").alias("temperatures"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours_covered"),
            *(F.avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(
                F.covar_pop(a, b).alias(_covariance_column_name(a, b))
                for a, b in combinations_with_replacement(_VARIABLES, 2)
            ),
        )
        .where((F.col("temperatures") >= min_samples) & (F.col("hours_covered") == 24))
    )

    def determinant(columns: Sequence[str]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = (
            [F.col(_covariance_column_name(row, column)) for column in columns]
            for row in _TERMS
        )
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    # Cramer's rule.
    coefficients = {
        term: determinant(
            ["temperature" if other == term else other for other in _TERMS]
        )
        / determinant(_TERMS)
        for term in _TERMS
    }
    mean_contribution = sum(F.col(term) * F.col(f"mean_{term}") for term in _TERMS)
    explained_variance = sum(
        F.col(term) * F.col(_covariance_column_name(term, "temperature"))
        for term in _TERMS
    )
    residual_variance = (
        F.col(_covariance_column_name("temperature", "temperature"))
        - explained_variance
    )
    return moments_df.withColumns(coefficients).select(
        *COORDINATE_COLUMNS,
        "temperatures",
        (F.col("mean_temperature") - mean_contribution).alias("intercept"),
        *_TERMS,
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_".join(["covariance", *sorted((a, b))])
