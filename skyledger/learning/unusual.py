"""Multivariate anomaly scoring of observations, relative to their location.

Each location's baseline is a multivariate Gaussian over the seven measures. The score is the
Mahalanobis distance normalized for the number of measures present: about 1 for typical weather, and
high for extreme values or inconsistent combinations, such as a dew point above the temperature.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import to_standard_unit, is_plausible
from skyledger.operators.tasks import (
    TASK_COLUMN,
    repartition_with_task_id,
    estimate_task_count,
)
from skyledger.schemas import (
    COORDINATE_COLUMNS,
    DOUBLE,
    INT,
    MEASURES,
    OBSERVATION_KEY,
    STAGING_SCHEMA,
    STRING,
    build_schema,
)
from skyledger.session import materialize
from skyledger.warehouse.readings import readings

REVIEW_THRESHOLD = 3.0

_MEASURE_NAMES = [measure.name for measure in MEASURES]
_MEASURE_PAIRS = list(combinations(_MEASURE_NAMES, 2))
# Lower bound on the standard deviation, so that a constant series gives finite scores.
_MIN_STDDEV = 0.1
_MIN_EIGENVALUE = 0.02


def score_observations(staged: DataFrame, min_samples: int = 24) -> DataFrame:
    """Return each reading's anomaly `score`, `leading_measure` and `needs_review` flag.

    `measures` counts the scored measures: those present and with at least `min_samples` values at
    the location. If there are none, the score is null. Out-of-range values are scored but excluded
    from the baseline.
    """
    readings_df = readings(
        staged, *(to_standard_unit(m).alias(m.name) for m in MEASURES)
    )
    readings_df = materialize(readings_df, compression="zstd")
    num_tasks = estimate_task_count(staged.sparkSession, readings_df.count())
    baseline_df = repartition_with_task_id(
        _compute_baseline_stats(readings_df, min_samples),
        num_tasks,
        *COORDINATE_COLUMNS,
    )
    z_scores = [
        ((F.col(name) - F.col(f"mean_{name}")) / F.col(f"spread_{name}")).alias(name)
        for name in _MEASURE_NAMES
    ]
    # A sort-merge join keeps each location's rows contiguous, so each batch inverts few matrices.
    return (
        repartition_with_task_id(readings_df, num_tasks, *COORDINATE_COLUMNS)
        .join(baseline_df.hint("merge"), [*COORDINATE_COLUMNS, TASK_COLUMN])
        .select(*OBSERVATION_KEY, *z_scores, *(f"{a}_{b}" for a, b in _MEASURE_PAIRS))
        .transform(_score_mahalanobis)
        .withColumn(
            "needs_review", F.coalesce(F.col("score") > REVIEW_THRESHOLD, F.lit(False))
        )
    )


def _compute_baseline_stats(readings_df: DataFrame, min_samples: int) -> DataFrame:
    """Compute the measures' means, standard deviations and pairwise correlations per coordinate."""
    plausible = {
        m.name: F.when(is_plausible(F.col(m.name), m), F.col(m.name)) for m in MEASURES
    }
    means = [
        F.when(F.count(n) >= min_samples, F.avg(n)).alias(f"mean_{n}")
        for n in _MEASURE_NAMES
    ]
    min_stddev = F.lit(_MIN_STDDEV)
    stddevs = [
        F.greatest(F.stddev_pop(n), min_stddev).alias(f"spread_{n}")
        for n in _MEASURE_NAMES
    ]
    correlations = {
        f"{a}_{b}": F.expr(f"zeroifnull({a}_{b} / spread_{a} / spread_{b})")
        for a, b in _MEASURE_PAIRS
    }
    # Aggregate separately: a single aggregation would be too wide for whole-stage codegen.
    by_location = readings_df.withColumns(plausible).groupBy(*COORDINATE_COLUMNS)
    stats_df = by_location.agg(*means, *stddevs)
    covariances_df = by_location.agg(
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in _MEASURE_PAIRS)
    )
    return stats_df.join(covariances_df, list(COORDINATE_COLUMNS)).withColumns(
        correlations
    )


def _score_mahalanobis(standardized: DataFrame) -> DataFrame:
    """Score each row from its z-scores and correlation columns, ignoring missing measures."""
    measure_names = np.array(_MEASURE_NAMES)
    num_measures = len(_MEASURE_NAMES)
    pair_columns = [f"{a}_{b}" for a, b in _MEASURE_PAIRS]
    key_columns = list(OBSERVATION_KEY)
    min_eigenvalue = _MIN_EIGENVALUE

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper_indices = np.triu_indices(num_measures, 1)
        for batch in batches:
            z = batch[measure_names].to_numpy(dtype=float)
            present = ~np.isnan(z)
            z[~present] = 0.0
            # Invert one matrix per location and set of present measures, rather than per row.
            presence_bitmask = present @ (1 << np.arange(num_measures))
            group_ids = (
                batch.groupby([*key_columns[:2], presence_bitmask], dropna=False)
                .ngroup()
                .to_numpy()
            )
            first_indices = np.unique(group_ids, return_index=True)[1]
            matrices = np.zeros((len(first_indices), num_measures, num_measures))
            matrices[:, *upper_indices] = batch[pair_columns].to_numpy()[first_indices]
            matrices *= (
                present[first_indices, :, None] & present[first_indices, None, :]
            )
            eigvals, eigvecs = np.linalg.eigh(matrices + np.eye(num_measures), UPLO="U")
            inverses = (
                eigvecs / eigvals.clip(min=min_eigenvalue)[:, None, :] @ eigvecs.mT
            )

            weighted_z = np.einsum("nij,nj->ni", inverses[group_ids], z)
            num_present = present.sum(axis=1)
            distance = np.sqrt((z * weighted_z).sum(axis=1) / num_present.clip(min=1))
            # The leading measure is the one whose removal reduces the distance the most.
            contributions = (
                weighted_z**2 / np.diagonal(inverses, axis1=1, axis2=2)[group_ids]
            )
            leading_measure = measure_names[
                np.where(present, contributions, -1).argmax(axis=1)
            ]
            yield batch[key_columns].assign(
                measures=num_present,
                score=np.where(num_present > 0, distance, np.nan),
                leading_measure=np.where(num_present > 0, leading_measure, None),
            )

    schema = build_schema(
        *(STAGING_SCHEMA[n] for n in key_columns),
        measures=INT,
        score=DOUBLE,
        leading_measure=STRING,
    )
    return standardized.mapInPandas(score_batches, schema)
