"""Spatial outlier detection: compare each temperature with the median of its neighbours.

Enumerating every reading's neighbours is quadratic in local density. Instead, readings are grouped
into cliques (see `proximity.clique`) and two exact filters prune most of them. The first checks the
surrounding temperature range. The second counts agreeing readings, which handles dense areas where
some reading always widens the range.

The remaining candidates are grouped by *reference key* (cell and timestamp). Cells entirely within
the radius are aggregated into a histogram, of which only the values near the median matter.
Per-candidate distances are computed only for readings in boundary cells.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators import proximity
from skyledger.schemas import COORDINATE_COLUMNS, OBSERVATION_KEY
from skyledger.session import run_concurrently, materialize, spread
from skyledger.warehouse.readings import temperatures

_REFERENCE_KEY = ["cell", "validdate"]


def find_spatial_outliers(
    staged: DataFrame,
    radius_km: float = 25.0,
    threshold: int = 8,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return temperatures over `threshold` degrees from the neighbour median at the same time."""
    observations = materialize(
        temperatures(staged.where(geo.on_globe())).select(
            "*", proximity.clique(radius_km)
        )
    )
    coordinates = materialize(observations.select(*COORDINATE_COLUMNS).distinct())
    clique_pairs, cells = run_concurrently(
        staged.sparkSession,
        lambda: materialize(proximity.nearby_cliques(coordinates, radius_km)),
        lambda: materialize(proximity.cell_boxes(coordinates, radius_km)),
    )
    clique_pairs = clique_pairs.toDF("clique", "other")
    high_spread = _filter_high_spread_areas(observations, clique_pairs, threshold)
    high_spread = materialize(high_spread.select("*", proximity.cell(radius_km)))
    candidates = materialize(
        high_spread.withColumn("band", F.floor("temperature"))
        .join(
            _find_candidate_bands(high_spread, clique_pairs, threshold),
            ["clique", "validdate", "band"],
            "semi",
        )
        .select(*OBSERVATION_KEY, "temperature", "cell")
    )
    cells = cells.withColumn("shares", F.ceil(F.col("box.points") / proximity.CROWDED))
    candidate_cells = cells.join(candidates.select("cell").distinct(), "cell")
    cell_pairs = proximity.nearby_cells(candidate_cells, cells, clique_pairs, radius_km)
    value_counts = _collapse_tails(
        _count_nearby_values(candidates, _add_salt(high_spread, cells), cell_pairs)
    )
    median = (
        _middle_value_excluding_self("lower") + _middle_value_excluding_self("upper")
    ) / 2
    return (
        _compute_median_bounds(_add_salt(candidates, cells), value_counts, radius_km)
        .select(
            *OBSERVATION_KEY,
            "temperature",
            "neighbours",
            median.alias("neighbour_median"),
        )
        .withColumn("deviation", F.col("temperature") - F.col("neighbour_median"))
        .where(
            (F.col("neighbours") >= min_neighbours)
            & (F.round(F.abs("deviation"), 2) > threshold)
        )
    )


def _filter_high_spread_areas(
    observations: DataFrame, clique_pairs: DataFrame, threshold: int
) -> DataFrame:
    """Keep readings in and around cliques whose nearby temperature range exceeds `threshold`.

    Ranges are per timestamp. No other reading can be an outlier or the neighbour of one.
    """
    high_spread_cliques = (
        observations.groupBy(F.col("clique").alias("other"), "validdate")
        .agg(
            F.min("temperature").alias("coldest"), F.max("temperature").alias("warmest")
        )
        .join(clique_pairs, "other")
        .groupBy("clique", "validdate")
        .agg((F.max("warmest") - F.min("coldest")).alias("span"))
        .where(F.col("span") > threshold)
    )
    nearby_cliques = (
        high_spread_cliques.join(clique_pairs, "clique")
        .selectExpr("other as clique", "validdate")
        .distinct()
    )
    filtered = observations.join(
        materialize(nearby_cliques), ["clique", "validdate"], "left_semi"
    )
    return filtered.select(observations.columns)


def _find_candidate_bands(
    observations: DataFrame, clique_pairs: DataFrame, threshold: int
) -> DataFrame:
    """Return the one-degree bands per clique and timestamp that may contain outliers.

    All other readings in a reading's clique are guaranteed neighbours. If more of them agree with
    it than could disagree across all nearby cliques, it is within `threshold` of the median.
    """
    bands = observations.groupBy(
        "clique", "validdate", F.floor("temperature").alias("band")
    ).count()
    disagrees = F.abs(F.col("band") - F.col("other_band")) >= threshold
    same_clique = F.col("clique") == F.col("other")
    return (
        bands.drop("count")
        .join(clique_pairs, "clique")
        .join(
            bands.toDF("other", "validdate", "other_band", "votes"),
            ["other", "validdate"],
        )
        .where(disagrees | same_clique)
        .groupBy("clique", "validdate", "band")
        .agg(
            F.sum(F.when(disagrees, F.col("votes"))).alias("against"),
            (F.sum(F.when(~disagrees, F.col("votes"))) - 1).alias("in_favour"),
        )
        .where("against >= in_favour")
    )


def _add_salt(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Add a `salt` column that splits a dense cell's readings into `shares` buckets."""
    with_bucket_counts = readings.join(cells.select("cell", "shares"), "cell")
    return with_bucket_counts.withColumn(
        "salt", F.expr("pmod(xxhash64(lat, lon), shares)")
    ).drop("shares")


def _count_nearby_values(
    candidates: DataFrame, observations: DataFrame, cell_pairs: DataFrame
) -> DataFrame:
    """Count the occurrences of each nearby temperature `value` per reference key.

    Values in boundary cells keep their coordinate in `rim_lat` and `rim_lon`; the rest get nulls.
    """
    join_keys = ["cell_b", "validdate", "salt"]
    salted_pairs = cell_pairs.selectExpr(
        "cell_a as cell",
        "shares_a as shares",
        "cell_b",
        "wholly",
        "explode(sequence(0, shares_b - 1)) as salt",
    )
    reference_keys = spread(
        candidates.select(_REFERENCE_KEY).distinct(), F.xxhash64(*_REFERENCE_KEY)
    )
    boundary_cols = [
        F.when(~F.col("wholly"), F.col(name)).alias(f"rim_{name}")
        for name in COORDINATE_COLUMNS
    ]
    return (
        spread(reference_keys.join(salted_pairs, "cell"), *join_keys)
        .join(observations.withColumnRenamed("cell", "cell_b").hint("merge"), join_keys)
        .groupBy(
            *_REFERENCE_KEY,
            "shares",
            F.col("temperature").alias("value"),
            *boundary_cols,
        )
        .count()
    )


def _collapse_tails(value_counts: DataFrame) -> DataFrame:
    """Collapse to -inf/+inf the values below/above the median for any set of boundary readings."""
    window = Window.partitionBy(_REFERENCE_KEY)
    is_interior = F.isnull("rim_lat")
    interior_count = F.when(is_interior, F.col("count")).otherwise(0)
    interior_total = F.sum(interior_count).over(window)
    boundary_total = F.sum(F.col("count") - interior_count).over(window)
    running_count = F.sum(interior_count).over(window.orderBy("value"))
    collapsed_value = (
        F.when(
            is_interior & (2 * running_count < interior_total - boundary_total - 1),
            -math.inf,
        )
        .when(
            is_interior
            & (
                2 * (running_count - F.col("count") + 1)
                > interior_total + boundary_total + 3
            ),
            math.inf,
        )
        .otherwise(F.col("value"))
    )
    return (
        spread(value_counts, *_REFERENCE_KEY)
        .withColumn("value", collapsed_value)
        .groupBy(*_REFERENCE_KEY, "shares", "value", "rim_lat", "rim_lon")
        .agg(F.sum("count").alias("count"))
    )


def _compute_median_bounds(
    candidates: DataFrame, value_counts: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each candidate's neighbour count and the values at the two median ranks.

    The counts include the candidate itself, so `lower` and `upper` each hold the temperature `at`
    that rank and the `next` one, which may take its place once the candidate is excluded.
    """
    join_keys = [*_REFERENCE_KEY, "salt"]
    candidate_window = Window.partitionBy(candidates.columns)
    replicated_counts = value_counts.withColumn(
        "salt", F.expr("explode(sequence(0, shares - 1))")
    )
    within_radius = geo.distance_km("lat", "lon", "rim_lat", "rim_lon") <= radius_km

    def get_values_at_rank(rank: Column) -> Column:
        at_rank, at_next_rank = (
            F.when(F.col("up_to") >= rank + n, F.col("value")) for n in (0, 1)
        )
        return F.struct(F.min(at_rank).alias("at"), F.min(at_next_rank).alias("next"))

    return (
        spread(candidates, *join_keys)
        .join(replicated_counts.hint("merge"), join_keys)
        .where(F.isnull("rim_lat") | within_radius)
        .withColumn("up_to", F.sum("count").over(candidate_window.orderBy("value")))
        .withColumn("neighbours", F.sum("count").over(candidate_window) - 1)
        .groupBy(*candidates.columns, "neighbours")
        .agg(
            get_values_at_rank(F.ceil(F.col("neighbours") / 2)).alias("lower"),
            get_values_at_rank(F.floor(F.col("neighbours") / 2) + 1).alias("upper"),
        )
    )


def _middle_value_excluding_self(bound_name: str) -> Column:
    bound = F.col(bound_name)
    return F.when(bound["at"] < F.col("temperature"), bound["at"]).otherwise(
        bound["next"]
    )
