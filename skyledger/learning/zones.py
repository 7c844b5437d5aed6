"""Climate zones from k-means clustering of each coordinate's climate features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import valid
from skyledger.learning.layout import in_fixed_layout
from skyledger.schemas import COORDINATE_COLUMNS, HUMIDITY, PRECIPITATION, TEMPERATURE
from skyledger.session import run_concurrently, materialize
from skyledger.warehouse.readings import readings

FEATURES = (
    "mean_temperature",
    "temperature_stddev",
    "mean_humidity",
    "mean_precipitation",
)

_NUM_INITIALIZATIONS = 3
# Floating-point sums vary slightly between runs; rounding keeps the clustering deterministic.
_DECIMALS = 6


def build_climate_features(staged: DataFrame, min_samples: int = 48) -> DataFrame:
    """Compute `FEATURES` for coordinates with at least `min_samples` valid values per measure."""
    measures = (TEMPERATURE, HUMIDITY, PRECIPITATION)
    aggregates = (
        F.avg("temperature"),
        F.stddev_samp("temperature"),
        F.avg("humidity"),
        F.avg("precipitation"),
    )
    min_count = F.least(*(F.count(measure.name) for measure in measures))
    return (
        readings(staged, *map(valid, measures))
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            min_count.alias("values"),
            *(f.alias(name) for name, f in zip(FEATURES, aggregates))
        )
        .where(F.col("values") >= min_samples)
        .drop("values")
    )


def with_zones(features_df: DataFrame, num_zones: int = 6) -> DataFrame:
    """Add `zone_no` to the output of `build_climate_features`, with 0 as the coldest zone.

    Features are standardized so that they carry equal weight.
    """
    features_df = materialize(features_df)
    stats = features_df.agg(
        *(F.array(F.avg(n), F.stddev_pop(n)) for n in FEATURES)
    ).first()
    standardized = [
        F.round((F.col(name) - mean) / stddev, _DECIMALS)
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev and stddev > 1e-9
    ]
    if not standardized:
        return features_df.withColumn("zone_no", F.lit(0))

    point = F.array(*standardized)
    with in_fixed_layout(
        features_df.groupBy(point.alias("point")).count()
    ) as points_df:
        model = _fit_best_kmeans(
            points_df.withColumn("features", array_to_vector("point")), num_zones
        )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    zone_numbers = [sorted(centroids).index(centroid) for centroid in centroids]
    clustered_df = model.transform(
        features_df.withColumn("features", array_to_vector(point))
    )
    return clustered_df.select(
        *features_df.columns, F.get(F.lit(zone_numbers), "prediction").alias("zone_no")
    )


def _fit_best_kmeans(points_df: DataFrame, num_zones: int) -> KMeansModel:
    """Fit k-means with several seeds, selecting by most non-empty clusters, then lowest cost."""

    def make_fit_task(seed: int):
        kmeans = KMeans(
            k=num_zones, seed=seed, initSteps=4, maxIter=50, weightCol="count"
        )
        return lambda: kmeans.fit(points_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_nonempty, -round(model.summary.trainingCost, _DECIMALS)

    return max(
        run_concurrently(
            points_df.sparkSession, *map(make_fit_task, range(_NUM_INITIALIZATIONS))
        ),
        key=score_model,
    )
