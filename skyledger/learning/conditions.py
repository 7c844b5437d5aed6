"""Weather condition classification from the measures, for observations without a usable symbol."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.functions.measures import cleaned
from skyledger.learning.layout import in_fixed_layout
from skyledger.schemas import (
    CLOUD_COVER,
    HUMIDITY,
    OBSERVATION_KEY,
    PRECIPITATION,
    SYMBOL_COLUMN,
    TEMPERATURE,
    WIND_SPEED,
)
from skyledger.session import materialize
from skyledger.warehouse.readings import readings

_MEASURES = (TEMPERATURE, PRECIPITATION, HUMIDITY, WIND_SPEED, CLOUD_COVER)
# Lower than any real value, so that the tree can split on missing values.
_MISSING_SENTINEL = -1000.0


def classify(
    staged: DataFrame, weather_conditions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return `label` and `predicted` for readings that are unlabelled or at or after `cutoff`.

    A decision tree is trained on all labelled readings before the cutoff. Conditions are defined
    by thresholds on cloud cover, precipitation and temperature, which a tree models directly.
    """
    labels_df = weather_conditions.selectExpr(
        f"id as {SYMBOL_COLUMN}", "condition_description as label"
    )
    readings_df = materialize(
        readings(staged, *map(cleaned, _MEASURES), SYMBOL_COLUMN)
        .join(labels_df, SYMBOL_COLUMN, "left")
        .select(*OBSERVATION_KEY, "label", *(measure.name for measure in _MEASURES))
    )
    is_train = F.col("label").isNotNull() & (F.col("validdate") < utc.literal(cutoff))
    train_df = readings_df.where(is_train)
    inference_df = readings_df.where(~is_train)
    classes = sorted(row.label for row in train_df.select("label").distinct().collect())
    if not classes:
        return inference_df.selectExpr(
            *OBSERVATION_KEY, "label", "string(null) as predicted"
        )

    label_index = F.array_position(F.lit(classes), F.col("label")) - 1.0
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    tree = DecisionTreeClassifier(
        maxDepth=10, maxBins=128, minInstancesPerNode=5, seed=0
    )
    with in_fixed_layout(train_df) as cached_df:
        model = tree.fit(
            cached_df.select(
                label_index.alias("label", metadata=label_metadata), _feature_vector()
            )
        )
    predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
    scored_df = model.transform(
        inference_df.select(*OBSERVATION_KEY, "label", _feature_vector())
    )
    return scored_df.select(*OBSERVATION_KEY, "label", predicted.alias("predicted"))


def _feature_vector() -> Column:
    values = [
        F.coalesce(measure.name, F.lit(_MISSING_SENTINEL)) for measure in _MEASURES
    ]
    return array_to_vector(F.array(*values)).alias("features")
