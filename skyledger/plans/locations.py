"""Update the location seed of an existing warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.salting import salted_join
from skyledger.schemas import COORDINATE_COLUMNS, LOCATION_FIELDS
from skyledger.sources.seeds import apply_location_edits
from skyledger.warehouse import models
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.readings import places


def edit_locations(warehouse: Warehouse, edits_df: DataFrame) -> None:
    """Apply edits to the location seed and rebuild the location dimension."""
    seed_table = warehouse.location_parameters
    seed_table.replace(apply_location_edits(seed_table.read(), edits_df))
    warehouse.locations.replace(models.build_location_dimension(seed_table.read()))


def refresh_locations(
    warehouse: Warehouse, edits_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Edit the location seed, rebuild its dimension and return the `diff_locations` report.

    Facts are never deleted; those at a coordinate removed from the seed lose their dimension row.
    """
    old_df = warehouse.location_parameters.read()
    edit_locations(warehouse, edits_df)
    return diff_locations(old_df, warehouse.location_parameters.read(), facts_df)


def diff_locations(
    old_df: DataFrame, new_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Return the `status`, new fields and orphaned fact count for each id in either seed version.

    `facts_df` provides the `lat`, `lon` and `validdate` of the facts and may contain duplicates.
    """
    join_keys = list(COORDINATE_COLUMNS)
    removed_coordinates_df = places(old_df).join(places(new_df), join_keys, "left_anti")
    orphan_counts_df = (
        facts_df.groupBy(join_keys)
        .agg(F.count_distinct("validdate").alias("orphaned_facts"))
        .join(removed_coordinates_df, join_keys, "left_semi")
    )

    fields = F.struct(*LOCATION_FIELDS)
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    joined_df = (
        old_df.select("id", fields.alias("old"))
        .join(new_df.select("id", fields.alias("new")), "id", "full")
        .withColumns({"lat": F.col("old.latitude"), "lon": F.col("old.longitude")})
    )
    return (
        salted_join(joined_df, orphan_counts_df, join_keys, "id")
        .select("id", status.alias("status"), "new.*", "orphaned_facts")
        .fillna({"orphaned_facts": 0})
    )
