"""Resolve the surrogate keys of facts with broadcast lookups, without shuffling the fact table.

History has far fewer distinct locations, timestamps, symbols and units than rows, so these can be
broadcast as lookup tables. Joining a fact to them recovers the columns of its history row, provided
the two tables are consistent. Consistency is checked per location with a row count and a 64-bit
checksum.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import keys
from skyledger.operators import merge
from skyledger.session import run_concurrently, materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class LookupResult:
    """The result of resolving facts through broadcast lookups.

    `found` holds the resolved facts. `other_places` holds each `location_id` whose facts need a
    regular join instead, or is None if there are no such locations.
    """

    found: DataFrame
    other_places: DataFrame | None


def look_up_history_columns(
    facts_df: DataFrame, history: DataFrame, locations_df: DataFrame | None = None
) -> LookupResult | None:
    """Enrich facts with the columns of `history`: the natural key and any `symbol` or unit columns.

    If given, `locations_df` must have at most one row per `location_id`, and its columns are added
    too. Returns None if any lookup table is too large to broadcast.
    """
    attribute_columns = [
        name
        for name in history.columns
        if name not in (*_COORDINATE_COLUMNS, "validdate")
    ]
    steps = [
        partial(_build_key_lookup, history, names)
        for names in (["validdate"], attribute_columns)
        if names
    ]
    for lookup_df, join_keys in run_concurrently(facts_df.sparkSession, *steps):
        if lookup_df.count() > merge.MAX_BROADCAST_KEYS:
            return None
        facts_df = facts_df.join(F.broadcast(lookup_df), join_keys)

    location_lookup_df = _check_location_consistency(
        facts_df, history, ["validdate", *attribute_columns]
    )
    if locations_df is not None:
        location_lookup_df = location_lookup_df.join(
            locations_df.hint("merge"), "location_id", "left"
        )
    location_lookup_df = materialize(location_lookup_df)
    consistency_counts = dict(location_lookup_df.groupBy("_agrees").count().collect())
    if sum(consistency_counts.values()) > merge.MAX_BROADCAST_KEYS:
        return None
    resolved_df = facts_df.join(
        F.broadcast(location_lookup_df.where("_agrees").drop("_agrees")), "location_id"
    )
    unresolved_locations_df = F.broadcast(
        location_lookup_df.where("not _agrees").select("location_id")
    )
    return LookupResult(
        resolved_df, unresolved_locations_df if False in consistency_counts else None
    )


def _build_key_lookup(
    history: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the columns' distinct values with their surrogate keys, and the key column names."""
    key_columns = dict(map(_build_fact_key, names))
    return materialize(
        history.select(*names).distinct().withColumns(key_columns)
    ), list(key_columns)


def _build_fact_key(name: str) -> tuple[str, Column]:
    if name == "validdate":
        return "date_id", keys.date_key(name)
    if name == "symbol":
        return "weather_condition_id", keys.condition_key(name)
    return f"{name}_id", keys.unit_key(name)


def _check_location_consistency(
    facts_df: DataFrame, history: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return each history location, with `_agrees` true if its facts match on the given columns."""
    checksum = F.struct(F.count("*"), F.bit_xor(keys.fingerprint(*names)))
    # 0.0 and -0.0 share a key, so a location stored with both signs cannot be resolved by lookup.
    lat_is_negative_zero, lon_is_negative_zero = (
        f"int(({name} = 0 and pow({name}, -1d) < 0) is true)"
        for name in _COORDINATE_COLUMNS
    )
    zero_sign_bits = F.expr(f"2 * {lat_is_negative_zero} + {lon_is_negative_zero}")
    history_checksums_df = history.groupBy(
        *(F.col(name).alias(f"_{name}") for name in _COORDINATE_COLUMNS)
    ).agg(
        *(F.first(name).alias(name) for name in _COORDINATE_COLUMNS),
        F.when(F.min(zero_sign_bits) == F.max(zero_sign_bits), checksum).alias(
            "expected"
        ),
    )
    fact_checksums_df = facts_df.groupBy("location_id").agg(checksum.alias("stored"))
    return (
        history_checksums_df.withColumn(
            "location_id", keys.location_key(*_COORDINATE_COLUMNS)
        )
        .join(fact_checksums_df.hint("merge"), "location_id", "left")
        .selectExpr(
            "location_id",
            *_COORDINATE_COLUMNS,
            "(expected = stored) is true as _agrees",
        )
    )
