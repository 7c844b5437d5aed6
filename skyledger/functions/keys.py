"""Surrogate keys: 32-character MD5 hex digests of a natural key's ordered components.

Facts and dimensions each hash their own natural key, so building facts needs no lookup join.
This requires both sides to serialize values identically. Every key therefore goes through one of
the typed functions below, which take column names and canonicalize numbers, timestamps and nulls.
A key is never null.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "_null_"
NULL_KEY = hashlib.md5(NULL_TEXT.encode(), usedforsecurity=False).hexdigest()


def observation_key(latitude: str, longitude: str, timestamp: str) -> Column:
    return _surrogate_key(
        _canonical_degrees_sql(latitude),
        _canonical_degrees_sql(longitude),
        f"unix_micros({timestamp})",
    )


def location_key(latitude: str, longitude: str) -> Column:
    return _surrogate_key(
        _canonical_degrees_sql(latitude), _canonical_degrees_sql(longitude)
    )


def date_key(timestamp: str) -> Column:
    return _surrogate_key(f"unix_micros({timestamp})")


def condition_key(symbol: str) -> Column:
    return _surrogate_key(f"bigint({symbol})")


def unit_key(unit: str, standard_unit: str | None = None) -> Column:
    """Return a unit's surrogate key. Rows in `standard_unit` use a constant to skip hashing."""
    if standard_unit is None:
        return _surrogate_key(unit)
    return F.expr(
        f"if({unit} = '{standard_unit}', md5('{standard_unit}'), md5({_null_safe_string_sql(unit)}))"
    )


def pack_key(key: str) -> Column:
    """Pack a hex key into 16 bytes to halve incompressible shuffle data. Other text is kept."""
    is_hex_key = f"octet_length({key}) = 32 and {key} rlike '^[0-9a-f]{{32}}'"
    return F.expr(f"if({is_hex_key}, unhex({key}), binary(space(17) || {key}))")


def unpack_key(key: str) -> Column:
    """Restore the original string from a column encoded by `pack_key`."""
    return F.expr(
        f"if(length({key}) = 16, lower(hex({key})), string(substring({key}, 18)))"
    )


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit row hash for change detection, so only the hash needs to be shuffled.

    Not a unique key: use it to compare two versions of a row, never rows across a whole table.
    """
    # xxhash64 skips nulls, so add null flags to capture their positions.
    hash_inputs = [*columns, *(f"isnull({name})" for name in columns)]
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def _surrogate_key(*expressions: str) -> Column:
    return F.expr(
        "md5(" + " || '|' || ".join(map(_null_safe_string_sql, expressions)) + ")"
    )


def _null_safe_string_sql(expression: str) -> str:
    return f"coalesce(string({expression}), '{NULL_TEXT}')"


def _canonical_degrees_sql(column: str) -> str:
    """Build SQL to format an angle as integer nanodegrees, or in full if it exceeds nine decimals.

    Unlike doubles, integers are formatted identically by every engine and Java version, and they
    have no trailing decimal zeros or negative zero.
    """
    degrees = f"double({column})"
    nanodegrees = f"floor({degrees} * 1e9 + 0.5)"
    return (
        f"if({nanodegrees} / 1e9 = {degrees}, string({nanodegrees}), string({degrees}))"
    )
