"""Losslessly bit-pack the seven measures to reduce row size in sorts and shuffles.

An in-range value with at most two decimals fits in 16 bits, as hundredths above its measure's lower
bound, so all seven pack into two integers. A row that would not round-trip bit for bit keeps its
original values in a third column, which is null for all other rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import utc
from skyledger.schemas import MEASURES, PRECIPITATION, SYMBOL_COLUMN

STAGING_NAMES = tuple(measure.column for measure in MEASURES)
BUSINESS_NAMES = tuple(measure.name for measure in MEASURES)

_PACKED_COLUMNS = ("_values_0", "_values_1")
_UNPACKABLE_VALUES_COLUMN = "_odd_values"
# Precipitation is usually zero, so packing it first extends the compressible run of repeated bytes.
_PACKING_ORDER = sorted(MEASURES, key=lambda measure: measure != PRECIPITATION)
# Per measure: packed column, bit offset and base in hundredths. Code 0 (the base) represents null.
_SLOTS = [
    (_PACKED_COLUMNS[slot // 4], slot % 4 * 16, round(m.low * 100) - 1)
    for slot, m in zip(map(_PACKING_ORDER.index, MEASURES), MEASURES)
]
_DECODE_EXPRS = [
    f"if(shiftright({word}, {bit_offset}) & 65535 = 0, null,"
    f" ((shiftright({word}, {bit_offset}) & 65535) + {base}) / 100d)"
    for word, bit_offset, base in _SLOTS
]
# The two bytes not used by the seven measures.
_SPARE_WORD = _PACKED_COLUMNS[1]
_HOUR_BIT = 48
_SYMBOL_BIT = 56
_HOUR = utc.to_micros(utc.HOUR)
_DAY = utc.to_micros(utc.DAY)


def fold_values(rows: DataFrame, names: Sequence[str] = STAGING_NAMES) -> DataFrame:
    """Bit-pack the measure columns in `names`, which must follow the order of `MEASURES`."""
    codes_by_word = {word: [] for word in _PACKED_COLUMNS}
    for name, (word, bit_offset, base) in zip(names, _SLOTS, strict=True):
        code = f"coalesce(floor({name} * 100d + {0.5 - base}d) & 65535, 0)"
        codes_by_word[word].append(f"shiftleft({code}, {bit_offset})")
    matches_decoded = " and ".join(
        f"{name} <=> {decode_expr}" for name, decode_expr in zip(names, _DECODE_EXPRS)
    )
    # -0.0 compares equal to 0.0, so detect it by its reciprocal, -inf.
    reciprocals = ", ".join(f"pow({name}, -1d)" for name in names)
    is_lossless = f"{matches_decoded} and not least({reciprocals}) <=> double('-inf')"
    return (
        rows.withColumns(
            {word: F.expr(" | ".join(codes)) for word, codes in codes_by_word.items()}
        )
        .withColumn(
            _UNPACKABLE_VALUES_COLUMN,
            F.expr(f"if({is_lossless}, null, struct({', '.join(names)}))"),
        )
        .drop(*names)
    )


def unfold_values(rows: DataFrame, names: Sequence[str] = STAGING_NAMES) -> DataFrame:
    columns = {
        name: F.expr(
            f"if({_UNPACKABLE_VALUES_COLUMN} is null, {decode_expr}, {_UNPACKABLE_VALUES_COLUMN}.{name})"
        )
        for name, decode_expr in zip(names, _DECODE_EXPRS, strict=True)
    }
    return rows.withColumns(columns).drop(*_PACKED_COLUMNS, _UNPACKABLE_VALUES_COLUMN)


def pack_hour_and_symbol(rows: DataFrame) -> DataFrame:
    """Move the hour of day, and the symbol if it fits in a byte, into the packed staged values.

    Hourly rows for the same location and load then differ in only 16 contiguous bytes, so shuffle
    compression encodes the rest of each row as a single match.
    """
    hour = f"coalesce(pmod(unix_micros(validdate), {_DAY}) div {_HOUR}, 0)"
    fits_in_byte = f"{SYMBOL_COLUMN} >= 0 and {SYMBOL_COLUMN} < 255"
    symbol_code = f"if({fits_in_byte}, {SYMBOL_COLUMN} + 1, 0)"
    packed_bits = (
        f"shiftleft({hour}, {_HOUR_BIT}) | shiftleft({symbol_code}, {_SYMBOL_BIT})"
    )
    columns = {
        _SPARE_WORD: F.expr(f"{_SPARE_WORD} | {packed_bits}"),
        "validdate": F.expr(
            f"timestamp_micros(unix_micros(validdate) - {hour} * {_HOUR})"
        ),
        SYMBOL_COLUMN: F.expr(f"if({fits_in_byte}, 0, {SYMBOL_COLUMN})"),
    }
    return rows.withColumns(columns)


def unpack_hour_and_symbol(rows: DataFrame) -> DataFrame:
    hour, symbol_code = (
        f"(shiftright({_SPARE_WORD}, {bit_offset}) & 255)"
        for bit_offset in (_HOUR_BIT, _SYMBOL_BIT)
    )
    columns = {
        _SPARE_WORD: F.expr(f"{_SPARE_WORD} & {(1 << _HOUR_BIT) - 1}"),
        "validdate": F.expr(
            f"timestamp_micros(unix_micros(validdate) + {hour} * {_HOUR})"
        ),
        SYMBOL_COLUMN: F.expr(
            f"if({symbol_code} = 0, {SYMBOL_COLUMN}, {symbol_code} - 1)"
        ),
    }
    return rows.withColumns(columns)
