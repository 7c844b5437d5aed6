"""Pack unit columns to reduce row size in sorts and shuffles.

Nearly every staged row uses all seven standard units, and those strings take up half of the row.
Packing replaces them with one column, `odd_units`: null for such rows, otherwise a struct of all
seven units.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import MEASURES, UNIT_COLUMNS, Measure

NONSTANDARD_UNITS_COLUMN = "odd_units"


def pack_units(staged_df: DataFrame) -> DataFrame:
    all_standard = " and ".join(f"{m.unit_column} = '{m.unit}'" for m in MEASURES)
    packed_units = F.expr(
        f"if({all_standard}, null, struct({', '.join(UNIT_COLUMNS)}))"
    )
    return staged_df.withColumn(NONSTANDARD_UNITS_COLUMN, packed_units).drop(
        *UNIT_COLUMNS
    )


def unpack_units(df: DataFrame) -> DataFrame:
    units = {m.unit_column: extract_unit(NONSTANDARD_UNITS_COLUMN, m) for m in MEASURES}
    return df.withColumns(units).drop(NONSTANDARD_UNITS_COLUMN)


def extract_unit(packed_column: str, measure: Measure) -> Column:
    """Return the measure's unit from the named column of packed units."""
    return F.expr(
        f"if({packed_column} is null, '{measure.unit}', {packed_column}.{measure.unit_column})"
    )
