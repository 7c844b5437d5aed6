"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dense(entries: Column, slots: Column, fill_value: float | None) -> Column:
    """Densify (`slot`, `value`) entries into an array in slot order, with `fill_value` for gaps."""
    fill_col = F.lit(fill_value).cast("double").alias("value")
    missing_slots = F.array_except(slots, entries["slot"])
    fill_entries = F.transform(
        missing_slots, lambda slot: F.struct(slot.alias("slot"), fill_col)
    )
    return F.sort_array(F.concat(entries, fill_entries))["value"]
