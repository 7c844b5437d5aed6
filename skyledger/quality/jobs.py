"""Data quality and audit jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.quality import constraints, coverage, revisions, staged, values
from skyledger.schemas import OBSERVATION_KEY
from skyledger.session import run_concurrently
from skyledger.sources.inputs import DIMENSION_SEEDS, Inputs
from skyledger.warehouse import transform
from skyledger.warehouse.layout import Warehouse


def constraint_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six model tables from the archive and test their 27 constraints.

    Returns one row per not-null or unique check, with its failure count. All checks run even if
    some fail.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def build_seed_dimensions() -> None:
        warehouse.replace_lists(inputs.select(*DIMENSION_SEEDS))
        transform.rebuild_seed_dimensions(warehouse)

    run_concurrently(
        spark,
        lambda: transform.merge_observations(warehouse, inputs["weather_raw"]),
        build_seed_dimensions,
    )
    return constraints.check_warehouse(warehouse)


def duplicate_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observation keys that are duplicated within a single load.

    These indicate duplicate locations in the seed. Returns one row per table, load and key, with
    its row count. A key that reappears in a later load is a reload and is not reported.
    """

    def find_duplicates(table_name: str) -> DataFrame:
        duplicates_df = staged.find_duplicate_keys(Inputs(spark, data_dir)[table_name])
        return duplicates_df.select(F.lit(table_name).alias("source_table"), "*")

    return find_duplicates("weather_raw").union(find_duplicates("weather_pending"))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates, symbols and units that are referenced by facts but missing from the seeds.

    Foreign keys are hashed rather than looked up, so orphaned keys raise no error. Returns one row
    per missing value, with the number of referencing facts and when they were observed.
    """
    inputs = Inputs(spark, data_dir)
    return staged.find_orphan_keys(
        inputs["weather_raw"], **inputs.select(*DIMENSION_SEEDS)
    )


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged rows into clean and quarantine tables, and return the quarantined rows.

    A row is quarantined if it has an incomplete key, out-of-range coordinates, a timestamp that is
    not on the hour or is later than its load, or a unit or symbol missing from the seeds. `reasons`
    lists every rule it violates.
    """
    inputs = Inputs(spark, data_dir)
    checked_df = staged.with_rule_violations(
        inputs["weather_raw"], inputs["data_parameters"], inputs["weather_conditions"]
    )
    quarantined_df = staged.quarantine_invalid_rows(
        Warehouse.temporary(spark), checked_df
    )
    return quarantined_df.select(*OBSERVATION_KEY, "load_timestamp", "reasons")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the contents of each load and its effect on history.

    Returns one row per load with counts of rows, keys, new, changed and unchanged keys, and
    late-arriving keys (new keys that arrived after later hours had been loaded).
    """
    return revisions.audit_loads(Inputs(spark, data_dir)["weather_raw"])


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of the values overwritten by reloads.

    History keeps only the latest version, so use this to see corrections made by the source. There
    is one row per observation, load and measure, with the old and new value and unit.
    """
    return revisions.find_revisions(Inputs(spark, data_dir)["weather_raw"])


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each observation's version history (SCD Type 2) for point-in-time queries.

    An unchanged reload extends the current version. Returns one row per version, valid from
    `known_from` until `known_until`, which is null for the current version.
    """
    table = revisions.get_versions_table(Warehouse.temporary(spark))
    table.replace(
        revisions.build_version_history(Inputs(spark, data_dir)["weather_raw"])
    )
    return table.read()


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored readings against the source for the same hours.

    Returns one row per value that is missing from the source, missing from the warehouse, stored in
    another unit or mismatched. A large number of discrepancies means a backfill is needed.
    """
    inputs = Inputs(spark, data_dir)
    return revisions.reconcile(inputs["weather_raw"], inputs["provider_values"])


def location_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active coordinate's high-water mark with the global one.

    Runs resume from the global high-water mark, so a lagging coordinate will not catch up
    automatically.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.get_location_high_water_marks(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing hours for each active coordinate.

    `kind` distinguishes inner, leading and trailing gaps, as well as coordinates that were never
    loaded.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_hourly_gaps(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours missing for most active coordinates and report them as backfill windows.

    These indicate a pipeline or source outage rather than a single station failure. Returns one row
    per outage, with bounds formatted as an explicit load window and the missing observation count.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.find_outages(inputs["weather_raw"], inputs["location_parameters"])


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion latency of observations.

    Returns one row per day with the mean and maximum first-load latency, the number of observations
    that exceeded the 12-hour SLA and the time of the last revision.
    """
    return coverage.compute_freshness(Inputs(spark, data_dir)["weather_raw"])


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected hourly observation counts per country and day.

    Every active coordinate should have 24 observations a day. `complete` counts those with all
    eight values. Days with no data are included.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.compute_completeness(
        inputs["weather_raw"], inputs["location_parameters"]
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each measure, grouped by the unit they were loaded in.

    Reports null and invalid counts, range, mean, spread and the exact 1st, 50th and 99th
    percentiles, to help detect unit mix-ups and implausible values.
    """
    return values.profile_measures(Inputs(spark, data_dir)["weather_raw"])


def unit_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all readings to one canonical unit per measure and store them.

    Values in an unknown unit and missing-value sentinels become null. `converted` counts the values
    in each reading that required conversion.
    """
    table = values.get_harmonized_table(Warehouse.temporary(spark))
    table.replace(values.harmonize_units(Inputs(spark, data_dir)["weather_raw"]))
    return table.read()


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck sensors: six or more consecutive hours with an identical temperature.

    Returns one row per sequence. A missing hour ends a sequence, but a day boundary does not.
    """
    return values.find_stuck_runs(Inputs(spark, data_dir)["weather_raw"])


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-hour temperature spikes of more than eight degrees.

    Real temperatures do not jump and revert like this, so the reading is probably faulty even
    though it is in range. Returns one row per spike, with the two adjacent temperatures.
    """
    return values.find_spikes(Inputs(spark, data_dir)["weather_raw"])


def dew_point_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose dew point is inconsistent with their temperature and humidity.

    The expected dew point is computed with the Magnus formula. Returns one row per reading that
    deviates from it by more than 2.25 degrees.
    """
    return values.find_dew_point_conflicts(Inputs(spark, data_dir)["weather_raw"])
