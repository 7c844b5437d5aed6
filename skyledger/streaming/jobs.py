"""Jobs that replay an input table into a streaming view and return the view's contents."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.inputs import Inputs
from skyledger.streaming import loads, messages
from skyledger.streaming.runner import replay_archive
from skyledger.warehouse.layout import Warehouse


def stream_star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into the history, date dimension and fact tables.

    Keeps the latest load of each observation, regardless of arrival order. Returns the stored
    facts with their location, timestamp and weekday.
    """
    view = loads.StarSchema(Warehouse.temporary(spark))
    return replay_archive(
        Inputs(spark, data_dir)["weather_raw"], "load_timestamp", view
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest observation per coordinate.

    Returns the location name, temperature and condition. Revisions to the latest hour update the
    table; backfills and forecasts do not.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_lists(inputs.select("location_parameters", "weather_conditions"))
    return replay_archive(
        inputs["weather_raw"], "load_timestamp", loads.CurrentConditions(warehouse)
    )


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the temperature count, mean and maximum per country and six-hour window.

    Windows are never finalized: a late row or revision updates its window regardless of age.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_lists(inputs.select("location_parameters"))
    return replay_archive(
        inputs["weather_raw"], "load_timestamp", loads.CountryWindows(warehouse)
    )


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for intervals in which a coordinate had wind speeds of at least 40 km/h.

    An interval spans gaps of up to two hours, so a late row can merge two alerts. A revision to a
    lower wind speed does not retract an alert.
    """
    view = loads.WindAlerts(Warehouse.temporary(spark))
    return replay_archive(
        Inputs(spark, data_dir)["weather_raw"], "load_timestamp", view
    )


def stream_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest valid message per coordinate and timestamp from the raw feed.

    A correction replaces the entire earlier message. Rejected messages are deduplicated and
    quarantined with a reason.
    """
    view = messages.FeedHistory(Warehouse.temporary(spark))
    return replay_archive(Inputs(spark, data_dir)["landed_records"], "landed_at", view)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly health metrics for the message feed.

    Tracks deliveries, distinct messages, messages without a valid timestamp, messages more than
    two hours late and the maximum delay.
    """
    view = messages.ArrivalMonitor(Warehouse.temporary(spark))
    return replay_archive(Inputs(spark, data_dir)["landed_records"], "landed_at", view)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for gaps of more than two hours in a coordinate's messages.

    `resumed_at` is null while the gap is ongoing. A late-arriving message shortens or retracts
    the alert.
    """
    view = messages.SilenceAlerts(Warehouse.temporary(spark))
    return replay_archive(Inputs(spark, data_dir)["landed_records"], "landed_at", view)
