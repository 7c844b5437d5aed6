"""Live views must not care about order, batch boundaries, repeats or stops."""

import json
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.catalog import get_job_sql
from skyledger.schemas import INPUT_SCHEMAS
from skyledger.session import run_concurrently
from skyledger.sources.inputs import Inputs
from skyledger.streaming import jobs, loads, messages, runner
from skyledger.warehouse.layout import Warehouse
from tests.support import (
    collect_as_set,
    assert_same_rows,
    create_input_df,
    hour,
    run_sql,
    create_staging_df,
    make_staging_row,
    to_naive_datetime,
)

VIEWS = {
    loads.StarSchema: ("weather_raw", jobs.stream_star_upsert),
    loads.CurrentConditions: ("weather_raw", jobs.stream_current_conditions),
    loads.CountryWindows: ("weather_raw", jobs.stream_country_windows),
    loads.WindAlerts: ("weather_raw", jobs.stream_wind_alerts),
    messages.FeedHistory: ("landed_records", jobs.stream_landed_records),
    messages.ArrivalMonitor: ("landed_records", jobs.stream_arrival_monitor),
    messages.SilenceAlerts: ("landed_records", jobs.stream_silence_alerts),
}


def make_view_failing_after_second_batch(view_type):
    """The view, made to fail after it has stored a batch but before Spark has recorded that."""

    class Stopping(view_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    return Stopping


@pytest.fixture(scope="module")
def shuffled_runs(spark, awkward_inputs, tmp_path_factory):
    """The future content of each view after three batches of shuffled rows and one stop."""

    def run(view_type, table, folder):
        rows = pq.read_table(f"{awkward_inputs}/{table}.parquet")
        (folder / "inbox").mkdir()
        order = np.random.default_rng(3).permutation(len(rows))
        for n, part in enumerate(np.array_split(order, 3)):
            pq.write_table(rows.take(part), folder / "inbox" / f"{n}.parquet")
        warehouse = Warehouse(spark, f"{folder}/warehouse")
        lists = Inputs(spark, awkward_inputs).select(
            "location_parameters", "weather_conditions"
        )
        warehouse.replace_lists(lists)

        def follow(view):
            stream = runner.read_inbox(
                spark, f"{folder}/inbox", INPUT_SCHEMAS[table], max_batch_bytes=1
            )
            runner.start_view_query(
                stream, view, f"{folder}/checkpoint"
            ).awaitTermination()
            return view.read().toArrow()

        with pytest.raises(StreamingQueryException, match="power cut"):
            follow(make_view_failing_after_second_batch(view_type)(warehouse))
        return follow(view_type(warehouse))

    with ThreadPoolExecutor(len(VIEWS)) as pool:
        yield {
            view_type: pool.submit(
                run, view_type, table, tmp_path_factory.mktemp("stream")
            )
            for view_type, (table, _) in VIEWS.items()
        }


@pytest.mark.parametrize("view_type", VIEWS)
def test_a_view_equals_its_sql_after_disorder_and_a_stop(
    shuffled_runs, awkward_inputs, view_type
):
    expected = run_sql(awkward_inputs, get_job_sql(VIEWS[view_type][1]))
    assert_same_rows(shuffled_runs[view_type].result(), expected)


def test_a_late_gust_joins_a_new_alert_to_one_that_began_days_ago(spark, warehouse):
    def gusts(*hours):
        return create_staging_df(
            spark, [make_staging_row(at=at, wind_speed_2m=50.0) for at in hours]
        )

    view = loads.WindAlerts(warehouse)
    view.apply(gusts(-50, *range(0, 96, 2), 98), 0)
    assert view.read().count() == 3
    view.apply(gusts(96), 1)
    assert collect_as_set(
        view.read().select("alert_start", "alert_end", "windy_times")
    ) == {
        (hour(-50), hour(-50), 1),
        (hour(0), hour(98), 50),
    }


def make_message(number, lat, at, more=""):
    """A made-up message about hour `at` that lands in that hour."""
    members = json.dumps({"lat": lat, "lon": 0, "validdate": hour(at).isoformat()})
    return number, to_naive_datetime(hour(at)), members[:-1] + more + "}"


def test_the_feed_monitors_ignore_members_that_they_do_not_need(spark, warehouse):
    noted = make_message(1, 5, 2, ', "note": {"a": 1, "a": 2}')
    batch = create_input_df(
        spark, "landed_records", [make_message(0, 5, 0), noted, make_message(2, 5, 4)]
    )
    arrivals = messages.ArrivalMonitor(warehouse)
    silences = messages.SilenceAlerts(warehouse)
    arrivals.apply(batch, 0)
    silences.apply(batch, 0)
    assert collect_as_set(arrivals.read()) == {
        (to_naive_datetime(hour(at)), 1, 1, 0, 0, 0) for at in (0, 2, 4)
    }
    assert silences.read().isEmpty()


def test_the_last_batches_of_a_day_write_no_more_than_the_early_ones(spark, tmp_path):
    def batch(table, at):
        """Each of 40 places reports every fourth hour, so alerts and silences keep piling up."""
        places = range(at % 4, 40, 4)
        if table == "landed_records":
            return create_input_df(
                spark, table, [make_message(100 * at + lat, lat, at) for lat in places]
            )
        rows = [
            make_staging_row(float(lat), at=at, t_2m=5.0, wind_speed_2m=50.0)
            for lat in places
        ]
        return create_input_df(spark, table, rows)

    def rows_written(view_type, table):
        root, totals = tmp_path / view_type.__name__, []
        view = view_type(Warehouse(spark, str(root)))
        for at in range(24):
            view.apply(batch(table, at).coalesce(1).select(*view.columns), at)
            if at % 6 == 5:
                files = (
                    file
                    for file in root.rglob("*.parquet")
                    if "d_date" not in file.parts
                )
                totals.append(sum(pq.read_metadata(file).num_rows for file in files))
        return np.diff(totals).tolist()

    runs = (
        partial(rows_written, view_type, table)
        for view_type, (table, _) in VIEWS.items()
    )
    for view_type, per_six_batches in zip(VIEWS, run_concurrently(spark, *runs)):
        assert (
            len(set(per_six_batches)) == 1 and 60 <= per_six_batches[0] <= 240
        ), view_type
