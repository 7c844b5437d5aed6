"""Seed files, wide batches and landed input. The malformed files and messages are synthetic."""

import json

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from skyledger.quality import staged
from skyledger.schemas import STAGING_SCHEMA, SchemaError
from skyledger.sources import ingest, seeds, wide
from skyledger.sources.inputs import Inputs
from skyledger.sources.provider import LoadWindow, ServiceSource
from tests import tiny
from tests.support import (
    to_pandas_utc,
    collect_as_set,
    assert_same_rows,
    create_input_df,
    from_pandas,
    hour,
    to_naive_datetime,
)

TIME = "2025-01-01T05:00:00Z"


def create_wide_df(spark, **values):
    row = {"LAT": 1.5, "lon": 2, "validdate": hour(5), **values}
    return from_pandas(spark, pd.DataFrame([row]))


def test_wide_columns_are_split_into_value_and_unit_columns(spark):
    batch_df = create_wide_df(
        spark, **{"T_2M:F": 41.0, "weather_symbol_1h:idx": 23.0, "precip_1h:l.m": 0}
    )
    staging_df = wide.to_staging_rows(batch_df, hour(6.5))
    assert staging_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in STAGING_SCHEMA
    ]
    non_null_values = {
        name: v
        for name, v in staging_df.toArrow().to_pylist()[0].items()
        if v is not None
    }
    assert non_null_values == {
        "lat": 1.5,
        "lon": 2.0,
        "validdate": hour(5),
        "t_2m": 41.0,
        "t_2m_unit": "F",
        "precip_1h": 0.0,
        "precip_1h_unit": "l.m",
        "weather_symbol_1h": 23,
        "load_timestamp": to_naive_datetime(hour(6.5)),
    }


@pytest.mark.parametrize("heading", ["pollen:p", "t_2m", "t_2m:C:max", "T_2M:F"])
def test_schema_error_names_unsupported_column(spark, heading):
    with pytest.raises(SchemaError, match=heading):
        wide.to_staging_rows(
            create_wide_df(spark, **{"t_2m:C": 1.0, heading: 1.0}), hour(6)
        )


def test_service_source_batches_requests_and_filters_to_window(spark):
    def client(coordinates, start, end, codes):
        """Return the window plus one extra hour, with the request size as every temperature."""
        times = pd.date_range(start, end + pd.Timedelta(hours=1), freq="h").tz_localize(
            None
        )
        rows = [
            (*location, time, len(coordinates))
            for location in coordinates
            for time in times
        ]
        key_columns = ["lat", "lon", "validdate"]
        return pd.DataFrame(rows, columns=[*key_columns, codes[0]]).set_index(
            key_columns
        )

    coordinates_df = from_pandas(
        spark, pd.DataFrame({"lat": [1.0, 2.0, 3.0], "lon": 9.0})
    )
    service = ServiceSource(client, connections=1, coordinates_per_call=2)
    batch_df = service.batch(
        coordinates_df, ["t_2m:C", "precip_1h:mm"], LoadWindow(hour(4), hour(5))
    )
    staging_pdf = to_pandas_utc(wide.to_staging_rows(batch_df, hour(6)))
    assert sorted(zip(staging_pdf.lat, staging_pdf.validdate)) == [
        (lat, hour(at)) for lat in (1, 2, 3) for at in (4, 5)
    ]
    assert sorted(staging_pdf.t_2m) == [1, 1, 2, 2, 2, 2]
    assert staging_pdf.precip_1h.isna().all() and set(staging_pdf.precip_1h_unit) == {
        "mm"
    }


def test_load_fails_when_client_misnames_key_column(spark):
    def client(coordinates, start, end, codes):
        return pd.DataFrame(coordinates, columns=["lat", "lon"]).assign(time=start)

    coordinates_df = from_pandas(spark, pd.DataFrame({"lat": [1.0], "lon": [9.0]}))
    batch_df = ServiceSource(client).batch(
        coordinates_df, ["t_2m:C"], LoadWindow(hour(4), hour(5))
    )
    with pytest.raises(PythonException, match="validdate"):
        batch_df.collect()


@pytest.mark.parametrize(
    "text",
    [
        "ID,TIME_OF_DAY,CONDITION_DESCRIPTION\n1,Day,Clear\n",
        "ID,CONDITION_DESCRIPTION,TIME_OF_DAY\none,Clear,Day\n",
        "ID,CONDITION_DESCRIPTION,TIME_OF_DAY\n1,Clear\n",
    ],
)
def test_no_seeds_are_loaded_when_one_is_malformed(warehouse, tmp_path, text):
    with pytest.raises(Py4JJavaError, match="weather_conditions.csv"):
        seeds.load_seeds(
            warehouse,
            tiny.write_reference_csvs(tmp_path / "lists", weather_conditions=text),
        )
    assert not any(table.exists() for table in warehouse.lists.values())


@pytest.mark.parametrize("text", ["", "\n \n", "\ufeff"])
def test_seed_without_header_is_rejected(warehouse, tmp_path, text):
    with pytest.raises(SchemaError, match="location_parameters.csv has no header"):
        seeds.load_seeds(
            warehouse,
            tiny.write_reference_csvs(tmp_path / "lists", location_parameters=text),
        )
    assert not any(table.exists() for table in warehouse.lists.values())


def test_header_only_seed_is_empty(spark, tmp_path):
    seed_dir = tiny.write_reference_csvs(
        tmp_path, weather_conditions="ID,CONDITION_DESCRIPTION,TIME_OF_DAY\n"
    )
    assert seeds.read_seed(spark, seed_dir, "weather_conditions").collect() == []


def test_rejected_lines_and_files_are_stored_with_reasons(spark, warehouse):
    reason_by_line = {
        f"1,2,{TIME},3,4": None,
        "": None,
        f"1,2,{TIME},3": "wrong_cell_count",
        f"north,2,{TIME},3,4": "bad_coordinate",
        "1,2,yesterday,3,4": "bad_time",
        f"1,2,{TIME},n/a,4": "bad_value",
        f"1,2,{TIME},3,4.5": "bad_symbol",
    }
    file_contents = [
        "\n".join(["lat,lon,validdate,t_2m:C,weather_symbol_1h:idx", *reason_by_line]),
        "Timeout",
        None,
    ]
    files = [
        (n, f"{n}.csv", to_naive_datetime(hour(6)), text)
        for n, text in enumerate(file_contents)
    ]
    result = ingest.ingest_files(
        warehouse, create_input_df(spark, "landed_files", files)
    )
    assert (result.accepted, result.rejected) == (1, 7)
    assert collect_as_set(warehouse.staging.read().select("t_2m", "t_2m_unit")) == {
        (3.0, "C")
    }
    assert collect_as_set(
        ingest.rejected_lines(warehouse).read().drop("load_timestamp")
    ) == {
        *(
            (0, n, reason, line)
            for n, (line, reason) in enumerate(reason_by_line.items(), 2)
            if reason
        ),
        (1, None, "unknown_column", "Timeout"),
        (2, None, "empty", None),
    }


def test_rejected_messages_are_deduplicated(spark, warehouse):
    valid_payload = json.dumps({"lat": 1, "lon": 2, "validdate": TIME})
    payloads = [
        valid_payload,
        valid_payload[:-1],
        valid_payload.replace('"lon"', '"long"'),
    ]
    landed_rows = [
        (n, to_naive_datetime(hour(6)), payload) for n, payload in enumerate(payloads)
    ]
    records_df = create_input_df(spark, "landed_records", landed_rows)
    ingest.ingest_records(warehouse, records_df.where("record_id = 1"))
    result = ingest.ingest_records(warehouse, records_df.union(records_df))
    assert (result.accepted, result.rejected) == (1, 2)
    rejected_rows = (
        ingest.rejected_records(warehouse).read().select("reason", "text").collect()
    )
    assert sorted(rejected_rows) == [
        ("not_an_object", payloads[1]),
        ("unknown_column", payloads[2]),
    ]


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, warehouse, awkward_inputs
):
    inputs = Inputs(spark, awkward_inputs)
    staging_df = inputs["weather_raw"]
    reference_tables = inputs.select("data_parameters", "weather_conditions")
    staged.quarantine_invalid_rows(
        warehouse, staged.with_rule_violations(staging_df, **reference_tables)
    )
    clean_df, quarantined_df = (
        table.read() for table in staged.get_quarantine_tables(warehouse)
    )
    assert_same_rows(
        clean_df.union(quarantined_df.drop("reasons")).toArrow(), staging_df.toArrow()
    )
