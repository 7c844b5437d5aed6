"""Synthetic test data with three active towns, for end-to-end pipeline tests."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, hour

REFERENCE_CSVS = {
    "configuration_parameters": """ID,PARAMETER_NAME,PARAMETER_VALUE,ACTIVE
1,default_time_interval_hours,24,Yes
2,start_datetime_UTC,2025-01-01 20:00:00,No
""",
    "location_parameters": """ID,CITY,COUNTRY,LATITUDE,LONGITUDE,ACTIVE
1,Northam,Aland,60.1,19.9350,Yes
2,"Easton, Upper",Aland,60.2,20.5,Yes
3,Sutton,Borland,-33.9,151.2,Yes
4,Weston,Borland,10.0,-70.0,No
""",
    "data_parameters": """ID,DATAITEM_NAME,DATAITEM_FREQUENCY,DATAITEM_UNIT,UNIT_NAME,ACTIVE
1,t,2m,C,Celsius,Yes
2,msl_pressure,,hPa,hectopascal,Yes
3,weather_symbol,1h,idx,index,Yes
""",
    "weather_conditions": """ID,CONDITION_DESCRIPTION,TIME_OF_DAY
0,Unknown,
1,Clear,Day
""",
}
TOWN_COORDINATES = [(60.1, 19.935), (60.2, 20.5), (-33.9, 151.2), (10.0, -70.0)]


def write_reference_csvs(folder, **overrides):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, csv_text in {**REFERENCE_CSVS, **overrides}.items():
        Path(folder, f"{table_name}.csv").write_text(csv_text)
    return str(folder)


def make_provider_values(temperature=5.0):
    """Return three days of hourly provider records for all four towns."""
    values_by_code = {
        "t_2m:C": temperature,
        "msl_pressure:hPa": 1000.0,
        "weather_symbol_1h:idx": 1.0,
    }
    return [
        (*coordinates, hour(hour_offset), code, value)
        for coordinates in TOWN_COORDINATES
        for hour_offset in range(72)
        for code, value in values_by_code.items()
    ]


def write_source(path):
    pq.write_table(create_arrow_table("provider_values", make_provider_values()), path)
    return str(path)
